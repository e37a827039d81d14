"""Personal data in texts, and the words that give it away.

Mail addresses, IP addresses, card numbers and telephone numbers are protected entities. Words that
occur near an entity in several contexts and hardly anywhere else reveal it even where it is left
out. How strongly they do is the information they share with it (pointwise mutual
information), as a part of all the information it has. Words above a limit are generalised
to their initial, those above a higher one are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.tables import read_corpus
from tidelog.operators.joins import saved, small

#: What entities look like. Repeats never give back what they took, and a mail or IP address starts
#: where no longer one could, so that long texts take time in proportion to their length.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
#: A character that every match has; texts without it aren't searched.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
SPAN = "struct<start: int, place: int, end: int, kind: string, text: string, replacement: string>"
#: Words on either side of an entity that count as its context.
CONTEXT_WORDS, CONTEXT_LENGTH = 8, 400
#: Different contexts in which a word has to stand near an entity.
LEAST_CONTEXTS = 3
#: Parts of an entity's information from which a word is generalised, and removed.
GENERALISE, REMOVE = 0.85, 0.95
#: Revealing words that are sent to every task; more are joined by a shuffle.
BROADCAST_TERMS = 500_000
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends with the right check digit."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v)) % 10 == 0


#: What a match has to meet besides its pattern.
CHECKS = {
    "email": lambda text: F.lit(True),
    "ip": lambda text: F.forall(F.split(text, r"\."), lambda part: part.cast("double") <= 255),
    "card": lambda text: F.length(_digits(text)).between(12, 19) & passes_luhn(_digits(text)),
    "phone": lambda text: F.length(_digits(text)).between(9, 15),
}


def matches(text: Column, pattern: str | Column, kind: str, replacement=None) -> Column:
    """The leftmost matches that don't overlap, as an array of :data:`SPAN`.

    ``start`` and ``end`` count code points from 0; ``end`` is the first one after the match. ``replacement``
    turns a match into the text that can stand in its place, by default its kind in brackets.
    """
    replacement = replacement or (lambda _: F.lit(f"[{kind}]"))
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    place = KINDS.index(kind)

    def add(state: Column, pair: Column) -> Column:
        start = state["end"] + pair["gap"]
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"), pair["found"].alias("text"), replacement(pair["found"]).alias("replacement"))
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span.cast(SPAN))).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, m: F.struct(F.length(gap).alias("gap"), m.alias("found")))
    start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    return F.when(F.rlike(text, pattern), F.aggregate(pairs, start, add, lambda state: state["spans"]))


def entities(text: Column) -> Column:
    """All entities of a text in order, as an array of :data:`SPAN`; none for null."""

    def checked(kind: str) -> Column:
        found = F.when(F.contains(text, F.lit(SIGNS[kind])), matches(text, PATTERNS[kind], kind))
        return F.filter(found, lambda span: CHECKS[kind](span["text"]))

    none = F.array().cast(f"array<{SPAN}>")
    return F.array_sort(F.concat(*(F.coalesce(checked(kind), none) for kind in PATTERNS)))


def words(text: Column) -> Column:
    """The words of a text in lower case; digits and letters of all scripts make a word."""
    return F.array_remove(F.split(F.lower(text), _SEPARATORS), "")


def contexts(text: Column, spans: Column) -> Column:
    """``(entity, words)`` for each span: the words around it, from at most :data:`CONTEXT_LENGTH` characters on either side."""

    def around(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT_LENGTH, F.lit(0))
        before = words(F.substring(text, first + 1, span["start"] - first))
        after = words(F.substring(text, span["end"] + 1, F.lit(CONTEXT_LENGTH)))
        near = F.concat(F.reverse(F.slice(F.reverse(before), 1, CONTEXT_WORDS)), F.slice(after, 1, CONTEXT_WORDS))
        return F.struct(span["text"].alias("entity"), near.alias("words"))

    return F.transform(spans, around)


def revealing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``(term, disclosure)``: words that disclose :data:`GENERALISE` or more of some entity's information.

    ``found`` has the ``contexts`` of each document. A context counts once, so copies of
    a document don't turn its words into evidence.
    """
    total = found.count()
    near = found.select(F.explode("contexts").alias("near")).select("near.*").distinct()
    near = near.select("entity", F.explode(F.array_distinct("words")).alias("term"))
    pairs = saved(near.groupBy("entity", "term").agg(F.count("*").alias("together")).where(F.col("together") >= LEAST_CONTEXTS))
    # All words are counted: the candidates include common ones, which nearly every document has.
    with_term = terms(docs).groupBy("term").agg(F.count("*").alias("with_term"))
    holding = found.select(F.explode(F.array_distinct("contexts.entity")).alias("entity"))
    with_entity = holding.groupBy("entity").agg(F.count("*").alias("with_entity"))
    information = F.log2(F.lit(total) / F.col("with_entity"))
    shared = F.log2(F.lit(total) * F.col("together") / (F.col("with_entity") * F.col("with_term")))
    disclosure = F.when(information > 0, F.least(shared / information, F.lit(1.0)))
    counted = pairs.join(with_term, "term").join(with_entity, "entity")
    return counted.groupBy("term").agg(F.max(disclosure).alias("disclosure")).where(F.col("disclosure") >= GENERALISE)


def terms(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, term)`` for each different word of each document."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(F.array_distinct(words(F.col("text")))).alias("term"))


def term_spans(docs: DataFrame, revealing: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, terms)``: where documents have ``revealing`` words, which is a saved table."""
    known = terms(docs).join(small(revealing, BROADCAST_TERMS), "term").groupBy("doc_id", "text_hash")
    known = small(saved(known.agg(F.map_from_entries(F.collect_set(F.struct("term", "disclosure"))).alias("known")).toDF("id", "hash", "known")))
    letter = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    pattern = F.concat(F.lit(f"(?iu)(?<!{letter})(?:"), F.array_join(F.map_keys("known"), "|"), F.lit(f")(?!{letter})"))

    def replacement(word: Column) -> Column:
        return F.when(F.col("known")[F.lower(word)] < REMOVE, F.concat(F.left(word, F.lit(1)), F.lit("."))).otherwise("")

    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("hash"))
    spans = docs.select("doc_id", "text").join(known, same).select("id", "hash", matches(F.col("text"), pattern, "term", replacement).alias("terms"))
    return spans.dropDuplicates(["id", "hash"])


def personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, spans)`` of every row of ``docs``: its entities and the words that reveal any.

    ``spans`` is an array of :data:`SPAN` in order, empty for null and empty texts. Repeated rows stay repeated;
    other columns of ``docs`` are ignored, and an empty table gives an empty result.
    """
    text = F.col("text")
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", entities(text).alias("spans"))
    found = saved(found.withColumn("contexts", contexts(text, F.col("spans"))).drop("text"))
    revealing = saved(revealing_terms(docs, found))
    found = found.drop("contexts")
    if revealing.isEmpty():
        return found
    added = small(saved(term_spans(docs, revealing)))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    spans = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "terms")))
    return found.join(added, same, "left").select("doc_id", "text_hash", spans.alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced; of spans that overlap, the first one's replacement stands for all."""

    def replace(state: Column, span: Column) -> Column:
        between = F.substring(text, state["end"] + 1, span["start"] - state["end"])
        apart = span["start"] >= state["end"]
        return F.struct(
            F.greatest(state["end"], span["end"]).alias("end"),
            F.when(apart, F.concat(state["text"], between, span["replacement"])).otherwise(state["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    return F.aggregate(spans, start, replace, lambda state: F.concat(state["text"], F.substring(text, state["end"] + 1, F.length(text))))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in ``documents``: counts by kind, and where it is, as ``kind:start:end``."""
    spans = F.col("spans")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data(read_corpus(spark, folder, "documents")).select(
        "doc_id", *map(count, PATTERNS),
        F.sha2(places(F.filter(spans, lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        places(spans).alias("spans"),
    )
