"""Benchmark items inside training documents, found through a positional inverted index.

Every window of consecutive item words is looked up by its rarest word: only the postings
of those words are stored, each with the words around it, and the rest of the window is
intersected with the posting at the offsets of its other words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import read_corpus
from tidelog.operators.joins import saved, small

#: Everything in ASCII that is neither a digit nor a letter separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 13
#: Benchmark items looked up in one pass over the documents.
BLOCK_ITEMS = 20_000


def word_list(text: str | Column) -> Column:
    """The words of a text with A-Z lower-cased; none for null."""
    text = F.col(text) if isinstance(text, str) else text
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(item_id, phrase)``: each run of ``window`` words of an item; shorter items are one run."""
    return (
        benchmark.select("item_id", word_list("text").alias("words"))
        .where(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))))
        .select("item_id", F.slice("words", F.col("start"), F.lit(window)).alias("phrase"))
        .distinct()
    )


def term_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``(term, n)``: how often each of ``terms`` occurs in all of ``docs``; absent ones have no row."""
    found = F.filter(word_list("text"), lambda word: word.isin(terms))
    return docs.select(F.explode(found).alias("term")).groupBy("term").agg(F.count("*").alias("n"))


def positional_index(docs: DataFrame, terms: list[str], reach: int = WINDOW - 1) -> DataFrame:
    """The postings of ``terms``: ``(term, doc_id, text_hash, position, before, context)``.

    ``position`` counts words from 0. ``context`` holds the posting's word with up to ``reach``
    words on either side; ``before`` of them precede it.
    """
    places = F.filter(F.transform("words", lambda word, i: F.when(word.isin(terms), i)), lambda i: i.isNotNull())
    before = F.least("position", F.lit(reach))
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_list("text").alias("words"))
        .select("doc_id", "text_hash", "words", F.explode(places).alias("position"))
        .select(
            F.element_at("words", F.col("position") + 1).alias("term"),
            "doc_id", "text_hash", "position", before.alias("before"),
            F.slice("words", F.col("position") - before + 1, before + reach + 1).alias("context"),
        )
    )


def find_phrases(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, proximity: bool = False) -> DataFrame:
    """Occurrences ``(doc_id, text_hash, item_id, start, length)`` of benchmark windows in ``docs``.

    ``start`` is the first word of the occurrence, from 0. With ``proximity``, also windows
    whose words all lie within ``window`` words of the rarest one, in any order; a column
    ``exact`` tells them apart. The benchmark is collected in blocks of ``BLOCK_ITEMS`` items,
    each of which takes one pass for word counts and one for postings.
    """
    windows = saved(benchmark_windows(benchmark, window))
    blocks = -(-benchmark.count() // BLOCK_ITEMS) or 1
    found = []
    for block in range(blocks):
        phrases = windows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        terms = [r.term for r in phrases.select(F.explode("phrase").alias("term")).distinct().collect()]
        counts = saved(term_counts(docs, terms))
        # A window with a word that no document has can't occur: the join drops it.
        rarest = (
            phrases.select("item_id", "phrase", F.posexplode("phrase").alias("offset", "term"))
            .join(small(counts), "term", "left")
            .groupBy("item_id", "phrase")
            .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "offset")).alias("first"))
            .where("first.n > 0")
            .select("item_id", "phrase", "first.term", "first.offset")
        )
        rarest = saved(rarest)
        anchors = [r.term for r in rarest.select("term").distinct().collect()]
        index = saved(positional_index(docs, anchors, window - 1))
        begins = F.col("before") - F.col("offset")
        exact = (begins >= 0) & (F.slice("context", F.greatest(begins + 1, F.lit(1)), F.size("phrase")) == F.col("phrase"))
        near = F.size(F.array_except("phrase", "context")) == 0
        matches = index.join(small(rarest), "term").withColumn("exact", exact).where(near if proximity else F.col("exact"))
        found.append(
            matches.select(
                "doc_id", "text_hash", "item_id", F.greatest(F.col("position") - F.col("offset"), F.lit(0)).alias("start"),
                F.size("phrase").alias("length"), *(["exact"] if proximity else []),
            )
        )
    return reduce(DataFrame.union, found)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of every document is benchmark text: one row per row of ``docs``.

    ``n_hit`` of a document's ``n_words`` words lie in an occurrence of a benchmark window;
    ``item_ids`` are the items concerned, as sorted strings. Null and empty texts have no
    words. Items without words never occur; an item without an id marks words but isn't
    listed. Documents that share an id are told apart by their text, and repeated rows get
    the same result each. Other columns of both tables are ignored.
    """
    docs = docs.select("doc_id", "text")
    found = find_phrases(docs, benchmark.select("item_id", "text"), window)
    key = ["doc_id", "text_hash"]
    # Words of an occurrence that no earlier occurrence has covered.
    earlier = Window.partitionBy(*key).orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = F.coalesce(F.max(end).over(earlier), F.lit(0))
    hits = (
        found.withColumn("fresh", F.greatest(end - F.greatest(F.col("start"), covered), F.lit(0)))
        .groupBy(*key)
        .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
        .toDF("hit_doc_id", "hit_hash", "n_hit", "item_ids")
    )
    sizes = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(word_list("text")).cast("long").alias("n_words"))
    return sizes.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_doc_id")) & (F.col("text_hash") == F.col("hit_hash")), "left").select(
        "doc_id", "text_hash", "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def is_contaminated() -> Column:
    """A twentieth of the words or more are benchmark text."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Share of benchmark text in every one of ``documents``, with a digest of the items found."""
    found = contamination(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
