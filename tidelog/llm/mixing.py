"""Mixing sources to target shares by weighted sampling without replacement.

Every source gets a number of words to contribute. Full passes over the source come first;
the rest is drawn with the exponential keys of Efraimidis and Spirakis: a document's key is
exponentially distributed with its quality as the rate, and the documents with the smallest
keys are taken until the source's remainder is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import read_corpus
from tidelog.operators.joins import saved, small

#: Weights of the sources in order of name, repeating.
WEIGHTS = (5, 2, 1)
#: A source is repeated at most this often.
MOST_EPOCHS = 3
#: Key ranges per source; the sums of a source are added up over these, and only the rows
#: of one range are sorted together.
RANGES = 4096


def word_count(text: str = "text") -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def text_quality(text: str = "text") -> Column:
    """A weight from 0.01 to 1 that falls quickly with the share of symbols in a text."""
    plain = F.length(F.translate(text, "#$%&*|!<>{}[]=_~^@+", "")) / F.length(text)
    return F.greatest(F.pow(F.coalesce(F.when(F.length(text) > 0, plain), F.lit(1.0)), F.lit(4)), F.lit(0.01))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``(source, source_size, target)`` from the ``source`` and ``size`` of all documents.

    The targets add up to the size of all sources and are in proportion to the weights, but
    none is above ``most_epochs`` times its source. Those that would be get just that much.
    With sources in order of their limit per unit of weight, the first ones are limited; the
    others share what is left.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1)).withColumn(
        "limit", most_epochs * F.col("source_size")
    )
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    return (
        weighted.withColumn("level", rest / F.sum("weight").over(onward))
        .withColumn("limited", F.col("limit") <= F.col("level") * F.col("weight"))
        .withColumn("shared", F.min(F.when(~F.col("limited"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"])
        .select("source", "source_size", F.when(F.col("limited"), F.col("limit")).otherwise(F.col("shared") * F.col("weight")).cast("double").alias("target"))
    )


def _key(quality: Column) -> Column:
    """Exponential with rate ``quality``; the same in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) + 0.5) / F.lit(float(1 << 53))
    return -F.log(uniform) / quality


def mix(docs: DataFrame, quality: Column | None = None, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``epochs``.

    ``size`` counts the words of the text; the mix takes a document ``epochs`` times. Null
    texts have size 0, and a null ``source`` is a source like any other, last by name.
    ``quality`` (positive, default 1) makes a document likelier to be in the last, partial
    pass. Repeated rows share their key and are taken or left together. What a source
    contributes misses its target by half of one document's size at most.
    """
    quality = F.coalesce(quality, F.lit(1.0)) if quality is not None else F.lit(1.0)
    keyed = docs.withColumns({"size": word_count(), "mix_key": _key(quality)})
    rows = saved(keyed.select("source", "size", "mix_key"))
    targets = saved(
        source_targets(rows, weights, most_epochs)
        .withColumn("passes", F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0) + 1e-9))
        .withColumn("rest", F.greatest(F.col("target") - F.col("passes") * F.col("source_size"), F.lit(0.0)))
    )
    # Keys in ranges of about equal counts, then the exact place within the range that a
    # source's remainder ends in.
    span = F.least(F.floor((1 - F.exp(-F.col("mix_key"))) * RANGES), F.lit(RANGES - 1))
    ranged = rows.withColumn("span", span)
    running = Window.partitionBy("source").orderBy("span")
    sums = ranged.groupBy("source", "span").agg(F.sum("size").alias("inside"))
    begun = sums.withColumn("begun", F.sum("inside").over(running) - F.col("inside"))
    t = small(targets.select(F.col("source").alias("name"), "rest"))
    last = (
        begun.join(t, F.col("source").eqNullSafe(F.col("name")))
        .where(F.col("begun") <= F.col("rest"))
        .groupBy("source")
        .agg(F.max(F.struct("span", "begun", "rest")).alias("last"))
        .select(F.col("source").alias("name"), F.col("last.span").alias("last_span"), "last.begun", "last.rest")
    )
    last = saved(last)
    within = Window.partitionBy("source").orderBy("mix_key")
    cut = (
        ranged.join(small(last), F.col("source").eqNullSafe(F.col("name")) & (F.col("span") == F.col("last_span")))
        .groupBy("source", "mix_key", "begun", "rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("middle", F.col("begun") + F.sum("size").over(within) - F.col("size") / 2)
        .groupBy("source")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("mix_key"))).alias("last_key"))
        .select(F.col("source").alias("cut_source"), "last_key")
    )
    plan = saved(
        targets.join(last, targets["source"].eqNullSafe(last["name"]), "left")
        .join(cut, targets["source"].eqNullSafe(F.col("cut_source")), "left")
        .select(targets["source"].alias("mix_source"), "source_size", "target", "passes", "last_span", "last_key")
    )
    in_rest = F.when(F.col("last_key").isNotNull(), F.col("mix_key") <= F.col("last_key")).otherwise(span < F.col("last_span"))
    epochs = F.col("passes") + F.coalesce(in_rest, F.lit(False)).cast("long")
    return (
        keyed.join(small(plan), F.col("source").eqNullSafe(F.col("mix_source")))
        .withColumn("epochs", F.least(epochs, F.lit(most_epochs)).cast("int"))
        .drop("mix_key", "mix_source", "passes", "last_span", "last_key")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of ``documents`` by source takes of each."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text", "source")
    found = mix(docs, text_quality())
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("epochs")).alias("taken"))
