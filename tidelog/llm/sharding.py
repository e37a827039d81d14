"""Cutting a corpus into shards of nearly equal size with best-fit-decreasing bin packing.

Documents with equal texts form a group that stays in one shard. Groups enter the shards in
order of size, each where the least room is left. Large groups are packed one by one; the
many small ones are first bundled by hash, so that the number of things to pack depends on
the number of shards and not on the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm.tables import read_corpus
from tidelog.operators.joins import saved

SHARDS = 40
#: Bytes that a shard needs for a document besides its text.
OVERHEAD = 16
#: A shard holds about this many bundles; a group as large as a bundle is packed by itself.
BUNDLES = 250
#: Parts of a shard in which documents are numbered side by side.
SLOT_PARTS = 64


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """The bin of every size, in the given order: where the least room is left, or a new one.

    ``sizes`` must fall. The bins with room are kept in order of it, so each step halves its way to the
    tightest one.
    """
    room: list[tuple[int, int]] = []
    placed, bins = [], 0
    for size in sizes:
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, bin_ = room.pop(at)
        else:
            left, bin_, bins = capacity, bins, bins + 1
        placed.append(bin_)
        if left > size:
            insort(room, (left - size, bin_))
    return placed


def pack_evenly(sizes: list[int], bins: int) -> list[int]:
    """The bin (below ``bins``) of every size, with the fullest bin as small as best fit gets it.

    Things larger than an even share get a bin each. For the others the capacity is narrowed
    down to the smallest that needs no more than the remaining bins.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    alone, total = 0, sum(sizes)
    while alone < min(len(order), bins - 1) and sizes[order[alone]] * (bins - alone) > total:
        total -= sizes[order[alone]]
        alone += 1
    rest = [sizes[i] for i in order[alone:]]
    low, high = max([-(-total // (bins - alone)), *rest[:1]]), max(2 * total, 1)
    found = best_fit(rest, high)
    while low < high:
        capacity = (low + high) // 2
        tried = best_fit(rest, capacity)
        if max(tried, default=0) < bins - alone:
            found, high = tried, capacity
        else:
            low = capacity + 1
    placed = [0] * len(sizes)
    for bin_, i in enumerate(order[:alone]):
        placed[i] = bin_
    for bin_, i in zip(found, order[alone:]):
        placed[i] = alone + bin_
    return placed


def with_shards(docs: DataFrame, shards: int = SHARDS, text_column: str = "text") -> DataFrame:
    """``docs`` with ``size``, ``text_crc32`` and ``shard`` (from 0); all rows and columns are kept.

    A row's size is its text's UTF-8 length plus ``OVERHEAD``. Rows with equal texts are in the same shard, null counting
    as the empty text; if such a group is larger than an even share, its shard is larger as well.
    Documents aren't shuffled: the plan has at most ``2 * BUNDLES + 2`` entries per shard and
    is sent to all tasks.
    """
    spark, bundles = docs.sparkSession, shards * BUNDLES
    text = F.coalesce(text_column, F.lit(""))
    sized = docs.withColumns({
        "size": (F.octet_length(text) + OVERHEAD).cast("long"), "text_crc32": F.crc32(text), "text_group": F.xxhash64(text),
    })
    groups = saved(sized.groupBy("text_group").agg(F.sum("size").alias("bytes")))
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    large = F.col("bytes") * bundles >= total
    bundle = F.pmod(F.xxhash64("text_group"), F.lit(bundles))
    things = (
        groups.groupBy(F.when(large, F.col("text_group")).alias("text_group"), F.when(~large, bundle).alias("bundle"))
        .agg(F.sum("bytes").alias("bytes")).orderBy("text_group", "bundle").collect()
    )
    placed = pack_evenly([t.bytes for t in things], shards)
    own = [(t.text_group, s) for t, s in zip(things, placed) if t.text_group is not None]
    shared = [(t.bundle, s) for t, s in zip(things, placed) if t.bundle is not None]
    own_plan = F.broadcast(spark.createDataFrame(own, "text_group long, own_shard int"))
    shared_plan = F.broadcast(spark.createDataFrame(shared, "bundle long, shared_shard int"))
    return (
        sized.withColumn("bundle", bundle)
        .join(own_plan, "text_group", "left")
        .join(shared_plan, "bundle", "left")
        .withColumn("shard", F.coalesce("own_shard", "shared_shard"))
        .drop("text_group", "bundle", "own_shard", "shared_shard")
    )


def with_slots(rows: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``rows`` with ``slot``: their number within the shard, from 0 without gaps.

    A shard is numbered in ``SLOT_PARTS`` parts, each beginning where the one before ends.
    Ids, then sizes and checksums, give the order within a part; equal rows may swap numbers.
    """
    rows = rows.withColumn("slot_part", F.pmod(F.xxhash64(id_column), F.lit(SLOT_PARTS)))
    counts = rows.groupBy("shard", "slot_part").count()
    before = Window.partitionBy("shard").orderBy("slot_part")
    begins = counts.select("shard", "slot_part", (F.sum("count").over(before) - F.col("count")).alias("begins"))
    order = Window.partitionBy("shard", "slot_part").orderBy(id_column, "size", "text_crc32")
    return (
        rows.withColumn("place", F.row_number().over(order))
        .join(F.broadcast(begins), ["shard", "slot_part"])
        .withColumn("slot", F.col("begins") + F.col("place") - 1)
        .drop("slot_part", "place", "begins")
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every one of ``documents`` and its place in it; sizes are nearly equal."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    placed = saved(with_shards(docs).select("doc_id", "size", "text_crc32", "shard"))
    return with_slots(placed).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
