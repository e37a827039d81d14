"""Near-duplicate documents: SimHash fingerprints linked through BK-trees.

A fingerprint holds 64 majority votes over the hashes of a text's word shingles, so texts
that share most shingles differ in few bits. Distinct fingerprints are dealt into shards in
which any two that differ in at most ``radius`` bits meet: the 64 bits are cut into
``radius + 2`` blocks, of which two at least must then be equal, and there is one shard for
each pair of blocks and their value. A BK-tree over each shard finds the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.components import connected_components
from tidelog.llm.tables import map_batches, read_corpus
from tidelog.operators.joins import join_evenly, saved

SEED = 42
#: Fingerprints in one tree; a larger shard is searched as pairs of parts of this size.
TREE_SIZE = 20_000
_SPACE = re.compile(rb"[\x20\x09-\x0d]")
_BLOCK = 1 << 20


def _words(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lists from about a megabyte each, so that memory is bounded."""
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + _BLOCK) if start + _BLOCK < len(data) else None
        end = cut.start() if cut else len(data)
        yield data[start:end].split()
        start = end


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of one text; 0 if it has no words.

    A-Z count as a-z; words are separated by ASCII white space. A text of fewer words than
    a shingle takes is one shingle. A bit is set if over half of the XXH64 hashes have it.
    """
    votes, total, carried = np.zeros(64, dtype=np.int64), 0, []
    for words in _words((text or "").encode("utf-8", "replace").lower()):
        words = carried + words
        if len(words) >= shingle_words:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
            votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += len(hashes)
            words = words[len(words) - shingle_words + 1 :]
        carried = words
    if not total and carried:
        return xxhash.xxh64_intdigest(b" ".join(carried), SEED)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * votes > total))


def simhash(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, fingerprint)`` of every row; the fingerprint is a signed 64-bit long."""

    def run(batches):
        for batch in batches:
            prints = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch.column(1)), dtype=np.uint64, count=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=[id_column, "fingerprint"])

    kind = dict(docs.dtypes)[id_column]
    return map_batches(docs.select(id_column, text_column), run, f"`{id_column}` {kind}, fingerprint long")


def tree_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all of ``prints`` (distinct, unsigned) within ``radius`` bits of each other.

    The links are a spanning forest: any two fingerprints within the radius are connected by
    them. In the BK-tree the children of a node are keyed by their distance from it. All
    fingerprints search it together; those at distance d from a node can only have matches
    below the edges d - radius to d + radius.
    """
    group = np.arange(len(prints))
    links: list[tuple[int, int]] = []
    everything = np.arange(len(prints))
    waiting = [(everything, everything)]
    while waiting:
        subtree, searching = waiting.pop()
        node, below = subtree[0], subtree[1:]
        away = np.bitwise_count(prints[searching] ^ prints[node]).astype(np.int16)
        near = searching[away <= radius]
        for other in np.unique(group[near]):
            if other != group[node]:
                links.append((int(prints[node]), int(prints[near[group[near] == other][0]])))
                group[group == other] = group[node]
        if len(below):
            edges = np.bitwise_count(prints[below] ^ prints[node]).astype(np.int16)
            for edge in np.unique(edges):
                follow = searching[np.abs(away - edge) <= radius]
                if len(follow):
                    waiting.append((below[edges == edge], follow))
    return links


def _search_shards(radius: int):
    """Turns rows ``(shard..., fingerprint)``, sorted by shard, into links."""

    def run(batches):
        carried = None
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            if carried is not None:
                rows = np.concatenate([carried, rows])
            starts = np.flatnonzero(np.r_[True, (rows[1:, :-1] != rows[:-1, :-1]).any(axis=1)]) if len(rows) else np.array([0])
            carried = rows[starts[-1] :]
            yield from found(rows, starts)
        if carried is not None:
            yield from found(carried, np.array([0, len(carried)]))

    def found(rows, starts):
        prints = np.ascontiguousarray(rows[:, -1]).view(np.uint64)
        links = []
        for k in np.flatnonzero(np.diff(starts) > 1):
            links += tree_links(prints[starts[k] : starts[k + 1]], radius)
        if links:
            ends = np.array(links, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return run


def fingerprint_links(prints: DataFrame, radius: int = 3, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    size, rest = divmod(64, radius + 2)
    widths = [size + (i < rest) for i in range(radius + 2)]
    blocks = [((1 << width) - 1) << sum(widths[:i]) for i, width in enumerate(widths)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shards = prints.select("fingerprint").distinct().select(
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed))).alias("blocks", "value"),
        "fingerprint",
    )
    # Parts of a shard: every two of them meet in one tree. Nearly all shards are one part.
    parts = (
        shards.groupBy("blocks", "value").count().where(F.col("count") > tree_size)
        .select("blocks", "value", F.ceil(F.col("count") / tree_size).cast("int").alias("parts"))
    )
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: x != F.col("part"))
    dealt = (
        shards.join(parts, ["blocks", "value"], "left")
        .withColumn("part", F.when(F.col("parts").isNotNull(), own))
        .withColumn("other", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(others)))
        .select(
            "blocks", "value",
            F.coalesce(F.least("part", "other"), F.lit(0)).alias("first"),
            F.when(F.col("part").isNull(), 0).otherwise(F.greatest("part", "other")).alias("second"),
            "fingerprint",
        )
    )
    shard = ["blocks", "value", "first", "second"]
    return map_batches(dealt.repartition(*shard).sortWithinPartitions(*shard), _search_shards(radius), "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id that links reach, the row's own included. Null and
    empty texts have fingerprint 0 and are linked like any other. Repeated rows stay repeated.
    A row with a null id gets the component's smallest id, null if all are null. Other
    columns of ``docs`` are ignored, and an empty table gives an empty result.
    """
    prints = saved(simhash(docs, shingle_words, id_column, text_column).toDF("id", "fingerprint"))
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"), F.count("*").alias("rows"))
    roots = connected_components(fingerprint_links(prints, radius)).toDF("fingerprint", "root")
    linked = saved(distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = saved(linked.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("copies")))
    members = join_evenly(linked, smallest, "root", linked.count())
    members = saved(members.select("fingerprint", "component_id", F.col("rows").alias("copies")))
    found = join_evenly(prints, members, "fingerprint", prints.count())
    return found.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate ``documents``: 3-word shingles, at most 3 differing bits."""
    found = near_duplicates(read_corpus(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
