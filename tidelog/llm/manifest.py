"""Merkle manifest of a corpus: one hash over all rows, and a proof for each row.

The rows of each source, in order, are the leaves of a tree in which every ``ARITY`` consecutive
nodes have one parent; the roots of the sources are the leaves of one more tree. Builders
take aligned blocks of ``BLOCK`` leaves. A builder appends every node to its log as soon as the
node's last child is there, so a node's place in the log follows from its level and
index alone, and a proof reads the siblings from there. The roots of the blocks are the leaves of
the next round, and two rounds hold half a million rows, three 387 million.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.llm.tables import map_batches
from tidelog.operators.joins import saved, small

ARITY = 3
#: Levels above the leaves that one builder writes.
LEVELS = 6
BLOCK = ARITY**LEVELS
_PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row: each value as ``bytes:value``, or ``-`` if it is null, all joined."""
    texts = (c.cast("string") for c in columns)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proof_digest(proof: Column) -> Column:
    """One digest over all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it is the manifest's if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def node_digest(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves until one node is left."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // ARITY), levels + 1
    return levels


@lru_cache(maxsize=1 << 16)
def position(level: int, index: int, leaves: int) -> int:
    """Where the log has a node: after the nodes completed by the leaves up to its last one."""
    last = min((index + 1) * ARITY**level, leaves) - 1
    place, completed = last + level, last // ARITY
    while completed:
        place, completed = place + completed, completed // ARITY
    return place


def append_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes up to ``levels`` above the leaves, in the order in which they are complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]
    for i, node in enumerate(leaves, 1):
        log.append(node)
        waiting[0].append(node)
        for level in range(levels):
            if len(waiting[level]) < ARITY and i < len(leaves):
                break
            log.append(node_digest(waiting[level]))
            waiting[level] = []
            waiting[level + 1].append(log[-1])
    return log


def siblings(log: list[str], index: int, leaves: int, levels: int) -> list[dict[str, str]]:
    """The digests before and after a leaf's ancestor at each level, among the children of one parent."""
    steps, nodes = [], leaves
    for level in range(levels):
        first = index - index % ARITY
        run = [log[position(level, i, leaves)] for i in range(first, min(first + ARITY, nodes))]
        steps.append({"before": "".join(run[: index - first]), "after": "".join(run[index - first + 1 :])})
        index, nodes = index // ARITY, -(-nodes // ARITY)
    return steps


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` in their group, from 0, and the group's number of ``leaves``.

    The rows are sorted in ranges, so a large group is spread over many tasks.
    """
    ranges = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = saved(ranges.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    runs = placed.groupBy(group, part).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    parts = Window.partitionBy(group)
    before = F.sum("rows").over(parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = saved(runs.select(
        group, "part", (F.col("first") - F.coalesce(before, F.lit(0))).alias("start"), F.sum("rows").over(parts).alias("leaves")
    ))
    found = placed.withColumn("part", part).join(small(runs), [group, "part"])
    return found.withColumn("place", F.col("at") - F.col("start")).drop("at", "part", "start")


def _levels(leaves: int) -> int:
    """Levels that a builder writes in a tree of so many leaves."""
    return min(height(leaves), LEVELS)


def _append(batches):
    for batch in batches:
        blocks = zip(batch["nodes"], batch["leaves"].to_pylist())
        logs = [append_log(nodes.values.field("digest").to_pylist(), _levels(leaves)) for nodes, leaves in blocks]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(logs, pa.list_(pa.string()))], names=[*batch.schema.names, "log"])


def _prove(batches):
    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    for batch in batches:
        for tree, root, nodes, log, leaves, above in zip(*(batch[c] for c in ("tree", "root", "nodes", "log", "leaves", "above"))):
            nodes, log, above = nodes.values, log.as_py(), above.as_py()
            proofs = [siblings(log, i, len(nodes), _levels(leaves.as_py())) + above for i in range(len(nodes))]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(tree, len(nodes)), pa.repeat(root, len(nodes)), nodes, pa.array(proofs, pa.list_(step))],
                names=["tree", "root", "node", "proof"],
            )


def append_logs(leaves: DataFrame) -> list[DataFrame]:
    """The logs of all trees, one table for each round of builders.

    ``leaves`` has ``tree``, ``place``, ``leaves`` (how many the tree has), ``digest`` and ``row``. The
    last round has one block for each tree, whose log ends with the tree's root.
    """
    rounds, nodes = [], leaves
    while True:
        node = F.struct("place", "digest", *(c for c in nodes.columns if c == "row"))
        block = F.floor(F.col("place") / BLOCK).alias("block")
        blocks = nodes.groupBy("tree", block, "leaves").agg(F.sort_array(F.collect_list(node)).alias("nodes"))
        schema = T.StructType([*blocks.schema.fields, T.StructField("log", T.ArrayType(T.StringType()))])
        rounds.append(saved(map_batches(blocks, _append, schema)))
        if rounds[-1].where(F.col("leaves") > BLOCK).isEmpty():
            return rounds
        nodes = rounds[-1].select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("leaves") / BLOCK).alias("leaves"), F.element_at("log", -1).alias("digest")
        )


def _proofs(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``(tree, root, node, proof)`` of every leaf; ``above`` has the proof of each tree's root."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        nodes = blocks.schema["nodes"].dataType.elementType
        schema = T.StructType([blocks.schema["tree"], T.StructField("root", T.StringType()), T.StructField("node", nodes), T.StructField("proof", _PROOF)])
        found = map_batches(blocks.join(above, ["tree", "block"]), _prove, schema)
        above = found.select("tree", "root", F.col("node.place").alias("block"), F.col("proof").alias("above"))
    return found


def _roots(rounds: list[DataFrame]) -> DataFrame:
    return rounds[-1].select("tree", F.element_at("log", -1).alias("root"))


def prove(rows: DataFrame, leaf: str, source: str, order: list[str]) -> DataFrame:
    """The proof of every row of ``rows``: ``(row, subroot, root, proof)``.

    ``row`` holds the row as it came, so its columns may have any names; ``leaf`` names the one with
    its digest (see :func:`leaf_digest`). Rows are ordered within their ``source`` by ``order``
    and then by digest, nulls first, and sources by their text, a null one first. Rows that are
    equal in these are interchangeable, and each has a proof of its own. An empty
    table gives no proofs.
    """
    # A null source differs from an empty one and comes before it.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    leaves = saved(rows.select(tree.alias("tree"), F.struct(*(F.col(c) for c in order)).alias("key"), F.col(leaf).alias("digest"), F.struct("*").alias("row")))
    sources = append_logs(numbered(leaves, "tree", ["key", "digest"]).drop("key"))
    subroots = _roots(sources).select(F.lit("").alias("tree"), F.col("root").alias("digest"), F.struct("tree").alias("row"))
    top = append_logs(numbered(subroots, "tree", ["row"]))
    above = _proofs(top, _roots(top).withColumn("above", F.array().cast(_PROOF)))
    root = _roots(top).first()
    above = above.select("node.row.tree", F.col("node.digest").alias("root"), F.col("proof").alias("above"))
    return _proofs(sources, above).select(
        "node.row", F.col("root").alias("subroot"), F.lit(root and root["root"]).cast("string").alias("root"), "proof"
    )
