"""Connected components of a distributed edge list by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.joins import join_evenly, saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that occurs in ``edges``.

    ``edges`` has the columns ``a`` and ``b``; direction, repeats, loops and nulls don't
    matter. Returns one row ``(node, root)`` per node with an edge to another one; ``root``
    is the smallest node of its component. No edges give no rows.

    Each round puts the nodes in a new random order and merges every node into the first of
    its neighbours, if that comes before it. Nodes that none was merged into are gone, so the
    edges shrink by a constant share, whatever shape the components have. Only edges are shuffled, and minima are
    combined before the shuffle; joins leave the edges of a node that has very many where they are.
    """
    pairs = edges.where("a <> b").select("a", "b")
    left = saved(pairs.union(pairs.select("b", "a")).distinct())
    levels = []
    while edges_left := left.count():
        turn = F.lit(len(levels))
        a, b = (F.struct(F.xxhash64(c, turn).alias("place"), F.col(c).alias("node")) for c in "ab")
        firsts = left.groupBy("a").agg(F.min(b).alias("first"), F.count("*").alias("copies"))
        parents = saved(firsts.select(F.col("a").alias("node"), F.least(a, "first")["node"].alias("root"), "copies"))
        levels.append(parents.drop("copies"))
        # Every edge is there in both directions, so a node is as frequent in b as in a.
        begun = join_evenly(left, parents.toDF("a", "root_a", "copies"), "a", edges_left)
        left = saved(
            join_evenly(begun, parents.toDF("b", "root_b", "copies"), "b", edges_left)
            .where("root_a <> root_b")
            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
            .distinct()
        )
    if not levels:
        return left.toDF("node", "root")
    found = levels.pop()
    while levels:
        found = (
            levels.pop()
            .withColumnRenamed("root", "parent")
            .join(found.toDF("parent", "root"), "parent", "left")
            .select("node", F.coalesce("root", "parent").alias("root"))
        )
    found = saved(found)
    smallest = saved(found.groupBy("root").agg(F.min("node").alias("smallest"), F.count("*").alias("copies")))
    return join_evenly(found, smallest, "root", found.count()).select("node", F.col("smallest").alias("root"))
