"""Joins that stay even however common a key is, and the saved tables they work on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's shared checkpoint folder.

    For results that are read more than once: a lost executor rereads the files instead
    of repeating the work.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def small(df: DataFrame, rows: int = 50_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is.

    Give it a saved table of few narrow columns: it is counted first.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


#: A key is frequent if over one row in so many has it, so there are fewer frequent keys than this.
MOST_FREQUENT = 1_000


def join_evenly(rows: DataFrame, lookup: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined to ``lookup`` on ``key``, without a task that gets all rows of one key.

    ``lookup`` has one row for each key, with the number of ``rows`` that have it in
    ``copies``; ``total`` is the number of all ``rows``. Rows with frequent keys stay where they
    are and the few lookup rows for these are sent to them; only the others are shuffled.
    """
    frequent = F.col("copies") * MOST_FREQUENT > total
    often, seldom = F.broadcast(lookup.where(frequent).drop("copies")), lookup.where(~frequent).drop("copies")
    rest = rows.join(often, key, "left_anti").join(seldom, key)
    return rows.join(often, key).unionByName(rest)
