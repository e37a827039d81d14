"""Repair of damaged conversations by the cheapest edits.

A sound conversation has an optional system message and then user and assistant messages in turn, the
assistant's last. Rows may be kept, given another role or deleted, and empty messages inserted. All
edits that lead to a sound conversation are the paths of a graph; a path's weight is one
integer, whose high digits hold its price and whose low digits hold the initials of its edits, so the
smallest weight is the cheapest repair, the first in the alphabet among equals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.llm.tables import BATCH_ROWS, map_batches

SPACE = " \t\n\x0b\x0c\r"
ENDS = (".", "!", "?")


class Prices(NamedTuple):
    """What edits cost; ``truncated`` is added for a truncated row that isn't deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


#: Initials of the edits, as digits in alphabetical order; 0 ends the list.
EDITS = " DIKR"
_BITS = 3
#: Where a message of a system, user or assistant leads from the start or from another message.
_NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
_STATES = ("", "s", "u", "a")
#: A row that has to go, and one with an unknown role.
GONE, OTHER = "-", "x"


def cheapest_edits(rows: str, prices: Prices = Prices()) -> tuple[int, str]:
    """Price and initials of the cheapest edits of a conversation.

    ``rows`` has one letter for each row: the initial of its role, in upper case if the row is
    truncated, :data:`OTHER` for other roles and :data:`GONE` for a row that has to be deleted.
    """
    # An insertion can be replaced by deleting the message it pairs with and, if that leaves it alone, the system message.
    inserts = 0 if prices.insert > 2 * prices.delete else len(rows) * prices.delete // max(prices.insert, 1)
    digits = len(rows) + inserts

    def weigh(price: int, edit: str, place: int, rest: int | None) -> Iterator[int]:
        if rest is not None:
            yield (price << _BITS * digits) + (EDITS.index(edit) << _BITS * (digits - 1 - place)) + rest

    # The least weight from each number of insertions and each last message to the end.
    best: list[dict[str, int | None]] = [{}] * (inserts + 1)
    for at in range(len(rows), -1, -1):
        after, best = best, [{}] * (inserts + 1)
        for inserted in range(inserts, -1, -1):
            least: dict[str, int | None] = {}
            for state in _STATES:
                place, found = at + inserted, []
                turn = "a" if state == "u" else "u"
                if at == len(rows):
                    found += [0] if state in ("", "a") else []
                else:
                    row, rest = rows[at], after[inserted]
                    found += weigh(prices.delete, "D", place, rest[state])
                    if row != GONE:
                        extra = prices.truncated if row.isupper() else 0
                        found += weigh(extra, "K", place, rest.get(_NEXT.get((state, row.lower()), OTHER)))
                        found += weigh(extra + prices.rerole, "R", place, rest[turn])
                if inserted < inserts:
                    found += weigh(prices.insert, "I", place, best[inserted + 1][turn])
                least[state] = min(found, default=None)
            best[inserted] = least
    weight = best[0][""]
    letters = (EDITS[weight >> _BITS * i & (1 << _BITS) - 1] for i in range(digits - 1, -1, -1))
    return weight >> _BITS * digits, "".join(letters).rstrip()


def inspect(turns: DataFrame) -> DataFrame:
    """The rows of ``turns`` in order, each with its first fault.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; other columns are left out. A null role
    or text counts as one space. Rows are ordered by turn (null first), role and text; ``place`` counts from 1.
    ``fault`` is ``blank``, ``duplicate`` (the same role and text came before), ``truncated`` (the text
    doesn't end with a full stop, exclamation or question mark) or null. A conversation's rows are
    sorted in one task, on disk where they don't fit in memory.
    """
    text = F.rtrim("text", F.lit(SPACE))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    fault = (
        F.when(text == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(text, F.lit(1)).isin(*ENDS), "truncated")
    )
    rows = turns.select(F.col("conv_id").cast("long"), "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return rows.select(
        "*", F.row_number().over(order).alias("place"),
        F.lag("turn").over(order).alias("turn_before"), F.lag("role").over(order).alias("role_before"),
    ).withColumn("fault", fault)


def _plan(prices: Prices):
    def run(batches):
        for batch in batches:
            found = [cheapest_edits(rows, prices) for rows in batch["rows"].to_pylist()]
            added = pa.array([cost for cost, _ in found], pa.int64()), pa.array([audit for _, audit in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "cost", "audit"])

    return run


def plan_repairs(inspected: DataFrame, prices: Prices = Prices()) -> DataFrame:
    """One row for each conversation of :func:`inspect`: its faults and the edits that repair it.

    ``gaps`` counts turn numbers missing between the first and the last, ``illegal`` the neighbours whose
    roles can't follow each other, ``cost`` the price of the edits and ``audit`` has their initials: keep, rerole,
    delete, insert.
    """
    initial, before = F.left("role", F.lit(1)), F.left("role_before", F.lit(1))
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    code = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(code)).otherwise(code)
    in_order = F.sort_array(F.collect_list(F.struct("place", code.alias("code"))))
    new_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))
    found = inspected.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(new_turn), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if(~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"),
        F.array_join(F.transform(in_order, lambda row: row["code"]), "").alias("rows"),
    )
    schema = T.StructType([*found.schema.fields, T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType())])
    return map_batches(found, _plan(prices), schema).drop("rows")


def edited(audit: str, rows: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each message that the edits leave, as the rows come in."""
    last = ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        last = role[:1]
        yield role, text


def _repaired(batches) -> Iterator[tuple[int | None, Iterator[tuple[str, str]]]]:
    """Each conversation with its messages, which are edited one by one and never held together."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        audit = next(turns)[2]
        yield conv_id, edited(audit, ((role, text) for *_, role, text in turns))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in some], schema)


def _messages(batches):
    rows = ((c, turn, *message) for c, messages in _repaired(batches) for turn, message in enumerate(messages))
    return _in_batches(rows, pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]))


def _digest(messages: Iterator[tuple[str, str]]) -> str:
    found = hashlib.sha256()
    for turn, (role, text) in enumerate(messages):
        found.update(f"{chr(10) if turn else ''}{role}:{text}".encode())
    return found.hexdigest()


def _digests(batches):
    rows = ((c, _digest(messages)) for c, messages in _repaired(batches))
    return _in_batches(rows, pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))


def _streamed(inspected: DataFrame, plans: DataFrame) -> DataFrame:
    """The edits of each conversation, followed by its rows in order."""
    edits = plans.select("conv_id", F.lit(0).alias("place"), "audit", *(F.lit(None).cast("string").alias(c) for c in ("role", "text")))
    rows = inspected.select("conv_id", "place", F.lit(None).cast("string").alias("audit"), "role", "text")
    return edits.union(rows).repartition("conv_id").sortWithinPartitions("conv_id", "place")


def repaired_messages(inspected: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: ``(conv_id, turn, role, text)``, with turns from 0."""
    return map_batches(_streamed(inspected, plans), _messages, "conv_id long, turn long, role string, text string")


def repaired_digests(inspected: DataFrame, plans: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation, as lines ``role:text``."""
    return map_batches(_streamed(inspected, plans), _digests, "conv_id long, repaired_sha256 string")
