"""Rolling traces on streams: the running total of a key emitted with every record.

``applyInPandasWithState`` keeps each key's total in the state store; within a
micro-batch a key's records are folded in arrival order. Micro-batches must follow
arrival order, as files landing in order give. (The batch form,
:func:`tidelog.operators.running.running_aggregate`, spreads a hot key over many tasks;
here a key's records of one micro-batch meet in one task, bounded by the batch size.)
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidelog.session import ship_package

STATE_SCHEMA = T.StructType([T.StructField("total", T.LongType()), T.StructField("first", T.LongType())])


def running_total_state(
    order: list[str], value: str | None, out: str, columns: list[str], first: str | None = None
):
    """A state function adding each record's ``value`` (1 when None) to its key's total.

    With ``first``, the key's first value of that (integer) column in arrival order is
    kept too and replaces the column in every emitted record.
    """

    def fold(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        prior, first_value = state.get if state.exists else (0, None)
        steps = pdf[value].fillna(0).astype("int64") if value else pd.Series(1, index=pdf.index, dtype="int64")
        totals = steps.cumsum() + prior
        if first and first_value is None and len(pdf):
            first_value = int(pdf[first].iloc[0])
        state.update((int(totals.iloc[-1]) if len(totals) else prior, first_value))
        result = pdf[columns].copy()
        if first:
            result[first] = first_value
        result[out] = totals.values
        yield result

    return fold


def running_trace(
    stream: DataFrame,
    keys: list[str],
    order: list[str],
    columns: list[str],
    value: str | None = None,
    out: str = "n",
    first: str | None = None,
) -> DataFrame:
    """A stream of ``columns`` plus ``out``, the running total of ``value`` per key;
    ``first`` names a column (among ``columns``) to replace by the key's first value."""
    ship_package(stream.sparkSession)
    fields = {f.name: f for f in stream.schema.fields}
    out_schema = T.StructType([fields[c] for c in columns] + [T.StructField(out, T.LongType())])
    return stream.groupBy(*keys).applyInPandasWithState(
        running_total_state(order, value, out, columns, first), out_schema, STATE_SCHEMA, "append", "NoTimeout"
    )
