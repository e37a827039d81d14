"""Reading corpus tables and running Python over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelog.session import ship_package


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table ``name`` in ``folder``, which any store that Spark reads may hold."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Rows in one Arrow batch, where the session has Spark's default: whole texts are large rows.
BATCH_ROWS = 500


def map_batches(df: DataFrame, function, schema) -> DataFrame:
    """``mapInArrow`` for tables of texts, with this package made importable on the executors."""
    ship_package(df.sparkSession)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if df.sparkSession.conf.get(setting) == "10000":
        df.sparkSession.conf.set(setting, str(BATCH_ROWS))
    return df.mapInArrow(function, schema)
