"""Reading the raw log tables as batch or streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = True) -> DataFrame:
    """Batch read of table ``name`` (a parquet file or folder) in ``folder``.

    When the scan splits into fewer partitions than the cluster has cores (a small table,
    or one stored as a single row group), the rows are spread over that many partitions
    so per-line parsing uses every core. Log tables are spread by a hash of ``seq``: no
    sort is needed, and because copies share their ``seq``, the later dedup (which groups
    by columns including ``seq``) finds its input already clustered and adds no shuffle.
    A large table already splits into many partitions and is read as is.
    """
    df = spark.read.parquet(table_path(folder, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores, "seq") if "seq" in df.columns else df.repartition(cores)
    return df


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


#: Files that a micro-batch reads at most.
MAX_FILES = 1_000


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of table ``name``; new parquet files landing in it become new rows.

    The schema is taken from the table as it is now, never inferred per file. A table
    stored as a single file is streamed from its parent folder with a name filter,
    because a file source needs a folder to watch. A micro-batch takes ``MAX_FILES`` files
    at most, unless told otherwise, so that a long backlog is worked off in steps.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger or MAX_FILES))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of every parquet file landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
