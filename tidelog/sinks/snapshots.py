"""Tables kept as committed parquet snapshots, one per version.

A streaming sink writes version ``batch_id`` from version ``batch_id - 1`` plus the
batch's changes. Writing a version again is idempotent, so a replayed micro-batch leaves the
same result, and a reader only ever sees a fully written (committed) snapshot. Nothing is
overwritten, and only folders that the same object wrote are removed: what a stopped run
leaves behind stays until its work folder is deleted by whoever owns it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def delete_path(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


class VersionFolders:
    """Parquet folders under ``folder``, one or more for each version.

    A version that is written again gets another folder, which counts from then on.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self._written: dict[int, list[str]] = {}

    def _names(self) -> list[str]:
        return sorted(n for n in list_dirs(self.spark, self.folder) if n.startswith("v="))

    def committed(self) -> dict[int, str]:
        """The newest complete folder of each version, in order of versions."""
        paths = ((int(n[2:14]), f"{self.folder}/{n}") for n in self._names())
        return {v: p for v, p in paths if path_exists(self.spark, f"{p}/_SUCCESS")}

    def write(self, df: DataFrame, version: int) -> None:
        stem = f"v={version:012d}"
        path = f"{self.folder}/{stem}-{sum(n.startswith(stem) for n in self._names()):04d}"
        df.select([F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.parquet(path)
        self._written.setdefault(version, []).append(path)

    def read(self, paths: list[str] | None = None) -> DataFrame:
        """The rows of ``paths``, by default of all versions."""
        paths = list(self.committed().values()) if paths is None else paths
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def remove_before(self, version: int) -> None:
        """Removes older versions, as far as this object wrote them."""
        for old in [v for v in self._written if v < version]:
            for path in self._written.pop(old):
                delete_path(self.spark, path)


class SnapshotTable:
    """Versioned snapshots under ``folder``; ``base`` is the content before version 0.

    The newest ``keep`` versions are kept, since a replayed micro-batch needs the version
    before its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: T.StructType,
        base: DataFrame | None = None,
        keep: int = 3,
    ):
        self.spark, self.schema, self.base, self.keep = spark, schema, base, keep
        self.folders = VersionFolders(spark, folder, schema)

    def versions(self) -> list[int]:
        return list(self.folders.committed())

    def read(self, before: int | None = None) -> DataFrame:
        """The latest committed snapshot older than ``before`` (all, if None)."""
        paths = [p for v, p in self.folders.committed().items() if before is None or v < before]
        if not paths and self.base is not None:
            return self.base.select([F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        return self.folders.read(paths[-1:])

    def commit(self, df: DataFrame, version: int) -> None:
        self.folders.write(df, version)
        older = [v for v in self.versions() if v < version]
        if len(older) >= self.keep:
            self.folders.remove_before(older[1 - self.keep])


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def replace_rows(prev: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """``prev`` with every row whose key appears in ``updates`` replaced by the update.

    Keys compare null-safely, so a null key is a key like any other.
    """
    kept = prev.join(updates.select(keys), _null_safe_keys(prev, updates.select(keys), keys), "left_anti")
    return kept.unionByName(updates.select(prev.columns))


class KeyedTable:
    """A keyed table kept as a base plus a log of the rows each version changed.

    ``upsert(rows, version)`` writes only ``rows`` (the keys that changed) to the log, so a
    micro-batch costs what it changed, not the table's size; writing a version again is
    idempotent. Reading takes the newest logged row of each key over the base. Every
    ``compact_every`` versions the log up to the previous version is folded into a snapshot;
    the version before the newest stays readable, so a replayed micro-batch still reads the
    state it started from.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: T.StructType,
        keys: list[str],
        base: DataFrame | None = None,
        compact_every: int = 32,
    ):
        self.spark, self.schema, self.keys = spark, schema, keys
        self.base, self.compact_every = base, compact_every
        self.values = [f.name for f in schema.fields if f.name not in keys]
        self.log = VersionFolders(spark, f"{folder.rstrip('/')}/log", schema)
        self.snapshots = VersionFolders(spark, f"{folder.rstrip('/')}/snap", schema)

    # -- reading
    def _start(self, before: int | None) -> tuple[DataFrame, int]:
        """The newest snapshot older than ``before`` and its version, or the base and -1."""
        found = [(v, p) for v, p in self.snapshots.committed().items() if before is None or v < before]
        if found:
            return self.snapshots.read([found[-1][1]]), found[-1][0]
        if self.base is not None:
            return self.base.select([F.col(f.name).cast(f.dataType) for f in self.schema.fields]), -1
        return self.spark.createDataFrame([], self.schema), -1

    def changes(self, after: int, before: int | None) -> DataFrame | None:
        """Newest logged row of each key among versions in (after, before)."""
        paths = [p for v, p in self.log.committed().items() if v > after and (before is None or v < before)]
        if not paths:
            return None
        log = self.log.read(paths).withColumn(
            "_v", F.regexp_extract(F.input_file_name(), r"/v=([0-9]+)-", 1).cast("bigint")
        )
        if not self.values:
            return log.select(*self.keys).distinct()
        newest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*self.values), "_v").alias("_n"))
        return newest.select(*self.keys, *[F.col(f"_n.{c}").alias(c) for c in self.values])

    def apply(self, start: DataFrame, changes: DataFrame) -> DataFrame:
        """The table after ``changes``; by default each changed key's row is replaced."""
        return replace_rows(start, changes, self.keys)

    def read(self, before: int | None = None) -> DataFrame:
        """The table as of the newest version older than ``before`` (all, if None)."""
        start, snap = self._start(before)
        ch = self.changes(snap, before)
        return start if ch is None else self.apply(start, ch)

    # -- writing
    def upsert(self, rows: DataFrame, version: int) -> None:
        self.log.write(rows, version)
        folded = max(self.snapshots.committed(), default=-1)
        if sum(v > folded for v in self.log.committed()) > self.compact_every:
            self.compact(version)

    def compact(self, version: int) -> None:
        """Fold everything older than ``version`` into a snapshot at ``version - 1``."""
        self.snapshots.write(self.read(before=version), version - 1)
        self.log.remove_before(version)
        self.snapshots.remove_before(version - 1)
