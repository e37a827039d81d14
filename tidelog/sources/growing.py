"""Text files that writers keep appending to, as a stream of their lines.

Spark's own file source takes a file once. This one remembers how far it has read each file, in bytes,
and goes on there. A line is taken once it has its line feed, so a write that stops within a line, or
within a character, is waited for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tidelog.session import ship_package

SCHEMA = "file string, byte_offset bigint, value string"
#: Bytes that one task reads at most, but for the rest of its last line.
PART_BYTES = 64 << 20
_CHUNK = 1 << 20


@dataclass
class Stretch(InputPartition):
    """The lines of a file that start from ``start`` on and before ``end``."""

    file: str
    start: int
    end: int
    begins_line: bool


def complete_until(source, size: int, known: int) -> int:
    """The end of the last complete line within ``size`` bytes, of which ``known`` are read already."""
    end = size
    while end > known:
        start = max(known, end - _CHUNK)
        source.seek(start)
        found = source.read(end - start).rfind(b"\n")
        if found >= 0:
            return start + found + 1
        end = start
    return known


def read_lines(source, part: Stretch) -> Iterator[tuple[str, int, str]]:
    """``(file, byte_offset, value)`` of the part's lines; memory holds a chunk and one line."""
    at = part.start if part.begins_line else part.start - 1
    source.seek(at)
    skipping, pending = not part.begins_line, b""
    while at < part.end or pending:
        chunk = source.read(_CHUNK)
        if not chunk:
            return
        *lines, rest = (pending + chunk).split(b"\n")
        for line in lines:
            if not skipping:
                if at >= part.end:
                    return
                yield part.file, at, line.decode("utf-8", "replace")
            skipping, at = False, at + len(line) + 1
        pending = rest


class GrowingFilesReader(DataSourceStreamReader):
    def __init__(self, folder: str):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.read_until: dict[str, int] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        for info in self.files.get_file_info(fs.FileSelector(self.folder, allow_not_found=True)):
            known = self.read_until.get(info.base_name, 0)
            if info.type == fs.FileType.File and not info.base_name.startswith((".", "_")) and info.size > known:
                with self.files.open_input_file(info.path) as source:
                    self.read_until[info.base_name] = complete_until(source, info.size, known)
        return dict(self.read_until)

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        self.read_until = {f: max(n, self.read_until.get(f, 0)) for f, n in end.items()}
        return [
            Stretch(file, at, min(at + PART_BYTES, until), at == start.get(file, 0))
            for file, until in end.items() for at in range(start.get(file, 0), until, PART_BYTES)
        ]

    def read(self, partition: Stretch) -> Iterator[tuple[str, int, str]]:
        with self.files.open_input_file(f"{self.folder}/{partition.file}") as source:
            yield from read_lines(source, partition)

    def __getstate__(self) -> dict:
        return {"uri": f"{self.folder}", "files": self.files}

    def __setstate__(self, state: dict) -> None:
        self.folder, self.files, self.read_until = state["uri"], state["files"], {}


class GrowingFiles(DataSource):
    """``spark.readStream.format("growing_files").load(folder)``"""

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return GrowingFilesReader(self.options["path"])


def follow_growing_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files in ``folder`` as a stream: ``(file, byte_offset, value)``.

    ``folder`` is a URI, such as ``file:///logs`` or ``hdfs://...``, that the driver and all executors can read. Files may
    only grow; new ones are picked up, and names starting with a dot or underscore are left out. Only a line feed ends a
    line. A backlog is read in parts of :data:`PART_BYTES`.
    """
    ship_package(spark)
    spark.dataSource.register(GrowingFiles)
    return spark.readStream.format("growing_files").load(folder)
