"""Growing log files: every line once, however they grow. The lines are made up for the tests."""

from __future__ import annotations

import io
import os

from tidelog.sources import growing
from tidelog.sources.growing import Stretch, complete_until, follow_growing_files, read_lines
from tidelog.streaming.runner import run_available

DATA = "é1\r\n\n日本 longer line\nlast\nopen".encode()


def lines(data, name="f"):
    at = 0
    for line in data.split(b"\n")[:-1]:
        yield name, at, line.decode("utf-8", "replace")
        at += len(line) + 1


def test_parts_cut_anywhere_hold_each_line_once(monkeypatch):
    monkeypatch.setattr(growing, "_CHUNK", 5)
    until = complete_until(io.BytesIO(DATA), len(DATA), 0)
    assert until == DATA.rindex(b"\n") + 1
    for size in range(1, until + 1):
        parts = [Stretch("f", at, min(at + size, until), at == 0) for at in range(0, until, size)]
        assert [row for part in parts for row in read_lines(io.BytesIO(DATA), part)] == list(lines(DATA))


def test_files_grow_between_and_during_runs(spark, tmp_path):
    folder, work = tmp_path / "logs", str(tmp_path / "work")
    os.mkdir(folder)
    files = {"a.log": DATA * 40 + b"\n", "b.log": b"\n" * 50, "empty.log": b""}
    for step in range(0, 1800, 450):
        for name, data in files.items():
            with open(folder / name, "ab") as out:
                out.write(data[step : step + 450] if step < 1350 else data[step:])
        stream = follow_growing_files(spark, f"file://{folder}")
        run_available(stream, f"{work}/checkpoint", output_mode="append", sink_path=f"{work}/lines")
    found = [tuple(r) for r in spark.read.parquet(f"{work}/lines").collect()]
    assert sorted(found) == sorted(row for name, data in files.items() for row in lines(data, name))
