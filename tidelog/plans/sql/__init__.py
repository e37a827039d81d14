"""Reference SQL for the jobs whose result plain SQL can state, one file per result.

Each file is DuckDB SQL over the raw tables registered as views under their own names.
The test suite runs it next to the Spark job and compares the two results.
"""

from __future__ import annotations

from importlib import resources


import re

_INCLUDE = re.compile(r"@([a-z_]+)")


def load(name: str) -> str:
    """The SQL text of ``<name>.sql``; ``@other`` stands for ``(<other>.sql)`` as a subquery."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: "(\n" + load(m.group(1)) + "\n)", text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
