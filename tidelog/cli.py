"""Run a named job from the shell: ``python -m tidelog.cli NAME FOLDER [--show N] [--out PATH]``."""

from __future__ import annotations

import argparse

from tidelog.jobs import JOBS
from tidelog.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", default=None, help="write the result as parquet to this new folder")
    args = parser.parse_args(argv)
    spark = build_session(f"tidelog-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
