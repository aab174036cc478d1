"""Run one report from the command line and write its result as Parquet.

    python -m vitrine category_revenue /data/raw /data/reports/category_revenue
    python -m vitrine --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from vitrine import jobs
from vitrine.session import build_session


def _reports() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vitrine", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report name")
    parser.add_argument("source", nargs="?", help="folder holding raw_<table>.parquet datasets")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet, replaced)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the cluster")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    reports = _reports()
    if args.list or not args.report:
        print("\n".join(sorted(reports)))
        return 0
    if args.report not in reports or not args.source or not args.output:
        parser.error("give a known report, a source folder and an output path")
    spark = build_session(f"vitrine-{args.report}", args.master)
    reports[args.report](spark, args.source).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
