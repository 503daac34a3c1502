"""Command line: list the reports and jobs, or run one over a folder of tables.

    python -m churnlens list
    python -m churnlens run executive_summary --tables /data/quarter --show
    python -m churnlens run churn_by_age --tables /data/quarter --out /data/reports/churn_by_age

``--tables`` names a folder holding ``subscribers.parquet``,
``subscriber_changes.parquet`` and ``churn_reasons.parquet``.  Jobs that keep
state write below the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from churnlens.plans import runners
from churnlens.session import build_session
from churnlens.sources import write_table


def available() -> dict:
    """Every function of (spark, folder) defined in ``churnlens.plans.runners``."""
    out = {}
    for name, fn in vars(runners).items():
        if name.startswith("_") or not callable(fn) or name in ("on_folder",):
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list reports and jobs")
    run = sub.add_parser("run", help="run one report or job")
    run.add_argument("name")
    run.add_argument("--tables", required=True, help="folder with the input tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", action="store_true", help="print the first rows")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    jobs = available()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return
    spark = build_session(f"churnlens-{args.name}", master=args.master)
    result = jobs[args.name](spark, args.tables)
    if args.out:
        write_table(result, args.out)
    if args.show or not args.out:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
