"""Command line: list the jobs, or run one over a workspace folder and store its result.

    python -m leadsmith list
    python -m leadsmith run clean_and_score --base /data/leads --out /data/out/scored.parquet
    python -m leadsmith run lead_stats --base /data/leads --show 20

Under ``spark-submit`` the cluster's session settings apply; started with plain
``python`` it uses a local session.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .jobs import dashboard, events, leads, pages

MODULES = (leads, dashboard, pages, events)


def available_jobs() -> dict:
    """Every public ``job(spark, base)`` function of the jobs modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="leadsmith", description=jobs.__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--base", required=True, help="folder holding one <table>.parquet per table")
    run.add_argument("--out", help="write the result here as Parquet (replacing it)")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; try: python -m leadsmith list", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from .session import ensure_checkpoint_dir, local_session

    spark = SparkSession.getActiveSession() or local_session()
    ensure_checkpoint_dir(spark)
    result = registry[args.job](spark, args.base)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
