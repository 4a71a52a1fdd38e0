"""Run one report or job over a folder of tables.

    python -m tierplan --list
    python -m tierplan regional_workload s3a://bucket/release-2026
    python -m tierplan segment_qcut /data/release --out /data/reports --format csv

Without ``--out`` the result is shown; with it, the result is published as a new run of that
folder (see :mod:`tierplan.sources.outputs`).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tierplan.plans import (
    approx,
    cleaning,
    dashboard,
    field_force,
    jobs,
    releases,
    segmentation,
    streams,
    summaries,
)

MODULES = (cleaning, segmentation, summaries, dashboard, jobs, releases, field_force, approx, streams)


def available() -> dict:
    """Every public plan function taking (spark, folder), by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tierplan", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?", help="report or job to run")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="publish the result as a new run of this folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not publishing")
    parser.add_argument("--list", action="store_true", help="list the available reports and jobs")
    args = parser.parse_args(argv)

    queries = available()
    if args.list or not args.query:
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:30s} {doc}")
        return 0
    if args.query not in queries:
        parser.error(f"unknown report or job {args.query!r}; see --list")
    if not args.folder:
        parser.error("a folder of input tables is required")

    from pyspark.sql import SparkSession

    from tierplan.sources.outputs import RunWriter

    spark = SparkSession.builder.appName(f"tierplan {args.query}").getOrCreate()
    result = queries[args.query](spark, args.folder)
    if args.out:
        run = RunWriter(spark, args.out)
        rows = run.write(result, args.query, fmt=args.format)
        committed = run.commit()
        print(f"{args.query}: {rows} rows published to {committed.table_path(args.query)}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
