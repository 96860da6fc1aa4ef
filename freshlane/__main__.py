"""Run one named job over a folder of layer tables.

    python -m freshlane --list
    python -m freshlane weekly_risk_from_bronze /data/produce --show 20
    spark-submit --py-files freshlane.zip freshlane/__main__.py \
        gold_threshold_rebuild /data/produce --out /data/out/gold
"""

from __future__ import annotations

import argparse
import inspect
import sys

from freshlane.plans import jobs


def available_jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    }


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="freshlane", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"freshlane-{args.job}").getOrCreate()
    result = table[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
