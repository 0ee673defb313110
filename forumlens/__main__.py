"""Run one job over a folder of forum tables and write its result as Parquet.

    python -m forumlens list
    python -m forumlens run user_average_karma /data/forum /data/out/karma

The result folder must not exist yet.  Jobs that write tables of their own
(saves, loads, streams) put them under the folder named by
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from forumlens.plans.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="forumlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet")
    run.add_argument("out", help="new folder for the result")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m forumlens list'")
    spark = SparkSession.builder.appName(f"forumlens-{args.job}").getOrCreate()
    registry[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
