"""Command line: run the load pipelines or the flagship report.

    python -m kwhouse load --feeds /landing/2024-09-01 --warehouse /warehouse [--only sessions ...]
    python -m kwhouse days --feeds /landing/2024-09-01 --out /reports/session_days

Uses the active Spark configuration (``spark-submit`` settings or ``spark-defaults.conf``); the
checkpoint folder comes from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

ORDER = ("partners", "users", "inventory", "authorizations", "sessions", "downtime")


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kwhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="run load pipelines in dependency order")
    load.add_argument("--feeds", required=True, help="folder of landed feed tables")
    load.add_argument("--warehouse", required=True, help="warehouse root")
    load.add_argument("--only", nargs="*", choices=ORDER, help="pipelines to run (default: all)")
    days = sub.add_parser("days", help="write the daily session split as Parquet")
    days.add_argument("--feeds", required=True)
    days.add_argument("--out", required=True, help="new output folder")
    days.add_argument("--align", choices=("ordinal", "date"), default="ordinal")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("kwhouse").getOrCreate()
    if args.command == "load":
        from kwhouse.plans.pipelines import LOADS

        for name in ORDER:
            if not args.only or name in args.only:
                LOADS[name](spark, args.feeds, args.warehouse)
    else:
        from kwhouse.plans.tables import session_days_table

        session_days_table(spark, args.feeds, align=args.align).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
