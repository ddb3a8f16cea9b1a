"""Command line: run the monthly job, or any (spark, root) job, on a Spark session.

    python -m panelcraft monthly --tables /data/panel --raw /data/tables/market_raw \\
        --features /data/tables/features --signals /data/tables/published_signals
    spark-submit --py-files panelcraft.zip panelcraft/__main__.py job \\
        panelcraft.plans.features:feature_build --tables /data/panel --out /data/out/features

``--tables`` is the folder holding the landed tables (bar_feed, securities, ...).
The session's ``spark.checkpoint.dir`` must name storage every executor reaches.
"""

from __future__ import annotations

import argparse
import importlib
import json
import logging

from pyspark.sql import SparkSession

from panelcraft.plans.monthly import run_monthly
from panelcraft.sources.tables import read_table


def _job(dotted: str):
    module, _, name = dotted.partition(":")
    if not module.startswith("panelcraft.") or not name:
        raise SystemExit(f"expected panelcraft.<module>:<function>, got {dotted!r}")
    return getattr(importlib.import_module(module), name)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="panelcraft")
    sub = parser.add_subparsers(dest="command", required=True)
    monthly = sub.add_parser("monthly", help="ingest, rebuild features, publish signals")
    monthly.add_argument("--tables", required=True)
    monthly.add_argument("--raw", required=True)
    monthly.add_argument("--features", required=True)
    monthly.add_argument("--signals", required=True)
    monthly.add_argument("--top-n", type=int, default=10)
    job = sub.add_parser("job", help="run one (spark, root) job and write its result")
    job.add_argument("function", help="panelcraft.<module>:<function>")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    job.add_argument("--mode", default="errorifexists")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName(f"panelcraft-{args.command}").getOrCreate()
    if args.command == "monthly":
        appended, report = run_monthly(
            spark, read_table(spark, args.tables, "bar_feed"), read_table(spark, args.tables, "securities"),
            args.raw, args.features, args.signals, top_n=args.top_n)
        print(json.dumps(report))
    else:
        _job(args.function)(spark, args.tables).write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
