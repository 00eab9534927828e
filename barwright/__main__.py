"""Run one job from the command line and print the head of its result.

    python -m barwright market.feature_table /data/landed
    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/barwright barwright/__main__.py accounts.risk_screen /data/landed

The job is ``<area>.<function>`` with area one of market, accounts, reports,
models or streams; the function takes the session and the folder of landed
tables.  Written tables land under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

AREAS = ("market", "accounts", "reports", "models", "streams")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="barwright", description="Run one barwright job.")
    parser.add_argument("job", help="<area>.<function>, e.g. market.feature_table")
    parser.add_argument("data_dir", help="folder holding the landed Parquet tables")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)
    area, _, name = args.job.partition(".")
    if area not in AREAS or not name:
        parser.error(f"job must be <area>.<function> with area in {', '.join(AREAS)}")
    fn = getattr(importlib.import_module(f"barwright.plans.{area}"), name)
    spark = SparkSession.builder.appName(f"barwright {args.job}").getOrCreate()
    fn(spark, args.data_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
