"""Jobs follow their dates and limits, and saved work outlives the process that made it."""

import os
import subprocess
import sys
import tempfile
from dataclasses import replace
from barwright.plans import accounts, market, models, reports
from barwright.sources import sinks


def test_report_date_changes_recent_figures(spark, data_root):
    odd = os.path.join(data_root, "odd")
    late, early = (reports.health_findings(spark, odd, day) for day in ("2024-05-01 00:00:00", "2024-03-01 00:00:00"))
    assert late.exceptAll(early).count() > 0


def test_one_trade_log_file_per_account(spark, data_root):
    ledger = accounts.ledger_of(spark, os.path.join(data_root, "odd"))
    out = tempfile.mkdtemp(prefix="logs-")
    for _ in range(2):
        sinks.write_trade_logs(sinks.rounded_trade_log(ledger), out)
    folders = [d for d in os.listdir(out) if d.startswith("account=")]
    assert folders
    assert all(sum(f.endswith(".csv") for f in os.listdir(f"{out}/{d}")) == 1 for d in folders)


def test_retrain_window_length(spark, data_root):
    rows = models.retrain_windows(spark, os.path.join(data_root, "odd"), window=20)
    assert rows.groupBy("cutoff", "symbol").count().where("count > 20").count() == 0


STREAM = """
import sys
from pyspark.sql import SparkSession
from barwright.streaming import jobs
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
jobs.run_stream_bar_revisions(spark, sys.argv[2]).rows().write.parquet(sys.argv[3] + "/bars")
jobs.run_stream_account_state(spark, sys.argv[2])[0].rows().write.parquet(sys.argv[3] + "/accounts")
"""
