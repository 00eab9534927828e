"""The health history equals one report per date over the tables cut off at that date."""

import os
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from barwright.operators import health, history
from barwright.plans import reports
from barwright.sources import docs


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_history_equals_single_reports(spark, data_root, scale):
    data = os.path.join(data_root, scale)
    got = {(r["report_date"], r["account"]): tuple(r)[2:] for r in reports.health_history(spark, data).collect()}
    dates = history.report_dates("2024-05-01 00:00:00", 7, 13)
    assert [dates[0].isoformat(), len(dates)] == ["2024-02-07T00:00:00", 13]
    raw = spark.read.parquet(f"{data}/metric_docs.parquet")
    log = reports.log_of(spark, data)
    before = {}
    for date in dates[3:6] + dates[-1:]:
        known = docs.account_metrics(raw.where(F.col("written_at") <= F.to_timestamp(F.lit(f"{date}+00:00"))))
        rows = log.where(F.col("ts") <= F.lit(date).cast("timestamp_ntz"))
        verdicts = health.health_verdict(health.health_findings(reports._health_inputs(known, rows, str(date)))).collect()
        want = {r["account"]: tuple(r)[1:] for r in verdicts}
        mine = {account: row for (at, account), row in got.items() if at == date}
        assert {a: row[:-1] for a, row in mine.items()} == want
        if date - timedelta(days=7) in before:
            assert {a: row[-1] for a, row in mine.items()} == {a: before[date - timedelta(days=7)].get(a, (None,))[0] for a in want}
        before[date] = want


def test_later_rows_leave_earlier_dates_alone(spark, data_root):
    data = os.path.join(data_root, "odd")
    dates = history.report_dates("2024-05-01 00:00:00", 7, 13)
    raw, log, cut = spark.read.parquet(f"{data}/metric_docs.parquet"), reports.log_of(spark, data), dates[6]
    whole = history.health_history(raw, log, dates).where(F.col("report_date") <= F.lit(cut))
    part = history.health_history(raw.where(F.col("written_at") <= F.lit(cut)), log.where(F.col("ts") <= F.lit(cut).cast("timestamp_ntz")), dates)
    part = part.where(F.col("report_date") <= F.lit(cut))
    assert whole.count() == part.count() > 0 and whole.exceptAll(part).isEmpty()
