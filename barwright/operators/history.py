"""Health verdicts at a series of report dates, each from what was on file by then.

All dates are answered in one pass.  A log row updates one running peak per date
that already knew it, and everything else is a total per account and date, so the
history costs about as much as a single report.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright.functions.columns import div
from barwright.functions.scan import running_scan
from barwright.operators import health
from barwright.sources import docs

KEYS = ["report_date", "account"]


def report_dates(last: str, days: int, count: int) -> list[datetime]:
    """``count`` dates up to ``last``, ``days`` apart, oldest first."""
    end = datetime.fromisoformat(last)
    return [end - timedelta(days=days * k) for k in reversed(range(count))]


def _utc(date: datetime):
    return F.to_timestamp(F.lit(f"{date.isoformat(sep=' ')}+00:00"))


def metrics_by_date(metric_docs: DataFrame, dates: Sequence[datetime]) -> DataFrame:
    """Each account's metrics at each date; none where its latest document by then is unreadable.

    Documents are first reduced to the last one before each date.
    """
    moments = [_utc(d) for d in dates]
    step = F.array_position(F.transform(F.array(*moments), lambda m: m >= F.col("written_at")), True)
    placed = metric_docs.withColumn("step", step.cast("int")).where(F.col("step") > 0)
    latest = docs.latest_doc(placed.withColumn("account", F.struct("account", "step")), "written_at", "doc")
    last = F.max("_step").over(Window.partitionBy("_account").orderBy("_step").rowsBetween(1, 1))
    spans = latest.select("*", F.col("account.account").alias("_account"), F.col("account.step").alias("_step")).select("*", last.alias("_next"))
    until = F.coalesce(F.col("_next") - 1, F.lit(len(dates)))
    read = docs.account_metrics(spans.select("account", "written_at", "doc"))
    spans = spans.select("account", F.explode(F.sequence("_step", until)).alias("_date"))
    dated = F.element_at(F.array(*moments), F.col("_date")).alias("report_date")
    return spans.join(read, "account").select(dated, "account.account", "win_rate", "roi", "total_trades")


def log_by_date(log: DataFrame, dates: Sequence[datetime], recent_days: int = 7) -> DataFrame:
    """Maximum drawdown and recent results of each account's log at each date.

    The log's zone-less times are compared as written.  Recent results need two rows
    in all and two within ``recent_days``.
    """
    moments = [F.lit(d).cast("timestamp_ntz") for d in dates]
    known = [F.col("ts") <= m for m in moments]
    rows = running_scan(log, ["account"], "seq", maxes={f"_peak{k}": F.when(on, F.col("capital")) for k, on in enumerate(known)})
    totals = []
    for k, (moment, on) in enumerate(zip(moments, known)):
        peak = F.col(f"_peak{k}")
        recent = on & (F.col("ts") >= moment - F.make_dt_interval(F.lit(recent_days)))
        totals += [
            F.count_if(on).alias(f"_rows{k}"),
            F.min(F.when(on, div(F.col("capital") - peak, peak) * 100)).alias(f"_drop{k}"),
            F.count_if(recent).alias(f"_recent{k}"),
            F.count_if(recent & F.col("action").isin("BUY", "SELL")).alias(f"_trades{k}"),
            F.count_if(recent & (F.col("pnl") > 0)).alias(f"_wins{k}"),
            F.count_if(recent & (F.col("pnl") < 0)).alias(f"_losses{k}"),
        ]

    def at(k: int, date: datetime):
        rows, decided = F.col(f"_rows{k}"), F.col(f"_wins{k}") + F.col(f"_losses{k}")
        enough = (rows >= 2) & (F.col(f"_recent{k}") >= 2)
        return F.struct(
            _utc(date).alias("report_date"),
            F.when(rows < 2, F.lit(0.0)).otherwise(F.col(f"_drop{k}")).alias("max_drawdown"),
            F.when(enough, F.col(f"_trades{k}")).alias("recent_trades"),
            F.when(enough, F.when(decided == 0, F.lit(0.0)).otherwise(F.col(f"_wins{k}") / decided * 100)).alias("recent_win_rate"),
        )

    by_account = rows.groupBy("account").agg(*totals)
    return by_account.select("account", F.inline(F.array(*[at(k, d) for k, d in enumerate(dates)])))


def health_history(metric_docs: DataFrame, log: DataFrame, dates: Sequence[datetime], recent_days: int = 7) -> DataFrame:
    """Verdict and number of findings per report date and account, with the verdict at the date before."""
    inputs = metrics_by_date(metric_docs, dates).join(log_by_date(log, dates, recent_days), KEYS, "left")
    inputs = inputs.withColumn("max_drawdown", F.coalesce("max_drawdown", F.lit(0.0)))
    verdicts = health.health_verdict(health.health_findings(inputs, KEYS), KEYS)
    dated = Window.partitionBy("account").orderBy("report_date")
    step = F.array_position(F.array(*[_utc(d) for d in dates]), F.col("report_date"))
    follows = F.lag(step).over(dated) == step - 1
    return verdicts.select("*", F.when(follows, F.lag("verdict").over(dated)).alias("previous"))
