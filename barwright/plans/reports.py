"""Report jobs: saved bot files to performance figures, grades and health verdicts.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright import config
from barwright.operators import health, history
from barwright.operators import performance as perf
from barwright.session import stored, table_path, write_table
from barwright.sources import docs
from barwright.sources.tables import read_raw


def log_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade log parsed from the landed CSV lines."""
    return stored(docs.trade_log(docs.classify_log_lines(read_raw(spark, data_dir, "log_lines"))))


def metrics_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return docs.account_metrics(read_raw(spark, data_dir, "metric_docs"))


# -- ingest ----------------------------------------------------------------------


def ingest_trade_log(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Write unparseable lines to ``out/trade_log_quarantine`` and the typed log to ``out/trade_log``."""
    classified = docs.classify_log_lines(lines)
    write_table(docs.quarantined_log_lines(classified), f"{out}/trade_log_quarantine")
    return write_table(docs.trade_log(classified), f"{out}/trade_log")


def trade_log_ingest(spark, data_dir):
    lines = read_raw(spark, data_dir, "log_lines")
    return ingest_trade_log(spark, lines, table_path(spark, "reports", data_dir)).select(*docs.TRADE_LOG_COLUMNS)


def state_ingest(spark, data_dir):
    return docs.account_states(read_raw(spark, data_dir, "state_docs"), read_raw(spark, data_dir, "bot_accounts"))


def metrics_ingest(spark, data_dir):
    return metrics_of(spark, data_dir)


def balance_ingest(spark, data_dir):
    return docs.account_balances(
        read_raw(spark, data_dir, "balance_payloads"),
        read_raw(spark, data_dir, "bot_accounts"),
        read_raw(spark, data_dir, "instruments"),
    )


# -- trade-log analytics ---------------------------------------------------------------


def sharpe_ratio(spark, data_dir):
    return perf.sharpe_ratio(log_of(spark, data_dir))


def max_drawdown(spark, data_dir):
    return perf.max_drawdown(log_of(spark, data_dir))


def recent_performance(spark, data_dir, as_of: str = config.DEFAULT_AS_OF):
    return perf.recent_performance(log_of(spark, data_dir), as_of)


def expectancy(spark, data_dir):
    return perf.expectancy(metrics_of(spark, data_dir))


def hourly_stats(spark, data_dir):
    return perf.hourly_stats(log_of(spark, data_dir))


def streaks(spark, data_dir):
    return perf.streaks(log_of(spark, data_dir))


def best_worst_trade(spark, data_dir):
    return perf.best_worst_trade(log_of(spark, data_dir))


def recent_trades(spark, data_dir, n: int = 10):
    return perf.recent_trades(log_of(spark, data_dir), n)


# -- grades, health and the report ----------------------------------------------------


def report_figures(metrics: DataFrame, log: DataFrame, as_of: str = config.DEFAULT_AS_OF) -> DataFrame:
    """One row per account having metrics or log rows, with every report figure."""
    week = perf.recent_performance(log, as_of, (7,)).select(
        "account",
        F.col("trades").alias("recent_trades"),
        F.col("roi").alias("recent_roi"),
        F.col("win_rate").alias("recent_win_rate"),
    )
    m = metrics.join(perf.expectancy(metrics), "account")
    logged = (
        perf.sharpe_ratio(log)
        .join(perf.max_drawdown(log), "account")
        .join(week, "account", "left")
        .join(perf.streaks(log), "account", "left")
        .join(perf.best_worst_trade(log), "account", "left")
    )
    return m.join(logged, "account", "full")


def metric_grades(spark, data_dir, as_of: str = config.DEFAULT_AS_OF):
    fig = report_figures(metrics_of(spark, data_dir), log_of(spark, data_dir), as_of)
    fig = fig.where(F.col("written_at").isNotNull()).select(
        "account",
        (F.col("win_rate") * 100).alias("win_rate"),
        "sharpe",
        F.col("max_drawdown").alias("drawdown"),
        F.col("current_capital").alias("capital"),
        "roi",
        F.col("total_pnl").alias("pnl"),
        F.col("win_loss_ratio").alias("ratio"),
        "expectancy",
        "recent_roi",
        "recent_win_rate",
    )
    return health.metric_grades(fig)


def _health_inputs(metrics: DataFrame, log: DataFrame, as_of: str = config.DEFAULT_AS_OF) -> DataFrame:
    week = perf.recent_performance(log, as_of, (7,)).select(
        "account", F.col("trades").alias("recent_trades"), F.col("win_rate").alias("recent_win_rate")
    )
    return (
        metrics.select("account", "win_rate", "roi", "total_trades")
        .join(perf.max_drawdown(log), "account", "left")
        .join(week, "account", "left")
        .withColumn("max_drawdown", F.coalesce("max_drawdown", F.lit(0.0)))
    )


def health_findings(spark, data_dir, as_of: str = config.DEFAULT_AS_OF):
    return health.health_findings(_health_inputs(metrics_of(spark, data_dir), log_of(spark, data_dir), as_of))


def health_verdict(spark, data_dir, as_of: str = config.DEFAULT_AS_OF):
    return health.health_verdict(health_findings(spark, data_dir, as_of))


def write_health(spark: SparkSession, metric_docs: DataFrame, log_lines: DataFrame, out: str, as_of: str = config.DEFAULT_AS_OF) -> DataFrame:
    """Write findings to ``out/health_findings`` and verdicts to ``out/health_verdicts``."""
    metrics = docs.account_metrics(metric_docs)
    log = stored(docs.trade_log(docs.classify_log_lines(log_lines)))
    findings = write_table(health.health_findings(_health_inputs(metrics, log, as_of)), f"{out}/health_findings")
    return write_table(health.health_verdict(findings), f"{out}/health_verdicts")


def health_report(spark, data_dir, as_of: str = config.DEFAULT_AS_OF):
    return write_health(
        spark,
        read_raw(spark, data_dir, "metric_docs"),
        read_raw(spark, data_dir, "log_lines"),
        table_path(spark, "health", data_dir),
        as_of,
    )


def health_history(spark, data_dir, last: str = config.DEFAULT_AS_OF, days: int = 7, count: int = 13):
    """Write and return every account's verdict at ``count`` report dates up to ``last``, ``days`` apart."""
    dates = history.report_dates(last, days, count)
    rows = history.health_history(read_raw(spark, data_dir, "metric_docs"), log_of(spark, data_dir), dates)
    return write_table(rows, f"{table_path(spark, 'health', data_dir)}/history")


REPORT_COLUMNS = [
    "account", "total_trades", "win_rate", "total_pnl", "current_capital", "roi", "avg_win", "avg_loss",
    "win_loss_ratio", "expectancy", "sharpe", "max_drawdown", "recent_roi", "recent_win_rate",
    "longest_win", "longest_loss", "best", "worst",
]


def write_performance_report(spark: SparkSession, metric_docs: DataFrame, log_lines: DataFrame, out: str, as_of: str = config.DEFAULT_AS_OF) -> DataFrame:
    """Quarantine unreadable inputs and write one performance row per account to ``out/report``."""
    classified = docs.classify_log_lines(log_lines)
    write_table(docs.quarantined_log_lines(classified), f"{out}/log_quarantine")
    write_table(docs.unreadable_metric_docs(metric_docs), f"{out}/metrics_quarantine")
    fig = report_figures(docs.account_metrics(metric_docs), stored(docs.trade_log(classified)), as_of)
    return write_table(fig.select(*REPORT_COLUMNS), f"{out}/report")


def performance_report(spark, data_dir, as_of: str = config.DEFAULT_AS_OF):
    return write_performance_report(
        spark,
        read_raw(spark, data_dir, "metric_docs"),
        read_raw(spark, data_dir, "log_lines"),
        table_path(spark, "performance", data_dir),
        as_of,
    )
