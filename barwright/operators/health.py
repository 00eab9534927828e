"""Grades, health findings and a verdict per account from its report figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEVERITY_RANK = {"critical": 2, "warning": 1, "ok": 0}

# Figures graded good / fair / bad (first match) or good / bad.
_TWO_BANDS = {
    "capital": lambda v: v >= 100,
    "roi": lambda v: v >= 0,
    "pnl": lambda v: v > 0,
    "ratio": lambda v: v > 1,
    "expectancy": lambda v: v > 0,
    "recent_roi": lambda v: v >= 0,
    "recent_win_rate": lambda v: v >= 50,
}
_THREE_BANDS = {
    "win_rate": (lambda v: v >= 50, lambda v: v >= 45),
    "sharpe": (lambda v: v > 1, lambda v: v > 0),
    "drawdown": (lambda v: v > -10, lambda v: v > -20),
}
FIGURES = ["win_rate", "sharpe", "drawdown", "capital", "roi", "pnl", "ratio", "expectancy", "recent_roi", "recent_win_rate"]


def _grade(metric: Column, v: Column) -> Column:
    g = None
    for name, (good, fair) in _THREE_BANDS.items():
        band = F.when(good(v), "good").when(fair(v), "fair").otherwise("bad")
        g = F.when(metric == name, band) if g is None else g.when(metric == name, band)
    for name, good in _TWO_BANDS.items():
        g = g.when(metric == name, F.when(good(v), "good").otherwise("bad"))
    return g


def metric_grades(figures: DataFrame) -> DataFrame:
    """One row per account and non-NULL figure with its grade.

    ``figures`` holds one row per account with the columns of ``FIGURES``.
    """
    long = figures.select("account", *[F.col(c).cast("double") for c in FIGURES]).unpivot(
        "account", FIGURES, "metric", "value"
    )
    long = long.where(F.col("value").isNotNull())
    return long.select("account", "metric", "value", _grade(F.col("metric"), F.col("value")).alias("grade"))


def _finding(check: str, value: Column, severity: Column) -> Column:
    return F.when(value.isNotNull() & severity.isNotNull(), F.struct(F.lit(check).alias("check"), severity.alias("severity"), value.cast("double").alias("value")))


def health_findings(inputs: DataFrame, keys: Sequence[str] = ("account",)) -> DataFrame:
    """Checks per account, or other ``keys``, each critical, warning or ok.

    ``inputs`` has one row per account with metrics: ``win_rate`` (fraction),
    ``roi``, ``total_trades``, ``max_drawdown`` (0 without a log) and the 7-day
    ``recent_trades`` and ``recent_win_rate`` (NULL when absent).
    """
    wr = F.col("win_rate") * 100
    roi = F.col("roi")
    trades = F.col("total_trades")
    rwr = F.col("recent_win_rate")
    dd = F.col("max_drawdown")
    checks = F.array(
        _finding("win_rate", wr, F.when(wr < 40, "critical").when(wr < 50, "warning").when(wr.isNotNull(), "ok")),
        _finding("roi", roi, F.when(roi < -20, "critical").when(roi < -10, "warning").when(roi > 0, "ok")),
        _finding("trades", trades, F.when(trades < 10, "warning").when(trades.isNotNull(), "ok")),
        _finding(
            "recent_win_rate",
            F.when(F.col("recent_trades") > 5, rwr),
            F.when(rwr < 40, "critical").when(rwr < 50, "warning"),
        ),
        _finding("drawdown", dd, F.when(dd < -25, "critical").when(dd < -15, "warning").when(dd.isNotNull(), "ok")),
    )
    found = inputs.select(*keys, F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("f"))
    return found.select(*keys, "f.check", "f.severity", "f.value")


def health_verdict(findings: DataFrame, keys: Sequence[str] = ("account",)) -> DataFrame:
    """stop if anything is critical, else monitor if anything warns, else continue."""
    agg = findings.groupBy(*keys).agg(
        F.count_if(F.col("severity") == "critical").alias("n_critical"),
        F.count_if(F.col("severity") == "warning").alias("n_warning"),
        F.count_if(F.col("severity") == "ok").alias("n_ok"),
    )
    verdict = F.when(F.col("n_critical") > 0, "stop").when(F.col("n_warning") > 0, "monitor").otherwise("continue")
    return agg.select(
        *keys,
        verdict.alias("verdict"),
        F.col("n_critical").cast("long"),
        F.col("n_warning").cast("long"),
        F.col("n_ok").cast("long"),
    )
