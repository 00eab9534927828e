"""Polled exchange bars to candles.

Each poll returns the latest bars of one symbol as positional arrays
``[open time ms, open, high, low, close, volume]``.  The same bar arrives in
many polls; a bar still forming is revised by later polls.  The newest valid
version of each bar wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CANDLE_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume"]
INGEST_COLUMNS = [*CANDLE_COLUMNS, "fetched_at", "closed"]
HOUR_US = 3_600_000_000
# Bar open times must fit a timestamp (about +/- 290,000 years in microseconds).
MAX_EPOCH_MS = 9.2e15


def _el(i: int) -> Column:
    return F.try_element_at(F.col("bar"), F.lit(i))


def bar_reject_reason(timeframe_us: int = HOUR_US) -> Column:
    """Why a polled bar is malformed, or NULL when it is valid."""
    ms, o, h, lo, c, v = (_el(i) for i in range(1, 7))
    return (
        F.when(F.col("bar").isNull() | (F.size("bar") != 6), F.lit("not_six_elements"))
        .when(F.exists("bar", lambda x: x.isNull() | F.isnan(x)), F.lit("null_or_nan"))
        .when((F.abs(ms) >= MAX_EPOCH_MS) | (ms % 1 != 0), F.lit("bad_open_time"))
        .when((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0), F.lit("non_positive_price"))
        .when(v < 0, F.lit("negative_volume"))
        .when((lo > F.least(o, c)) | (F.greatest(o, c) > h), F.lit("inconsistent_range"))
    )


def classify_polls(polls: DataFrame) -> DataFrame:
    """Polls with a ``reject_reason`` column (NULL for a valid bar)."""
    return polls.withColumn("reject_reason", bar_reject_reason())


def quarantined_bars(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reject_reason").isNotNull()).select(
        "symbol", "poll_id", "timeframe", "fetched_at", "bar", "reject_reason"
    )


def latest_versions(classified: DataFrame, timeframe_us: int = HOUR_US) -> DataFrame:
    """One row per (symbol, bar open): the valid version fetched last.

    The aggregate runs map-side first, so the many repeated polls of a bar
    collapse before the shuffle and a busy symbol spreads over its bar times.
    """
    valid = classified.where(F.col("reject_reason").isNull()).select(
        "symbol",
        F.timestamp_millis(_el(1).cast("long")).alias("ts"),
        F.struct(
            _el(2).alias("open"),
            _el(3).alias("high"),
            _el(4).alias("low"),
            _el(5).alias("close"),
            _el(6).alias("volume"),
            F.col("fetched_at"),
        ).alias("v"),
        "fetched_at",
    )
    newest = valid.groupBy("symbol", "ts").agg(F.max_by("v", "fetched_at").alias("v"))
    closed = F.unix_micros(F.col("v.fetched_at")) >= F.unix_micros(F.col("ts")) + F.lit(timeframe_us)
    return newest.select(
        "symbol",
        "ts",
        "v.open",
        "v.high",
        "v.low",
        "v.close",
        "v.volume",
        "v.fetched_at",
        closed.alias("closed"),
    )


def candle_versions(polls: DataFrame) -> DataFrame:
    """Newest version of every polled bar, closed or still forming."""
    return latest_versions(classify_polls(polls))


def closed_candles(polls: DataFrame) -> DataFrame:
    """The candles: closed bars only, with the standard candle columns."""
    return candle_versions(polls).where("closed").select(*CANDLE_COLUMNS)
