"""Raw exchange trades to clean ticks, and ticks to OHLCV candles."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright.functions.columns import nan_to_null

TICK_COLUMNS = ["symbol", "seq", "ts", "price", "qty", "side", "recv_ts"]
CANDLE_TRADE_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume", "trades"]

_UNITS = {"s": 1, "m": 60, "h": 3600, "d": 86400}


def timeframe_seconds(timeframe: str | int) -> int:
    """'1h', '15m', '1d' or a number of seconds."""
    if isinstance(timeframe, int):
        return timeframe
    m = re.fullmatch(r"\s*(\d+)\s*([smhd])\s*", timeframe)
    if not m:
        raise ValueError(f"unknown timeframe {timeframe!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def normalized_symbol(col: str = "symbol") -> Column:
    return F.upper(F.trim(F.col(col)))


def classify_ticks(ticks: DataFrame, instruments: DataFrame) -> DataFrame:
    """Raw trades with a normalized symbol and a ``reject_reason`` (NULL when valid).

    ``instruments`` is a small reference table of tradable pairs, so it is
    broadcast to every task instead of shuffling the trades.
    """
    known = F.broadcast(instruments.select(F.col("symbol").alias("_known")).distinct())
    t = ticks.withColumn("symbol", normalized_symbol()).withColumn("price", nan_to_null(F.col("price")))
    t = t.join(known, t["symbol"] == known["_known"], "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_symbol"))
        .when(F.col("price").isNull(), F.lit("missing_price"))
        .when(F.col("price") <= 0, F.lit("non_positive_price"))
        .when(F.col("qty").isNull() | F.isnan("qty"), F.lit("missing_qty"))
        .when(F.col("qty") <= 0, F.lit("non_positive_qty"))
    )
    return t.withColumn("reject_reason", reason).drop("_known")


def clean_ticks(classified: DataFrame) -> DataFrame:
    """One row per distinct valid trade; re-delivered copies are identical and kept once."""
    return (
        classified.where(F.col("reject_reason").isNull())
        .dropDuplicates(["symbol", "seq"])
        .select(*TICK_COLUMNS)
    )


def quarantined_ticks(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reject_reason").isNotNull()).select(*TICK_COLUMNS, "reject_reason")


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned UTC bucket holding ``ts``."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def resample_valid(classified: DataFrame, timeframe: str | int = "1h") -> DataFrame:
    """Candles straight from classified trades, with one shuffle of the ticks.

    Re-delivered copies share their trade time, so they fall in the same
    bucket: after one repartition by (symbol, bucket), copies are dropped and
    the bucket aggregated inside the same partition.  A busy symbol spreads
    over its buckets.
    """
    seconds = timeframe_seconds(timeframe)
    valid = classified.where(F.col("reject_reason").isNull()).select(
        "symbol", "seq", "price", "qty", bucket_start(F.col("ts"), seconds).alias("bucket")
    )
    once = valid.repartition("symbol", "bucket").dropDuplicates(["symbol", "bucket", "seq"])
    return _aggregate(once)


def _aggregate(ticks: DataFrame) -> DataFrame:
    return (
        ticks.groupBy("symbol", "bucket")
        .agg(
            F.min_by("price", "seq").alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", "seq").alias("close"),
            F.sum("qty").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
        .withColumnRenamed("bucket", "ts")
        .select(*CANDLE_TRADE_COLUMNS)
    )


def resample(ticks: DataFrame, timeframe: str | int = "1h") -> DataFrame:
    """OHLCV candles per symbol and bucket of trade time.

    Every aggregate here is decomposable (min/max by seq, sums, counts), so each
    task pre-aggregates its ticks before the shuffle; a symbol that carries a
    large share of all trades sends one partial row per bucket and task.
    """
    seconds = timeframe_seconds(timeframe)
    return _aggregate(ticks.withColumn("bucket", bucket_start(F.col("ts"), seconds)))
