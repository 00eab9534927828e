"""Market regimes and training labels derived from the indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright import config
from barwright.config import EPS
from barwright.functions.columns import clip, div, flag, trailing
from barwright.operators import indicators as ind

W = ind.W


def add_trend_regime(df: DataFrame) -> DataFrame:
    df = ind._need(df, ["ADX"], ind.add_adx)
    return df.select("*", flag(F.col("ADX") > 25).alias("Trending"), flag(F.col("ADX") > 40).alias("Strong_trend"))


def add_volatility_regime(df: DataFrame, window: int = 100) -> DataFrame:
    """Rank of the current volatility among the last ``window`` values, ties averaged."""
    df = ind._need(df, ["Volatility"], ind.add_volatility)
    frame = trailing(W(), window)
    df = df.select(
        "*",
        F.collect_list("Volatility").over(frame).alias("_vol_win"),
        F.count("Volatility").over(frame).alias("_vol_n"),
    )
    v = F.col("Volatility")
    less = F.size(F.filter("_vol_win", lambda x: x < v))
    equal = F.size(F.filter("_vol_win", lambda x: x == v))
    pct = F.when(F.col("_vol_n") == window, (less + (equal + 1) / 2) / window)
    df = df.withColumn("vol_percentile", pct).drop("_vol_win", "_vol_n")
    return df.select(
        "*",
        flag(F.col("vol_percentile") > 0.75).alias("High_volatility"),
        flag(F.col("vol_percentile") < 0.25).alias("Low_volatility"),
    )


def add_market_direction(df: DataFrame) -> DataFrame:
    df = ind.add_sma(df, (50, 200))
    c, s50, s200 = F.col("close"), F.col("SMA50"), F.col("SMA200")
    return df.select(
        "*",
        flag((c > s50) & (s50 > s200)).alias("Bull_market"),
        flag((c < s50) & (s50 < s200)).alias("Bear_market"),
    )


def add_range_position(df: DataFrame) -> DataFrame:
    df = ind._add_extremes(ind.with_row_number(df), 50)
    pos = (F.col("close") - F.col("_low50")) / (F.col("_high50") - F.col("_low50") + EPS)
    return df.withColumn("Range_position", ind._from_row(50, pos))


def add_forward_returns(df: DataFrame, horizons=config.LABEL_HORIZONS) -> DataFrame:
    return df.select(
        "*",
        *[(div(F.lead("close", h).over(W()), F.col("close")) - 1).alias(f"Future_return_{h}") for h in horizons],
    )


def add_labels(
    df: DataFrame,
    horizons=config.LABEL_HORIZONS,
    min_strength: float = config.MIN_STRENGTH,
) -> DataFrame:
    """Adaptive-threshold votes of the forward horizons.

    Any buy vote gives +1, else any sell vote -1, else 0; the signal is reset
    to 0 when the stronger side has under ``min_strength`` of the votes.
    """
    df = ind._need(df, ["ATR_pct"], ind.add_atr)
    df = ind._need(df, [f"Future_return_{h}" for h in horizons], lambda d: add_forward_returns(d, horizons))
    df = df.withColumn("Threshold", clip(F.col("ATR_pct"), config.THRESHOLD_MIN, config.THRESHOLD_MAX))
    t = F.col("Threshold")
    buys = sum((flag(F.col(f"Future_return_{h}") > t) for h in horizons), F.lit(0))
    sells = sum((flag(F.col(f"Future_return_{h}") < -t) for h in horizons), F.lit(0))
    df = df.withColumn("buy_votes", buys.cast("int")).withColumn("sell_votes", sells.cast("int"))
    strength = F.greatest("buy_votes", "sell_votes") / len(horizons)
    raw = F.when(F.col("buy_votes") > 0, 1).when(F.col("sell_votes") > 0, -1).otherwise(0)
    return df.withColumn("signal_strength", strength).withColumn(
        "signal", F.when(F.col("signal_strength") < min_strength, 0).otherwise(raw).cast("int")
    )
