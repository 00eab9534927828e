"""Technical indicators over each symbol's candle series.

A series is one symbol's candles ordered by ``ts``; row n counts from 1 and
time gaps are ignored.  Every function takes a DataFrame with the candle
columns and adds its outputs (computing what it depends on when missing).
All windows share ``partitionBy(symbol).orderBy(ts)``, so Spark shuffles and
sorts the candles once and evaluates each dependent layer in the same order.
Exponential averages use the blocked scan of ``barwright.functions.ema``.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright import config
from barwright.config import EPS
from barwright.functions.columns import (
    clip,
    cumulative,
    div,
    flag,
    floor_at_zero,
    rolling,
    series_window,
    trailing,
)
from barwright.functions.ema import ema_columns


def W():
    return series_window("symbol", "ts")


RN = "_rn"


def _add(df: DataFrame, *cols) -> DataFrame:
    return df.select("*", *cols)


def _need(df: DataFrame, names: list[str], fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    return df if all(n in df.columns for n in names) else fn(df)


def with_row_number(df: DataFrame) -> DataFrame:
    if RN in df.columns:
        return df
    return _add(df, F.row_number().over(W()).alias(RN))


def _from_row(n: int, value):
    return F.when(F.col(RN) >= n, value)


def _prev(col: str, k: int = 1):
    return F.lag(col, k).over(W())


def add_sma(df: DataFrame, periods=config.SMA_PERIODS) -> DataFrame:
    df = with_row_number(df)
    cols = [
        _from_row(n, F.avg("close").over(trailing(W(), n))).alias(f"SMA{n}")
        for n in periods
        if f"SMA{n}" not in df.columns
    ]
    return _add(df, *cols) if cols else df


def add_ema(df: DataFrame, spans=config.EMA_SPANS, with_obv: bool = False) -> DataFrame:
    """EMAn of close over the whole series, hidden before row n.

    With ``with_obv`` the span-20 average of OBV is computed in the same pass.
    """
    df = with_row_number(df)
    specs = [("close", float(n), f"_ema{n}") for n in spans]
    if with_obv:
        df = _need(df, ["OBV"], add_obv_only)
        specs.append(("OBV", 20.0, "OBV_EMA"))
    df = ema_columns(df, specs)
    masked = [_from_row(n, F.col(f"_ema{n}")).alias(f"EMA{n}") for n in spans]
    return df.select(*[c for c in df.columns if not c.startswith("_ema")], *masked)


def add_macd(df: DataFrame) -> DataFrame:
    df = _need(df, [f"EMA{config.MACD_FAST}", f"EMA{config.MACD_SLOW}"], lambda d: add_ema(d, (config.MACD_FAST, config.MACD_SLOW)))
    df = df.withColumn("MACD", F.col(f"EMA{config.MACD_FAST}") - F.col(f"EMA{config.MACD_SLOW}"))
    df = ema_columns(df, [("MACD", float(config.MACD_SIGNAL), "MACD_signal")])
    return df.withColumn("MACD_hist", F.col("MACD") - F.col("MACD_signal"))


def add_bollinger(df: DataFrame) -> DataFrame:
    df = add_sma(df, (20,))
    sd = _from_row(20, F.stddev_samp("close").over(trailing(W(), 20)))
    df = _add(df, sd.alias("_bb_sd"))
    upper = F.col("SMA20") + 2 * F.col("_bb_sd")
    lower = F.col("SMA20") - 2 * F.col("_bb_sd")
    return df.select(
        *[c for c in df.columns if c != "_bb_sd"],
        upper.alias("BB_upper"),
        F.col("SMA20").alias("BB_middle"),
        lower.alias("BB_lower"),
        div(upper - lower, F.col("SMA20")).alias("BB_width"),
        ((F.col("close") - lower) / (upper - lower + EPS)).alias("BB_position"),
    )


def add_rsi(df: DataFrame) -> DataFrame:
    df = with_row_number(df)
    delta = F.coalesce(F.col("close") - _prev("close"), F.lit(0.0))
    df = _add(df, delta.alias("_delta"))
    frame = trailing(W(), 14)
    gain = F.avg(F.greatest(F.col("_delta"), F.lit(0.0))).over(frame)
    loss = F.avg(F.greatest(-F.col("_delta"), F.lit(0.0))).over(frame)
    rsi = _from_row(14, clip(100 - 100 / (1 + gain / (loss + EPS)), 0.0, 100.0))
    df = _add(df, rsi.alias("RSI"))
    return _add(df, flag(F.col("RSI") < 30).alias("RSI_oversold"), flag(F.col("RSI") > 70).alias("RSI_overbought"))


def _add_extremes(df: DataFrame, n: int) -> DataFrame:
    if f"_high{n}" in df.columns:
        return df
    frame = trailing(W(), n)
    return _add(df, F.max("high").over(frame).alias(f"_high{n}"), F.min("low").over(frame).alias(f"_low{n}"))


def add_stochastic(df: DataFrame) -> DataFrame:
    df = _add_extremes(with_row_number(df), 14)
    k = 100 * (F.col("close") - F.col("_low14")) / (F.col("_high14") - F.col("_low14") + EPS)
    df = _add(df, _from_row(14, clip(k, 0.0, 100.0)).alias("Stoch_K"))
    return _add(df, _from_row(16, F.avg("Stoch_K").over(trailing(W(), 3))).alias("Stoch_D"))


def add_true_range(df: DataFrame) -> DataFrame:
    if "TR" in df.columns:
        return df
    pc = _prev("close")
    tr = F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - pc), F.abs(F.col("low") - pc))
    return _add(with_row_number(df), tr.alias("TR"))


def add_atr(df: DataFrame) -> DataFrame:
    df = add_true_range(df)
    df = _add(df, _from_row(14, F.avg("TR").over(trailing(W(), 14))).alias("ATR"))
    return df.withColumn("ATR_pct", div(F.col("ATR"), F.col("close")))


def add_volatility(df: DataFrame) -> DataFrame:
    df = with_row_number(df)
    df = _add(df, (div(F.col("close"), _prev("close")) - 1).alias("_ret1"))
    vol = _from_row(21, F.stddev_samp("_ret1").over(trailing(W(), 20)) * math.sqrt(config.ANNUALIZE_BARS))
    df = _add(df, vol.alias("Volatility"))
    ratio = _from_row(70, div(F.col("Volatility"), F.avg("Volatility").over(trailing(W(), 50))))
    return _add(df, ratio.alias("Volatility_ratio"))


def add_roc_momentum(df: DataFrame) -> DataFrame:
    return _add(
        df,
        ((div(F.col("close"), _prev("close", 12)) - 1) * 100).alias("ROC"),
        (F.col("close") - _prev("close", 10)).alias("Momentum"),
    )


def add_volume_ratio(df: DataFrame) -> DataFrame:
    df = with_row_number(df)
    df = _add(df, _from_row(20, F.avg("volume").over(trailing(W(), 20))).alias("Volume_SMA"))
    return df.withColumn("Volume_ratio", F.col("volume") / (F.col("Volume_SMA") + EPS))


def add_obv_only(df: DataFrame) -> DataFrame:
    pc = _prev("close")
    step = F.when(pc.isNull() | (F.col("close") > pc), F.col("volume")).otherwise(-F.col("volume"))
    return _add(df, F.sum(step).over(cumulative(W())).alias("OBV"))


def add_obv(df: DataFrame) -> DataFrame:
    df = _need(df, ["OBV"], add_obv_only)
    return ema_columns(df, [("OBV", 20.0, "OBV_EMA")])


def add_price_patterns(df: DataFrame) -> DataFrame:
    return _add(
        df,
        flag(F.col("high") > _prev("high")).alias("Higher_high"),
        flag(F.col("low") < _prev("low")).alias("Lower_low"),
    )


def add_candle_shape(df: DataFrame) -> DataFrame:
    o, c = F.col("open"), F.col("close")
    return _add(
        df,
        div(F.abs(c - o), o).alias("Body_size"),
        div(F.col("high") - F.greatest(o, c), o).alias("Upper_shadow"),
        div(F.least(o, c) - F.col("low"), o).alias("Lower_shadow"),
    )


def add_directional(df: DataFrame) -> DataFrame:
    df = add_true_range(df)
    plus_dm = floor_at_zero(F.col("high") - _prev("high"))
    minus_dm = floor_at_zero(_prev("low") - F.col("low"))
    df = _add(df, plus_dm.alias("_plus_dm"), minus_dm.alias("_minus_dm"))
    frame = trailing(W(), 14)
    tr_sum = F.sum("TR").over(frame)
    return _add(
        df,
        _from_row(15, 100 * div(F.sum("_plus_dm").over(frame), tr_sum)).alias("Plus_DI"),
        _from_row(15, 100 * div(F.sum("_minus_dm").over(frame), tr_sum)).alias("Minus_DI"),
    )


def add_adx(df: DataFrame) -> DataFrame:
    df = _need(df, ["Plus_DI", "Minus_DI"], add_directional)
    p, m = F.col("Plus_DI"), F.col("Minus_DI")
    df = df.withColumn("_dx", 100 * F.abs(p - m) / (p + m + EPS))
    return _add(df, rolling(F.avg, F.col("_dx"), W(), 14).alias("ADX"))


def add_cci(df: DataFrame) -> DataFrame:
    df = with_row_number(df)
    df = df.withColumn("_tp", (F.col("high") + F.col("low") + F.col("close")) / 3)
    frame = trailing(W(), 20)
    df = _add(df, F.avg("_tp").over(frame).alias("_tp_mean"), F.collect_list("_tp").over(frame).alias("_tp_win"))
    mad = F.aggregate("_tp_win", F.lit(0.0), lambda acc, x: acc + F.abs(x - F.col("_tp_mean"))) / 20
    cci = clip((F.col("_tp") - F.col("_tp_mean")) / (0.015 * mad + EPS), -300.0, 300.0)
    return df.withColumn("CCI", _from_row(20, cci)).drop("_tp_win")


def add_williams_r(df: DataFrame) -> DataFrame:
    df = _add_extremes(with_row_number(df), 14)
    wr = -100 * (F.col("_high14") - F.col("close")) / (F.col("_high14") - F.col("_low14") + EPS)
    return df.withColumn("Williams_R", _from_row(14, wr))


def add_returns(df: DataFrame) -> DataFrame:
    return _add(df, *[(div(F.col("close"), _prev("close", k)) - 1).alias(f"Return_{k}") for k in (1, 5, 10)])


def add_sma_distance(df: DataFrame) -> DataFrame:
    df = add_sma(df, (20, 50, 200))
    return _add(
        df,
        *[div(F.col("close") - F.col(f"SMA{n}"), F.col(f"SMA{n}")).alias(f"Distance_SMA{n}") for n in (20, 50, 200)],
    )


def cross_state(fast: str, slow: str):
    return flag(F.col(fast) > F.col(slow)) - flag(F.col(fast) < F.col(slow))


def add_ma_cross(df: DataFrame) -> DataFrame:
    df = add_sma(df, (20, 50))
    df = _need(df, ["EMA10", "EMA50"], lambda d: add_ema(d, (10, 50)))
    return _add(
        df,
        cross_state("SMA20", "SMA50").alias("SMA_cross_20_50"),
        cross_state("EMA10", "EMA50").alias("EMA_cross_10_50"),
    )


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if not c.startswith("_")])
