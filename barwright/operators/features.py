"""The feature pipeline: candles to the 53 model inputs, regimes and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright import config
from barwright.operators import indicators as ind
from barwright.operators import regimes as reg

FEATURE_TABLE_COLUMNS = ["symbol", "ts", "close", *config.FEATURES, "Threshold", "signal_strength", "signal"]


def min_history(candles: DataFrame, n: int = config.MIN_CANDLES, key: str = "symbol") -> DataFrame:
    """Keep only keys with at least ``n`` rows; shorter series are dropped whole."""
    counted = candles.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key)))
    return counted.where(F.col("_n") >= n).drop("_n")


def trailing_bars(candles: DataFrame, n: int = config.TRAILING_BARS) -> DataFrame:
    """Each symbol's ``n`` latest candles (a per-group limit, planned as WindowGroupLimit)."""
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    return candles.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= n).drop("_k")


def bounded_features(df: DataFrame) -> DataFrame:
    """The indicators and regimes that look back over a fixed number of candles, at most 199."""
    df = ind.with_row_number(df)
    for step in (
        ind.add_sma,
        ind.add_bollinger,
        ind.add_rsi,
        ind.add_stochastic,
        ind.add_atr,
        ind.add_volatility,
        ind.add_roc_momentum,
        ind.add_volume_ratio,
        ind.add_price_patterns,
        ind.add_candle_shape,
        ind.add_adx,
        ind.add_cci,
        ind.add_williams_r,
        ind.add_returns,
        ind.add_sma_distance,
        reg.add_trend_regime,
        reg.add_volatility_regime,
        reg.add_market_direction,
        reg.add_range_position,
    ):
        df = step(df)
    return df


def with_features(candles: DataFrame, labels: bool = True) -> DataFrame:
    """All indicator, regime and (optionally) label columns for every candle.

    Every layer is a window on the same symbol partitioning, so the candles are
    shuffled once; the exponential averages (block-ordered windows) come last so
    the other layers share one (symbol, ts) sort.
    """
    df = ind.add_obv_only(bounded_features(candles))
    if labels:
        df = reg.add_labels(df)
    df = ind.add_ema(df, (10, 20, 50, 100), with_obv=True)
    df = ind.add_macd(df)
    return ind.add_ma_cross(df)


def feature_table(candles: DataFrame) -> DataFrame:
    """Features and labels for symbols with enough history; warm-up rows stay with NULLs."""
    kept = min_history(candles)
    return drop_incomplete(with_features(kept)).select(*FEATURE_TABLE_COLUMNS)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows lacking a close or a label (the label is never NULL, so warm-up rows stay)."""
    return df.dropna(subset=["close", "signal"])


def feature_vector(df: DataFrame, name: str = "features") -> DataFrame:
    """The 53 inputs as one array in model order, NULL as 0.0."""
    arr = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in config.FEATURES])
    return df.withColumn(name, arr)


def feature_matrix(table: DataFrame) -> DataFrame:
    return feature_vector(table).select("symbol", "ts", "features", "signal")


def latest_features(candles: DataFrame) -> DataFrame:
    """Each symbol's newest candle with close, SMA20, RSI and the overbought flag."""
    df = ind.add_rsi(ind.add_sma(candles, (20,)))
    row = F.struct("ts", "close", "SMA20", "RSI", "RSI_overbought")
    return (
        df.groupBy("symbol")
        .agg(F.max_by(row, "ts").alias("r"))
        .select("symbol", "r.ts", "r.close", "r.SMA20", "r.RSI", "r.RSI_overbought")
    )
