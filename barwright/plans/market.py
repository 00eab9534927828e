"""Market-data jobs: ingest bars and ticks, compute indicators, features and labels.

Each public function takes ``(spark, data_dir)`` where ``data_dir`` holds the
landed Parquet tables, and returns a DataFrame.  Whole jobs also write their
output tables under the session's work folder and return them read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright import config
from barwright.operators import features as feat
from barwright.operators import indicators as ind
from barwright.operators import regimes as reg
from barwright.session import table_path, write_table
from barwright.sources import bars, ticks
from barwright.sources.tables import read_raw

KEY = ["symbol", "ts"]


def candles_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed candles parsed from the polled bars."""
    return bars.closed_candles(read_raw(spark, data_dir, "bar_polls"))


def _series(spark: SparkSession, data_dir: str, step, columns: list[str]) -> DataFrame:
    return step(candles_of(spark, data_dir)).select(*KEY, *columns)


# -- ingest ------------------------------------------------------------------


def ingest_candles(spark: SparkSession, polls: DataFrame, out: str) -> DataFrame:
    """Write the newest valid version of each polled bar to ``out/candles`` and
    malformed bars with their reason to ``out/candles_quarantine``.

    Both writes overwrite, so a rerun or a restart yields the same tables.
    """
    classified = bars.classify_polls(polls)
    write_table(bars.quarantined_bars(classified), f"{out}/candles_quarantine")
    return write_table(bars.latest_versions(classified), f"{out}/candles")


def candle_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    polls = read_raw(spark, data_dir, "bar_polls")
    return ingest_candles(spark, polls, table_path(spark, "market", data_dir)).select(*bars.INGEST_COLUMNS)


def cleanse_ticks(spark: SparkSession, feed: DataFrame, instruments: DataFrame, out: str) -> DataFrame:
    """Write clean ticks to ``out/ticks`` and rejected trades to ``out/ticks_quarantine``."""
    classified = ticks.classify_ticks(feed, instruments)
    write_table(ticks.quarantined_ticks(classified), f"{out}/ticks_quarantine")
    return write_table(ticks.clean_ticks(classified), f"{out}/ticks")


def tick_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_raw(spark, data_dir, "tick_feed")
    instruments = read_raw(spark, data_dir, "instruments")
    return cleanse_ticks(spark, feed, instruments, table_path(spark, "market", data_dir)).select(*ticks.TICK_COLUMNS)


def clean_ticks_of(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = read_raw(spark, data_dir, "tick_feed")
    instruments = read_raw(spark, data_dir, "instruments")
    return ticks.clean_ticks(ticks.classify_ticks(feed, instruments))


def tick_candles(spark: SparkSession, data_dir: str, timeframe: str = "1h") -> DataFrame:
    feed = read_raw(spark, data_dir, "tick_feed")
    instruments = read_raw(spark, data_dir, "instruments")
    return ticks.resample_valid(ticks.classify_ticks(feed, instruments), timeframe)


# -- indicators ----------------------------------------------------------------


def sma(spark, data_dir):
    return _series(spark, data_dir, ind.add_sma, [f"SMA{n}" for n in config.SMA_PERIODS])


def ema(spark, data_dir):
    return _series(spark, data_dir, ind.add_ema, [f"EMA{n}" for n in config.EMA_SPANS])


def macd(spark, data_dir):
    return _series(spark, data_dir, ind.add_macd, ["MACD", "MACD_signal", "MACD_hist"])


def bollinger_bands(spark, data_dir):
    return _series(spark, data_dir, ind.add_bollinger, ["BB_upper", "BB_middle", "BB_lower", "BB_width", "BB_position"])


def rsi(spark, data_dir):
    return _series(spark, data_dir, ind.add_rsi, ["RSI", "RSI_oversold", "RSI_overbought"])


def stochastic(spark, data_dir):
    return _series(spark, data_dir, ind.add_stochastic, ["Stoch_K", "Stoch_D"])


def atr(spark, data_dir):
    return _series(spark, data_dir, ind.add_atr, ["TR", "ATR", "ATR_pct"])


def volatility(spark, data_dir):
    return _series(spark, data_dir, ind.add_volatility, ["Volatility", "Volatility_ratio"])


def roc_momentum(spark, data_dir):
    return _series(spark, data_dir, ind.add_roc_momentum, ["ROC", "Momentum"])


def volume_ratio(spark, data_dir):
    return _series(spark, data_dir, ind.add_volume_ratio, ["Volume_SMA", "Volume_ratio"])


def obv(spark, data_dir):
    return _series(spark, data_dir, ind.add_obv, ["OBV", "OBV_EMA"])


def price_patterns(spark, data_dir):
    return _series(spark, data_dir, ind.add_price_patterns, ["Higher_high", "Lower_low"])


def candle_shape(spark, data_dir):
    return _series(spark, data_dir, ind.add_candle_shape, ["Body_size", "Upper_shadow", "Lower_shadow"])


def directional_index(spark, data_dir):
    return _series(spark, data_dir, ind.add_directional, ["Plus_DI", "Minus_DI"])


def adx(spark, data_dir):
    return _series(spark, data_dir, ind.add_adx, ["ADX"])


def cci(spark, data_dir):
    return _series(spark, data_dir, ind.add_cci, ["CCI"])


def williams_r(spark, data_dir):
    return _series(spark, data_dir, ind.add_williams_r, ["Williams_R"])


def bar_returns(spark, data_dir):
    return _series(spark, data_dir, ind.add_returns, ["Return_1", "Return_5", "Return_10"])


def sma_distance(spark, data_dir):
    return _series(spark, data_dir, ind.add_sma_distance, ["Distance_SMA20", "Distance_SMA50", "Distance_SMA200"])


def ma_cross(spark, data_dir):
    return _series(spark, data_dir, ind.add_ma_cross, ["SMA_cross_20_50", "EMA_cross_10_50"])


# -- regimes and labels ----------------------------------------------------------


def trend_regime(spark, data_dir):
    return _series(spark, data_dir, reg.add_trend_regime, ["Trending", "Strong_trend"])


def volatility_regime(spark, data_dir):
    return _series(spark, data_dir, reg.add_volatility_regime, ["vol_percentile", "High_volatility", "Low_volatility"])


def market_direction(spark, data_dir):
    return _series(spark, data_dir, reg.add_market_direction, ["Bull_market", "Bear_market"])


def range_position(spark, data_dir):
    return _series(spark, data_dir, reg.add_range_position, ["Range_position"])


def forward_returns(spark, data_dir):
    return _series(spark, data_dir, reg.add_forward_returns, ["Future_return_1", "Future_return_4", "Future_return_24"])


def trade_labels(spark, data_dir):
    return _series(
        spark, data_dir, reg.add_labels, ["Threshold", "buy_votes", "sell_votes", "signal_strength", "signal"]
    )


# -- series selection and the feature table --------------------------------------


def min_history(spark, data_dir, n: int = config.MIN_CANDLES):
    return feat.min_history(candles_of(spark, data_dir), n).select(*bars.CANDLE_COLUMNS)


def trailing_bars(spark, data_dir, n: int = config.TRAILING_BARS):
    return feat.trailing_bars(candles_of(spark, data_dir), n).select(*bars.CANDLE_COLUMNS)


def drop_incomplete(spark, data_dir):
    labeled = reg.add_labels(candles_of(spark, data_dir))
    return feat.drop_incomplete(labeled).select("symbol", "ts", "close", "signal")


def latest_features(spark, data_dir):
    return feat.latest_features(candles_of(spark, data_dir))


def build_feature_table(spark: SparkSession, candles: DataFrame, out: str) -> DataFrame:
    """Write the feature table (symbols with at least 100 candles) to ``out``."""
    return write_table(feat.feature_table(candles), out)


def feature_table(spark, data_dir):
    candles = candle_ingest(spark, data_dir).where("closed").select(*bars.CANDLE_COLUMNS)
    return build_feature_table(spark, candles, table_path(spark, "features", data_dir))


def feature_rows(spark, data_dir) -> DataFrame:
    """Feature-table rows computed in memory (no write)."""
    return feat.feature_table(candles_of(spark, data_dir))


def feature_matrix(spark, data_dir):
    return feat.feature_matrix(feature_rows(spark, data_dir))


