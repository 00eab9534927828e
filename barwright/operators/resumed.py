"""Features of new candles, continued from what was kept of each series.

Most features look back over at most 199 candles.  The others are running values:
exponential averages and on-balance volume, which continue from their last value.
So the last 200 candles and a few numbers stand for a series of any length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwright import config
from barwright.functions.columns import cumulative
from barwright.functions.ema import ema_columns
from barwright.operators import indicators as ind
from barwright.operators.features import bounded_features

#: Candles kept of each series.
KEPT = 200
SPANS = (10, 20, 50, 100)
#: Running values after a series' last candle.
RUNNING = [*[f"run{n}" for n in SPANS], "OBV", "OBV_EMA", "MACD_signal"]
SERIES = (
    "symbol string, candles array<struct<ts timestamp, open double, high double, low double, close double, volume double>>, "
    f"last struct<ts timestamp, _rn long, {', '.join(f'{c} double' for c in RUNNING)}>"
)


def continued(candles: DataFrame, series: DataFrame) -> DataFrame:
    """Features of ``candles``, each later than all that ``series`` holds of its symbol.

    ``series`` has the columns of ``SERIES``, one row per symbol.  The result also
    holds the kept candles of the symbols at hand, marked by ``fresh`` = false; their
    features mean nothing.
    """
    old = series.join(candles.select("symbol").distinct(), "symbol", "left_semi")
    old = old.select("symbol", "last", F.size("candles").alias("_size"), F.posexplode("candles").alias("_pos", "_candle"))
    number = F.col("last._rn") - F.col("_size") + F.col("_pos") + 1
    carried = F.when(F.col("_pos") == F.col("_size") - 1, F.col("last"))
    old = old.select("symbol", "_candle.*", number.alias("_known"), carried.alias("_carried"), F.lit(False).alias("fresh"))
    df = candles.withColumn("fresh", F.lit(True)).unionByName(old, allowMissingColumns=True)

    before = F.max("_known").over(Window.partitionBy("symbol"))
    position = F.row_number().over(ind.W()) + F.coalesce(before - F.count("_known").over(Window.partitionBy("symbol")), F.lit(0))
    df = bounded_features(df.select("*", position.cast("long").alias(ind.RN)))

    volume = F.when(F.lag("close").over(ind.W()).isNull() | (F.col("close") > F.lag("close").over(ind.W())), F.col("volume")).otherwise(-F.col("volume"))
    df = df.withColumn("_step", F.when(F.col("fresh"), volume).otherwise(F.col("_carried.OBV")))
    df = df.withColumn("OBV", F.when(F.col("fresh") | F.col("_carried").isNotNull(), F.sum("_step").over(cumulative(ind.W()))))
    from_last = lambda name, value: F.when(F.col("fresh"), value).otherwise(F.col(f"_carried.{name}"))
    df = df.select("*", *[from_last(f"run{n}", F.col("close")).alias(f"_in{n}") for n in SPANS], from_last("OBV_EMA", F.col("OBV")).alias("_in_obv"))
    df = ema_columns(df, [*[(f"_in{n}", float(n), f"run{n}") for n in SPANS], ("_in_obv", 20.0, "OBV_EMA")])
    df = df.select("*", *[F.when(F.col(ind.RN) >= n, F.col(f"run{n}")).alias(f"EMA{n}") for n in SPANS])
    df = df.withColumn("MACD", F.col(f"EMA{config.MACD_FAST}") - F.col(f"EMA{config.MACD_SLOW}"))
    df = ema_columns(df.withColumn("_in_macd", from_last("MACD_signal", F.col("MACD"))), [("_in_macd", float(config.MACD_SIGNAL), "MACD_signal")])
    return ind.add_ma_cross(df.withColumn("MACD_hist", F.col("MACD") - F.col("MACD_signal")))


def kept(rows: DataFrame) -> DataFrame:
    """What later candles need of each series in the result of ``continued``."""
    newest = Window.partitionBy("symbol").orderBy(F.desc("ts"))
    rows = rows.withColumn("_place", F.row_number().over(newest)).where(F.col("_place") <= KEPT)
    candle = F.struct("ts", "open", "high", "low", "close", "volume")
    last = F.struct("ts", "_rn", *RUNNING)
    return rows.groupBy("symbol").agg(F.array_sort(F.collect_list(candle)).alias("candles"), F.max_by(last, "ts").alias("last"))
