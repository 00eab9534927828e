"""Stream state picked up again gives what one pass over everything gives.  Prices here are made up for the tests."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright import config
from barwright.operators import features, resumed
from barwright.streaming.account_state import BLOCK, Block, Totals, after_fill


@pytest.fixture(scope="module")
def walk(spark):
    rng = np.random.default_rng(8)
    rows = []
    for symbol, n in (("A/B", 620), ("C/D", 230), ("E/F", 30)):
        close = 100 * np.exp(np.cumsum(rng.normal(0, 0.01, n)))
        rows += [(symbol, k, c, c * 1.01, c * 0.98, c * (1 + float(rng.normal(0, 0.005))), float(rng.integers(0, 50))) for k, c in enumerate(close.tolist())]
    df = spark.createDataFrame(rows, "symbol string, hour long, open double, high double, low double, close double, volume double")
    return df.select("symbol", F.timestamp_seconds(F.col("hour") * 3600).alias("ts"), "open", F.greatest("high", "close").alias("high"), F.least("low", "close").alias("low"), "close", "volume").cache()


def test_features_continue_from_the_kept_series(spark, walk):
    series = spark.createDataFrame([], resumed.SERIES)
    parts = []
    for first, after in ((0, 210), (210, 211), (211, 470), (470, 1000)):
        hour = F.unix_timestamp("ts") / 3600
        rows = resumed.continued(walk.where((hour >= first) & (hour < after)), series).checkpoint()
        parts.append(rows.where("fresh").select("symbol", "ts", *config.FEATURES))
        kept = resumed.kept(rows).checkpoint()
        assert kept.where(F.size("candles") > resumed.KEPT).isEmpty()
        series = series.join(kept, "symbol", "left_anti").unionByName(kept).checkpoint()
    got = parts[0]
    for part in parts[1:]:
        got = got.unionByName(part)
    both = got.alias("g").join(features.with_features(walk, labels=False).alias("w"), ["symbol", "ts"]).cache()
    assert both.count() == walk.count() == got.count()
    for c in config.FEATURES:
        g, w = F.col(f"g.{c}"), F.col(f"w.{c}")
        assert both.where(~(g.eqNullSafe(w) | (F.abs(g - w) <= 1e-7 * (1 + F.abs(w))))).isEmpty(), c


def test_stored_fills_give_the_same_totals_as_a_plain_fold():
    fills = {seq: (seq // 9, seq % 3 != 0, 10.0 + seq % 7, 1.5, seq) for seq in range(1, BLOCK)}
    totals = Totals()
    for seq in sorted(fills):
        totals = after_fill(totals, *fills[seq])
    block = Block(None, Totals(), dict(reversed(fills.items())))
    assert Block.loaded(block.value()).closing() == totals
    assert totals.trades == BLOCK - 1 and totals.wins + totals.losses == sum(seq % 3 == 0 for seq in fills)
