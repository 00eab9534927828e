"""Properties of the feature pipeline on generated series."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwright import config
from barwright.operators import features

T0 = datetime(2024, 2, 1)
BOUNDED = {"RSI": (0, 100), "Stoch_K": (0, 100), "Stoch_D": (0, 100), "CCI": (-300, 300), "vol_percentile": (0, 1)}


def series(spark, symbol, n, seed):
    rng = np.random.default_rng(seed)
    close = 100 + np.cumsum(rng.normal(scale=1.0, size=n))
    rows = []
    for i, c in enumerate(close):
        o = c + rng.normal(scale=0.3)
        hi, lo = max(o, c) + abs(rng.normal(scale=0.5)), min(o, c) - abs(rng.normal(scale=0.5))
        rows.append((symbol, T0 + timedelta(hours=i), float(o), float(hi), float(lo), float(c), float(abs(rng.normal(50, 10)))))
    return spark.createDataFrame(rows, "symbol STRING, ts TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE")


def rows_by_key(df, cols):
    return {(r["symbol"], r["ts"]): r for r in df.select("symbol", "ts", *cols).collect()}


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return a == pytest.approx(b, rel=1e-9, abs=1e-9)


@pytest.fixture(scope="module")
def full(spark):
    return series(spark, "A", 320, 11).unionByName(series(spark, "B", 260, 12))


def test_appending_candles_changes_no_earlier_feature(spark, full):
    cols = list(config.FEATURES)
    whole = rows_by_key(features.with_features(full, labels=False), cols)
    cut = T0 + timedelta(hours=230)
    head = rows_by_key(features.with_features(full.where(F.col("ts") < F.lit(cut)), labels=False), cols)
    for key, r in head.items():
        for c in cols:
            assert same(r[c], whole[key][c]), (key, c)


def test_symbols_do_not_affect_each_other(spark, full):
    cols = list(config.FEATURES) + ["signal"]
    together = rows_by_key(features.with_features(full), cols)
    alone = rows_by_key(features.with_features(full.where("symbol = 'B'").repartition(3)), cols)
    for key, r in alone.items():
        for c in cols:
            assert same(r[c], together[key][c]), (key, c)


def test_bounded_indicators_stay_in_range(spark, full):
    df = features.with_features(full)
    for c, (lo, hi) in BOUNDED.items():
        bad = df.where(F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))).count()
        assert bad == 0, c
    for c in config.INT_FEATURES:
        assert df.where(~F.col(c).isin(-1, 0, 1)).count() == 0, c
