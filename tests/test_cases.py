"""Hand-worked cases and brute-force checks for the operators."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barwright.functions.ema import ema_columns
from barwright.functions.scan import running_scan
from barwright.operators import  features, indicators, ledger, regimes

T0 = datetime(2024, 2, 1)


def candles(spark, closes, highs=None, lows=None, volumes=None, symbol="AAA/ZUSD"):
    highs = highs or closes
    lows = lows or closes
    volumes = volumes or [1.0] * len(closes)
    rows = [
        (symbol, T0 + timedelta(hours=i), float(c), float(h), float(lo), float(c), float(v))
        for i, (c, h, lo, v) in enumerate(zip(closes, highs, lows, volumes))
    ]
    return spark.createDataFrame(rows, "symbol STRING, ts TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE")


def column(df, name):
    return [r[name] for r in df.orderBy("symbol", "ts").select(name).collect()]


def test_ema_worked_case(spark):
    df = indicators.with_row_number(candles(spark, [10, 12, 11, 15]))
    out = ema_columns(df, [("close", 3.0, "e")]).withColumn("e", F.when(F.col("_rn") >= 3, F.col("e")))
    got = column(out, "e")
    assert got[:2] == [None, None]
    assert got[2:] == pytest.approx([11.0, 13.0])


@pytest.mark.parametrize("block", [None, 1, 3, 32, 64])
def test_blocked_ema_equals_sequential_fold(spark, block):
    rng = np.random.default_rng(7)
    xs = list(np.cumsum(rng.normal(size=400)) + 100)
    df = candles(spark, xs)
    specs = [("close", float(s), f"e{s}") for s in (3, 10, 50, 200)]
    out = ema_columns(df, specs, block=block).orderBy("ts").collect()
    for s in (3, 10, 50, 200):
        a = 2 / (s + 1)
        e, want = None, []
        for x in xs:
            e = x if e is None else (1 - a) * e + a * x
            want.append(e)
        assert [r[f"e{s}"] for r in out] == pytest.approx(want, rel=1e-12, abs=1e-9)


def test_obv_worked_case(spark):
    df = indicators.add_obv(candles(spark, [10, 11, 11, 9], volumes=[5, 3, 2, 4]))
    assert column(df, "OBV") == [5, 8, 6, 2]


def test_ramp_after_warm_up(spark):
    closes = [100 + i for i in range(250)]
    df = features.with_features(candles(spark, closes, [c + 1 for c in closes], [c - 1 for c in closes]))
    last = df.orderBy(F.col("ts").desc()).first()
    assert last["ATR"] == pytest.approx(2.0)
    assert last["RSI"] == pytest.approx(100.0)
    assert last["Plus_DI"] == pytest.approx(50.0)
    assert last["Minus_DI"] == pytest.approx(0.0)
    assert last["ADX"] == pytest.approx(100.0)
    assert last["Stoch_K"] == pytest.approx(93.333333, abs=1e-6)
    assert last["Williams_R"] == pytest.approx(-6.666667, abs=1e-6)
    assert last["CCI"] == pytest.approx(126.666667, abs=1e-6)
    assert last["Momentum"] == pytest.approx(10.0)
    assert last["Range_position"] == pytest.approx(0.980392, abs=1e-6)


def test_flat_series_after_warm_up(spark):
    df = features.with_features(candles(spark, [100.0] * 250))
    r = df.orderBy(F.col("ts").desc()).offset(30).first()
    assert r["RSI"] == 0 and r["Stoch_K"] == 0 and r["CCI"] == 0 and r["BB_width"] == 0
    assert r["Volatility"] == 0 and r["RSI_oversold"] == 1
    assert r["Plus_DI"] is None and r["Minus_DI"] is None and r["ADX"] is None and r["Volatility_ratio"] is None
    assert r["vol_percentile"] == pytest.approx(0.505)
    assert r["Threshold"] == pytest.approx(0.002) and r["signal"] == 0


def test_vote_conflict_labels(spark):
    df = spark.createDataFrame(
        [("A", T0, 0.01, 0.02, -0.02, -0.05)],
        "symbol STRING, ts TIMESTAMP, ATR_pct DOUBLE, Future_return_1 DOUBLE, Future_return_4 DOUBLE, Future_return_24 DOUBLE",
    )
    r = regimes.add_labels(df).first()
    assert r["signal"] == 1 and r["signal_strength"] == pytest.approx(0.666667, abs=1e-6)


def test_threshold_clip(spark):
    df = spark.createDataFrame([(None,), (0.001,), (0.01,), (0.05,)], "ATR_pct DOUBLE")
    from barwright.functions.columns import clip

    got = [r[0] for r in df.select(clip(F.col("ATR_pct"), 0.002, 0.03)).collect()]
    assert got == [None, 0.002, 0.01, 0.03]


def test_min_history_boundary(spark):
    short = candles(spark, [1.0] * 99, symbol="S")
    long = candles(spark, [1.0] * 100, symbol="L")
    kept = features.min_history(short.unionByName(long))
    assert {r["symbol"] for r in kept.select("symbol").distinct().collect()} == {"L"}


def fills(spark, rows):
    return spark.createDataFrame(
        [(1, "AAA/ZUSD", i + 1, T0 + timedelta(hours=i), a, float(p), 0.5, float(q)) for i, (a, p, q) in enumerate(rows)],
        "account BIGINT, symbol STRING, seq BIGINT, ts TIMESTAMP, action STRING, price DOUBLE, confidence DOUBLE, qty DOUBLE",
    )


def accounts(spark, cash=10000.0, base=0.0):
    return spark.createDataFrame(
        [(1, "AAA/ZUSD", "paper", T0 - timedelta(days=1), cash, base)],
        "account BIGINT, symbol STRING, mode STRING, opened_at TIMESTAMP, opening_cash DOUBLE, opening_base_qty DOUBLE",
    )


@pytest.mark.parametrize("chunk", [1, 2, 4096])
def test_ledger_worked_case(spark, chunk):
    f = fills(spark, [("BUY", 100, 1), ("BUY", 120, 1), ("SELL", 110, 2)])
    out = ledger.build_ledger(f, accounts(spark), chunk_size=chunk).orderBy("seq").collect()
    last = out[-1]
    assert last["cash"] == pytest.approx(10000.0) and last["base_qty"] == pytest.approx(0.0)
    assert last["trade_pnl"] == pytest.approx(-20.0) and last["pnl"] == pytest.approx(-20.0)
    assert (last["total_trades"], last["winning_trades"], last["losing_trades"]) == (3, 0, 1)
    assert last["win_rate"] == 0 and last["avg_loss"] == pytest.approx(0.083333, abs=1e-6)
    assert [r["entry_before"] for r in out] == [None, 100.0, 120.0]
    assert [r["daily_trades"] for r in out] == [1, 2, 3]


def test_chunked_scan_equals_whole_key_window(spark):
    rng = np.random.default_rng(3)
    rows = [(int(k), int(s), float(rng.normal())) for k in range(3) for s in rng.choice(1000, 200, replace=False)]
    df = spark.createDataFrame(rows, "k BIGINT, s BIGINT, x DOUBLE")
    got = running_scan(df, ["k"], "s", sums={"cs": F.col("x")}, maxes={"cm": F.col("x")},
                       previous={"px": F.col("x")}, last_before={"lb": F.when(F.col("x") > 1, F.col("x"))}, chunk_size=16)
    w = Window.partitionBy("k").orderBy("s")
    want = df.select(
        "k", "s",
        F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cs"),
        F.max("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cm"),
        F.lag("x").over(w).alias("px"),
        F.last(F.when(F.col("x") > 1, F.col("x")), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("lb"),
    )
    a = {(r["k"], r["s"]): r for r in got.collect()}
    for r in want.collect():
        g = a[(r["k"], r["s"])]
        assert g["cs"] == pytest.approx(r["cs"]) and g["cm"] == pytest.approx(r["cm"])
        assert g["px"] == r["px"] and g["lb"] == r["lb"]


def log(spark, capitals=None, pnls=None):
    n = len(capitals or pnls)
    capitals = capitals or [100.0] * n
    pnls = pnls or [0.0] * n
    return spark.createDataFrame(
        [(1, i + 1, T0 + timedelta(hours=i), "BUY", 1.0, 0.5, 0.0, 0.0, float(c), float(p)) for i, (c, p) in enumerate(zip(capitals, pnls))],
        "account BIGINT, seq BIGINT, ts TIMESTAMP_NTZ, action STRING, price DOUBLE, confidence DOUBLE, base_qty DOUBLE, "
        "cash DOUBLE, capital DOUBLE, pnl DOUBLE",
    )


def ctx(spark, rows, schema):
    return spark.createDataFrame(rows, schema)
