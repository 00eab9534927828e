"""Saved-file ingests on hand-made documents, and writer/reader round trips."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from barwright.operators import ledger as led
from barwright.plans import accounts
from barwright.sources import docs, sinks

T = datetime(2024, 3, 5, 12, 0)


def _accounts(spark, ids):
    return spark.createDataFrame(
        [(i, "AAA/ZUSD", "paper", T, 10000.0, 0.0) for i in ids],
        "account BIGINT, symbol STRING, mode STRING, opened_at TIMESTAMP, opening_cash DOUBLE, opening_base_qty DOUBLE",
    )


def test_state_defaults_and_corrupt_documents(spark):
    # made-up state documents: a NaN field, a cut-short file, an empty file and a complete one
    rows = [
        (1, T, '{"daily_trades": NaN, "total_trades": 4, "entry_price": null, "win_amounts": [0.1, 0.2]}'),
        (2, T, '{"daily_trades": 3, "total_trades": 9'),
        (3, T, ""),
        (4, T, '{"daily_trades": 2, "daily_start_capital": 9000.0, "last_trade_date": "2024-03-01", "total_trades": 7,'
               ' "winning_trades": 2, "losing_trades": 3, "entry_price": 101.5, "total_pnl": -5.5,'
               ' "win_amounts": [0.3], "loss_amounts": [-0.1, 0.0]}'),
        (4, datetime(2024, 3, 1), '{"total_trades": 1}'),
    ]
    d = spark.createDataFrame(rows, "account BIGINT, written_at TIMESTAMP, doc STRING")
    out = {r["account"]: r for r in docs.account_states(d, _accounts(spark, [1, 2, 3, 4, 5])).collect()}
    a = out[1]
    assert a["daily_trades"] == 0 and a["total_trades"] == 4 and a["entry_price"] is None
    assert a["win_amounts"] == [0.1, 0.2] and a["loss_amounts"] == [] and not a["corrupt"]
    assert str(a["last_trade_date"]) == "2024-03-05" and a["daily_start_capital"] == 10000.0
    assert out[2]["corrupt"] and out[2]["total_trades"] == 0
    assert out[3]["corrupt"] and out[3]["daily_trades"] == 0
    b = out[4]
    assert (b["daily_trades"], b["total_trades"], b["winning_trades"], b["losing_trades"]) == (2, 7, 2, 3)
    assert b["entry_price"] == 101.5 and b["loss_amounts"] == [-0.1, 0.0] and str(b["last_trade_date"]) == "2024-03-01"
    c = out[5]
    assert c["written_at"] is None and c["last_trade_date"] is None and not c["corrupt"] and c["total_trades"] == 0


def test_metrics_latest_document_only(spark):
    # made-up metrics snapshots; the latest one of account 2 is cut short
    rows = [
        (1, T, '{"timestamp": "2024-03-05T12:00:00.5", "total_trades": 10, "win_rate": 0.4, "roi": -3.5}'),
        (2, datetime(2024, 3, 1), '{"timestamp": "2024-03-01T00:00:00", "total_trades": 3}'),
        (2, T, '{"timestamp": "2024-03-05T12:00:00", "total_'),
    ]
    d = spark.createDataFrame(rows, "account BIGINT, written_at TIMESTAMP, doc STRING")
    out = docs.account_metrics(d).collect()
    assert [r["account"] for r in out] == [1]
    r = out[0]
    assert r["total_trades"] == 10 and r["win_rate"] == 0.4 and r["roi"] == -3.5 and r["avg_win"] is None
    assert r["timestamp"] == datetime(2024, 3, 5, 12, 0, 0, 500000)


def test_balance_amounts(spark):
    inst = spark.createDataFrame([("AAA/ZUSD", "AAA", "ZUSD")], "symbol STRING, base_asset STRING, quote_asset STRING")
    # made-up exchange balance payloads
    rows = [
        (1, T, '{"AAA": {"free": 1.5, "used": 0}, "ZUSD": {"free": "250.25"}}'),
        (2, T, '{"AAA": 3, "ZUSD": {"free": null}}'),
        (3, T, '{"aaa": {"free": 9}, "ZUSD": {"free": "n/a"}}'),
        (4, T, "null"),
        (5, T, '{"AAA": {"free": 2.0}, "ZUSD": {"fr'),
    ]
    d = spark.createDataFrame(rows, "account BIGINT, fetched_at TIMESTAMP, payload STRING")
    out = {r["account"]: (r["base_qty"], r["cash"]) for r in docs.account_balances(d, _accounts(spark, range(1, 6)), inst).collect()}
    assert out == {1: (1.5, 250.25), 2: (0.0, 0.0), 3: (0.0, 0.0), 4: (0.0, 0.0), 5: (0.0, 0.0)}


def test_trade_log_lines(spark):
    # made-up trade-log lines: header, CR ending, space separator, nan field, cut line, repeated header
    lines = [
        "timestamp,action,price,confidence,btc,usdt,capital,pnl",
        "2024-02-01T18:05:49.350823,BUY,752.33,0.392,5.65749657,5743.7,10000.0,0.0\r",
        "2024-02-02 10:00:00, sell ,760.0,0.5,0.0,10043.0,10043.0,43.0",
        "2024-02-03T10:00:00,BUY,nan,0.5,0.0,1.0,1.0,0.0",
        "2024-02-03T10:00:00,BUY,7",
        "",
        "timestamp,action,price,confidence,btc,usdt,capital,pnl",
        "2024-02-04T11:00:00,BUY,1.0,0.1,1.0,1.0,2.0,43.0",
    ]
    d = spark.createDataFrame([(7, i + 1, s) for i, s in enumerate(lines)], "account BIGINT, line_no BIGINT, line STRING")
    c = docs.classify_log_lines(d)
    log = docs.trade_log(c).orderBy("seq").collect()
    assert [r["seq"] for r in log] == [1, 2, 3]
    assert [r["action"] for r in log] == ["BUY", "SELL", "BUY"]
    assert log[1]["ts"] == datetime(2024, 2, 2, 10, 0)
    assert sorted(r["line_no"] for r in docs.quarantined_log_lines(c).collect()) == [4, 5]


def test_state_export_round_trip(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    ledger = accounts.ledger_of(spark, data)
    states = sinks.state_documents(ledger)
    path = tempfile.mkdtemp(prefix="states-") + "/docs"
    sinks.write_json_documents(states.select(*accounts.STATE_COLUMNS), path)
    text = sinks.read_json_documents(spark, path).withColumn("written_at", F.lit(T).cast("timestamp"))
    back = docs.account_states(text, states.select("account"))
    cols = [c for c in accounts.STATE_COLUMNS if c != "account"]
    a = states.select("account", *cols)
    b = back.select("account", *cols)
    assert not back.where("corrupt").count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_trade_log_export_round_trip(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    rows = sinks.rounded_trade_log(accounts.ledger_of(spark, data))
    path = tempfile.mkdtemp(prefix="logs-") + "/csv"
    sinks.write_trade_logs(rows, path)
    sinks.write_trade_logs(rows, path)
    text = spark.read.text(path).select(F.col("account").cast("long"), F.col("value").alias("line"))
    text = text.withColumn("line_no", F.monotonically_increasing_id())
    classified = docs.classify_log_lines(text)
    back = docs.trade_log(classified)
    # A NULL confidence is written as an empty field, which the reader rejects as not a number.
    assert back.count() == rows.where(F.col("confidence").isNotNull()).count()
    assert docs.quarantined_log_lines(classified).count() == rows.where(F.col("confidence").isNull()).count()
    rows = rows.where(F.col("confidence").isNotNull())
    a = rows.select("account", "price", "capital", "pnl").groupBy("account").agg(F.round(F.sum("capital"), 6), F.round(F.sum("pnl"), 6))
    b = back.select("account", "price", "capital", "pnl").groupBy("account").agg(F.round(F.sum("capital"), 6), F.round(F.sum("pnl"), 6))
    assert a.exceptAll(b).count() == 0


def test_metrics_export_round_trip(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    rows = accounts.metrics_export(spark, data)
    from barwright.session import table_path

    text = sinks.read_json_documents(spark, table_path(spark, "metrics_docs", data)).withColumn("written_at", F.lit(T).cast("timestamp"))
    back = docs.account_metrics(text)
    cols = ["total_trades", "winning_trades", "losing_trades", "win_rate", "total_pnl", "current_capital", "roi", "avg_win", "avg_loss"]
    assert rows.select("account", *cols).exceptAll(back.select("account", *cols)).count() == 0
    assert back.count() == rows.count()


@pytest.mark.parametrize("name", ["fill_events"])
def test_fill_quarantine(spark, data_root, name):
    raw = spark.read.parquet(os.path.join(data_root, "odd", f"{name}.parquet"))
    c = led.classify_fills(raw)
    kept = led.kept_fills(c)
    assert kept.groupBy("account", "seq").count().where("count > 1").count() == 0
    assert led.quarantined_fills(c).where(F.col("action").isin("BUY", "SELL") & F.col("price").isNotNull()).count() == 0


def _state_by_hand(docs_pdf, accounts_pdf):
    """Latest document per account parsed with Python's json, defaults applied field by field."""
    import json
    import math

    out = {}
    latest = {}
    for r in docs_pdf.itertuples():
        key = (r.written_at, r.doc)
        if r.account not in latest or key > latest[r.account]:
            latest[r.account] = key
    for acct in accounts_pdf["account"]:
        if acct not in latest:
            out[acct] = (None, 0, 10000.0, None, 0, 0, 0, None, 0.0, [], [], False)
            continue
        written, text = latest[acct]
        try:
            doc = json.loads(text)
            corrupt = not isinstance(doc, dict)
        except ValueError:
            doc, corrupt = {}, True
        if corrupt:
            doc = {}

        def val(k):
            v = doc.get(k)
            return None if v is None or (isinstance(v, float) and math.isnan(v)) else v

        day = val("last_trade_date") or written.strftime("%Y-%m-%d")
        out[acct] = (
            written, int(val("daily_trades") or 0), float(val("daily_start_capital") if val("daily_start_capital") is not None else 10000.0),
            day, int(val("total_trades") or 0), int(val("winning_trades") or 0), int(val("losing_trades") or 0),
            val("entry_price"), float(val("total_pnl") or 0.0), list(val("win_amounts") or []), list(val("loss_amounts") or []),
            corrupt,
        )
    return out


def test_state_ingest_equals_python_parse(spark, data_root):
    d = os.path.join(data_root, "odd")
    docs_df = spark.read.parquet(f"{d}/state_docs.parquet")
    accts = spark.read.parquet(f"{d}/bot_accounts.parquet")
    want = _state_by_hand(docs_df.toPandas(), accts.select("account").toPandas())
    got = docs.account_states(docs_df, accts).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[r["account"]]
        assert r["corrupt"] == w[11], r["account"]
        assert (r["daily_trades"], r["total_trades"], r["winning_trades"], r["losing_trades"]) == (w[1], w[4], w[5], w[6])
        assert r["daily_start_capital"] == pytest.approx(w[2]) and r["total_pnl"] == pytest.approx(w[8])
        assert (r["entry_price"] is None) == (w[7] is None)
        assert (None if r["last_trade_date"] is None else str(r["last_trade_date"])) == w[3]
        assert r["win_amounts"] == pytest.approx(w[9]) and r["loss_amounts"] == pytest.approx(w[10])
