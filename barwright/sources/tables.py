"""Declared schemas of the landed tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwright.session import data_path, prepare

_MEMBER_SCORES = (
    "run_id BIGINT, model_version STRING, symbol STRING, ts TIMESTAMP, "
    "member STRING, pred INT, probs ARRAY<DOUBLE>, classes ARRAY<INT>"
)

SCHEMAS = {
    "instruments": "symbol STRING, base_asset STRING, quote_asset STRING, venue STRING, "
    "price_tick DOUBLE, qty_step DOUBLE, listed_at TIMESTAMP, status STRING",
    "tick_feed": "symbol STRING, ts TIMESTAMP, seq BIGINT, price DOUBLE, qty DOUBLE, side STRING, "
    "recv_ts TIMESTAMP",
    "bar_polls": "symbol STRING, poll_id BIGINT, timeframe STRING, fetched_at TIMESTAMP, "
    "bar ARRAY<DOUBLE>",
    "bot_accounts": "account BIGINT, symbol STRING, mode STRING, opened_at TIMESTAMP, "
    "opening_cash DOUBLE, opening_base_qty DOUBLE",
    "fill_events": "account BIGINT, symbol STRING, seq BIGINT, ts TIMESTAMP, action STRING, "
    "price DOUBLE, confidence DOUBLE, qty DOUBLE",
    "log_lines": "account BIGINT, line_no BIGINT, line STRING",
    "state_docs": "account BIGINT, written_at TIMESTAMP, doc STRING",
    "metric_docs": "account BIGINT, written_at TIMESTAMP, doc STRING",
    "balance_payloads": "account BIGINT, fetched_at TIMESTAMP, payload STRING",
    "member_scores": _MEMBER_SCORES,
    "bar_scores": _MEMBER_SCORES,
    "bot_bars": "account BIGINT, ts TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE",
    "signal_feed": "run_id BIGINT, symbol STRING, ts TIMESTAMP, scored_at TIMESTAMP, price DOUBLE, "
    "signal INT, decision STRING, confidence DOUBLE, volatility_ratio DOUBLE",
}


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its declared schema (no inference)."""
    prepare(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(data_path(data_dir, name))
