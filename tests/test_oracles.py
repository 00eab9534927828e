"""Each query with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import duckdb
import pytest

from barwright.plans import accounts, market, models, oracles, reports
from tests.compare import assert_same_rows

TABLES = [
    "instruments", "tick_feed", "bar_polls", "bot_accounts", "fill_events", "log_lines",
    "member_scores", "signal_feed", "metric_docs", "state_docs", "balance_payloads",
    "bar_scores", "bot_bars",
]
KEYS = {
    "candle_ingest": ["symbol", "ts"], "tick_cleanse": ["symbol", "seq"], "tick_candles": ["symbol", "ts"],
    "sharpe_ratio": ["account"], "max_drawdown": ["account"], "streaks": ["account"],
    "best_worst_trade": ["account"], "hourly_stats": ["account", "hour"], "recent_trades": ["account", "seq"],
    "majority_vote": ["run_id", "symbol", "ts"], "trade_log_ingest": ["account", "seq"],
    "recent_performance": ["account", "days"], "health_findings": ["account", "check"],
    "metric_grades": ["account", "metric"], "class_distribution": ["signal"], "label_encode": ["symbol", "ts"],
    "retrain_windows": ["cutoff", "symbol", "ts"], "exit_sweep": ["stop_pct", "target_pct", "account", "seq"],
    "model_scorecard": ["run_id", "voter", "label"],
}
MODULES = (market, accounts, reports, models)
# Means rounded to cents may differ by one cent on an exact decimal tie.
TOLERANCE = {"hourly_stats": 0.0100001, "trade_log_export": 0.0100001}


def _keys(cols):
    for cand in (["run_id", "symbol", "ts", "account"], ["run_id", "symbol", "ts"], ["account", "seq"],
                 ["account", "days"], ["symbol", "ts"], ["run_id"], ["account"]):
        if all(c in cols for c in cand):
            return cand
    raise KeyError(cols)


def _query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    d = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return d, con


@pytest.mark.parametrize("name", sorted(oracles.ORACLE_SQL))
def test_matches_reference_sql(spark, tables, name):
    d, con = tables
    expected = con.execute(oracles.ORACLE_SQL[name]).df()
    actual = _query(name)(spark, d).toPandas()
    keys = KEYS.get(name) or _keys(actual.columns)
    assert_same_rows(actual, expected, keys, TOLERANCE.get(name, 1e-6))
