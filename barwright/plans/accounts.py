"""Account jobs: the ledger from fills, valuation, signal context and risk screening.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; whole
jobs write their tables under the session's work folder and return them read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright import config
from barwright.operators import asof, exits, risk
from barwright.operators import ledger as led
from barwright.operators import performance as perf
from barwright.plans.market import candles_of
from barwright.session import stored, table_path, write_table
from barwright.sources import sinks
from barwright.sources.tables import read_raw

CTX_KEYS = risk.KEYS


def fills_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return led.kept_fills(led.classify_fills(read_raw(spark, data_dir, "fill_events")))


def ledger_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger from the landed fills and accounts, materialized once per job."""
    accounts = read_raw(spark, data_dir, "bot_accounts")
    return stored(led.build_ledger(stored(fills_of(spark, data_dir)), accounts))


def write_ledger(spark: SparkSession, fill_events: DataFrame, accounts: DataFrame, out: str) -> DataFrame:
    """Write rejected fills to ``out/fills_quarantine`` and the ledger to ``out/ledger``.

    Both writes overwrite, so a rerun or restart gives the same ledger.
    """
    classified = led.classify_fills(fill_events)
    write_table(led.quarantined_fills(classified), f"{out}/fills_quarantine")
    return write_table(led.build_ledger(stored(led.kept_fills(classified)), accounts), f"{out}/ledger")


def ledger_build(spark, data_dir):
    fills = read_raw(spark, data_dir, "fill_events")
    accounts = read_raw(spark, data_dir, "bot_accounts")
    return write_ledger(spark, fills, accounts, table_path(spark, "accounts", data_dir)).select(*led.LEDGER_COLUMNS)


def _ledger_cols(spark, data_dir, cols):
    accounts = read_raw(spark, data_dir, "bot_accounts")
    return led.build_ledger(stored(fills_of(spark, data_dir)), accounts).select("account", "seq", *cols)


def running_balances(spark, data_dir):
    return _ledger_cols(spark, data_dir, ["base_qty", "cash", "capital"])


def entry_price(spark, data_dir):
    return _ledger_cols(spark, data_dir, ["entry_before", "entry_after"])


def realized_pnl(spark, data_dir):
    return _ledger_cols(spark, data_dir, ["trade_pnl", "trade_return", "pnl"])


def trade_counters(spark, data_dir):
    return _ledger_cols(spark, data_dir, ["total_trades", "winning_trades", "losing_trades"])


def win_loss_stats(spark, data_dir):
    return _ledger_cols(spark, data_dir, ["win_rate", "avg_win", "avg_loss"])


def daily_counters(spark, data_dir):
    return _ledger_cols(spark, data_dir, [F.to_date("ts").alias("day"), "daily_trades", "daily_start_capital"])


# -- valuation ---------------------------------------------------------------------


def mark_to_market(spark, data_dir, as_of: str = config.DEFAULT_AS_OF):
    accounts = read_raw(spark, data_dir, "bot_accounts")
    return asof.mark_to_market(ledger_of(spark, data_dir), accounts, candles_of(spark, data_dir), as_of)


def metrics_snapshot(spark, data_dir, as_of: str = config.DEFAULT_AS_OF):
    accounts = read_raw(spark, data_dir, "bot_accounts")
    ledger = ledger_of(spark, data_dir)
    marked = asof.mark_to_market(ledger, accounts, candles_of(spark, data_dir), as_of)
    return perf.metrics_snapshot(ledger, accounts, marked, as_of)


# -- signals and risk ----------------------------------------------------------------


def context_of(spark: SparkSession, data_dir: str) -> DataFrame:
    signals = read_raw(spark, data_dir, "signal_feed")
    accounts = read_raw(spark, data_dir, "bot_accounts")
    return asof.signal_context(signals, accounts, ledger_of(spark, data_dir))


def signal_context(spark, data_dir):
    return context_of(spark, data_dir).select(*asof.CONTEXT_COLUMNS)


def risk_gate(spark, data_dir, limits: risk.RiskLimits = risk.LIMITS):
    return risk.add_gate(context_of(spark, data_dir), limits).select(*CTX_KEYS, "can_trade", "reason")


def volatility_multiplier(spark, data_dir):
    return context_of(spark, data_dir).select(*CTX_KEYS, risk.multiplier().alias("mult"))


def exit_checks(spark, data_dir, limits: risk.RiskLimits = risk.LIMITS):
    stop, take = risk.exit_tests(limits.stop_loss_pct, limits.take_profit_pct)
    return context_of(spark, data_dir).select(*CTX_KEYS, stop.alias("stop_loss"), take.alias("take_profit"))


def exit_override(spark, data_dir, limits: risk.RiskLimits = risk.LIMITS):
    x = risk.add_exit_override(context_of(spark, data_dir), limits)
    return x.select(
        *CTX_KEYS,
        F.col("decision_after").alias("decision"),
        F.col("confidence_after").alias("confidence"),
        "exit_reason",
    )


def confidence_filter(spark, data_dir, limits: risk.RiskLimits = risk.LIMITS):
    x = risk.add_exit_override(context_of(spark, data_dir), limits)
    dec, conf = F.col("decision_after"), F.col("confidence_after")
    return x.where(risk.passes_confidence(dec, conf, limits.min_confidence)).select(
        *CTX_KEYS, dec.alias("decision"), conf.alias("confidence")
    )


def kelly_fraction(spark, data_dir):
    return context_of(spark, data_dir).select(*CTX_KEYS, risk.kelly(F.col("confidence")).alias("fraction"))


def confidence_fraction(spark, data_dir):
    return context_of(spark, data_dir).select(
        *CTX_KEYS, risk.confidence_fraction(F.col("confidence")).alias("fraction")
    )


def order_intents(spark, data_dir):
    x = risk.add_order_intents(context_of(spark, data_dir))
    return x.select(*CTX_KEYS, "action", "notional", "qty", F.col("order_reason").alias("reason"))


SCREEN_COLUMNS = [
    *CTX_KEYS, "can_trade", "gate_reason", "mult", "decision", "confidence", "action", "notional", "qty", "reason",
]


def screen_orders(signals: DataFrame, fill_events: DataFrame, accounts: DataFrame, out: str) -> DataFrame:
    """Proposed orders for every signal and same-symbol account, written to ``out``.

    Refused rows stay, with their gate reason; nothing is executed.
    """
    ledger = stored(led.build_ledger(stored(led.kept_fills(led.classify_fills(fill_events))), accounts))
    x = risk.add_order_intents(asof.signal_context(signals, accounts, ledger))
    orders = x.select(
        *CTX_KEYS,
        "can_trade",
        "gate_reason",
        risk.multiplier().alias("mult"),
        F.col("decision_after").alias("decision"),
        F.col("confidence_after").alias("confidence"),
        "action",
        "notional",
        "qty",
        F.col("order_reason").alias("reason"),
    )
    return write_table(orders, out)


def risk_screen(spark, data_dir):
    return screen_orders(
        read_raw(spark, data_dir, "signal_feed"),
        read_raw(spark, data_dir, "fill_events"),
        read_raw(spark, data_dir, "bot_accounts"),
        table_path(spark, "proposed_orders", data_dir),
    ).select(*SCREEN_COLUMNS)


# -- exports ----------------------------------------------------------------------------


def trade_log_export(spark, data_dir):
    """Write each account's ledger as the bot's trade-log CSV and return the rows written."""
    rows = sinks.rounded_trade_log(ledger_of(spark, data_dir))
    sinks.write_trade_logs(rows, table_path(spark, "trade_logs", data_dir))
    return rows.select(*sinks.EXPORT_COLUMNS)


STATE_COLUMNS = [
    "account", "daily_trades", "daily_start_capital", "last_trade_date", "total_trades", "winning_trades",
    "losing_trades", "entry_price", "total_pnl", "win_amounts", "loss_amounts",
]


def state_export(spark, data_dir):
    """Write each account's current state document, derived from its fills."""
    states = sinks.state_documents(ledger_of(spark, data_dir)).select(*STATE_COLUMNS)
    path = table_path(spark, "states", data_dir)
    sinks.write_json_documents(states, path)
    return spark.read.schema(states.schema).json(path).select(*STATE_COLUMNS)


METRICS_EXPORT_COLUMNS = [
    "account", "timestamp", "total_trades", "winning_trades", "losing_trades", "win_rate", "total_pnl",
    "current_capital", "roi", "avg_win", "avg_loss",
]


def metrics_export(spark, data_dir, as_of: str = config.DEFAULT_AS_OF):
    """Write each account's metrics snapshot document, stamped with ``as_of``."""
    snap = metrics_snapshot(spark, data_dir, as_of).withColumn("timestamp", F.to_timestamp(F.lit(as_of)))
    rows = snap.select(*METRICS_EXPORT_COLUMNS)
    docs_out = rows.withColumn("timestamp", F.date_format("timestamp", sinks.ISO_MICROS))
    path = table_path(spark, "metrics_docs", data_dir)
    sinks.write_json_documents(docs_out, path)
    return rows


def exit_sweep(spark, data_dir, stops=exits.STOPS, targets=exits.TARGETS):
    """When each pair of a stop loss and a take profit would have closed every bought position."""
    return exits.exit_sweep(ledger_of(spark, data_dir), read_raw(spark, data_dir, "bot_bars"), stops, targets)
