"""Saved bot files landed as text: trade-log CSV lines, state and metrics JSON,
and raw exchange balance payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwright import config
from barwright.functions.columns import nan_to_null
from barwright.functions.scan import rank_within

TRADE_LOG_COLUMNS = ["account", "seq", "ts", "action", "price", "confidence", "base_qty", "cash", "capital", "pnl"]
_TIME_RE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_NUMERIC = ["price", "confidence", "base_qty", "cash", "capital", "pnl"]


def latest_doc(docs: DataFrame, time_col: str, text_col: str, key: str = "account") -> DataFrame:
    """Each key's document with the latest time (ties: the greater text), as a partial aggregate."""
    order = F.struct(F.col(time_col), F.col(text_col))
    return docs.groupBy(key).agg(F.max_by(order, order).alias("_d")).select(key, f"_d.{time_col}", f"_d.{text_col}")


# Bare non-finite number tokens (outside strings), which the saved files may hold.
_NON_FINITE = r'(?<![\w"])(-?Infinity|NaN)(?![\w"])'


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object.

    Bare ``NaN`` and ``Infinity`` numbers are accepted, as the files' writer
    emits them; a document cut short, empty, ``null`` or not an object is not.
    """
    t = F.trim(text)
    numeric = F.regexp_replace(t, _NON_FINITE, "0")
    return F.coalesce(t.startswith("{") & t.endswith("}") & F.json_object_keys(numeric).isNotNull(), F.lit(False))


# -- trade log ------------------------------------------------------------------


def classify_log_lines(lines: DataFrame) -> DataFrame:
    """Typed fields of trade-log lines with a ``reject_reason``; empty and header lines are skipped."""
    text = F.trim(F.regexp_replace("line", "\r$", ""))
    t = lines.withColumn("_text", text).where((F.col("_text") != "") & (F.col("_text") != config.TRADE_LOG_HEADER))
    t = t.withColumn("_f", F.split("_text", ",", -1))

    def field(i: int) -> Column:
        return F.try_element_at(F.col("_f"), F.lit(i))

    stamp = field(1)
    ts = F.when(stamp.rlike(_TIME_RE), F.regexp_replace(stamp, " ", "T").try_cast("timestamp_ntz"))
    cols = [ts.alias("ts"), F.upper(F.trim(field(2))).alias("action")]
    cols += [field(i + 3).try_cast("double").alias(name) for i, name in enumerate(_NUMERIC)]
    t = t.select("account", "line_no", "line", F.size("_f").alias("_n"), *cols)
    finite = [F.col(n).isNotNull() & ~F.isnan(n) & (F.abs(n) != float("inf")) for n in _NUMERIC]
    all_finite = finite[0]
    for cond in finite[1:]:
        all_finite = all_finite & cond
    reason = (
        F.when(F.col("_n") != 8, F.lit("field_count"))
        .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
        .when(~F.col("action").isin("BUY", "SELL"), F.lit("bad_action"))
        .when(~all_finite, F.lit("bad_number"))
    )
    return t.withColumn("reject_reason", reason)


def trade_log(classified: DataFrame) -> DataFrame:
    """Valid lines as typed rows; ``seq`` ranks line numbers among an account's valid lines."""
    valid = classified.where(F.col("reject_reason").isNull())
    return rank_within(valid, ["account"], "line_no", "seq").select(*TRADE_LOG_COLUMNS)


def quarantined_log_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reject_reason").isNotNull()).select("account", "line_no", "line", "reject_reason")


# -- state documents ---------------------------------------------------------------

_STATE_SCHEMA = (
    "daily_trades DOUBLE, daily_start_capital DOUBLE, last_trade_date STRING, total_trades DOUBLE, "
    "winning_trades DOUBLE, losing_trades DOUBLE, entry_price DOUBLE, total_pnl DOUBLE, "
    "win_amounts ARRAY<DOUBLE>, loss_amounts ARRAY<DOUBLE>"
)


def _count_field(c: Column) -> Column:
    return F.coalesce(nan_to_null(c).try_cast("long"), F.lit(0).cast("long"))


def parse_state(latest: DataFrame) -> DataFrame:
    """Typed state fields with the bot's defaults for missing, null or NaN values.

    A document that is empty or not a JSON object reads as ``{}`` and is
    flagged ``corrupt``; its last trade date defaults to the UTC day it was written.
    """
    ok = is_json_object(F.col("doc"))
    parsed = F.from_json(F.when(ok, F.col("doc")).otherwise(F.lit("{}")), _STATE_SCHEMA, {"allowNonNumericNumbers": "true"})
    s = latest.withColumn("_s", parsed).withColumn("corrupt", F.coalesce(~ok, F.lit(False)))
    st = F.col("_s")
    empty = F.array().cast("array<double>")
    return s.select(
        "account",
        "written_at",
        _count_field(st["daily_trades"]).alias("daily_trades"),
        F.coalesce(nan_to_null(st["daily_start_capital"]), F.lit(config.LIMITS.initial_capital)).alias("daily_start_capital"),
        F.coalesce(st["last_trade_date"].try_cast("date"), F.to_date("written_at")).alias("last_trade_date"),
        _count_field(st["total_trades"]).alias("total_trades"),
        _count_field(st["winning_trades"]).alias("winning_trades"),
        _count_field(st["losing_trades"]).alias("losing_trades"),
        nan_to_null(st["entry_price"]).alias("entry_price"),
        F.coalesce(nan_to_null(st["total_pnl"]), F.lit(0.0)).alias("total_pnl"),
        F.coalesce(st["win_amounts"], empty).alias("win_amounts"),
        F.coalesce(st["loss_amounts"], empty).alias("loss_amounts"),
        "corrupt",
    )


def account_states(docs: DataFrame, accounts: DataFrame) -> DataFrame:
    """One state per account: its latest document, or all defaults without one."""
    parsed = parse_state(latest_doc(docs, "written_at", "doc"))
    empty = F.array().cast("array<double>")
    joined = accounts.select("account").join(parsed, "account", "left")
    has = F.col("corrupt").isNotNull()
    return joined.select(
        "account",
        "written_at",
        F.coalesce("daily_trades", F.lit(0).cast("long")).alias("daily_trades"),
        F.coalesce("daily_start_capital", F.lit(config.LIMITS.initial_capital)).alias("daily_start_capital"),
        "last_trade_date",
        F.coalesce("total_trades", F.lit(0).cast("long")).alias("total_trades"),
        F.coalesce("winning_trades", F.lit(0).cast("long")).alias("winning_trades"),
        F.coalesce("losing_trades", F.lit(0).cast("long")).alias("losing_trades"),
        "entry_price",
        F.coalesce("total_pnl", F.lit(0.0)).alias("total_pnl"),
        F.coalesce("win_amounts", empty).alias("win_amounts"),
        F.coalesce("loss_amounts", empty).alias("loss_amounts"),
        F.when(has, F.col("corrupt")).otherwise(F.lit(False)).alias("corrupt"),
    )


# -- metrics documents ----------------------------------------------------------------

_METRICS_SCHEMA = (
    "timestamp STRING, total_trades DOUBLE, winning_trades DOUBLE, losing_trades DOUBLE, win_rate DOUBLE, "
    "total_pnl DOUBLE, current_capital DOUBLE, roi DOUBLE, avg_win DOUBLE, avg_loss DOUBLE"
)


def account_metrics(docs: DataFrame) -> DataFrame:
    """Each account's latest metrics snapshot; an unreadable latest document means no row."""
    latest = latest_doc(docs, "written_at", "doc").where(is_json_object(F.col("doc")))
    m = latest.withColumn("_m", F.from_json("doc", _METRICS_SCHEMA, {"allowNonNumericNumbers": "true"}))
    counts = [m["_m"][c].try_cast("long").alias(c) for c in ("total_trades", "winning_trades", "losing_trades")]
    numbers = [m["_m"][c].alias(c) for c in ("win_rate", "total_pnl", "current_capital", "roi", "avg_win", "avg_loss")]
    stamp = F.regexp_replace(m["_m"]["timestamp"], " ", "T").try_cast("timestamp_ntz")
    return m.select("account", "written_at", stamp.alias("timestamp"), *counts, *numbers)


def unreadable_metric_docs(docs: DataFrame) -> DataFrame:
    return docs.where(~is_json_object(F.col("doc"))).select("account", "written_at", "doc")


# -- balance payloads ----------------------------------------------------------------


def free_amount(asset: Column) -> Column:
    """The ``free`` amount of an asset in the payload; 0 when absent or malformed."""
    path = F.concat(F.lit("$['"), asset, F.lit("'].free"))
    value = F.call_function("get_json_object", F.col("payload"), path)
    number = nan_to_null(value.try_cast("double"))
    return F.when(is_json_object(F.col("payload")), F.coalesce(number, F.lit(0.0))).otherwise(F.lit(0.0))


def account_balances(payloads: DataFrame, accounts: DataFrame, instruments: DataFrame) -> DataFrame:
    """Free base and quote amounts from each account's latest balance payload.

    Asset codes come from the account's instrument; the instruments table is a
    small reference table and is broadcast.
    """
    latest = latest_doc(payloads, "fetched_at", "payload")
    assets = accounts.select("account", "symbol").join(
        F.broadcast(instruments.select("symbol", "base_asset", "quote_asset")), "symbol", "left"
    )
    j = latest.join(assets, "account", "left")
    return j.select(
        "account",
        "fetched_at",
        free_amount(F.col("base_asset")).alias("base_qty"),
        free_amount(F.col("quote_asset")).alias("cash"),
    )
