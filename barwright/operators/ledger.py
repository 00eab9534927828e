"""The ledger: per-fill balances, entry price, realized P&L and counters.

Fills have already happened; quantities and prices are input data.  Every
running quantity is a chunked scan per account (``barwright.functions.scan``),
so an account holding a large share of all fills is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright import config
from barwright.functions.columns import div, flag
from barwright.functions.scan import CHUNK, running_scan

FILL_COLUMNS = ["account", "symbol", "seq", "ts", "action", "price", "confidence", "qty"]
LEDGER_COLUMNS = [
    "account", "seq", "ts", "action", "price", "qty", "confidence",
    "base_qty", "cash", "capital", "entry_before", "entry_after",
    "trade_pnl", "trade_return", "pnl", "total_trades", "winning_trades", "losing_trades",
    "win_rate", "avg_win", "avg_loss", "daily_trades", "daily_start_capital",
]


def classify_fills(fills: DataFrame) -> DataFrame:
    """Fills with the action trimmed and upper-cased and a ``reject_reason``."""
    f = fills.withColumn("action", F.upper(F.trim("action")))
    reason = (
        F.when(~F.col("action").isin("BUY", "SELL") | F.col("action").isNull(), F.lit("unknown_action"))
        .when(F.col("price").isNull() | F.isnan("price"), F.lit("missing_price"))
    )
    return f.withColumn("reject_reason", reason)


def kept_fills(classified: DataFrame) -> DataFrame:
    """Valid fills; re-delivered copies of (account, seq) count once."""
    return (
        classified.where(F.col("reject_reason").isNull())
        .dropDuplicates(["account", "seq"])
        .select(*FILL_COLUMNS)
    )


def quarantined_fills(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reject_reason").isNotNull()).select(*FILL_COLUMNS, "reject_reason")


def build_ledger(fills: DataFrame, accounts: DataFrame, chunk_size: int = CHUNK) -> DataFrame:
    """Derive every ledger column for kept fills, in seq order per account.

    Balances start from the account's opening cash and base quantity; a buy adds
    quantity and spends ``qty * price``, a sell does the reverse, no fee.  The
    entry price is the latest buy's price, cleared by a sell, and a sell with a
    positive entry realizes ``(price - entry) * qty``.  Every fill counts as a
    trade; win rate divides by all fills.  Daily counts reset each UTC day.
    """
    opening = accounts.select("account", "opening_cash", "opening_base_qty")
    buy = F.col("action") == "BUY"
    sell = F.col("action") == "SELL"
    f = fills.join(opening, "account", "left").withColumn("entry_after", F.when(buy, F.col("price")))
    f = running_scan(f, ["account"], "seq", previous={"entry_before": F.col("entry_after")}, chunk_size=chunk_size)

    closes = sell & (F.col("entry_before") > 0)
    f = f.withColumn("trade_pnl", F.when(closes, (F.col("price") - F.col("entry_before")) * F.col("qty")))
    f = f.withColumn("trade_return", F.when(closes, F.col("price") / F.col("entry_before") - 1))
    win = F.col("trade_pnl") > 0
    loss = F.col("trade_pnl") <= 0
    f = running_scan(
        f,
        ["account"],
        "seq",
        sums={
            "_d_qty": F.when(buy, F.col("qty")).otherwise(-F.col("qty")),
            "_d_cash": F.when(buy, -F.col("qty") * F.col("price")).otherwise(F.col("qty") * F.col("price")),
            "pnl": F.coalesce(F.col("trade_pnl"), F.lit(0.0)),
            "total_trades": F.lit(1),
            "winning_trades": flag(win),
            "losing_trades": flag(loss),
            "_win_sum": F.when(win, F.col("trade_return")),
            "_loss_sum": F.when(loss, F.col("trade_return")),
        },
        chunk_size=chunk_size,
    )
    f = f.withColumn("_day", F.to_date("ts"))
    f = running_scan(f, ["account", "_day"], "seq", sums={"daily_trades": F.lit(1)}, chunk_size=chunk_size)

    base_qty = F.col("opening_base_qty") + F.col("_d_qty")
    cash = F.col("opening_cash") + F.col("_d_cash")
    return f.select(
        "account", "seq", "ts", "action", "price", "qty", "confidence",
        base_qty.alias("base_qty"),
        cash.alias("cash"),
        (cash + base_qty * F.col("price")).alias("capital"),
        "entry_before", "entry_after", "trade_pnl", "trade_return",
        F.col("pnl").cast("double").alias("pnl"),
        F.col("total_trades").cast("long").alias("total_trades"),
        F.col("winning_trades").cast("long").alias("winning_trades"),
        F.col("losing_trades").cast("long").alias("losing_trades"),
        div(F.col("winning_trades").cast("double"), F.col("total_trades").cast("double")).alias("win_rate"),
        F.coalesce(div(F.col("_win_sum"), F.col("winning_trades").cast("double")), F.lit(config.DEFAULT_AVG_WIN)).alias("avg_win"),
        F.coalesce(F.abs(div(F.col("_loss_sum"), F.col("losing_trades").cast("double"))), F.lit(config.DEFAULT_AVG_LOSS)).alias("avg_loss"),
        F.col("daily_trades").cast("long").alias("daily_trades"),
        F.col("opening_cash").alias("daily_start_capital"),
    )


def last_row(ledger: DataFrame, columns: list[str], key: str = "account", order: str = "seq") -> DataFrame:
    """Each key's row with the highest ``order``, as one partial aggregate (no sort of the group)."""
    row = F.struct(*[F.col(c) for c in columns])
    return ledger.groupBy(key).agg(F.max_by(row, order).alias("_last")).select(key, "_last.*")
