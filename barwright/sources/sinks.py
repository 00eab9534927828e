"""Writers for the bot's own file formats: trade-log CSV, state and metrics JSON.

Every writer overwrites its target, so a rerun replaces rather than appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Decimal places the bot writes for each trade-log money and quantity column.
TRADE_LOG_ROUNDING = {"price": 2, "confidence": 3, "base_qty": 8, "cash": 2, "capital": 2, "pnl": 2}
EXPORT_COLUMNS = ["account", "seq", "ts", "action", "price", "confidence", "base_qty", "cash", "capital", "pnl"]


def rounded_trade_log(ledger: DataFrame) -> DataFrame:
    """Ledger rows rounded as the trade log stores them (half away from zero)."""
    return ledger.select(
        "account", "seq", "ts", "action",
        *[F.round(F.col(c), p).alias(c) for c, p in TRADE_LOG_ROUNDING.items()],
    )


def write_trade_logs(rows: DataFrame, path: str) -> None:
    """One headed CSV file per account, lines in seq order.

    The bot keeps a single file per account, so one task writes all of an
    account's lines; accounts are spread over the tasks.
    """
    out = rows.repartition("account").sortWithinPartitions("account", "seq")
    out.select(
        "account",
        F.date_format("ts", ISO_MICROS).alias("timestamp"),
        "action",
        "price",
        "confidence",
        F.col("base_qty").alias("btc"),
        F.col("cash").alias("usdt"),
        "capital",
        "pnl",
    ).write.mode("overwrite").partitionBy("account").option("header", True).csv(path)


def state_documents(ledger: DataFrame) -> DataFrame:
    """Each account's ten-field state after its last fill.

    The win and loss lists hold the fractional return of each winning and
    losing sell in seq order, as the saved state does.
    """
    last = ledger.groupBy("account").agg(
        F.max_by(
            F.struct(
                "daily_trades", "daily_start_capital", F.to_date("ts").alias("last_trade_date"),
                "total_trades", "winning_trades", "losing_trades", F.col("entry_after").alias("entry_price"),
                F.col("pnl").alias("total_pnl"),
            ),
            "seq",
        ).alias("s"),
        F.sort_array(F.collect_list(F.when(F.col("trade_pnl") > 0, F.struct("seq", "trade_return")))).alias("_w"),
        F.sort_array(F.collect_list(F.when(F.col("trade_pnl") <= 0, F.struct("seq", "trade_return")))).alias("_l"),
    )
    return last.select(
        "account",
        "s.*",
        F.transform("_w", lambda x: x["trade_return"]).alias("win_amounts"),
        F.transform("_l", lambda x: x["trade_return"]).alias("loss_amounts"),
    )


def write_json_documents(docs: DataFrame, path: str) -> None:
    """One JSON document per account (``account=<id>`` folders), replacing earlier ones."""
    docs.repartition("account").write.mode("overwrite").partitionBy("account").option(
        "ignoreNullFields", False
    ).json(path)


def read_json_documents(spark, path: str) -> DataFrame:
    """Documents written by ``write_json_documents`` as (account, doc) text rows."""
    return spark.read.text(path).select(F.col("account").cast("long"), F.col("value").alias("doc"))
