"""When protective exits would have closed each position, over the price history that followed.

Every bar lies between two fills of its account, so it is watched for one buy at
most.  Bars look up that buy in one chunked scan and are then reduced to the first
bar beyond each level.  No buy is paired with bars outside its own stretch, and a
busy account's bars and fills are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.functions.scan import running_scan
from barwright.operators.asof import ASOF_CHUNK

STOPS = (2.5, 5.0, 10.0)
TARGETS = (5.0, 10.0, 20.0)
BAR_US = 5 * 60 * 1_000_000


def valid_bars(bars: DataFrame) -> DataFrame:
    """Bars with a close; copies of (account, ts) count once."""
    return bars.where(F.col("close").isNotNull() & ~F.isnan("close")).dropDuplicates(["account", "ts"])


def watched_bars(ledger: DataFrame, bars: DataFrame) -> DataFrame:
    """Each bar that ran while a bought position was held untouched, with its buy and the fill that ended the stretch."""
    fills = ledger.select("account", "seq", "ts", "action", "price", "base_qty", "trade_pnl", (-F.col("seq")).alias("_back"))
    after = F.struct("ts", "action", "trade_pnl")
    fills = running_scan(fills, ["account"], "_back", previous={"next": after})
    held = F.struct("seq", "action", "price", "base_qty", "next")
    rows = fills.select("account", "seq", (2 * F.unix_micros("ts")).alias("_at"), held.alias("_fill"))
    rows = rows.unionByName(
        valid_bars(bars).select("account", (2 * F.unix_micros("ts") + 1).alias("_at"), F.unix_micros("ts").alias("start"), "close"),
        allowMissingColumns=True,
    )
    seen = running_scan(rows, ["account"], "_at", last_before={"buy": F.col("_fill")}, chunk_size=ASOF_CHUNK, tiebreak=["seq"])
    end = F.col("start") + F.lit(BAR_US)
    untouched = F.col("buy.next").isNull() | (end <= F.unix_micros("buy.next.ts"))
    bought = (F.col("buy.action") == "BUY") & (F.col("buy.price") > 0)
    return seen.where(F.col("start").isNotNull() & bought & untouched).select("account", "buy", end.alias("end"), "close")


def exit_sweep(ledger: DataFrame, bars: DataFrame, stops: Sequence[float] = STOPS, targets: Sequence[float] = TARGETS) -> DataFrame:
    """First exit of every watched buy under every pair of a stop loss and a take profit, in percent.

    The earlier of the first bar at or below the stop and the first at or above the
    target closes the position, so one level of each kind needs one aggregate and
    the pairs none.
    """
    change = (F.col("close") / F.col("buy.price") - 1) * 100
    bar = F.struct(F.col("end").alias("at"), F.col("close").alias("price"))
    crossed = {f"_stop{k}": change <= -s for k, s in enumerate(stops)} | {f"_target{k}": change >= t for k, t in enumerate(targets)}
    first = watched_bars(ledger, bars).groupBy("account", F.col("buy.seq").alias("seq")).agg(
        F.first("buy").alias("buy"), *[F.min(F.when(hit, bar)).alias(name) for name, hit in crossed.items()]
    )

    def outcome(i: int, stop: float, j: int, target: float):
        s, t = F.col(f"_stop{i}"), F.col(f"_target{j}")
        stopped = s.isNotNull() & (t.isNull() | (s["at"] < t["at"]))
        reason = F.when(stopped, "stop_loss").when(t.isNotNull(), "take_profit")
        return F.struct(F.lit(stop).alias("stop_pct"), F.lit(target).alias("target_pct"), reason.alias("exit_reason"), F.when(stopped, s).otherwise(t).alias("exit"))

    pairs = [outcome(i, float(s), j, float(t)) for i, s in enumerate(stops) for j, t in enumerate(targets)]
    rows = first.select("account", "seq", "buy", F.explode(F.array(*pairs)).alias("o"))
    return rows.select(
        "o.stop_pct", "o.target_pct", "account", "seq", "o.exit_reason",
        F.timestamp_micros("o.exit.at").alias("exit_ts"),
        F.col("o.exit.price").alias("exit_price"),
        ((F.col("o.exit.price") - F.col("buy.price")) * F.col("buy.base_qty")).alias("exit_pnl"),
        F.when(F.col("buy.next.action") == "SELL", F.col("buy.next.trade_pnl")).alias("actual_pnl"),
    )
