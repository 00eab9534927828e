"""Running account totals in Spark's state store.

An account's fills are kept in blocks of consecutive sequence numbers, each with
the totals in force ahead of its first fill.  New fills read and write only the
newest block; a fill that arrives late replays its own block and the later ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from barwright import config
from barwright.functions.columns import div

#: Sequence numbers in one block.
BLOCK = 256
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class Totals(NamedTuple):
    """What an account's fills so far add up to; ``entry`` is the price of a buy that was the last fill."""

    qty: float = 0.0
    cash: float = 0.0
    entry: float | None = None
    pnl: float = 0.0
    trades: int = 0
    wins: int = 0
    losses: int = 0
    win_sum: float = 0.0
    loss_sum: float = 0.0
    day: int | None = None
    day_trades: int = 0


TOTALS = (
    "qty double, cash double, entry double, pnl double, trades long, wins long, losses long, "
    "win_sum double, loss_sum double, day long, day_trades long"
)
FILLS = "seqs array<long>, days array<long>, buys array<boolean>, prices array<double>, qtys array<double>, times array<long>"
RESULT = f"account long, seq long, micros long, price double, {TOTALS}"


def after_fill(t: Totals, day: int, buy: bool, price: float, qty: float | None, _micros: int) -> Totals:
    """Totals after one more fill, by the rules of ``operators.ledger``."""
    traded = qty or 0.0
    sign = 1.0 if buy else -1.0
    pnl, wins, losses, win_sum, loss_sum = t.pnl, t.wins, t.losses, t.win_sum, t.loss_sum
    if not buy and qty is not None and t.entry is not None and t.entry > 0:
        gain, share = (price - t.entry) * qty, price / t.entry - 1
        pnl += gain
        if gain > 0:
            wins, win_sum = wins + 1, win_sum + share
        else:
            losses, loss_sum = losses + 1, loss_sum + share
    return Totals(
        t.qty + sign * traded, t.cash - sign * traded * price, price if buy else None, pnl, t.trades + 1,
        wins, losses, win_sum, loss_sum, day, t.day_trades + 1 if day == t.day else 1,
    )


class Block:
    """Stored fills by sequence number, the block before and the totals ahead of the first fill."""

    def __init__(self, before: int | None = None, opening: Totals = Totals(), fills: dict[int, tuple] | None = None):
        self.before, self.opening, self.fills = before, opening, fills or {}

    @classmethod
    def loaded(cls, value: tuple) -> Block:
        columns = value[1 + len(Totals._fields) :]
        return cls(value[0], Totals(*value[1 : 1 + len(Totals._fields)]), {s: tuple(rest) for s, *rest in zip(*columns)})

    def value(self) -> tuple:
        rows = [(seq, *self.fills[seq]) for seq in sorted(self.fills)]
        return (self.before, *self.opening, *[list(column) for column in zip(*rows)])

    def closing(self) -> Totals:
        totals = self.opening
        for seq in sorted(self.fills):
            totals = after_fill(totals, *self.fills[seq])
        return totals


class RunningTotals(StatefulProcessor):
    """Gives the totals after the last fill of each account that a batch touches."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.newest = handle.getValueState("newest", "block long")
        self.blocks = handle.getMapState("blocks", "block long", f"before long, {TOTALS}, {FILLS}")

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        fresh: dict[int, dict[int, tuple]] = {}
        for r in rows:
            fresh.setdefault(r.seq // BLOCK, {})[r.seq] = (r.day, r.buy, r.price, r.qty, r.micros)
        first = min(fresh)
        at = self.newest.get()[0] if self.newest.exists() else None
        held: dict[int, Block] = {}
        while at is not None:
            held[at] = Block.loaded(self.blocks.getValue((at,)))
            if at <= first:
                break
            at = held[at].before
        totals, before = Totals(), None
        if at == first:
            totals, before = held[at].opening, held[at].before
        elif at is not None:
            totals, before = held.pop(at).closing(), at
        for number in sorted({*held, *fresh}):
            fills = fresh.get(number, {}) | (held[number].fills if number in held else {})
            block = Block(before, totals, fills)
            self.blocks.updateValue((number,), block.value())
            totals, before = block.closing(), number
        self.newest.update((before,))
        seq = max(block.fills)
        yield Row(account=key[0], seq=seq, micros=block.fills[seq][4], price=block.fills[seq][2], **totals._asdict())

    def close(self) -> None:
        pass


def running_totals(fills: DataFrame) -> DataFrame:
    """Totals of each account touched by a stream of valid fills; copies of (account, seq) count once."""
    rows = fills.select(
        "account", "seq", F.unix_date(F.to_date("ts")).cast("long").alias("day"), (F.col("action") == "BUY").alias("buy"),
        "price", "qty", F.unix_micros("ts").alias("micros"),
    )
    return rows.groupBy("account").transformWithState(RunningTotals(), RESULT, "Update", "None")


@contextmanager
def keyed_state_store(spark: SparkSession):
    """Start streams with the state store that finds single entries of a key's state."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(PROVIDER) if before is None else spark.conf.set(PROVIDER, before)


def state_rows(totals: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledger columns after each account's last fill, from its totals and opening balances."""
    t = totals.join(accounts.select("account", "opening_cash", "opening_base_qty"), "account", "left")
    base_qty, cash = F.col("opening_base_qty") + F.col("qty"), F.col("opening_cash") + F.col("cash")
    average = lambda total, n: div(F.col(total), F.col(n).cast("double"))
    return t.select(
        "account", "seq", F.timestamp_micros("micros").alias("ts"),
        base_qty.alias("base_qty"), cash.alias("cash"), (cash + base_qty * F.col("price")).alias("capital"),
        F.col("entry").alias("entry_after"), "pnl",
        F.col("trades").alias("total_trades"), F.col("wins").alias("winning_trades"), F.col("losses").alias("losing_trades"),
        average("wins", "trades").alias("win_rate"),
        F.coalesce(average("win_sum", "wins"), F.lit(config.DEFAULT_AVG_WIN)).alias("avg_win"),
        F.coalesce(F.abs(average("loss_sum", "losses")), F.lit(config.DEFAULT_AVG_LOSS)).alias("avg_loss"),
        F.col("day_trades").alias("daily_trades"), F.col("opening_cash").alias("daily_start_capital"),
    )
