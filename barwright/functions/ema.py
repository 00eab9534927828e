"""Exponential moving averages over full per-key histories, without recursion.

No SQL window function is recursive, and folding each row's whole prefix is
quadratic.  The recurrence ``e_t = r e_(t-1) + a x_t`` (``r = 1 - a``) is
affine, so it is evaluated as a blocked prefix scan:

1. Number the non-NULL rows of each series and cut them into blocks of ``B``.
   The first row contributes ``x_1`` (the seed), later rows ``a x_t``.
2. Inside a block, ``local_j = r^j * sum_{i<=j} u_i r^-i`` is one running sum,
   evaluated by a window partitioned by (key, block).  ``B`` is chosen per span
   so that ``r^-B`` stays within 1e3, so no precision is lost; longer spans get
   longer blocks.
3. The value carried into block ``b`` is ``E_(b-1) = sum_c L_c R^(b-1-c)`` with
   ``R = r^B`` and ``L_c`` the last ``local`` of block ``c``.  It is folded over
   the block-end values of the preceding ``M`` blocks, gathered by a RANGE frame
   over block numbers; older blocks weigh less than ``R^M < 1e-20`` relative and
   are below double precision, so the frame is bounded.
4. ``e = local + r^(j+1) * E_(b-1)``.

Every window is bounded or per block, so work per row is constant whatever the
series length: with the block length chosen per span, the fold covers about
seven earlier blocks for any span.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest in-block scale factor r^-j allowed, which bounds the rounding error.
MAX_GAIN = 1e3
MAX_BLOCK = 4096
# Relative weight below which older blocks cannot change a double result.
NEGLIGIBLE = 1e-20


def _frame_blocks(r: float, block: int) -> int:
    if r <= 0.0:
        return 1
    big_r = r**block
    return max(1, math.ceil(math.log(NEGLIGIBLE) / math.log(big_r)))


def _fold(field: str, decay: float):
    def step(acc, s):
        return acc * F.lit(decay) + F.coalesce(s[field], F.lit(0.0))

    return step


def block_length(r: float, max_gain: float = MAX_GAIN) -> int:
    """Longest block whose in-block scale factor ``r^-B`` stays within ``max_gain``."""
    if r <= 0.0 or r >= 1.0:
        return 1
    return max(1, min(MAX_BLOCK, int(math.log(max_gain) / -math.log(r))))


def ema_columns(
    df: DataFrame,
    specs: Sequence[tuple[str, float, str]],
    key: str | Sequence[str] = "symbol",
    order: str = "ts",
    block: int | None = None,
) -> DataFrame:
    """Add exponential averages of columns.

    ``specs`` holds ``(input column, span, output column)``; all inputs must be
    non-NULL on the same rows.  The recursion starts at each key's first
    non-NULL row (``e_1 = x_1``) and uses ``alpha = 2 / (span + 1)``.  Rows whose
    input is NULL get NULL.  Each span gets its own block length (see
    ``block_length``) unless ``block`` fixes one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    first = specs[0][0]
    present = F.col(first).isNotNull()
    w_all = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_ema_i", F.sum(F.when(present, 1).otherwise(0)).over(w_all))
    helpers = ["_ema_i"]
    results = []
    for n, (src, span, name) in enumerate(specs):
        r = 1.0 - 2.0 / (span + 1.0)
        size = block or block_length(r)
        b, j, loc = f"_ema_b{n}", f"_ema_j{n}", f"_ema_l{n}"
        helpers += [b, j, loc]
        df = df.withColumn(b, F.floor((F.col("_ema_i") - 1) / size)).withColumn(
            j, F.pmod(F.col("_ema_i") - 1, F.lit(size))
        )
        in_block = Window.partitionBy(*keys, b).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        u = F.when(F.col("_ema_i") == 1, F.col(src)).otherwise(F.col(src) * (1.0 - r))
        scaled = F.sum(u * F.pow(F.lit(r), -F.col(j))).over(in_block)
        df = df.withColumn(loc, F.when(present, scaled * F.pow(F.lit(r), F.col(j))))
        # Carry into block b: fold of the block-end locals of the m blocks before
        # it.  The RANGE frame over block numbers stays inside the key's
        # partition, so no join or exchange is needed.
        m = _frame_blocks(r, size)
        block_end = present & (F.col(j) == size - 1)
        ends = F.collect_list(F.when(block_end, F.struct(F.col(b), F.col(loc).alias("L"))))
        frame = Window.partitionBy(*keys).orderBy(b).rangeBetween(-m, -1)
        carry = F.aggregate(F.array_sort(ends.over(frame)), F.lit(0.0), _fold("L", r**size))
        value = F.col(loc) + F.pow(F.lit(r), F.col(j) + 1) * carry
        results.append(F.when(present, value).alias(name))
    keep = [c for c in df.columns if c not in helpers]
    return df.select(*keep, *results)
