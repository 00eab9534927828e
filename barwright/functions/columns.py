"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def clip(x: Column, lo: float | Column, hi: float | Column) -> Column:
    """Clip to [lo, hi], keeping NULL (``least``/``greatest`` would turn NULL into a bound)."""
    return F.when(x < lo, lo).when(x > hi, hi).otherwise(x)


def flag(pred: Column) -> Column:
    """1 when the predicate holds, 0 when it fails or is NULL."""
    return F.when(pred, F.lit(1)).otherwise(F.lit(0)).cast("int")


def floor_at_zero(x: Column) -> Column:
    """max(x, 0) that keeps NULL."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def nan_to_null(x: Column) -> Column:
    """NaN becomes NULL so comparisons follow SQL three-valued logic."""
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def div(a: Column, b: Column) -> Column:
    """Division that yields NULL for a zero or NULL divisor."""
    return F.try_divide(a, b)


def series_window(key: str | list[str] = "symbol", order: str = "ts") -> WindowSpec:
    keys = [key] if isinstance(key, str) else key
    return Window.partitionBy(*keys).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the n-1 rows before it."""
    return w.rowsBetween(-(n - 1), 0)


def cumulative(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rolling(agg, x: Column, w: WindowSpec, n: int) -> Column:
    """``agg(x)`` over the last n rows, NULL unless all n values are present."""
    frame = trailing(w, n)
    return F.when(F.count(x).over(frame) == n, agg(x).over(frame))


def round_half_up(x: Column, places: int) -> Column:
    """Round half away from zero on the decimal value, as text output does."""
    return F.round(x, places)
