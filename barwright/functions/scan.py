"""Running totals and previous-row values that split hot keys across tasks.

A window partitioned by account puts every row of an account in one task, and
one account may hold a large share of all rows.  These helpers cut each key's
rows into chunks of consecutive order values and compute a two-level scan:

* inside a chunk, a window partitioned by (key, chunk) gives the running value;
* per chunk, a partial aggregate gives its total, maximum and last value;
* a window over the (much smaller) chunk table gives what all earlier chunks
  contribute, which is joined back and combined.

The result equals a window over the whole key, but no task sees more than one
chunk of a key's rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 4096


def running_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    sums: Mapping[str, Column] | None = None,
    maxes: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    last_before: Mapping[str, Column] | None = None,
    chunk_size: int = CHUNK,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add running sums, running maxima and previous-row values per key.

    ``order`` must be a numeric column, unique within a key together with the
    ``tiebreak`` columns.  ``sums`` and
    ``maxes`` map output names to expressions accumulated over rows up to and
    including the current one; ``previous`` maps output names to expressions
    evaluated on the key's previous row (NULL on its first row);
    ``last_before`` maps output names to the last non-NULL value of an
    expression on rows strictly before the current one (an as-of lookup).
    Sums treat NULL as 0.
    """
    sums, maxes, previous = dict(sums or {}), dict(maxes or {}), dict(previous or {})
    last_before = dict(last_before or {})
    keys = list(keys)
    chunk = "_scan_chunk"
    # One explicit exchange on (key, chunk) feeds both the in-chunk windows and
    # the chunk aggregate, so Spark computes the input once and reuses it.
    df = df.withColumn(chunk, F.floor(F.col(order) / chunk_size)).repartition(*keys, chunk)
    part = Window.partitionBy(*keys, chunk).orderBy(order, *tiebreak)
    rank = F.struct(F.col(order), *[F.col(c) for c in tiebreak]) if tiebreak else F.col(order)
    upto = part.rowsBetween(Window.unboundedPreceding, 0)

    inner = [F.sum(e).over(upto).alias(f"_in_{n}") for n, e in sums.items()]
    inner += [F.max(e).over(upto).alias(f"_in_{n}") for n, e in maxes.items()]
    inner += [F.lag(e).over(part).alias(f"_in_{n}") for n, e in previous.items()]
    earlier = part.rowsBetween(Window.unboundedPreceding, -1)
    inner += [F.last(e, ignorenulls=True).over(earlier).alias(f"_in_{n}") for n, e in last_before.items()]
    if previous:
        inner.append((F.row_number().over(part) == 1).alias("_scan_first"))
    df = df.select("*", *inner)

    aggs = [F.sum(e).alias(f"_ck_{n}") for n, e in sums.items()]
    aggs += [F.max(e).alias(f"_ck_{n}") for n, e in maxes.items()]
    aggs += [F.max_by(e, rank).alias(f"_ck_{n}") for n, e in previous.items()]
    aggs += [F.max_by(e, F.when(e.isNotNull(), rank)).alias(f"_ck_{n}") for n, e in last_before.items()]
    chunks = df.groupBy(*keys, chunk).agg(*aggs)
    by_chunk = Window.partitionBy(*keys).orderBy(chunk)
    before = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.sum(f"_ck_{n}").over(before).alias(f"_cr_{n}") for n in sums]
    carried += [F.max(f"_ck_{n}").over(before).alias(f"_cr_{n}") for n in maxes]
    carried += [F.lag(f"_ck_{n}").over(by_chunk).alias(f"_cr_{n}") for n in previous]
    carried += [F.last(f"_ck_{n}", ignorenulls=True).over(before).alias(f"_cr_{n}") for n in last_before]
    chunks = chunks.select(*keys, chunk, *carried)

    out = df.join(chunks, on=[*keys, chunk], how="inner")
    results = []
    for n in sums:
        results.append((F.coalesce(F.col(f"_in_{n}"), F.lit(0)) + F.coalesce(F.col(f"_cr_{n}"), F.lit(0))).alias(n))
    for n in maxes:
        results.append(F.greatest(F.col(f"_in_{n}"), F.col(f"_cr_{n}")).alias(n))
    for n in previous:
        results.append(
            F.when(F.col("_scan_first"), F.col(f"_cr_{n}")).otherwise(F.col(f"_in_{n}")).alias(n)
        )
    for n in last_before:
        results.append(F.coalesce(F.col(f"_in_{n}"), F.col(f"_cr_{n}")).alias(n))
    names = set(sums) | set(maxes) | set(previous) | set(last_before)
    drop = {chunk, "_scan_first"} | {f"_in_{n}" for n in names} | {f"_cr_{n}" for n in names}
    keep = [c for c in out.columns if c not in drop]
    return out.select(*keep, *results)


def rank_within(df: DataFrame, keys: Sequence[str], order: str, name: str, chunk_size: int = CHUNK) -> DataFrame:
    """Dense 1-based rank of ``order`` within each key, split across tasks by chunk."""
    return running_scan(df, keys, order, sums={name: F.lit(1)}, chunk_size=chunk_size).withColumn(
        name, F.col(name).cast("long")
    )
