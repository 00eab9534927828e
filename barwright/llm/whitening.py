"""Whitening of embeddings: their leading directions, scaled to unit variance.

Entries are turned into whole numbers, so the sums behind the mean are exact for any
order of rows.  Spark sums the covariance of the centred vectors; the matrix, whose
size depends on the number of dimensions only, is resolved on the driver by ``feast``,
and Spark projects every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.feast import largest
from barwright.llm.tables import read, written

COMPONENTS = 8
SCALE, OFFSET = 1024, 100_000
#: Entries of this size or more would not fit the whole-number sums.
TOO_LARGE = float(1 << 31)
RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _totals(batches: Iterator[pa.RecordBatch], products: Callable[[pa.RecordBatch], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Sum a matrix over the batches of a partition; gives one row per row of the matrix."""
    total = None
    for batch in batches:
        if batch.num_rows:
            part = products(batch)
            total = part if total is None else total + part
    if total is not None:
        yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.from_numpy_dtype(total.dtype)))], ["i", "sums"])


def _summed(rows: DataFrame, size: int, kind: str, products: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The matrix of ``size`` columns that ``products`` gives, summed over all rows."""
    parts = rows.mapInArrow(lambda batches: _totals(batches, products), f"i int, sums array<{kind}>")
    cells = parts.select("i", F.posexplode("sums")).groupBy("i", "pos").agg(F.sum("col").alias("v")).toPandas().sort_values(["i", "pos"])
    return cells["v"].to_numpy().reshape(-1, size)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and whole-number entries ``x`` of the vectors that count.

    Vectors that are null, empty or hold a null, non-finite or enormous entry (2**31 and
    more) are left out, and so are those that lack the most common number of dimensions.
    """
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < TOO_LARGE)) & (F.size("embedding") > 0)
    entries = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + OFFSET)
    rows = vectors.where(sound).select("vec_id", entries.alias("x"))
    size = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == (size["size"] if size else 0))


def _deviation(moved: np.ndarray) -> pa.Array:
    """Exact sum of squares of each row; null where it exceeds 64 bits."""
    fits = (moved.astype(np.float64) ** 2).sum(1) < 9.2e18
    return pa.array((moved * moved).sum(1), mask=~fits)


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each usable vector's coordinates along the leading components, as one row per component.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored and repeated
    rows count each time.  ``n`` is the number of usable vectors, ``deviation`` the exact
    sum over dimensions of ``(n * x - sum)**2``, ``explained`` the component's share of the
    variance, and ``identity_error`` the largest entry by which the covariance of all
    results differs from the identity.  Directions without variance, beyond rounding, are
    no components: equal vectors and empty tables give no rows.
    """
    spark = vectors.sparkSession
    vec_id = vectors.schema["vec_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"vec_id {vec_id}, {RESULT}")
    rows = written(usable(vectors), "whole-vectors")
    first = rows.first()
    if first is None:
        return result
    size = len(first["x"])
    n, *sums = (int(v) for v in _summed(rows, size + 1, "long", lambda b: np.append(b.num_rows, _matrix(b["x"]).sum(0))[None])[0])
    mean, total = np.array([s / n for s in sums]), np.array(sums)
    centred = lambda batch: _matrix(batch["x"]) - mean
    covariance = _summed(rows, size, "double", lambda b: centred(b).T @ centred(b)) / n
    covariance = (covariance + covariance.T) / 2
    values, directions = largest(covariance, components)
    trace = float(np.trace(covariance))
    if not len(values):
        return result
    scaled, shares = directions / np.sqrt(values), values / trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                coordinates = pa.array(list(centred(batch) @ scaled), pa.list_(pa.float64()))
                yield pa.record_batch([batch["vec_id"], _deviation(n * _matrix(batch["x"]) - total), coordinates], ["vec_id", "deviation", "w"])

    projected = written(rows.mapInArrow(project, f"vec_id {vec_id}, deviation long, w array<double>"), "projected")
    number = len(shares)
    middle = _summed(projected, number, "double", lambda b: _matrix(b["w"]).sum(0)[None])[0] / n
    spread = _summed(projected, number, "double", lambda b: (_matrix(b["w"]) - middle).T @ (_matrix(b["w"]) - middle)) / n
    error = float(np.abs(spread - np.eye(number)).max())
    explained = F.element_at(F.array(*[F.lit(float(s)) for s in shares]), F.col("pos") + 1)
    return projected.select("vec_id", "deviation", F.posexplode("w")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.col("col").alias("whitened"), explained.alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their eight leading components."""
    return whitened(read(spark, data_dir, "embeddings"))
