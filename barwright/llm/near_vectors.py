"""Near-duplicate embeddings by rotated binary codes.

Unit vectors are rotated at random and reduced to the signs of their coordinates,
with one stored factor that makes the estimated inner product with any other vector
unbiased (Gao and Long, "RaBitQ", 2024).  Only pairs whose upper confidence bound
reaches the threshold are computed exactly, in double precision.

Equal vectors are folded into one first.  Only vectors of one label are compared.
Large labels are split into cells around sampled vectors; a vector also visits the
cells nearly as close as its own, and rows meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.components import components
from barwright.llm.tables import read, written

COSINE = 0.93
#: Deviations of the estimate's error that the confidence bound allows.
DEVIATIONS = 5.0
#: Vectors of a label for each cell, most cells, and how much less similar than the nearest a visited cell may be.
CELL, MOST_CELLS, MARGIN = 20_000, 1024, 0.25
#: Vectors on one side of a block.
SIDE = 2048
SEED = 7


def _units(column: pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def estimates(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of the rows of ``one`` with those of ``two``, and the error bound of each column.

    ``two`` is known only by its binary codes and their factors.
    """
    size = one.shape[1]
    turn = np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))[0]
    rotated = two @ turn
    codes = np.where(rotated >= 0, 1, -1).astype(np.int8)
    factor = np.abs(rotated).sum(1) / np.sqrt(size)
    product = (one @ turn).astype(np.float32) @ codes.T.astype(np.float32) / np.sqrt(size)
    return product / factor, DEVIATIONS * np.sqrt(np.maximum(0, 1 - factor**2)) / factor / np.sqrt(max(1, size - 1))


def _tied(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first column that links lead to from each row and each column; a row or column without a link gets the number of columns."""
    none = near.shape[1]
    column = np.where(near.any(0), np.arange(none), none)
    while True:
        row = np.where(near, column, none).min(1)
        after = np.minimum(column, np.where(near, row[:, None], none).min(0))
        if (after == column).all():
            return row, column
        column = after


def _compared(table: pa.Table) -> pa.Table:
    """Compare a block's visitors with its residents.

    Gives the number of links of each visitor and edges that connect what is linked.
    """
    home = table["home"].to_numpy()
    ids, copies, x = table["vec_id"].to_numpy(), table["copies"].to_numpy(), _units(table["embedding"])
    visitors, residents = np.flatnonzero(~home), np.flatnonzero(home)
    out = [np.empty((3, 0), np.int64)]
    for k in range(0, len(visitors) if len(residents) else 0, 512):
        part = visitors[k : k + 512]
        guess, error = estimates(x[part], x[residents])
        maybe = guess + error >= COSINE
        some, others = part[maybe.any(1)], residents[maybe.any(0)]
        near = maybe[np.ix_(maybe.any(1), maybe.any(0))] & (x[some] @ x[others].T >= COSINE) & (ids[some][:, None] != ids[others])
        if near.any():
            row, column = _tied(near)
            a, b = row < len(others), column < np.arange(len(others))
            out.append(np.stack([ids[some[a]], ids[others[row[a]]], (near @ copies[others])[a]]))
            out.append(np.stack([ids[others[b]], ids[others[column[b]]], np.zeros(b.sum(), np.int64)]))
    a, b, n = np.concatenate(out, 1)
    return pa.table({"a": a, "b": b, "n": n})


def _celled(centres: np.ndarray):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = _units(batch["embedding"]) @ centres.T
            best = alike.argmax(1)
            visits = [np.flatnonzero(row >= row[k] - MARGIN) for row, k in zip(alike, best)]
            yield pa.record_batch([*batch.columns, pa.array(best, pa.int32()), pa.array(visits, pa.list_(pa.int32()))], [*batch.schema.names, "cell", "visits"])

    return place


def _blocks(vectors: DataFrame) -> DataFrame:
    """Each vector as resident of its cell and as visitor of near cells, dealt into blocks."""
    keys = ["label", "size", "cell"]
    live = vectors.withColumn("home", F.lit(True))
    visit = vectors.withColumns({"cell": F.explode("visits"), "home": F.lit(False)})
    sides = lambda rows, name: rows.groupBy(*keys).agg(F.ceil(F.count("*") / SIDE).cast("int").alias(name))
    counts = sides(live, "rows").join(sides(visit, "columns"), keys)
    own = F.when(F.col("home"), F.col("rows")).otherwise(F.col("columns"))
    other = F.when(F.col("home"), F.col("columns")).otherwise(F.col("rows"))
    dealt = live.unionByName(visit).join(counts, keys).withColumns({"own": F.pmod(F.xxhash64("vec_id"), own), "other": F.explode(F.sequence(F.lit(0), other - 1))})
    row, column = F.when(F.col("home"), F.col("own")).otherwise(F.col("other")), F.when(F.col("home"), F.col("other")).otherwise(F.col("own"))
    return dealt.select(*keys, row.cast("int").alias("row"), column.cast("int").alias("column"), "home", "vec_id", "copies", "embedding")


def near_duplicates(vectors: DataFrame, cell: int = CELL) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Rows without a label,
    and vectors that are null, empty, zero or hold a null or non-finite component,
    link with nothing.  ``component_id`` is the smallest ``vec_id`` reachable by
    links; only that row is kept.

    The search is exact where no label has more than ``cell`` different vectors.  Beyond
    that, a vector visits near cells only and may miss a few links; a ``cell`` as large as
    the largest label keeps the search exact, at a cost that grows with its square.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.select("vec_id", "label", "embedding").filter(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usable = usable.withColumn("key", F.xxhash64("embedding"))
    folded = usable.groupBy("label", "key", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    folded = written(folded.withColumn("size", F.size("embedding")), "vectors")
    largest = folded.groupBy("label", "size").agg(F.count("*").alias("n")).orderBy(F.desc("n")).first()
    cells = min(MOST_CELLS, -(-largest["n"] // cell)) if largest else 1
    if cells > 1:
        centres = folded.filter(F.col("size") == largest["size"]).orderBy(F.xxhash64("vec_id", F.lit(SEED))).limit(cells).select("embedding").toArrow()
        placed = folded.filter(F.col("size") == largest["size"]).mapInArrow(_celled(_units(centres["embedding"])), folded.withColumns({"cell": F.lit(0), "visits": F.array(F.lit(0))}).schema)
        folded = placed.unionByName(folded.filter(F.col("size") != largest["size"]).withColumns({"cell": F.lit(0), "visits": F.array(F.lit(0))}))
    else:
        folded = folded.withColumns({"cell": F.lit(0), "visits": F.array(F.lit(0))})
    links = written(_blocks(folded).groupBy("label", "size", "cell", "row", "column").applyInArrow(_compared, "a long, b long, n long"), "vector-links")
    found = components(links).withColumnRenamed("id", "first")
    counts = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("others"))
    classes = folded.select("label", "key", "embedding", F.col("vec_id").alias("first"), "copies").join(found, "first", "left").join(counts, "first", "left")
    member = usable.join(classes, ["label", "key", "embedding"]).select("vec_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    whole = vectors.select("vec_id").join(member.dropDuplicates(["vec_id"]), "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return whole.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings, one row per vector."""
    return near_duplicates(read(spark, data_dir, "embeddings"))
