"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring.  A row lies on the ring by the hash of its
text, so equal texts stay together, and belongs to the next point clockwise.  A
shard takes rows up to its bound; rows that find it full go on clockwise to the
next shard with room.  With the bound at the mean, row counts differ by one at most.

The ring is cut into ``CELLS`` equal cells.  Only their row counts, a table of fixed
size, reach the driver, which lays out which rows of a cell, by rank, go where.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barwright.llm.tables import read, written

SHARDS = 16
#: Points of each shard on the ring.
POINTS = 32
CELLS = 4096
#: Parts of a cell that are ranked apart, so that one text's copies spread over tasks.
PARTS = 256


def ring(shards: int) -> dict[int, int]:
    """The cell of each point and the shard that owns it; adding a shard moves no other point."""
    points: dict[int, int] = {}
    for shard in range(shards):
        for k in range(POINTS):
            cell = int.from_bytes(blake2b(f"{shard}/{k}".encode(), digest_size=8).digest()) % CELLS
            while cell in points:
                cell = (cell + 1) % CELLS
            points[cell] = shard
    return points


def layout(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go: cell, first rank, end rank, shard and first slot.

    All cells send their rows to the next point at once; what a full shard leaves
    over goes on to the point after it, until every row has a place.
    """
    total = sum(counts.values())
    points = ring(shards)
    stops = sorted(points)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    moving = []
    for cell, n in sorted(counts.items()):
        stop = next((i for i, at in enumerate(stops) if at >= cell), 0)
        moving.append((cell, 0, n, stop))
    placed = []
    while moving:
        left = []
        for cell, low, high, stop in moving:
            shard = points[stops[stop]]
            taken = min(high - low, room[shard] - used[shard])
            if taken:
                placed.append((cell, low, low + taken, shard, used[shard]))
                used[shard] += taken
            if low + taken < high:
                left.append((cell, low + taken, high, (stop + 1) % len(stops)))
        moving = left
    return placed


def sharded(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``rows`` with a ``shard`` and a gapless ``slot`` in it.

    ``rows`` has ``doc_id`` and ``ring_key``, a hash of the text; wrap columns of your own
    in one struct, so that their names cannot clash.  Repeated rows get
    slots of their own; an empty table stays empty.
    """
    spark = rows.sparkSession
    rows = rows.withColumns({"_cell": F.pmod("ring_key", F.lit(CELLS)).cast("int"), "_part": F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")})
    parts = written(rows.groupBy("_cell", "_part").agg(F.count("*").alias("n")), "ring-parts")
    counts = {r[0]: r[1] for r in parts.groupBy("_cell").agg(F.sum("n")).collect()}
    places = spark.createDataFrame(layout(counts, shards), "_cell int, low long, high long, shard int, first long")
    before = F.sum("n").over(Window.partitionBy("_cell").orderBy("_part")) - F.col("n")
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("_cell", "_part").orderBy("ring_key", "doc_id")) - 1)
    ranked = ranked.join(parts.select("_cell", "_part", before.alias("_before")), ["_cell", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    at = ranked.join(F.broadcast(places), "_cell").filter("_rank >= low and _rank < high")
    return at.withColumn("slot", F.col("first") + F.col("_rank") - F.col("low")).drop("_cell", "_part", "_rank", "_before", "low", "high", "first")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and text checksum.

    A null text counts as an empty one.  Row counts obey the law ``rows``: shards
    differ by one row at most.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("ring_key"))
    return sharded(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def with_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with the columns ``shard`` and ``slot``; columns of these names are replaced.

    Other columns may have any name.  A null text counts as an empty one, repeated rows
    get slots of their own, and an empty table stays empty.
    """
    rows = docs.drop("shard", "slot").select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("ring_key"), F.struct("*").alias("row"))
    return sharded(rows).select("row.*", "shard", "slot")
