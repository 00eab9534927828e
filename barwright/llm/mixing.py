"""Mix sources to target weights by pivotal rounding of copy numbers.

Each source gets a share of a word budget by its weight.  Its documents are then
each due the same, usually fractional, number of copies.  Whole copies are given
outright.  The fractions are rounded by the pivotal method (Deville and Tille,
1998): two documents meet and mass moves at random until one of them has 0 or 1;
the other carries the rest on.  Documents meet in small chunks of similar size, so
exchanges hardly change the number of words; what a chunk has left meets the
leftovers of other chunks in the next level of a reduction tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from barwright.llm.tables import read, written

WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix as a share of all words.
BUDGET = 1.5
#: Most copies of a document.
COPIES = 2
#: Documents that meet in one chunk of the tree, on average.
CHUNK = 200
SEED = 42


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, most: float = COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code point order, null last, take ``weights`` in turn.  No target
    exceeds ``most`` times the source; the excess goes to the others by weight.
    The windows run over one row per source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1
    per = per.withColumns({"weight": F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")), "cap": most * F.col("source_size")})
    # sources fill up in the order of cap / weight; the first that does not, and all after it, share the rest
    every, order = Window.partitionBy(), Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = budget * F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.when(F.col("cap") / F.col("weight") > rest / weight, rest / weight)
    per = per.withColumn("level", level)
    share = F.col("weight") * F.max("level").over(every)
    return per.select("source", "source_size", "source_rows", F.coalesce(F.least("cap", share), "cap").alias("target"))


def _draw(a: Column, b: Column, level: int) -> Column:
    """A number from 0 to 1 that depends only on the two rows that meet."""
    return F.pmod(F.xxhash64(a, b, F.lit(SEED + level)), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _round(units: Column, level: int) -> Column:
    """Fold a chunk: the rows decided so far, and the one that carries the rest."""
    first = F.struct(F.slice(units, 1, 0).alias("done"), F.element_at(units, 1).alias("open"))

    def meet(state: Column, unit: Column) -> Column:
        held = state["open"]
        p, q = held["p"], unit["p"]
        total, draw = p + q, _draw(held["id"], unit["id"], level)
        # below 1 one of the two gets all the mass, above 1 one is filled up
        stays = F.when(total < 1, draw * total < p).otherwise(draw * (2 - total) >= 1 - q)
        rest, settled = F.when(total < 1, total).otherwise(total - 1), F.when(total < 1, 0.0).otherwise(1.0)
        winner, other = F.when(stays, held).otherwise(unit), F.when(stays, unit).otherwise(held)
        return F.struct(F.concat(state["done"], F.array(other.withField("p", settled))).alias("done"), winner.withField("p", rest).alias("open"))

    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), first, meet)


def pivotal_rounding(units: DataFrame, most_rows: int) -> DataFrame:
    """Round ``p`` of every row of ``units`` to 0 or 1.

    ``units`` has ``group``, ``size``, ``id``, ``p`` (0 to 1) and ``rest``, which
    is handed through.  Sums of ``p`` within a group change by less than one, and
    sums of ``size * p`` by about one row's size.  No group has more than
    ``most_rows`` rows; this sets the depth of the tree.
    """
    rows = units.withColumn("bin", F.floor(F.log2(F.col("size") + 1) * 6).cast("int"))
    chunks = F.ceil(F.count("*") / CHUNK)
    counts = rows.groupBy(F.struct("group").alias("key"), "bin").agg(chunks.alias("chunks"))
    rows = rows.withColumn("key", F.struct("group")).join(counts, ["key", "bin"]).withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(SEED)), "chunks"))
    rows = rows.select("key", "bin", "chunk", F.struct("size", "id", "p", "rest").alias("unit"))
    done, level, left = [], 0, -(-most_rows // CHUNK)
    while True:
        keys = ["key", "bin", "chunk"] if left else ["key"]
        folded = rows.groupBy(*keys).agg(F.sort_array(F.collect_list("unit")).alias("units"))
        folded = written(folded.select(*keys, _round(F.col("units"), level).alias("state")), f"mix-{level}")
        done.append(folded.select("key", F.explode("state.done").alias("unit")))
        rows = folded.select(*keys, F.col("state.open").alias("unit"))
        if not left:
            break
        rows, level = rows.withColumn("chunk", F.floor(F.col("chunk") / CHUNK)), level + 1
        left = 0 if left == 1 else -(-left // CHUNK)
    last = (_draw(F.col("unit.id"), F.col("unit.size"), level + 1) < F.col("unit.p")).cast("double")
    out = rows.select("key", F.col("unit").withField("p", last).alias("unit"))
    for part in done:
        out = out.unionByName(part)
    return out.select("key.group", "unit.*")


def words() -> Column:
    """Number of words of ``text``; 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mixed(docs: DataFrame) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Returns ``doc_id``, ``size`` in words, ``source_size`` and ``target`` of its
    source, ``taken`` words and ``copies`` (0 to ``COPIES``).  A null text has no
    words, null is a source of its own, and other columns are ignored.  Repeated
    rows are rounded one by one; an empty table gives no rows.
    """
    sizes = written(docs.select("doc_id", "source", words().alias("size")), "sizes")
    targets = written(source_targets(sizes), "targets")
    most_rows = targets.agg(F.max("source_rows")).first()[0] or 0
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.select(F.struct("source").alias("key"), due.alias("due"), F.struct("source_size", "target", F.floor(due).alias("whole")).alias("rest"))
    units = sizes.withColumn("key", F.struct("source")).join(rates, "key")
    units = units.select(F.col("source").alias("group"), "size", F.col("doc_id").alias("id"), (F.col("due") - F.floor("due")).alias("p"), "rest")
    copies = (F.col("rest.whole") + F.col("p")).cast("long")
    return pivotal_rounding(units, most_rows).select(F.col("id").alias("doc_id"), "size", "rest.source_size", "rest.target", (copies * F.col("size")).alias("taken"), copies.alias("copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over all documents, one row per document."""
    return mixed(read(spark, data_dir, "documents"))


def repeated_by_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with each row as often as the mix takes it.

    Rows that share a ``doc_id`` are matched with their copy numbers in order of size.
    Columns may have any name; an empty table stays empty.
    """
    order = Window.partitionBy("doc_id").orderBy("size")
    copies = mixed(docs).select("doc_id", F.row_number().over(order).alias("turn"), "copies")
    counted = docs.select("doc_id", words().alias("size"), F.struct("*").alias("row")).withColumn("turn", F.row_number().over(order))
    held = counted.join(copies.filter("copies > 0"), ["doc_id", "turn"])
    return held.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
