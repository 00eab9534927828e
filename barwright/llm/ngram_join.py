"""Similarity join of texts on five-word shingles with a prefix tree.

Texts link when their shingle sets have a Jaccard similarity of at least 0.75.
Equal sets are folded into one first.  Each remaining set is represented by its
``SKETCH`` smallest hashes, put into one global order (rarest first).  Sets that
share ordered members meet in blocks, where a prefix tree holds them: one
traversal counts the overlap of all probes with every set below a node at once,
and a probe leaves a subtree as soon as the members that remain cannot reach the
overlap needed.  Pairs found are confirmed on the full sets.

The ``SKETCH`` smallest members of two linked sets' union are a random draw of it, of
which three in four are common on average; a pair is passed over when it has fewer than
that by ``DEVIATIONS`` standard deviations, which befalls one linked pair in a billion.
Sets no larger than three quarters of the sketch are compared whole, without a loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.components import components
from barwright.llm.shingles import text_sets
from barwright.llm.tables import read, written

SKETCH = 72
#: Standard deviations below the mean that the overlap of linked sketches may lie.
DEVIATIONS = 6.0
#: Most rows of a block side; larger groups are cut and compared side by side.
SIDE = 512
#: Keys of each set used to find most components before the full search.
QUICK_KEYS = 4


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, one, two, low = [], [], [], []
        for s in text_sets(batch.column(1)):
            n.append(len(s))
            one.append(int(s.sum()) if len(s) else 0)
            two.append(int(((s ^ (s >> 29)) * np.int64(0x2545F4914F6CDD1D)).sum()) if len(s) else 0)
            low.append(s[:SKETCH])
        yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(low, pa.list_(pa.int64()))], ["doc_id", "n", "one", "two", "sketch"])


def _needed(n: Column) -> Column:
    """Members that the sketch of a set of ``n`` shares with that of any set it links with."""
    left_out = F.greatest(F.lit(0.0), 1 - SKETCH * 0.75 / n)
    drawn = 0.75 * SKETCH - DEVIATIONS * F.sqrt(SKETCH * 0.1875 * left_out)
    return F.greatest(F.lit(1), F.when(left_out > 0, F.least(drawn, 0.75 * n)).otherwise(0.75 * n)).cast("int")


def _full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 500):
            part = batch.slice(k, 500)
            yield pa.record_batch([part.column(0), pa.array(list(text_sets(part.column(1))), pa.list_(pa.int64()))], ["doc_id", "members"])


def _overlaps(paths: list[list[int]], has: np.ndarray, need: np.ndarray) -> np.ndarray:
    """Members that every path shares with every probe; negative where a probe misses its ``need``.

    Sorted paths form a prefix tree: a node is a run of them that begin alike.  One
    traversal serves all probes.  ``has`` tells which probes (columns) hold a member
    (row); what they share with a node's path is counted once for all sets below it, and
    a probe leaves a subtree when the longest path that remains cannot give what it needs.
    """
    out = np.full((len(paths), len(need)), -1, np.int16)
    order = sorted(range(len(paths)), key=paths.__getitem__)
    stack = [(0, len(paths), 0, np.zeros(len(need), np.int16))]
    while stack:
        low, high, depth, shared = stack.pop()
        first, last = paths[order[low]], paths[order[high - 1]]
        end = len(first) if high - low == 1 else next((k for k in range(depth, len(first)) if first[k] != last[k]), len(first))
        if end > depth:
            shared = shared + np.add.reduce(has[first[depth:end]], 0, dtype=np.int16)
        left = max(len(paths[k]) for k in order[low:high]) - end
        shared = np.where(shared + left >= need, shared, np.int16(-2 * SKETCH))
        if shared.max() < 0:
            continue
        while low < high and len(paths[order[low]]) == end:
            out[order[low]] = shared
            low += 1
        while low < high:
            after = low + 1
            while after < high and paths[order[after]][end] == paths[order[low]][end]:
                after += 1
            stack.append((low, after, end, shared))
            low = after
    return out


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches cut so that no block spans two of them, and where their blocks begin and end.

    Rows of equal ``block``, the first column, arrive one after another.
    """
    held = None
    for batch in chain(batches, [None]):
        whole = held
        if batch is not None:
            if not batch.num_rows:
                continue
            whole = pa.concat_batches([held, batch]) if held else batch
        if whole is None:
            return
        block = whole.column(0).to_numpy()
        edges = np.concatenate(([0], np.flatnonzero(np.diff(block)) + 1, [len(block)]))
        if batch is not None:
            held, edges = whole.slice(edges[-2]), edges[:-1]
        if len(edges) > 1:
            yield whole, edges


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and where each list begins and ends in them."""
    at = column.offsets.to_numpy()
    return column.flatten().to_numpy(), at - at[0]


def _candidates(every: bool):
    """Similar sets of each block: all between components, or the nearest earlier one of each set.

    The tree holds each set from the block's key on.  A pair that shares a member before
    the key is left to that member's block.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, edges in _whole_blocks(batches):
            block, ids, size, needs, component, place, main = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(7))
            values, at = _lists(batch.column(7))
            found: list[tuple[int, int, np.ndarray]] = []
            for i, j in zip(edges[:-1], edges[1:]):
                probes = np.flatnonzero(~main[i:j])
                if j - i < 2 or not len(probes):
                    continue
                row = np.repeat(np.arange(j - i), np.diff(at[i : j + 1]))
                _, code, count = np.unique(values[at[i] : at[j]], return_inverse=True, return_counts=True)
                often = count[code] > 1
                late = np.arange(at[i], at[j]) - at[i:j][row] >= place[i:j][row]
                code, row, late = (np.cumsum(count > 1) - 1)[code[often]], row[often], late[often]
                has = np.zeros((2, code.max() + 1, j - i), np.int8)
                has[late.astype(int), code, row] = 1
                starts = np.searchsorted(row[late], np.arange(j - i + 1))
                path = code[late].tolist()
                paths = [path[a:b] for a, b in zip(starts[:-1], starts[1:])]
                need = needs[i:j] if every else 1 + (np.diff(at[i : j + 1]) - place[i:j]) // 2
                shared = _overlaps(paths, has[1][:, probes], need[probes])
                n, group = size[i:j], component[i:j]
                fits = (shared > 0) & (np.arange(j - i)[:, None] < probes) & (group[:, None] != group[probes])
                fits &= 4 * np.minimum(n[:, None], n[probes]) >= 3 * np.maximum(n[:, None], n[probes])
                if every and fits.any():
                    before = has[0].astype(np.float32)
                    fits &= before.T @ before[:, probes] == 0
                elif not every:
                    fits &= np.arange(j - i)[:, None] == np.where(fits, shared, -1).argmax(0)
                partners = [(i + p, ids[i:j][fits[:, k]]) for k, p in enumerate(probes) if fits[:, k].any()] if fits.any() else []
                asked = {p for p, _ in partners}
                found += [(block[i], ids[p], others) for p, others in partners]
                found += [(block[i], ids[i + k], ids[:0]) for k in np.flatnonzero(fits.any(1)) if i + k not in asked]
            if found:
                blocks, docs, partners = zip(*found)
                yield pa.record_batch([pa.array(blocks, pa.int64()), pa.array(docs, pa.int64()), pa.array(partners, pa.list_(pa.int64()))], ["block", "doc_id", "partners"])

    return search


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a set and a partner in its block whose Jaccard similarity is 0.75 or more."""
    for batch, edges in _whole_blocks(batches):
        ids = batch.column(1).to_numpy()
        asked, asked_at = _lists(batch.column(2))
        values, at = _lists(batch.column(3))
        pairs: list[tuple[int, int]] = []
        for i, j in zip(edges[:-1], edges[1:]):
            distinct, code = np.unique(values[at[i] : at[j]], return_inverse=True)
            sets = {ids[k]: code[at[k] - at[i] : at[k + 1] - at[i]] for k in range(i, j)}
            mark = np.zeros(len(distinct), bool)
            for k in range(i, j):
                own = sets[ids[k]]
                mark[own] = True
                for partner in asked[asked_at[k] : asked_at[k + 1]]:
                    other = sets[partner]
                    common = np.count_nonzero(mark[other])
                    if 100 * common >= 75 * (len(own) + len(other) - common):
                        pairs.append((ids[k], partner))
                mark[own] = False
        if pairs:
            a, b = zip(*pairs)
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _searched(rows: DataFrame, sets: DataFrame, every: bool) -> DataFrame:
    """Links found in blocks; rows of the main component come first and are not compared with each other.

    Candidates are confirmed on their full ``sets``, which travel once to each block that
    needs them, not once for each pair.
    """
    place = (F.array_position("members", F.col("key")) - 1).alias("place")
    rows = rows.select("block", "doc_id", "n", "need", "component", place, "main", "members")
    found = rows.repartition("block").sortWithinPartitions("block", F.desc("main"), "doc_id")
    found = found.mapInArrow(_candidates(every), "block long, doc_id long, partners array<long>").join(sets, "doc_id")
    found = found.select("block", "doc_id", "partners", "members").repartition("block").sortWithinPartitions("block")
    return found.mapInArrow(_links, "a long, b long")


def _sides(count: Column) -> Column:
    return F.ceil(count / SIDE).cast("int")


def _upto(sides: Column) -> Column:
    """The numbers from 0 to below ``sides``; none for 0."""
    return F.when(sides > 0, F.sequence(F.lit(0), sides - 1)).otherwise(F.array().cast("array<int>"))


def _some_links(keys: DataFrame, sets: DataFrame) -> DataFrame:
    """A link for most sets that have any: each key's first block meets all others."""
    rows = keys.withColumn("sides", _sides(F.col("count"))).withColumn("side", F.pmod(F.xxhash64("doc_id", "key"), "sides").cast("int"))
    met = F.when(F.col("side") == 0, _upto(F.col("sides"))).otherwise(F.array("side"))
    rows = rows.withColumns({"block": F.explode(met), "main": F.lit(False)}).withColumn("block", F.xxhash64("key", "block"))
    return _searched(rows, sets, False)


def _other_links(keys: DataFrame, sets: DataFrame) -> DataFrame:
    """All links between sets that share a key but no component.

    Sets of a key's largest component are never compared with each other; the rest
    meet them, and each other, in blocks of bounded size.
    """
    sizes = keys.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("most"), F.max("n").alias("inside"), F.sum("n").alias("total"))
    largest = largest.filter("inside < total").withColumns({"mains": _sides(F.col("inside")), "others": _sides(F.col("total") - F.col("inside"))})
    rows = keys.join(largest, "key").withColumn("main", F.col("component") == F.col("most"))
    side = F.pmod(F.xxhash64("doc_id", "key"), F.when(F.col("main"), F.col("mains")).otherwise(F.col("others"))).cast("int")
    rows = rows.withColumn("side", side)
    with_main = F.when(F.col("main"), F.transform(_upto(F.col("others")), lambda o: F.struct(F.lit(-1).alias("kind"), F.col("side").alias("one"), o.alias("two"))))
    with_main = with_main.otherwise(F.transform(_upto(F.col("mains")), lambda m: F.struct(F.lit(-1).alias("kind"), m.alias("one"), F.col("side").alias("two"))))
    among = F.transform(_upto(F.col("others")), lambda o: F.struct(F.lit(0).alias("kind"), F.least("side", o).alias("one"), F.greatest("side", o).alias("two")))
    blocks = F.when(F.col("main"), with_main).when(F.col("others") == 1, with_main).otherwise(F.concat(with_main, among))
    return _searched(rows.withColumn("block", F.explode(blocks)).withColumn("block", F.xxhash64("key", "block")), sets, True)


def similar_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, itself
    included.  Null and empty texts have no shingles and link with nothing.
    Other columns are ignored; a repeated row is returned as often as it comes,
    and an empty table gives no rows.
    """
    sketches = written(docs.select("doc_id", "text").mapInArrow(_sketches, "doc_id long, n long, one long, two long, sketch array<long>"), "sketches")
    same = written(sketches.filter("n > 0").groupBy("n", "one", "two").agg(F.min("doc_id").alias("first")), "equal-sets")
    firsts = sketches.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    posted = firsts.select("doc_id", "n", F.explode("sketch").alias("key"))
    counts = posted.groupBy("key").agg(F.count("*").alias("count")).filter("count > 1")
    ordered = (
        posted.join(counts, "key").groupBy("doc_id", "n").agg(F.sort_array(F.collect_list(F.struct("count", "key"))).alias("order"))
        .withColumn("need", _needed(F.col("n"))).filter(F.size("order") >= F.col("need"))
    )
    ordered = written(ordered.withColumn("members", F.col("order.key")), "ordered-sets")
    sets = docs.select("doc_id", "text").join(ordered.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = written(sets.mapInArrow(_full, "doc_id long, members array<long>"), "full-sets")

    keyed = ordered.withColumn("keys", F.slice("order", 1, F.size("order") - F.col("need") + 1))
    quick = F.slice(F.array_sort(F.transform("keys", lambda k: F.struct(k["key"].alias("key"), k["count"].alias("count")))), 1, QUICK_KEYS)
    links = written(_some_links(keyed.withColumns({"component": F.col("doc_id"), "k": F.explode(quick)}).select("*", "k.*"), sets), "links")
    found = components(links)
    keyed = keyed.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    keyed = written(keyed, "keyed-sets")
    more = _other_links(keyed.withColumn("k", F.explode("keys")).select("*", "k.*"), sets)
    found = components(links.unionByName(more)).withColumnRenamed("id", "first")
    member = same.join(found, "first", "left").select("n", "one", "two", F.coalesce("component", "first").alias("component"))
    return sketches.join(member, ["n", "one", "two"], "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by shared wording, one row per document."""
    return similar_texts(read(spark, data_dir, "documents"))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of similar texts.

    Texts without words are no copies of each other and stay.  Rows equal in ``doc_id``
    and text become one; rows that share only the ``doc_id`` stay or go together.
    """
    kept = similar_texts(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
