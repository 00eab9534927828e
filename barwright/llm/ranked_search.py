"""Exact ranked search of documents by the words of short queries.

A document's vector holds a saturated count of each query word, a query's the rarity
of its words; the score is their inner product, in whole numbers.  Each task arranges
its documents in ball trees: a subtree's centroid and radius bound the score of
everything in it, so subtrees are visited from the highest bound down until none can
reach the results found so far (after Ram and Gray, "Maximum Inner-Product Search
using Cone Trees", 2012).  Bounds are computed in doubles and widened by more than
their rounding error; only exact scores decide.

Words are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are
lower-cased.  Queries go to the tasks in blocks of bounded size, one pass over the
documents for each.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwright.llm.tables import read, written
from barwright.session import fresh_path, remove

MOST = 50
#: Bytes of query text searched in one pass.
QUERY_BYTES = 1 << 20
#: Documents in one tree and in one leaf.
TREE, LEAF = 16_384, 128
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
NO_ID = np.iinfo(np.int64).max


def words(text: bytes) -> list[bytes]:
    return WORD.findall(text.lower())


def rarity(documents: int, holding: int) -> int:
    """Weight of a word that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


class Vectors(NamedTuple):
    """Sparse rows one after another; every row holds at least one term."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.terms))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * weights[self.terms], self.starts)

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = self.sizes()[rows]
        starts = np.cumsum(sizes) - sizes
        cells = np.repeat(self.starts[rows] - starts, sizes) + np.arange(sizes.sum())
        return Vectors(self.ids[rows], starts, self.terms[cells], self.values[cells])


class Node(NamedTuple):
    centre: np.ndarray
    radius: float
    leaf: Vectors | None
    children: tuple[int, ...]


def ball_tree(rows: Vectors, size: int, leaf: int = LEAF) -> list[Node]:
    """Nodes of a balanced tree over ``rows``, the root first; vectors have ``size`` dimensions."""
    nodes: list[Node | None] = [None]
    todo = [(0, rows)]
    while todo:
        at, part = todo.pop()
        values = part.values.astype(np.float64)
        squares = np.add.reduceat(values**2, part.starts)
        centre = np.bincount(part.terms, values, size) / len(part.ids)
        length = centre @ centre
        apart = squares - 2 * part.dot(centre) + length
        radius = math.sqrt(max(0.0, apart.max()) + 1e-9 * (squares.max() + length))
        if len(part.ids) <= leaf:
            nodes[at] = Node(centre, radius, part, ())
            continue
        one = _dense(part, int(apart.argmax()), size)
        other = _dense(part, int((squares - 2 * part.dot(one)).argmax()), size)
        order = np.argsort(part.dot(one - other), kind="stable")
        nodes[at] = Node(centre, radius, None, (len(nodes), len(nodes) + 1))
        todo += [(len(nodes), part.take(order[: len(order) // 2])), (len(nodes) + 1, part.take(order[len(order) // 2 :]))]
        nodes += [None, None]
    return nodes


def _dense(rows: Vectors, k: int, size: int) -> np.ndarray:
    cells = slice(rows.starts[k], rows.starts[k] + rows.sizes()[k])
    return np.bincount(rows.terms[cells], rows.values[cells], size)


class Best:
    """The highest scores above 0 so far, equal ones by ascending id."""

    def __init__(self, most: int):
        self.most = most
        self.ids = self.scores = np.empty(0, np.int64)

    def least(self) -> int:
        """A score below this cannot enter."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = scores >= self.least()
        if fits.any():
            ids, scores = np.concatenate([self.ids, ids[fits]]), np.concatenate([self.scores, scores[fits]])
            order = np.lexsort((ids, -scores))[: self.most]
            self.ids, self.scores = ids[order], scores[order]


def search_tree(nodes: list[Node], centres: np.ndarray, radii: np.ndarray, terms: np.ndarray, weights: np.ndarray, best: Best) -> int:
    """Add the best rows of a tree for one query to ``best``; gives the number of leaves scored."""
    bounds = (centres[:, terms] @ weights.astype(np.float64) + radii * np.linalg.norm(weights)) * (1 + 1e-9) + 1
    dense = np.zeros(centres.shape[1], np.int64)
    dense[terms] = weights
    scored, queue = 0, [(-bounds[0], 0)]
    while queue:
        bound, at = heappop(queue)
        if -bound < best.least():
            break
        node = nodes[at]
        if node.leaf is not None:
            best.add(node.leaf.ids, node.leaf.dot(dense))
            scored += 1
        for child in node.children:
            heappush(queue, (max(bound, -bounds[child]), child))
    return scored


def _counted(places: dict[bytes, int]):
    """Documents as counts of the query words in ``places``, with their number of words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                found = words(text.as_py() or b"")
                held, times = np.unique(np.array([places[w] for w in found if w in places], np.int32), return_counts=True)
                sizes.append(len(found))
                terms.append(held)
                counts.append(times)
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["doc_id", "n", "terms", "counts"])

    return count


def _searched(queries: list[tuple[np.ndarray, np.ndarray]], size: int, documents: int, total: int, most: int):
    """The ``most`` best documents of a partition for each of ``queries``, by number."""

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Vectors]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for k in range(0, batch.num_rows, TREE):
                held.append(batch.slice(k, TREE))
                if sum(b.num_rows for b in held) >= TREE:
                    yield vectors(held)
                    held = []
        if held:
            yield vectors(held)

    def vectors(batches: list[pa.RecordBatch]) -> Vectors:
        table = pa.Table.from_batches(batches).combine_chunks()
        sizes = table["terms"].combine_chunks().value_lengths().to_numpy()
        flat = lambda name: table[name].combine_chunks().flatten().to_numpy()
        length = 50 + (50 * table["n"].to_numpy() * documents) // total
        counts = flat("counts")
        values = 1_000_000_000 * counts // (1000 * counts + 20 * np.repeat(length, sizes))
        return Vectors(table["doc_id"].fill_null(NO_ID).to_numpy(), np.cumsum(sizes) - sizes, flat("terms"), values)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(most) for _ in queries]
        for rows in trees(batches):
            nodes = ball_tree(rows, size)
            centres, radii = np.stack([node.centre for node in nodes]), np.array([node.radius for node in nodes])
            for (terms, weights), found in zip(queries, best):
                search_tree(nodes, centres, radii, terms, weights, found)
        ids = np.concatenate([b.ids for b in best])
        number = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        yield pa.record_batch([pa.array(number, pa.int64()), pa.array(ids, mask=ids == NO_ID), pa.array(np.concatenate([b.scores for b in best]))], ["query", "doc_id", "score"])

    return search


def _block(documents: DataFrame, texts: list[list[str]], most: int) -> DataFrame:
    """``query`` (number), ``doc_id`` and ``score`` of each partition's best documents for some queries."""
    spark = documents.sparkSession
    asked = [sorted({w for text in row for w in words(text.encode())}) for row in texts]
    places = {w: k for k, w in enumerate(sorted({w for held in asked for w in held}))}
    path = fresh_path(spark, "word-counts")
    bytes_of = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    bytes_of.mapInArrow(_counted(places), "doc_id long, n long, terms array<int>, counts array<long>").where("n > 0").write.parquet(path)
    counted = spark.read.parquet(path)
    count, total = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    queries = []
    for held in asked:
        terms = np.array([places[w] for w in held], np.int64)
        queries.append((terms, np.array([rarity(count, holding.get(int(t), 0)) for t in terms], np.int64)))
    found = counted.where(F.size("terms") > 0).mapInArrow(_searched(queries, len(places), count, total, most), "query long, doc_id long, score long")
    found = written(found, "found")
    remove(spark, path)
    return found


def ranked_search(documents: DataFrame, queries: DataFrame, most: int = MOST, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``most`` best documents for every query.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``; other
    columns are ignored.  Equal scores rank by ascending ``doc_id``, rows without one last.
    Only scores above 0 count, so a text without words is neither found nor finds
    anything; with no documents or no queries there are no rows.  Repeated document rows
    count and rank as documents of their own, queries that share an ``item_id`` as one
    query with the words of all.
    """
    items = queries.where(F.col("text").isNotNull()).groupBy("item_id").agg(F.sort_array(F.collect_set("text")).alias("texts"))
    items = written(items.withColumn("bytes", F.aggregate("texts", F.lit(0), lambda n, t: n + F.octet_length(t))), "queries")
    blocks = max(1, -(-(items.agg(F.sum("bytes")).first()[0] or 0) // query_bytes))
    spark = documents.sparkSession
    found = spark.createDataFrame([], items.select("item_id").schema.add("doc_id", "long").add("score", "long"))
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).select("item_id", "texts").collect()
        if rows:
            names = spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(rows)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}")
            part = _block(documents, [r["texts"] for r in rows], most)
            found = found.unionByName(part.join(F.broadcast(names), "query").select("item_id", "doc_id", "score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def documents_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
