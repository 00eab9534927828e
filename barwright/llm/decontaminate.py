"""Find benchmark passages inside documents by the q-gram lemma.

Texts are compared on their letters and digits only, lower-cased, as UTF-8
bytes; spacing, marks and case of any script do not hide a copy.  A benchmark item is searched
as a whole or, when long, as overlapping passages of ``PASSAGE`` bytes, which allows
for edits that crowd in one place of a copy.  Passages of ``EXCERPT`` bytes also find
documents that hold only a part of an item: whatever part has one and a half times
that length contains one of them whole.  A region
within ``k`` edits of a passage of length ``m`` shares at least ``m + 1 - (k+1)q``
q-grams with it that lie within ``k`` diagonals of each other.  Shared q-grams are
counted in overlapping diagonal bands; bands that reach this number are verified
by an alignment that stays within ``k`` of their diagonal.

Items shorter than ``EDITED`` allow no edits and must begin and end with a word of the
document.  Those shorter than ``INSIDE`` are everyday phrases, which count only where
they are the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.shingles import pieces
from barwright.llm.tables import read

#: Bytes of a q-gram; ``grams`` joins them from runs of eight and four.
Q = 12
#: Edits allowed per byte of a passage.
EDITS = 0.06
PASSAGE = 240
EXCERPT = 100
#: Bytes from which an item may be edited, and from which it is searched inside documents.
EDITED, INSIDE = 50, 24
#: Bytes of benchmark text searched in one pass over the documents.
BLOCK = 4 << 20
FOUND = "doc_id long, item_id long, start long, edits int"

_BITS = 22
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.zeros(256, bool)
_KEEP[48:58] = _KEEP[97:123] = _KEEP[128:] = True


def unmarked(text: Column) -> Column:
    """``text`` in lower case, with a space for all marks, symbols and spaces outside ASCII."""
    return F.regexp_replace(F.lower(text), r"[^\x00-\x7F\p{L}\p{N}\p{M}]+", " ")


def normalised(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters and digits of UTF-8 texts in lower case, where each text starts in them, and which begin a word."""
    low = _LOWER[data]
    keep = _KEEP[low]
    before = np.concatenate(([0], np.cumsum(keep)))
    begins = np.diff(np.flatnonzero(keep), prepend=-2) > 1
    texts = before[starts]
    begins[texts[texts < len(begins)]] = True
    return low[keep], texts, begins


def grams(data: np.ndarray) -> np.ndarray:
    """A hash of the q-gram at each position."""
    if len(data) < Q:
        return np.empty(0, np.uint64)
    base = np.uint64(0x9E3779B97F4A7C15)
    two = data[:-1] * base + data[1:]
    four = two[:-2] * base**2 + two[2:]
    eight = four[:-4] * base**4 + four[4:]
    out = eight[:-4] * base**4 + four[8:]
    return out ^ (out >> np.uint64(32))


def edits_within(passage: bytes, region: bytes, most: int) -> int:
    """Fewest edits that turn ``passage`` into some part of ``region``, or ``most + 1``.

    The passage may start anywhere in the first ``2 * most + 1`` places, and the
    alignment stays in the band of that width.
    """
    width = 2 * most + 1
    text = np.frombuffer(region.ljust(len(passage) + width, b"\0"), np.uint8)
    row, steps = np.zeros(width, np.int32), np.arange(width)
    for i, letter in enumerate(passage):
        after = row + (text[i : i + width] != letter)
        after[:-1] = np.minimum(after[:-1], row[1:] + 1)
        row = np.minimum.accumulate(after - steps) + steps
        if row.min() > most:
            return most + 1
    return int(row.min())


class Passages:
    """Benchmark passages indexed by their q-grams."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.item, self.text, hashes, owner, offset = [], [], [], [], []
        self.phrases: dict[bytes, list[int]] = {}
        for item, text in items:
            raw = np.frombuffer((text or "").encode(), np.uint8)
            whole = normalised(raw, np.array([0]))[0]
            if len(whole) < INSIDE:
                self.phrases.setdefault(whole.tobytes(), []).append(item)
                continue
            for size in (PASSAGE, EXCERPT) if len(whole) > EXCERPT else (PASSAGE,):
                last = max(0, len(whole) - size)
                for at in sorted({*range(0, last, size // 2), last}):
                    part = whole[at : at + size]
                    h = grams(part)
                    hashes.append(h)
                    owner.append(np.full(len(h), len(self.text)))
                    offset.append(np.arange(len(h)))
                    self.item.append(item)
                    self.text.append(part.tobytes())
        length = np.array([len(t) for t in self.text], np.int64)
        self.most = np.where(length < EDITED, 0, EDITS * length).astype(np.int64)
        self.need = np.maximum(1, length + 1 - Q * (self.most + 1))
        join = lambda x, kind: np.concatenate(x).astype(kind) if x else np.empty(0, kind)
        hashes = join(hashes, np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner, self.offset = hashes[order], join(owner, np.int64)[order], join(offset, np.int64)[order]
        self.seen = np.zeros(1 << _BITS, bool)
        self.seen[hashes & np.uint64((1 << _BITS) - 1)] = True

    def find(self, data: np.ndarray, starts: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text number, item, position and edits of each passage found.

        ``begins`` tells which bytes begin a word.  A passage inside a longer one of its
        item that was found there is left out.
        """
        sizes = np.diff(np.append(starts, len(data)))
        for text in np.flatnonzero((sizes > 0) & (sizes < INSIDE)).tolist():
            for item in self.phrases.get(data[starts[text] : starts[text] + sizes[text]].tobytes(), ()):
                yield text, item, 0, 0
        h = grams(data)
        at = np.flatnonzero(self.seen[h & np.uint64((1 << _BITS) - 1)])
        low, high = np.searchsorted(self.hashes, h[at]), np.searchsorted(self.hashes, h[at], "right")
        hits = high - low
        at, low = np.repeat(at, hits), np.repeat(low, hits)
        k = low + np.arange(len(low)) - np.repeat(np.cumsum(hits) - hits, hits)
        owner = self.owner[k]
        # diagonals of one passage after another on a single line, too far apart to share a band
        apart = len(data) + 4 * PASSAGE
        line = owner * apart + at - self.offset[k] + PASSAGE
        order = np.argsort(line, kind="stable")
        line, owner = line[order], owner[order]
        many = np.searchsorted(line, line + 2 * self.most[owner], "right") - np.arange(len(line)) >= self.need[owner]
        passed, done, found = -1, 0, {}
        for place in np.unique(line[many]).tolist():
            own, d = divmod(place, apart)
            d -= PASSAGE
            if own == passed and d <= done:
                continue
            passage, most = self.text[own], int(self.most[own])
            text = int(np.searchsorted(starts, min(max(d + len(passage) // 2, 0), len(data) - 1), "right")) - 1
            inside = found.setdefault((text, self.item[own]), [])
            if any(a <= d + most and d + len(passage) <= b + most for a, b in inside):
                continue
            end = starts[text + 1] if text + 1 < len(starts) else len(data)
            begin = max(starts[text], d - most)
            stop = begin + len(passage)
            if len(passage) < EDITED and not (begins[begin] and (stop >= end or begins[stop])):
                continue
            # letters missing before the text count as edits
            region = bytes(int(begin) - (d - most)) + data[begin : min(end, d + len(passage) + 3 * most + 1)].tobytes()
            edits = edits_within(passage, region, 2 * most)
            if edits <= most:
                passed, done = own, d + 2 * most
                if len(passage) > EXCERPT:
                    inside.append((d - most, d + len(passage) + most))
                yield text, self.item[own], int(begin - starts[text]), edits


def _search(items: list[tuple[int, str]]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(items)
        for batch in batches:
            ids, found = batch.column(0).to_pylist(), []
            for first, data, starts in pieces(batch.column(1)):
                found += [(ids[first + text], *rest) for text, *rest in passages.find(*normalised(data, starts))]
            columns = list(zip(*found)) or [[]] * 4
            yield pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int32())], ["doc_id", "item_id", "start", "edits"])

    return search


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``start`` and ``edits`` of every benchmark passage in ``docs``.

    ``start`` counts letters and digits before the place searched.  The benchmark
    is read in blocks of at most ``BLOCK`` bytes, each a pass over the documents,
    so what a task holds is bounded.  Null texts, and texts and items without a
    letter or digit, match nothing; repeated documents and items are found as often
    as they come; an empty benchmark gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), unmarked(F.col("text")).alias("text"))
    found, block, held = spark.createDataFrame([], FOUND), [], 0
    for row in benchmark.select("item_id", unmarked(F.col("text")).alias("text")).filter("text is not null").toLocalIterator():
        block.append((row[0], row[1]))
        held += len(row[1])
        if held >= BLOCK:
            found = found.unionByName(texts.mapInArrow(_search(block), FOUND))
            block, held = [], 0
    if block:
        found = found.unionByName(texts.mapInArrow(_search(block), FOUND))
    return found


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return benchmark_matches(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    Null and empty texts stay, repeated rows stay or go together, and an empty table stays empty.
    """
    found = benchmark_matches(docs, read(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
