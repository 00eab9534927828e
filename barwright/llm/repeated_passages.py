"""Remove passages that occurred before, exactly to the byte.

A byte goes when some string of ``LENGTH`` bytes that covers it also starts earlier:
in a document with a smaller id, or further up in the same one.  The first occurrence
of every string stays.

Whole copies of a document are found by checksum.  In the rest each string has an
anchor, the smallest hash of the ``GRAM``-byte grams in it, so equal strings have equal
anchors.  Anchors seen once are dropped.  The surroundings of the others are folded
where they are equal, and those that differ are suffix-sorted together: strings that
repeat are neighbours there with a common prefix of ``LENGTH`` bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.shingles import pieces
from barwright.llm.suffixes import repeats_previous, suffix_array
from barwright.llm.tables import read, written

LENGTH = 100
GRAM = 32
#: Surroundings sorted together, in bytes.
BLOCK = 1 << 20
#: Anchors with more different surroundings are compared string by string across tasks.
CROWDED = 20_000

_SPAN = LENGTH - GRAM + 1


def anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``LENGTH`` bytes that lie within one text.

    Gives the text number, the anchor's hash, the first string's start in the text,
    the number of strings (one start after another) and the anchor's distance from it.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    h, base = data.astype(np.uint64) + np.uint64(1), np.uint64(0x9E3779B97F4A7C15)
    for shift in (1, 2, 4, 8, 16):
        h = h[:-shift] * base ** np.uint64(shift) + h[shift:]
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    low = (h & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(h), dtype=np.uint64)
    width = 1
    while 2 * width <= _SPAN:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:n], low[_SPAN - width : _SPAN - width + n])
    at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.append(starts[1:], len(data))
    text = np.repeat(np.arange(len(starts)), ends - starts)[:n]
    inside = np.arange(n) + LENGTH <= ends[text]
    new = inside & np.concatenate(([True], (at[1:] != at[:-1]) | ~inside[:-1] | (text[1:] != text[:-1])))
    first = np.flatnonzero(new)
    count = np.add.reduceat(inside, first) if len(first) else first
    return text[first], h[at[first]].view(np.int64), first - starts[text[first]], count.astype(np.int64), at[first] - first


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first, data, starts in pieces(batch.column(1)):
            text, key, start, count, ahead = anchors(data, starts)
            yield pa.record_batch([pa.array(key), pa.array(ids[first + text]), pa.array(start << 16 | count << 8 | ahead)], ["key", "doc_id", "place"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all strings of each repeated anchor."""
    for batch in batches:
        for k in range(0, batch.num_rows, 200):
            ids, keys, places, around = [], [], [], []
            for row in batch.slice(k, 200).to_pylist():
                data = row["text"].encode()
                for a in row["anchors"]:
                    start, count = a["place"] >> 16, a["place"] >> 8 & 255
                    ids.append(row["doc_id"])
                    keys.append(a["key"])
                    places.append(a["place"])
                    around.append(data[start : start + count + LENGTH - 1])
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(ids, pa.int64()), pa.array(places, pa.int64()), pa.array(around, pa.binary())], ["key", "doc_id", "place", "around"])


def later_strings(ids: np.ndarray, starts: np.ndarray, around: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that occur earlier in these surroundings: document, first byte and end.

    ``around[i]`` starts at byte ``starts[i]`` of document ``ids[i]``.
    """
    size = np.array([len(a) for a in around])
    data = np.frombuffer(b"".join(around), np.uint8)
    begin = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(size)), size)
    whole = np.arange(len(data)) + LENGTH <= (begin + size)[owner]
    order = suffix_array(data, LENGTH)
    order = order[whole[order]]
    string = np.cumsum(~repeats_previous(data, order, LENGTH)) - 1
    place = np.arange(len(data)) - begin[owner] + starts[owner]
    rank = np.lexsort((place[order], ids[owner[order]], string))
    later = np.zeros(len(data), bool)
    later[order[rank]] = np.concatenate(([False], string[rank][1:] == string[rank][:-1]))[: len(rank)]
    first = np.flatnonzero(later & ~(np.concatenate(([False], later[:-1])) & (owner == np.concatenate(([-1], owner[:-1])))))
    last = np.flatnonzero(later & ~(np.concatenate((later[1:], [False])) & (owner == np.concatenate((owner[1:], [-1])))))
    return ids[owner[first]], place[first], place[last] + LENGTH


def _sorted_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort runs of whole anchors; the rows arrive ordered by anchor."""

    def found(rows: pa.Table) -> pa.RecordBatch:
        a, b, c = later_strings(rows["doc_id"].to_numpy(), rows["place"].to_numpy() >> 16, rows["around"].to_pylist())
        return pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(c, pa.int64())], ["doc_id", "start", "end"])

    held, size = [], 0
    for batch in batches:
        for k in range(0, batch.num_rows, 2000):
            part = batch.slice(k, 2000)
            held.append(part)
            size += part.num_rows * 140
            if size > BLOCK:
                rows = pa.Table.from_batches(held)
                keys = rows["key"].to_numpy()
                cut = int(np.searchsorted(keys, keys[-1]))
                if cut:
                    yield found(rows.slice(0, cut))
                    held, size = rows.slice(cut).to_batches(), (len(keys) - cut) * 140
    if held:
        yield found(pa.Table.from_batches(held))


def _by_string(crowded: DataFrame) -> DataFrame:
    """The same for anchors with very many surroundings: one row per string, first ones found by aggregation."""
    start, count = F.shiftright("place", 16), F.shiftright("place", 8).bitwiseAND(255)
    strings = crowded.select("doc_id", start.alias("from"), "around", F.posexplode(F.sequence(F.lit(1), count.cast("int"))).alias("k", "nth"))
    strings = strings.select("doc_id", (F.col("from") + F.col("k")).alias("start"), F.sha2(F.substring("around", F.col("nth"), F.lit(LENGTH)), 256).alias("string"))
    first = strings.groupBy("string").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    later = strings.join(first, "string").filter(F.struct("doc_id", "start") > F.col("first"))
    return later.select("doc_id", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of byte spans that repeat earlier strings; spans may overlap.

    ``texts`` has one row per ``doc_id`` with a ``text`` that is not null.
    """
    # anchors are cheaper to find twice than to store: there is one for every 35 bytes or so
    found = texts.select("doc_id", "text").mapInArrow(_anchored, "key long, doc_id long, place long")
    often = found.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    per_text = found.join(often, "key").groupBy("doc_id").agg(F.collect_list(F.struct("key", "place")).alias("anchors"))
    around = texts.select("doc_id", "text").join(per_text, "doc_id").mapInArrow(_surroundings, "key long, doc_id long, place long, around binary")
    stored = written(around, "surroundings")
    # checksums do not compress: 128 bits tell surroundings apart and are computed again, not stored
    around = stored.withColumn("sum", F.substring(F.unhex(F.sha2("around", 256)), 1, 16))
    start = F.shiftright("place", 16)
    span = ("doc_id", start.alias("start"), (start + F.octet_length("around")).alias("end"))
    equal = written(around.groupBy("key", "sum").agg(F.min(F.struct("doc_id", "place")).alias("first")), "different-surroundings")
    firsts = equal.select("key", "sum", F.col("first.doc_id").alias("first_id"), F.shiftright("first.place", 16).alias("first_start"))
    copies = around.select("key", "sum", *span).join(firsts, ["key", "sum"]).filter("doc_id != first_id or start != first_start").select("doc_id", "start", "end")
    # only anchors with unlike surroundings need the bytes again
    counts = equal.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    unlike = equal.join(counts, "key").select("key", "n", "first.doc_id", "first.place")
    left = written(stored.join(unlike, ["key", "doc_id", "place"]).select("key", "n", "doc_id", "place", "around"), "unlike-surroundings")
    blocks = left.filter(F.col("n") <= CROWDED).drop("n").repartition("key").sortWithinPartitions("key")
    spans = blocks.mapInArrow(_sorted_blocks, "doc_id long, start long, end long")
    return copies.unionByName(spans).unionByName(_by_string(left.filter(F.col("n") > CROWDED)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            data, kept, at, removed, runs = text.encode(), hashlib.sha256(), 0, 0, 0
            last = -1
            for start, end in sorted((s["start"], s["end"]) for s in spans):
                if start > last:
                    kept.update(data[at:start])
                    runs += 1
                    removed += end - start
                elif end > last:
                    removed += end - last
                last = at = max(last, end)
            kept.update(data[at:])
            out.append((doc, removed, runs, kept.hexdigest()))
        columns = list(zip(*out)) or [[]] * 4
        yield pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.string())], ["doc_id", "n_removed", "n_spans", "kept_sha256"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every text once repeated passages are removed.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept_sha256`` of the bytes that stay.  A null text is empty.  A repeated row is
    returned as often as it comes and removes nothing from itself; different texts must not
    share a ``doc_id``.  Other columns are ignored and an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sums = written(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sum")), "checksums")
    firsts = written(sums.groupBy("sum").agg(F.min("doc_id").alias("first")), "first-texts")
    long = texts.filter(F.octet_length("text") >= LENGTH).join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    # texts move only where some rows are repeated
    if not sums.groupBy("doc_id").count().filter("count > 1").isEmpty():
        long = long.dropDuplicates(["doc_id"])
    spans = repeated_spans(long).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = texts.join(spans, "doc_id").select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id long, n_removed long, n_spans long, kept_sha256 string")
    known = sums.join(firsts, "sum").join(cut.dropDuplicates(["doc_id"]), "doc_id", "left")
    copy = (F.col("doc_id") != F.col("first")) & (F.col("n_bytes") >= LENGTH)
    pick = lambda if_copy, name, other: F.when(copy, if_copy).otherwise(F.coalesce(name, other)).alias(name)
    return known.select(
        "doc_id", "n_bytes", pick(F.col("n_bytes"), "n_removed", F.lit(0)), pick(F.lit(1).cast("long"), "n_spans", F.lit(0)),
        pick(F.lit(hashlib.sha256().hexdigest()), "kept_sha256", F.col("sum")),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages repeated across and within all documents."""
    return without_repeats(read(spark, data_dir, "documents"))
