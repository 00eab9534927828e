"""Identify languages by cross-parsing.

A suffix automaton per language holds a sample of labelled text.  A text is parsed
against each: every phrase is the longest match from where the last one ended.  The
language that needs the fewest phrases per byte wins.  Texts are cut into lanes of
equal length that walk the automata side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.shingles import pieces
from barwright.llm.tables import read

#: Labelled texts sampled per language, by a hash of their id, and characters taken of all of them together.
SAMPLE_TEXTS, SAMPLE_LENGTH = 60, 24_000
#: Bytes of a lane.
LANE = 256

#: Letters a-z in either case, then the bytes of longer characters; all else is one gap.
_CODE = np.zeros(256, np.int64)
_CODE[97:123] = _CODE[65:91] = np.arange(1, 27)
_CODE[128:] = np.arange(27, 155)
_CODES = 155


@lru_cache(maxsize=64)
def automaton(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Suffix automaton of ``text`` as tables: the next state, and whether a phrase ends there.

    Where no match goes on, the walk starts anew at the root with the same letter.
    """
    letters = _CODE[np.frombuffer(text, np.uint8)]
    nexts: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in letters.tolist():
        new = len(nexts)
        nexts.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p != -1 and c not in nexts[p]:
            nexts[p][c] = new
            p = link[p]
        if p != -1:
            q = nexts[p][c]
            if length[p] + 1 != length[q]:
                twin = len(nexts)
                nexts.append(dict(nexts[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p != -1 and nexts[p].get(c) == q:
                    nexts[p][c] = twin
                    p = link[p]
                link[q] = twin
                q = twin
            link[new] = q
        last = new
    go = np.full((len(nexts), _CODES), -1, np.int32)
    for state, below in enumerate(nexts):
        go[state, list(below)] = list(below.values())
    ends = go < 0
    root = np.maximum(go[0], 0)
    return np.where(ends, root, go).ravel(), ends.ravel()


def phrases(data: np.ndarray, starts: np.ndarray, sample: bytes) -> np.ndarray:
    """Number of phrases of each text when parsed against ``sample``."""
    go, ends = automaton(sample)
    codes = _CODE[data]
    sizes = np.diff(np.append(starts, len(data)))
    lanes = -(-sizes // LANE)
    text = np.repeat(np.arange(len(starts)), lanes)
    begin = starts[text] + LANE * (np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
    left = np.minimum(LANE, (starts + sizes)[text] - begin)
    order = np.argsort(-left, kind="stable")
    begin, left, text = begin[order], left[order], text[order]
    state, count = np.zeros(len(text), np.int64), np.ones(len(text), np.int64)
    active = np.searchsorted(-left, -np.arange(LANE), "left")
    for k in range(LANE):
        n = active[k]
        if not n:
            break
        at = state[:n] * _CODES + codes[begin[:n] + k]
        count[:n] += ends[at]
        state[:n] = go[at]
    return np.bincount(text, count, len(starts))


def _identified(samples: dict[str, bytes]):
    names = sorted(samples)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, sure = [], []
            for _, data, starts in pieces(batch.column(1), 1 << 20):
                sizes = np.maximum(1, np.diff(np.append(starts, len(data))))
                rate = np.array([phrases(data, starts, samples[name]) for name in names]) / sizes
                first = rate.argmin(0)
                least = rate.min(0)
                second = np.partition(rate, 1, 0)[1] if len(names) > 1 else least + 1
                best += [names[i] for i in first]
                sure += np.clip(1 - least / np.maximum(second, 1e-12), 0, 1).tolist()
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(best, pa.string()), pa.array(sure, pa.float64())], ["doc_id", "lettered", "lang", "score"])

    return identify


def language_samples(labelled: DataFrame) -> dict[str, bytes]:
    """A bounded sample of text for each language of ``labelled`` (``doc_id``, ``text``, ``lang``).

    Each sampled text gives a stretch from a hashed place, so that openings which many
    texts share do not stand for the language.  A language with fewer texts takes longer
    stretches of them.
    """
    rank = F.struct(F.xxhash64("doc_id"), "doc_id")
    rows = labelled.filter("lang is not null and length(text) > 0").select("lang", "text", rank.alias("rank"))
    # few rows per language pass the hash bound of their group, which is set from its count
    counts = rows.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.pmod(F.col("rank")["col1"], F.lit(1 << 30)) < F.least(F.lit(1.0), 3 * SAMPLE_TEXTS / F.col("n")) * (1 << 30)
    length = F.ceil(SAMPLE_LENGTH / F.least(F.lit(SAMPLE_TEXTS), "n")).cast("int")
    place = 1 + F.pmod(F.xxhash64("rank", F.lit(1)), F.greatest(F.lit(1), F.length("text") - length + 1)).cast("int")
    # one row per language travels to the texts, far less than the samples returned
    rows = rows.join(F.broadcast(counts), "lang").filter(share).select("lang", "rank", F.col("text").substr(place, length).alias("part"))
    few = rows.groupBy("lang").agg(F.slice(F.sort_array(F.collect_list(F.struct("rank", "part"))), 1, SAMPLE_TEXTS).alias("parts"))
    return {r["lang"]: "\n".join(p["part"] for p in r["parts"]).encode() for r in few.collect()}


def identified(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1, the lead over the next language) of ``docs``.

    Null texts and texts without a letter are ``und`` with score 0, and so is every
    text when there are no samples.  Languages that need equally few phrases are settled
    by the order of their names.  Each row is judged alone, repeated ones alike.
    """
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not samples:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    parsed = docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(_identified(samples), "doc_id long, lettered boolean, lang string, score double")
    return parsed.select("doc_id", F.when(F.col("lettered"), F.col("lang")).otherwise("und").alias("lang_pred"), F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))


def held_out() -> Column:
    """Whether a row is kept from training: a third of the ids, by their checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of all documents."""
    docs = read(spark, data_dir, "documents")
    found = identified(docs, language_samples(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
