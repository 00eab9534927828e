"""Toxicity scores from a learned lexicon, misspellings and context windows.

A lexicon of terms (whole words and word beginnings) is learned from labelled
texts: terms that toxic texts use far more often.  It is held in a trie.  A
Levenshtein automaton of distance one, run down the trie, also finds misspelled
terms.  Each hit is weighed by the hits in a window of words around it, and hits
inside quotation marks are counted apart, so that a quoted insult differs from
abuse.  A logistic model turns these figures into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.tables import read, written

#: Most labelled texts used for training, taken by a hash of their id.
TRAINING_TEXTS = 20_000
#: Most terms of the lexicon.
TERMS = 400
#: Lengths of word beginnings that may become terms; they end in ``*``.
STEMS = (5, 6, 7)
#: Words on either side of a hit that make up its context.
WINDOW = 12
#: Words shorter than this are never taken for misspelled terms.
SHORTEST_MISSPELLED = 5
#: Texts with this score or more count as toxic.
THRESHOLD = 0.3

_WORD = re.compile(r"[^\W\d_]+|[“”«»]")
#: A straight mark that opens a quotation; the others close one.
_OPENS = re.compile(r'(?<![\w"])"(?=\w)')


def quotations(words: list[str]) -> tuple[list[int], list[int]]:
    """Where quotations begin and end; a mark without a partner quotes nothing."""
    begins, ends, begin = [], [], None
    for k, word in enumerate(words):
        if word in "“«":
            begin = k
        elif word in "”»" and begin is not None:
            begins.append(begin)
            ends.append(k)
            begin = None
    return begins, ends


class Lexicon:
    """Terms and their weights in a trie that a distance-one automaton can walk."""

    def __init__(self, terms: dict[str, float]) -> None:
        self.terms = terms
        self.known: dict[str, tuple[float, bool]] = {}
        self.trie: dict = {}
        for term, weight in terms.items():
            if term[-1] != "*" and len(term) >= SHORTEST_MISSPELLED:
                node = self.trie
                for letter in term:
                    node = node.setdefault(letter, {})
                node[""] = weight

    def misspelled(self, word: str) -> float:
        """Largest weight of a term one insertion, deletion or exchange away."""
        best, n = 0.0, len(word)
        # a state is a trie node, how much of the word is read, and the edits made
        stack = [(self.trie, 0, 0)]
        while stack:
            node, i, edits = stack.pop()
            if "" in node and n - i + edits <= 1:
                best = max(best, node[""])
            if i < n and word[i] in node:
                stack.append((node[word[i]], i + 1, edits))
            if not edits:
                if i < n:
                    stack.append((node, i + 1, 1))
                for letter, below in node.items():
                    if letter:
                        stack.append((below, i, 1))
                        if i < n and letter != word[i]:
                            stack.append((below, i + 1, 1))
        return best

    def weigh(self, word: str) -> tuple[float, bool]:
        """Weight of a word, 0 if it matches no term, and whether it is misspelled."""
        found = max([self.terms.get(word, 0.0), *(self.terms.get(f"{word[:k]}*", 0.0) for k in STEMS if len(word) >= k)])
        if found or len(word) < SHORTEST_MISSPELLED:
            return found, False
        found = self.misspelled(word)
        return found, found > 0

    def features(self, text: str | None) -> list[float]:
        """What the model sees of one text: weighed hits, their share, the densest window, misspelled and quoted hits."""
        words = _WORD.findall(_OPENS.sub("“", (text or "").lower()).replace('"', "”"))
        known = self.known
        if len(known) > 500_000:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.weigh(word)
        hits = [(i, *known[w]) for i, w in enumerate(words) if known[w][0]]
        plain = misspelled = quoted = densest = 0.0
        if hits:
            at = np.array([h[0] for h in hits])
            weight = np.array([h[1] for h in hits])
            total = np.concatenate(([0.0], np.cumsum(weight)))
            near = total[np.searchsorted(at, at + WINDOW, "right")] - total[np.searchsorted(at, at - WINDOW)]
            begins, ends = quotations(words)
            inside = np.searchsorted(begins, at) > np.searchsorted(ends, at)
            fuzzy = np.array([h[2] for h in hits])
            plain, misspelled = weight[~fuzzy & ~inside].sum(), weight[fuzzy & ~inside].sum()
            quoted, densest = weight[inside].sum(), near[~inside].max(initial=0.0)
        n = len(words) + 20
        return [np.log1p(plain), min(1.0, plain / n), np.log1p(densest), np.log1p(misspelled), misspelled / n, np.log1p(quoted), np.log(n)]


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Terms that toxic texts use most in excess, with the log of the excess as weight.

    ``labelled`` has ``doc_id``, ``text`` and ``toxic``.  Counts cover all its
    rows; only the best ``TERMS`` terms reach the driver.
    """
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)).alias("word")
    used = labelled.select("doc_id", "toxic", word).groupBy("doc_id", "toxic", "word").agg(F.count("*").alias("n"))
    terms = F.array(F.col("word"), *(F.when(F.length("word") >= k, F.concat(F.substring("word", 1, k), F.lit("*"))) for k in STEMS))
    used = used.select("doc_id", "toxic", "n", F.explode(F.array_compact(terms)).alias("term"))
    bad = F.col("toxic") == 1
    total = used.filter("term not like '%*'").agg(F.sum(F.when(bad, F.col("n"))), F.sum(F.when(~bad, F.col("n")))).first()
    if not total[0] or not total[1]:
        return {}
    counts = used.groupBy("term").agg(
        F.approx_count_distinct(F.when(bad, F.col("doc_id"))).alias("texts"),
        F.sum(F.when(bad, F.least("n", F.lit(3))).otherwise(0)).alias("bad"), F.sum(F.when(bad, 0).otherwise(F.least("n", F.lit(3)))).alias("good"),
    ).filter("texts >= 5")
    excess = F.log((F.col("bad") / F.lit(total[0])) / ((F.col("good") + 1) / F.lit(total[1])))
    best = counts.withColumn("weight", excess).filter("weight > 1.8").orderBy(F.desc(F.col("weight") * F.col("bad")), "term").limit(TERMS)
    return {r["term"]: float(r["weight"]) for r in best.collect()}


def _scored(terms: dict[str, float], weights: list[float], bias: float):
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(terms)
        for texts in parts:
            x = np.array([lexicon.features(t) for t in texts]).reshape(len(texts), -1) @ np.array(weights) + bias if len(texts) else np.empty(0)
            yield pd.Series(1 / (1 + np.exp(-x)))

    return score


def _measured(terms: dict[str, float]):
    def measure(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(terms)
        for texts in parts:
            yield pd.Series([[float(x) for x in lexicon.features(t)] for t in texts], dtype=object)

    return measure


def toxicity_scorer(labelled: DataFrame):
    """Learn from ``labelled`` (``doc_id``, ``text``, ``toxic``), at most ``TRAINING_TEXTS`` rows, a function from a text column to its score.

    Rows with a null label are left out.  Without both labels, or without any
    telling term, every text gets the share of toxic rows, or 0 without rows.
    """
    tasks = labelled.sparkSession.sparkContext.defaultParallelism
    rows = written(labelled.filter("toxic is not null").select("doc_id", "text", "toxic").repartition(tasks), "labelled")
    terms = learn_lexicon(rows)
    if not terms:
        share = rows.agg(F.avg("toxic")).first()[0] or 0.0
        return lambda text: F.lit(float(share))
    measured = F.pandas_udf(_measured(terms), "array<double>")
    model = LogisticRegression(labelCol="toxic", regParam=0.001).fit(written(rows.select("toxic", measured("text").alias("x")), "measured").select("toxic", array_to_vector("x").alias("features")))
    return F.pandas_udf(_scored(terms, [float(x) for x in model.coefficients], float(model.intercept)), "double")


def held_out() -> Column:
    """Whether a row is kept from training: a quarter of the ids, by their checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _trained(spark: SparkSession, docs: DataFrame, data_dir: str):
    """Learn from a fixed number of labelled documents; only their ids are drawn and sent to the texts."""
    labels = read(spark, data_dir, "labels").select("doc_id", "toxic").filter(F.col("toxic").isNotNull() & ~held_out())
    drawn = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    return toxicity_scorer(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` of all documents.

    Null and empty texts are scored as texts without a hit.
    """
    docs = read(spark, data_dir, "documents")
    score = _trained(spark, docs, data_dir)
    scored = docs.select("doc_id", held_out().alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without the rows that ``document_toxicity`` predicts to be toxic."""
    score = _trained(spark, read(spark, data_dir, "documents"), data_dir)
    return docs.filter(score(F.col("text")) < THRESHOLD)
