"""Ranked search against a plain computation of every score.  All texts are made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest

from barwright.llm import ranked_search as rs


def brute(docs, queries, most):
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = [(i, Counter(word.findall((t or "").translate(lower)))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    count, total = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(w for _, c in counts for w in c)
    out = set()
    for item in {i for i, _ in queries}:
        asked = {w for i, t in queries if i == item for w in word.findall((t or "").translate(lower))}
        scores = []
        for i, c in counts:
            m = 100 - 50 + 50 * c.total() * count // total
            score = sum(rs.rarity(count, holding[w]) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in asked if w in c)
            scores.append((-score, float("inf") if i is None else i))
        best = [(s, i) for s, i in sorted(scores)[:most] if s]
        out |= {(item, k + 1, None if i == float("inf") else i, -s) for k, (s, i) in enumerate(best)}
    return out


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    vocabulary = ["".join(rng.choice(list("abcdeéß7"), rng.integers(1, 4))) for _ in range(300)]
    share = 1 / np.arange(1, 301)
    prose = lambda n: " ".join(rng.choice(vocabulary, n, p=share / share.sum()))
    docs = [(k, prose(int(rng.integers(1, 120)))) for k in range(700)]
    docs += [(700 + k, docs[5][1].upper()) for k in range(30)] + [(5, docs[5][1])] * 2
    docs += [(None, docs[5][1]), (800, None), (801, ""), (802, " -- \x7f"), (803, prose(30_000)), (804, "É é"), (805, "a-b_a b")]
    queries = [(k, prose(12)) for k in range(12)] + [(12, None), (13, "?!"), (14, "É"), (15, docs[5][1]), (15, "ABC"), (15, "ABC"), (None, "a b")]
    return docs, queries


@pytest.mark.parametrize("most, query_bytes", [(50, 1 << 20), (3, 200)])
def test_ranks_and_scores_match_brute_force(spark, texts, monkeypatch, most, query_bytes):
    docs, queries = texts
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, score string, rank long").repartition(3)
    asked = spark.createDataFrame([(i, t, "y") for i, t in queries], "item_id long, text string, doc_id string")
    got = [tuple(r) for r in rs.ranked_search(table, asked, most, query_bytes).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(docs, queries, most)
    assert rs.ranked_search(table.limit(0), asked).isEmpty() and rs.ranked_search(table, asked.limit(0)).isEmpty()


def test_bounds_skip_leaves_but_no_result():
    rng = np.random.default_rng(9)
    # Small variations of 40 vectors, as groups of near-copies are.
    base = [(np.sort(rng.choice(80, 6, replace=False)), rng.integers(1, 900_000, 6)) for _ in range(40)]
    terms = np.concatenate([base[k % 40][0] for k in range(4000)])
    values = np.concatenate([base[k % 40][1] + rng.integers(0, 9, 6) for k in range(4000)])
    rows = rs.Vectors(np.arange(4000), 6 * np.arange(4000), terms, values)
    nodes = rs.ball_tree(rows, 80, leaf=32)
    centres, radii = np.stack([n.centre for n in nodes]), np.array([n.radius for n in nodes])
    asked, weights, best = np.array([1, 2, 3]), np.array([9000, 500, 7000]), rs.Best(10)
    scored = rs.search_tree(nodes, centres, radii, asked, weights, best)
    dense = np.zeros(80, np.int64)
    dense[asked] = weights
    scores = rows.dot(dense)
    assert best.ids.tolist() == np.lexsort((rows.ids, -scores))[:10].tolist()
    assert scored < sum(n.leaf is not None for n in nodes)
