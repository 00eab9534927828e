"""The corpus pipeline and its stages on small tables made up for the tests.

All texts are invented, the insults among them included.
"""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from barwright.llm import decontaminate, language, mixing, near_vectors, ngram_join, sharding, url_filter

rng = np.random.default_rng(11)
VOCABULARY = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(3, 9))) for _ in range(900)]


def prose(n):
    return " ".join(rng.choice(VOCABULARY, n))


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    clean = {i: prose(80) for i in range(200)}
    toxic = {i: f"{prose(30)} you clodhead {prose(10)} clodhead {prose(5)}" for i in range(200, 300)}
    copies = {300 + i: f"{clean[i]} again" for i in range(20)}
    item = prose(50)
    leaks = {400 + i: f"{prose(20)} {item} {prose(20)}" for i in range(5)}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in {**clean, **toxic, **copies, **leaks, 500: None}.items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i in toxic)) for i, *_ in rows], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {r["doc_id"] for r in out}
    assert left <= {*clean, 500} and len(left) > 150
    assert all(r["text"] == clean.get(r["doc_id"]) for r in out)
    shards = Counter(r["shard"] for r in out)
    assert len(shards) == 16 and max(shards.values()) - min(shards.values()) <= 1


CLASHING = ["size", "turn", "copy", "copies", "first", "low", "high", "ring_key", "row", "n", "_cell", "component_id", "start"]


def test_stages_keep_columns_of_any_name(spark, monkeypatch):
    schema = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
    rows = [(i // 2, prose(30) if i % 9 else None, "s", *CLASHING) for i in range(40)]
    docs = spark.createDataFrame(rows, schema)
    monkeypatch.setattr(decontaminate, "read", lambda *_: spark.createDataFrame([(1, prose(40))], "item_id long, text string"))
    for stage in (ngram_join.without_near_copies, decontaminate.without_benchmark, mixing.repeated_by_mix, sharding.with_shards):
        out = stage(spark, docs, "")
        got = out.collect()
        assert out.columns[: len(docs.columns)] == docs.columns
        assert got and {tuple(r)[: len(docs.columns)] for r in got} <= set(rows)
        assert stage(spark, docs.limit(0), "").count() == 0


def test_rows_that_share_an_id_keep_their_texts(spark):
    one, two = prose(50), prose(50)
    docs = spark.createDataFrame([(1, one), (1, two), (1, two), (2, None)], "doc_id long, text string")
    kept = ngram_join.without_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, one), (1, two), (2, None)], key=str)


def test_short_benchmark_items(spark):
    question = "What is the boiling point of zinc?"
    items = [(1, question), (2, "Why not?"), (3, "?!")]
    texts = [f"{prose(20)}. {question} {prose(5)}", question, question.replace("point", "paint"), f"x{question}", "why, not", f"{prose(9)} why not {prose(9)}", "?!", prose(30)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.benchmark_matches(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 1), (1, 1), (4, 2)]


def test_benchmark_copies_with_other_marks_and_capitals(spark):
    words = [f"{w}é" for w in rng.choice(VOCABULARY, 40)]
    texts = [" ".join(words), " ".join(f"“{w}”" for w in words), " – ".join(words).upper(), prose(60)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.benchmark_matches(frame, spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == {0, 1, 2}


def test_rules_for_a_path_leave_other_pages_alone(spark):
    urls = [f"http://www.example.com/de/{i}" for i in range(50)] + ["http://www.example.com/en/", "http://a.net/", "http://b.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {r["page_id"]: r["verdict"] for r in url_filter.judged(pages).collect()}
    assert [verdicts[i] for i in (0, 50, 51, 52)] == ["block", "allow", "block", "allow"]


def test_hosts_inherit_from_their_domain(spark):
    bad = [(f"{c}.spam.de", 40, 40) for c in "abc"] + [("www.spam.co.uk", 40, 40)]
    good = [(f"{c}.ibm.de", 40, 0) for c in "abc"] + [(f"www.fine{c}.co.uk", 40, 0) for c in "abc"]
    hosts = spark.createDataFrame([*bad, *good, ("new.spam.de", 0, 0), ("new.ibm.de", 0, 0), ("new.co.uk", 0, 0)], "host string, n long, bad long")
    share = {r["host"]: r["share"] for r in url_filter.host_reputation(hosts).collect()}
    assert share["new.spam.de"] > 0.8 and share["new.ibm.de"] < 0.2 and share["new.co.uk"] < 0.5


def test_language_samples_look_past_shared_openings(spark):
    opening = "the same notice opens every text " * 40
    rows = [(i, opening + ("abba baab " if i % 2 else "xyyx yxxy ") * 800, "ab" if i % 2 else "xy") for i in range(20)]
    samples = language.language_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert samples["ab"].count(b"abba") > 1000 and samples["xy"].count(b"xyyx") > 1000
    assert max(map(len, samples.values())) < 1.1 * language.SAMPLE_LENGTH


@pytest.mark.parametrize("size", [8, 64])
def test_recall_of_vectors_in_many_cells(spark, size):
    base = rng.normal(size=(600, size))
    x = np.concatenate([base, base + rng.normal(size=base.shape) * 0.3])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = int((unit @ unit.T >= 0.93).sum()) - len(x)
    frame = spark.createDataFrame([(i, 1, v) for i, v in enumerate(x.tolist())], "vec_id long, label int, embedding array<double>")
    found = near_vectors.near_duplicates(frame, 100).agg({"n_links": "sum"}).first()[0]
    assert 0.95 * links <= found <= links
