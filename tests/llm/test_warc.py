"""Archives read back as they were written.  Addresses and pages are made up for the tests."""

import gzip
import hashlib
from datetime import datetime, timezone

import numpy as np
import pytest

from barwright.llm import warc

LONG = "<p>same page</p>" * 20


@pytest.fixture(scope="module")
def pages():
    rng = np.random.default_rng(2)
    rows = [(k, f"https://{'www.' * (k % 2)}site{k % 7}.example/{k % 11}?q=%41", f"<p>{k}</p>" * int(rng.integers(1, 300))) for k in range(300)]
    rows += [(1000 - k, "http://a.example/", LONG) for k in range(200)] + [(801, "http://a.example/", LONG)] * 2
    rows += [(1100, None, None), (1101, "", ""), (1102, "no address\r\nX: y", "é\r\n\r\nWARC/1.1\r\n"), (1103, "http://b.example", "x" * 99), (1104, "http://b.example", "x" * 99)]
    return rows + [(None, "http://a.example/", LONG), (1105, "http://long.example", "long " * 400_000)]


def test_round_trip(spark, pages):
    table = spark.createDataFrame([(i, u, h, "x", 1) for i, u, h in pages], "page_id long, url string, html string, digest string, first int").repartition(4)
    index = warc.merged_histories(warc.write_archives(table, archive_bytes=20_000), range_rows=100).cache()
    got = sorted((tuple(r) for r in warc.read_captures(index).drop("captured").collect()), key=repr)
    first = min(i for i, _, h in pages if h == LONG and i is not None)
    want = []
    for i, url, html in pages:
        payload = (html or "").encode()
        revisit = html == LONG and i != first
        want.append((i, url, "revisit" if revisit else "response", first if revisit else None, None if revisit else payload, len(payload), hashlib.sha256(payload).hexdigest()))
    assert got == sorted(want, key=repr)
    assert warc.read_captures(warc.merged_histories(warc.write_archives(table.limit(0)))).isEmpty()


def test_index_is_in_global_order(spark, pages):
    time = lambda i: None if i is None or i % 5 == 0 else datetime(2024, 1, 1 + i % 3, tzinfo=timezone.utc)
    table = spark.createDataFrame([(i, u, "x", time(i)) for i, u, _ in pages], "page_id long, url string, html string, captured timestamp").repartition(5)
    index = warc.merged_histories(warc.write_archives(table, archive_bytes=3_000), range_rows=60)
    assert index.rdd.getNumPartitions() > 3
    rows = [(r["url_key"], r["captured"], r["page_id"]) for r in index.collect()]
    assert len(rows) == len(pages) and rows == sorted(rows, key=lambda r: tuple((v is None, v) for v in r))
    assert "example,site3,www)/3?q=%41" in {r[0] for r in rows}


def test_archives_are_plain_gzipped_records(spark):
    table = spark.createDataFrame([(1, "http://a.example/", "<p>hi</p>")], "page_id long, url string, html string")
    place = warc.write_archives(table).first()
    record = gzip.decompress(open(place["archive"], "rb").read())
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and record.endswith(b"\r\n\r\n<p>hi</p>\r\n\r\n")


def test_loser_tree_merges_any_runs():
    rng = np.random.default_rng(1)
    for k in range(12):
        runs = [sorted(rng.integers(0, 50, int(rng.integers(0, 9))).tolist()) for _ in range(k)]
        assert list(warc.LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)
