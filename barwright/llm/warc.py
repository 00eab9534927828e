"""Web archives: pages written as WARC records, indexed by address and time, and read back.

Every task packs its pages into archives of bounded size and lists their captures,
sorted by address key and time.  These sorted runs are then merged: Spark deals them
into ranges of keys, and within each range a loser tree merges the runs (Knuth, "The
Art of Computer Programming", vol. 3, 5.4.1), so the index holds the history of every
address in order.

Equal payloads are stored once; further captures become ``revisit`` records that name
the first.  Archives lie in the shared work folder under names no other attempt of a
task uses, and only the archives of finished tasks are listed, so lost executors leave
nothing but unused files.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm.tables import read, written
from barwright.session import fresh_path

#: Payloads below this many bytes are stored again each time.
LEAST_BYTES = 100
#: Bytes of records after which a new archive begins.
ARCHIVE_BYTES = 256 << 20
#: Captures merged in one task.
RANGE_ROWS = 250_000
#: Parts over which the copies of one payload are spread.
SALTS = 16
INDEX = "url_key string, captured timestamp, page_id long, archive string, offset long, length long"
CAPTURE = "page_id long, url string, captured timestamp, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"


def url_key(url: F.Column) -> F.Column:
    """Sort key that keeps a host's pages together and hosts beside their parent domain: ``com,example)/path``."""
    rest = F.regexp_replace(url, "^[^:/?#]*://", "")
    host = F.lower(F.regexp_extract(rest, "^[^/?#]*", 0))
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), ","), F.lit(")"), F.substring(rest, F.length(host) + 1, 1 << 30))


def with_first_captures(pages: DataFrame) -> DataFrame:
    """Add the payload, its digest and ``first``, the smallest ``page_id`` with an equal payload worth sharing.

    A payload that much of the table repeats is counted and joined in parts, so no
    task holds all of its copies.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", "captured", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)))
    parts = rows.where(F.octet_length("payload") >= LEAST_BYTES).groupBy("digest", "part").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    shared = parts.groupBy("digest").agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.collect_set("part").alias("parts"))
    shared = shared.where("n > 1").select("digest", "first", F.explode("parts").alias("part"))
    return rows.join(shared, ["digest", "part"], "left")


def _record(page: dict[str, Any], revisit: bool) -> bytes:
    """One capture as a WARC record; a revisit holds the response's header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    block = http if revisit else http + page["payload"]
    name = lambda number: f"<urn:capture:{'' if number is None else number}>"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page["page_id"]),
        "WARC-Date": page["captured"].strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
    }
    if page["url"] is not None:
        fields["WARC-Target-URI"] = page["url"].replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = name(page["first"])
    head = "".join(f"{key}: {value}\r\n" for key, value in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _packed(folder: str, archive_bytes: int):
    """Write pages to gzipped archives; gives the captures of each as a sorted run."""

    def key(row: tuple) -> tuple:
        return tuple((value is None, value) for value in row[:3])

    def listed(run: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*sorted(run, key=key)))
        types = [pa.string(), pa.timestamp("us", "UTC"), pa.int64(), pa.string(), pa.int64(), pa.int64()]
        names = ["url_key", "captured", "page_id", "archive", "offset", "length"]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _file_system(folder)
        out, run, name, at = None, [], "", 0
        for batch in batches:
            for k in range(batch.num_rows):
                page = {c: batch[c][k].as_py() for c in batch.schema.names}
                if out is None:
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                first, number = page["first"], page["page_id"]
                packed = gzip.compress(_record(page, first is not None and (number is None or first < number)), 4, mtime=0)
                out.write(packed)
                run.append((page["url_key"], page["captured"], number, f"{folder}/{name}", at, len(packed)))
                at += len(packed)
                if at >= archive_bytes:
                    out.close()
                    yield listed(run)
                    out, run = None, []
        if out is not None:
            out.close()
            yield listed(run)

    return pack


def write_archives(pages: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record per page; gives the captures (``INDEX``), a sorted run for each archive.

    ``pages`` has ``page_id``, ``url`` and ``html``, and may have the time ``captured``;
    where that is missing, the time of writing counts.  Other columns are ignored.  A
    null ``html`` is an empty payload.  Of equal payloads of at least 100 bytes, the one
    with the smallest ``page_id`` is stored and the others revisit it; repeated rows with
    that id are all stored.
    """
    spark = pages.sparkSession
    now = spark.range(1).select(F.current_timestamp()).first()[0]
    time = F.coalesce(F.col("captured").cast("timestamp"), F.lit(now)) if "captured" in pages.columns else F.lit(now)
    rows = with_first_captures(pages.select("page_id", "url", "html", time.alias("captured"))).withColumn("url_key", url_key(F.col("url")))
    folder = fresh_path(spark, "archives")
    system, root = _file_system(folder)
    system.create_dir(root)
    return written(rows.select("page_id", "url", "url_key", "captured", "payload", "digest", "first").mapInArrow(_packed(folder, archive_bytes), INDEX), "captures")


class LoserTree:
    """Merges sorted sequences: each inner node keeps the loser of a match, the winner moves on.

    Taking the next item replays only the matches on the path of its sequence.
    """

    def __init__(self, runs: Sequence[Iterator[Any]]):
        self.runs, self.size = runs, len(runs)
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * self.size
        for k in range(self.size):
            self._replay(k)

    def _before(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[b] is None and (self.heads[a] is not None or a < b)
        return (self.heads[a], a) < (self.heads[b], b)

    def _replay(self, winner: int) -> None:
        at = (winner + self.size) // 2
        while at > 0:
            if self.losers[at] < 0:
                self.losers[at] = winner
                return
            if self._before(self.losers[at], winner):
                self.losers[at], winner = winner, self.losers[at]
            at //= 2
        self.losers[0] = winner

    def __iter__(self) -> Iterator[Any]:
        while self.size and self.heads[self.losers[0]] is not None:
            run = self.losers[0]
            yield self.heads[run]
            self.heads[run] = next(self.runs[run], None)
            self._replay(run)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one range, which follow one another, into one sequence."""
    held = list(batches)
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    archive = table["archive"].to_pandas().to_numpy()
    borders = np.flatnonzero(np.concatenate(([True], archive[1:] != archive[:-1], [True])))

    def run(first: int, after: int) -> Iterator[tuple]:
        part = table.slice(first, after - first)
        columns = [part["url_key"].to_pylist(), part["captured"].cast(pa.int64()).to_pylist(), part["page_id"].to_pylist()]
        for k, (url, time, page) in enumerate(zip(*columns)):
            yield (url is None, url or "", time, page is None, page or 0, first + k)

    order = [item[-1] for item in LoserTree([run(a, b) for a, b in zip(borders[:-1], borders[1:])])]
    yield from table.take(pa.array(order, pa.int64())).to_batches(max_chunksize=10_000)


def merged_histories(captures: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """All captures ordered by address key, time and ``page_id``, nulls last; partitions follow one another.

    Ranges are cut by all three, so captures of one address can spread over many tasks.
    """
    ranges = max(1, -(-captures.count() // range_rows))
    order = [F.asc_nulls_last(c) for c in ("url_key", "captured", "page_id")]
    dealt = captures.repartitionByRange(ranges, *order).sortWithinPartitions("archive", *order)
    return dealt.mapInArrow(_merged, INDEX)


def _parsed(record: bytes) -> dict[str, Any]:
    """The capture that a record holds; a response's payload is checked against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(name[len("<urn:capture:") : -1]) if name and name != "<urn:capture:>" else None
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    url = fields.get("WARC-Target-URI")
    return {
        "page_id": number(fields["WARC-Record-ID"]),
        "url": url if url is None else url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%"),
        "record_type": fields["WARC-Type"],
        "refers_to": number(fields.get("WARC-Refers-To")),
        "payload": None if revisit else payload,
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": digest,
    }


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("captured", pa.timestamp("us", "UTC")), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ])
    name, archive = None, io.BytesIO()
    for batch in batches:
        rows, size = [], 0
        for place in batch.to_pylist():
            if place["archive"] != name:
                archive.close()
                name = place["archive"]
                system, path = _file_system(name)
                archive = system.open_input_file(path)
            archive.seek(place["offset"])
            rows.append(_parsed(gzip.decompress(archive.read(place["length"]))) | {"captured": place["captured"]})
            size += len(rows[-1]["payload"] or b"")
            if size > 32 << 20:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def read_captures(index: DataFrame) -> DataFrame:
    """The captures (``CAPTURE``) that ``index`` lists, read from their archives one after another.

    ``payload`` is null for revisits; its size and digest are those of the full payload.
    """
    return index.repartition("archive").sortWithinPartitions("archive", "offset").mapInArrow(_unpacked, CAPTURE)


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, merge the index of captures and read every record back."""
    index = written(merged_histories(write_archives(read(spark, data_dir, "pages"))), "capture-histories")
    return read_captures(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
