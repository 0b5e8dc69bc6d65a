"""Write pages to WARC archives and index their captures by URL.

Archives are written and read by Spark alone, so they may lie in any storage
that it reaches.  Reading an archive yields a run of captures sorted by URL
key and time.  Runs are cut at common key borders, and each stretch between
two borders is merged from its pieces of all runs by a loser tree.  The
result is in order from its first partition to its last: the capture history
of every URL, without any task seeing the whole index.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomwatch.llm.common import new_folder, small, stored

#: Equal payloads of at least so many bytes are stored once.
LEAST_SHARED_BYTES = 100
RECORDS_PER_FILE = 5000

_CRLF = "\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_INDEX = "url_key string, captured string, page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, run string"


class LoserTree:
    """Merge sorted runs: an inner node holds the loser of its match, so the
    next smallest item costs one match per level on the way up."""

    def __init__(self, runs: Iterable[Iterable]):
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        n = len(self.runs)
        self.losers = [0] * n
        winners = [0] * n + list(range(n))
        for node in range(n - 1, 0, -1):
            one, two = winners[2 * node], winners[2 * node + 1]
            if self._before(two, one):
                one, two = two, one
            winners[node], self.losers[node] = one, two
        self.winner = winners[1] if n > 1 else 0

    def _before(self, one: int, two: int) -> bool:
        a, b = self.heads[one], self.heads[two]
        return a is not None and (b is None or a < b)

    def __iter__(self) -> Iterator:
        while self.runs and self.heads[self.winner] is not None:
            best = self.winner
            yield self.heads[best]
            self.heads[best] = next(self.runs[best], None)
            node = (best + len(self.runs)) // 2
            while node:
                if self._before(self.losers[node], best):
                    self.losers[node], best = best, self.losers[node]
                node //= 2
            self.winner = best


def url_key(url: str | None) -> str:
    """A URL without scheme, port and fragment, its host reversed: ``com,example)/path``."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return (url or "").lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path.rstrip('/') or '/'}{query}"


def write_archives(pages: DataFrame, folder: str, captured: datetime) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to ``folder``.

    A null ``html`` is an empty payload.  Of equal payloads that are worth
    sharing, the page with the smallest id holds the payload, and the others
    are revisit records that name it.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"))
    pages = pages.withColumns({"bytes": F.octet_length("html").cast("long"), "digest": F.sha2("html", 256)})
    same = pages.filter(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy(F.col("digest").alias("shared"))
    same = stored(same.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"), "shared-payloads")
    pages = pages.join(small(same), F.col("digest") == F.col("shared"), "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    block = F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.col("html")))

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_CRLF)), F.lit(""))

    record = F.concat(
        F.lit("WARC/1.1" + _CRLF),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", _record_id(F.col("page_id"), F.col("url"))),
        field("WARC-Date", F.lit(captured.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]+", "")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("X-Page-ID", F.col("page_id")),
        field("X-Refers-To-Page", F.when(revisit, F.col("first"))),
        field("X-Payload-Length", F.col("bytes")),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block)),
        F.lit(_CRLF),
        block,
    )
    writer = pages.select(record.alias("value")).write.option("lineSep", 2 * _CRLF)
    writer.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def _record_id(*parts: Column) -> Column:
    code = F.md5(F.concat_ws(" ", *[p.cast("string") for p in parts]))
    return F.regexp_replace(code, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and payload of every record of a gzipped archive."""
    stream, data, left = zlib.decompressobj(31), b"", archive
    ended = False
    while True:
        head = data.find(b"\r\n\r\n")
        if head >= 0:
            lines = data[:head].decode("utf-8", "replace").split(_CRLF)
            fields = dict(line.split(": ", 1) for line in lines[1:] if ": " in line)
            end = head + 4 + int(fields["Content-Length"])
            if len(data) >= end + 4:
                block = data[head + 4 : end]
                yield fields, block[block.find(b"\r\n\r\n") + 4 :]
                data = data[end + 4 :]
                continue
        if ended:
            return
        need = 1 << 20 if head < 0 else max(1 << 20, end + 4 - len(data))
        data += stream.decompress(left, need)
        left = stream.unconsumed_tail
        if stream.eof and stream.unused_data:
            left, stream = stream.unused_data, zlib.decompressobj(31)
        ended = stream.eof or not left


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read archives back; every file gives one run of captures in index order.

    Sizes and digests are taken from the payloads found, and of revisits from
    their header.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, archive in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = sorted((_capture(*r) for r in records(archive.as_py())), key=_order)
                names = [c.split()[0] for c in _INDEX.split(", ")]
                columns = list(zip(*rows)) or [[]] * (len(names) - 1)
                kinds = [pa.int64() if " long" in c else pa.string() for c in _INDEX.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip([*columns, [path] * len(rows)], kinds)], names)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(index, _INDEX)


def _capture(fields: dict[str, str], payload: bytes) -> tuple:
    own = fields["WARC-Type"] == "response"
    page, refers, url = fields.get("X-Page-ID"), fields.get("X-Refers-To-Page"), fields.get("WARC-Target-URI")
    size = len(payload) if own else int(fields["X-Payload-Length"])
    digest = hashlib.sha256(payload).hexdigest() if own else fields["WARC-Payload-Digest"].removeprefix("sha256:")
    return url_key(url), fields["WARC-Date"], page and int(page), url, fields["WARC-Type"], refers and int(refers), size, digest


def _order(row: tuple) -> tuple:
    return row[0], row[1], row[2] is not None, row[2] or 0


def merge_runs(runs: DataFrame) -> DataFrame:
    """All captures in order of URL key, time and page id."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[str, list] = {}
        schema = None
        for batch in batches:
            schema = batch.schema
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                pieces.setdefault(row[-1], []).append((_order(row), row[-1], len(pieces[row[-1]]) if row[-1] in pieces else 0, row))
        for own in pieces.values():
            own.sort()  # a piece arrives in order unless its blocks were fetched out of turn
        block: list = []
        for *_, row in LoserTree(pieces.values()):
            block.append(row)
            if len(block) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)
                block = []
        if block:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)

    return runs.repartitionByRange("url_key", "captured", "page_id").mapInArrow(merged, _INDEX)


def capture_history(pages: DataFrame, captured: datetime | None = None) -> DataFrame:
    """Archive ``pages`` in shared storage and return the index of what the archives hold."""
    folder = new_folder(pages.sparkSession, "archives")
    write_archives(pages, folder, captured or datetime.now(timezone.utc))
    return merge_runs(stored(read_runs(pages.sparkSession, folder), "capture-runs")).drop("run")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture history of all pages."""
    history = capture_history(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")
