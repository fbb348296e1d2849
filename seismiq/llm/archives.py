"""Web archives (WARC) and the index of what was captured when.

Pages are written as WARC records by Spark's own text writer: a record is one
string, and records end in two line breaks as the format asks. Of pages with the
same payload, one is stored in full and the others refer to it.

Reading an archive checks each payload against its record's digest and yields a run
of its captures, sorted by URL key and time and stored in blocks. Each range of keys
is then merged from all runs with a loser tree, so the index is ordered as a whole and
shows each URL's history in sequence. Blocks come to the merge in the order of their
first captures, so that it holds about one block of each run at a time.

Null payloads are empty, null URLs have an empty key, pages without a capture time get
the time of writing, and records without an id come last among equal ones. Repeated
rows are repeated records. A page must fit into one string; an archive holds at most
`ARCHIVE_RECORDS` of them. Other columns of the pages are not stored.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from bisect import bisect_left
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismiq.llm.common import stored, text_bytes
from seismiq.session import work_folder

#: Shorter payloads are always stored in full; a reference would not be smaller.
LEAST_SHARED_BYTES = 100
ARCHIVE_RECORDS = 5_000
#: Captures of a run that are read together.
BLOCK_ROWS = 1_000
CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RUN_COLUMNS = ("url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
               "payload_bytes long, payload_digest string, archive string, record_number long")
#: The first capture of a row's block, in the parts of `sort_key`.
BLOCK_START = "start_key string, start_time string, start_without_id boolean, start_id long"


def write_archives(pages: DataFrame, path: str, captured_at: str | Column | None = None, id_column: str = "page_id",
                   url_column: str = "url", payload_column: str = "html") -> None:
    """Write one record for each page, gzip-compressed, to `path`.

    `captured_at` is a timestamp column; without it, the time of writing counts.
    """
    when = F.lit(datetime.now(timezone.utc).replace(tzinfo=None))
    if captured_at is not None:
        when = F.coalesce(F.col(captured_at) if isinstance(captured_at, str) else captured_at, when)
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(url_column), F.lit("")).alias("url"),
        F.date_format(when, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"), F.coalesce(F.col(payload_column), F.lit("")).alias("payload"),
        F.octet_length(text_bytes(payload_column)).alias("size"), F.sha2(text_bytes(payload_column), 256).alias("digest"))
    shared = stored(
        rows.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 and first is not null").drop("n"), "shared-payloads")
    refers = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    one_line = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
                    line("Content-Length", F.col("size").cast("string")), F.lit(CRLF))
    block = F.concat(http, F.when(refers, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"), line("WARC-Type", F.when(refers, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("id"))), line("WARC-Date", "date"), line("WARC-Target-URI", one_line),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(refers, F.concat(line("WARC-Profile", F.lit(PROFILE)), line("WARC-Refers-To", urn(F.col("first"))))).otherwise(""),
        F.lit(f"Content-Type: application/http;msgtype=response{CRLF}"),
        line("Content-Length", F.octet_length(block.cast("binary")).cast("string")), F.lit(CRLF), block)
    rows.join(shared, "digest", "left").select(record).write.options(
        lineSep=CRLF * 2, compression="gzip", maxRecordsPerFile=ARCHIVE_RECORDS).text(path)


def records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and block of each record of an archive."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {version[:40]!r}")
        headers = {}
        while (text := stream.readline().decode("utf-8", "replace").rstrip(CRLF)):
            name, _, value = text.partition(": ")
            headers[name.lower()] = value
        yield headers, stream.read(int(headers["content-length"]))
        stream.read(4)


def url_key(url: str) -> str:
    """The URL with its host's parts in reverse, so that a site's pages sort together."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "").removeprefix("www.")
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return url.lower()
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _page(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def sort_key(row: dict) -> tuple:
    return row["url_key"], row["captured_at"], row["page_id"] is None, row["page_id"] or 0


def capture(head: dict[str, str], block: bytes) -> dict:
    """What a record says of its page. The payload of a response is measured as it was
    read; a revisit has none, so its headers count."""
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.decode("latin-1").rpartition("Content-Length: ")[2])
    digest = head["warc-payload-digest"].removeprefix("sha256:")
    if head["warc-type"] == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged payload in record {head['warc-record-id']}")
    url = head["warc-target-uri"]
    return {"url_key": url_key(url), "captured_at": head["warc-date"], "page_id": _page(head["warc-record-id"]), "url": url,
            "record_type": head["warc-type"], "refers_to": _page(head.get("warc-refers-to")), "payload_bytes": size, "payload_digest": digest}


def capture_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures of each archive, sorted within it, each with the start of its block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                stream = gzip.open(pa.BufferReader(content.as_buffer()))
                found = [capture(*r) | {"archive": archive, "record_number": n} for n, r in enumerate(records(stream))]
                found.sort(key=sort_key)
                for at in range(0, len(found), BLOCK_ROWS):
                    start = dict(zip(STARTS.names, sort_key(found[at])))
                    yield pa.RecordBatch.from_pylist([r | start for r in found[at: at + BLOCK_ROWS]], schema=pa.schema([*RUN_SCHEMA, *STARTS]))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(run, f"{RUN_COLUMNS}, {BLOCK_START}")


def _arrow_schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])


RUN_SCHEMA, STARTS = _arrow_schema(RUN_COLUMNS), _arrow_schema(BLOCK_START)


def merge_runs(runs: list[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree: each inner node keeps the run that lost
    there, so the next smallest row takes one comparison for each level."""
    last = (1,)
    heads = [iter(r) for r in runs]
    rows = [next(h, None) for h in heads]
    keys = [last if r is None else (0, *sort_key(r)) for r in rows]
    k = len(runs)
    losers = [-1] * k

    def play(run: int) -> int:
        """Carry a run up from its leaf; returns the winner of the whole tree."""
        node = (run + k) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if keys[losers[node]] < keys[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(k):
        winner = max(winner, play(run))
    while k and keys[winner] != last:
        yield rows[winner]
        rows[winner] = next(heads[winner], None)
        keys[winner] = last if rows[winner] is None else (0, *sort_key(rows[winner]))
        winner = play(winner)


def merge_blocks(blocks: Iterator[list[dict]]) -> Iterator[dict]:
    """Merge sorted blocks that come in the order of their starts. Whatever sorts before
    the next block's first row is final, so only blocks that reach beyond it are kept."""
    kept: list[list[dict]] = []
    coming = next(blocks, None)
    while coming is not None:
        kept.append(coming)
        coming = next(blocks, None)
        ends = [len(b) if coming is None else bisect_left(b, sort_key(coming[0]), key=sort_key) for b in kept]
        yield from merge_runs([b[:end] for b, end in zip(kept, ends) if end])
        kept = [b[end:] for b, end in zip(kept, ends) if end < len(b)]


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures in the archives under `path`, in order of URL key and time."""
    block = ["archive", *STARTS.names]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        ordered = merge_blocks(list(b) for _, b in groupby(rows, key=itemgetter(*block)))
        while out := list(islice(ordered, 10_000)):
            yield pa.RecordBatch.from_pylist(out, schema=RUN_SCHEMA)

    runs = stored(capture_runs(spark, path), "capture-runs")
    key = [F.col("url_key"), F.col("captured_at"), F.col("page_id").asc_nulls_last()]
    return runs.repartitionByRange(*key).sortWithinPartitions(*STARTS.names, "archive", *key).mapInArrow(merge, RUN_COLUMNS)


def archive_pages(pages: DataFrame, path: str | None = None, captured_at: str | Column | None = None) -> DataFrame:
    """Write the pages as archives and return the index read back from them."""
    path = path or work_folder(pages.sparkSession, "archives")
    write_archives(pages, path, captured_at)
    return capture_index(pages.sparkSession, path)
