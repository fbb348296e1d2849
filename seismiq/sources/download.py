"""Downloading the catalog from the event feed politely, page by page.

Requests start a pause apart over the whole job, so one task makes them; without a
pause, as for recorded responses, all tasks do. Each response is stored as a small
Parquet file when it arrives. A pair of month window and segment that got no readable
page is requested again after all others, so one that keeps failing holds up none.

The stored pages are the only state: a restarted job requests just the pairs without
a readable page, and a task that runs again skips the responses it had stored.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismiq.sources.feed import feed_ingest_report, page_outcome
from seismiq.sources.feed_source import FeedReader, month_end, page_id_of
from seismiq.sources.tables import FEED_PAGES_SCHEMA

PAGE = pa.schema([
    ("page_id", pa.int64()), ("window_start", pa.date32()), ("window_end", pa.date32()), ("segment", pa.int32()),
    ("min_magnitude", pa.float64()), ("fetched_at", pa.timestamp("us", "UTC")), ("status_code", pa.int32()),
    ("body", pa.string()), ("error", pa.string()), ("attempt", pa.int64()),
])
STORED_SCHEMA = T.StructType([*FEED_PAGES_SCHEMA, T.StructField("attempt", T.LongType())])
PAIR = ["window_start", "segment"]


def stored_pages(spark: SparkSession, location: str) -> DataFrame:
    """The pages at `location`, each with the number of its `attempt`; none before the first."""
    store, path = fs.FileSystem.from_uri(location)
    store.create_dir(path)
    return spark.read.schema(STORED_SCHEMA).option("pathGlobFilter", "*.parquet").parquet(location)


def open_requests(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """The pairs without a readable page, with the number of their next `attempt`."""
    tried = pages.groupBy(*PAIR).agg(
        F.max("attempt").alias("tried"), F.max(page_outcome(F.col("status_code"), F.col("body")) == "ok").alias("done"))
    return pairs.join(tried, PAIR, "left").where(~F.coalesce("done", F.lit(False))).select(
        *PAIR, (F.coalesce("tried", F.lit(0)) + 1).alias("attempt"))


def request_pages(requests: DataFrame, location: str, pause: float, feed: dict[str, str]) -> int:
    """Make each request and store its response; returns how many were made.

    Requests that come with a `recorded` page receive that one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(location)
        reader = FeedReader(feed | {"requests": "[]"}) if feed else None
        due = 0.0
        for batch in batches:
            made = 0
            for request in batch.to_pylist():
                start, segment, attempt = request["window_start"], request["segment"], request["attempt"]
                path = f"{folder}/{start.isoformat()}_{segment}_{attempt}.parquet"
                if store.get_file_info(path).is_file:
                    continue
                time.sleep(max(0.0, due - time.monotonic()))
                due = time.monotonic() + pause
                page = request.get("recorded")
                if page is None:
                    end = month_end(start)
                    status, body, error = reader.fetch(start, end, segment)
                    at = dt.datetime.now(dt.timezone.utc)
                    page = dict(zip(PAGE.names, (
                        page_id_of(start.isoformat(), segment, at), start, end, segment, reader.min_magnitude, at, status, body, error)))
                # Readers see a page under its name only once it is whole.
                pq.write_table(pa.Table.from_pylist([page | {"attempt": attempt}], PAGE), f"{path}.part", filesystem=store)
                store.move(f"{path}.part", path)
                made += 1
            yield pa.RecordBatch.from_arrays([pa.array([made])], ["made"])

    if pause:
        requests = requests.coalesce(1)
    return requests.mapInArrow(run, "made long").agg(F.sum("made")).first()[0] or 0


def download_catalog(pairs: DataFrame, location: str, pause: float = 0.5, attempts: int = 5, recorded: DataFrame | None = None,
                     feed: dict[str, str] | None = None) -> DataFrame:
    """Request every pair of `pairs` until it has a readable page, `attempts` times at
    most in this run, and report on each pair from the pages stored at `location`.

    `feed` holds the options of the feed data source. Instead, `recorded` pages can
    answer: the n-th request of a pair receives its n-th page by time of arrival, and a
    pair whose pages ran out is not requested again.
    """
    spark = pairs.sparkSession
    if recorded is not None:
        order = Window.partitionBy(*PAIR).orderBy("fetched_at", "page_id")
        page = F.struct(*[F.col(c) for c in FEED_PAGES_SCHEMA.names if c in recorded.columns])
        recorded = recorded.select(*PAIR, page.alias("recorded"), F.row_number().over(order).cast("long").alias("attempt"))
    made = 0
    while recorded is not None or made < attempts:
        requests = open_requests(pairs, stored_pages(spark, location))
        if recorded is not None:
            requests = requests.join(recorded, [*PAIR, "attempt"])
        if not request_pages(requests, location, pause, feed or {}):
            break
        made += 1
    return download_report(pairs, stored_pages(spark, location))


def download_report(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """For each pair: responses received, the last one's outcome, and the readable page
    with its number of features."""
    report = feed_ingest_report(pages, keep=["attempt"])
    last = report.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("requests"), F.max_by(
        F.struct("outcome", "page_id", "record_count"), "attempt").alias("last"))
    ok = F.col("last.outcome") == "ok"
    return pairs.join(last, PAIR, "left").select(
        *PAIR, F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("last.outcome", F.lit("unanswered")).alias("outcome"),
        F.when(ok, F.col("last.page_id")).alias("page_id"), F.when(ok, F.col("last.record_count")).alias("record_count"))
