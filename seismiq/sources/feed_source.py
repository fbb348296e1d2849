"""A Spark data source that fetches feed pages, one input partition per request.

Each (month window, segment) request is its own partition, so requests run
in parallel on the executors and a failed request only yields a failed page
row. Two transports:

* `file`: `root` is a folder holding one response body per request, named
  `<window_start>_<segment>.json`; a missing file is a 404 page.
* `http`: `root` is the feed's query URL; the request asks for the half-open
  window [window_start, next month's start) in GeoJSON with the minimum
  magnitude, plus `segment`, with a timeout.

Rows match the feed pages table: page_id, window_start, window_end, segment,
min_magnitude, fetched_at, status_code, body, error.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = (
    "page_id bigint, window_start date, window_end date, segment int, min_magnitude double, "
    "fetched_at timestamp, status_code int, body string, error string"
)


class FeedRequest(InputPartition):
    def __init__(self, window_start: str, segment: int):
        super().__init__((window_start, segment))
        self.window_start = window_start
        self.segment = segment


def month_end(start: dt.date) -> dt.date:
    nxt = dt.date(start.year + (start.month == 12), start.month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def page_id_of(window_start: str, segment: int, fetched_at: dt.datetime) -> int:
    digest = hashlib.blake2b(f"{window_start}|{segment}|{fetched_at.isoformat()}".encode(), digest_size=8)
    return int.from_bytes(digest.digest(), "big") & ((1 << 63) - 1)


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.transport = options.get("transport", "file")
        self.root = options["root"]
        self.min_magnitude = float(options.get("min_magnitude", "2.5"))
        self.timeout = float(options.get("timeout", "60"))
        self.requests = [tuple(r) for r in json.loads(options["requests"])]

    def partitions(self):
        return [FeedRequest(ws, int(seg)) for ws, seg in self.requests]

    def fetch(self, start: dt.date, end: dt.date, segment: int) -> tuple[int, str | None, str | None]:
        if self.transport == "file":
            path = os.path.join(self.root, f"{start.isoformat()}_{segment}.json")
            if not os.path.exists(path):
                return 404, None, "no such page"
            with open(path, encoding="utf-8") as fh:
                return 200, fh.read(), None
        import urllib.error
        import urllib.parse
        import urllib.request

        params = urllib.parse.urlencode({
            "format": "geojson",
            "starttime": start.isoformat(),
            "endtime": (end + dt.timedelta(days=1)).isoformat(),
            "minmagnitude": self.min_magnitude,
            "segment": segment,
        })
        try:
            with urllib.request.urlopen(f"{self.root}?{params}", timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, str(exc)
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"

    def read(self, partition: FeedRequest):
        start = dt.date.fromisoformat(partition.window_start)
        end = month_end(start)
        status, body, error = self.fetch(start, end, partition.segment)
        fetched_at = dt.datetime.now(dt.timezone.utc)
        yield (page_id_of(partition.window_start, partition.segment, fetched_at), start, end,
               partition.segment, self.min_magnitude, fetched_at, status, body, error)


class FeedDataSource(DataSource):
    """`spark.read.format("seismiq_feed")` with options transport, root,
    requests (JSON list of [window_start, segment]) and min_magnitude."""

    @classmethod
    def name(cls):
        return "seismiq_feed"

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return FeedReader(self.options)


def register(spark: SparkSession) -> None:
    """Register the source. Its classes travel to the Python workers by value,
    so executors need only PySpark and the standard library, not this package."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FeedDataSource)


def read_feed(spark: SparkSession, requests: list[tuple[str, int]], root: str, transport: str = "file",
              min_magnitude: float = 2.5) -> DataFrame:
    """Fetch the given (window_start, segment) requests as feed page rows."""
    register(spark)
    return (
        spark.read.format("seismiq_feed")
        .option("transport", transport)
        .option("root", root)
        .option("min_magnitude", str(min_magnitude))
        .option("requests", json.dumps([[str(w), int(s)] for w, s in requests]))
        .load()
    )
