"""The paced download: retries, restarts and pauses, on recorded and on made-up responses."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from seismiq.plans import jobs
from seismiq.sources.download import download_catalog, stored_pages
from seismiq.sources.feed import feed_ingest_report
from seismiq.sources.tables import read_feed_pages


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recorded_feed(spark, data_root, tmp_path, folder):
    data_dir = os.path.join(data_root, folder)
    found = {(r.window_start, r.segment): tuple(r)[2:] for r in jobs.download_feed_catalog(spark, data_dir, str(tmp_path / "pages")).collect()}
    pages = read_feed_pages(spark, data_dir)
    by_pair = {}
    for r in sorted(feed_ingest_report(pages, keep=["fetched_at"]).collect(), key=lambda r: (r.fetched_at, r.page_id)):
        answers = by_pair.setdefault((r.window_start, r.segment), [])
        if not answers or answers[-1].outcome != "ok":
            answers.append(r)
    segments = {r.segment for r in pages.select("segment").collect()}
    want = {}
    for pair in [(dt.date(y, m, 1), s) for y in range(2020, 2026) for m in range(1, 13) for s in segments]:
        answers = by_pair.get(pair, [])
        last = answers[-1] if answers else None
        ok = last is not None and last.outcome == "ok"
        want[pair] = (len(answers), last.outcome if last else "unanswered", last.page_id if ok else None, last.record_count if ok else None)
    assert found == want


def test_restart_requests_only_what_is_missing(spark, tmp_path):
    # Made-up responses: one file for each month that the feed can answer.
    feed, pages = tmp_path / "feed", str(tmp_path / "pages")
    feed.mkdir()
    answer = lambda month: (feed / f"2024-{month:02d}-01_0.json").write_text(json.dumps({"features": []}))
    for month in (1, 2, 4):
        answer(month)
    pairs = spark.range(1, 6).select(F.make_date(F.lit(2024), F.col("id").cast("int"), F.lit(1)).alias("window_start"), F.lit(0).alias("segment"))
    options = {"transport": "file", "root": str(feed)}
    run = lambda **more: {r.window_start.month: (r.requests, r.outcome) for r in download_catalog(pairs, pages, feed=options, **more).collect()}
    first = run(pause=0.2, attempts=2)
    assert first == {1: (1, "ok"), 2: (1, "ok"), 3: (2, "failed"), 4: (1, "ok"), 5: (2, "failed")}
    times = sorted(r.fetched_at for r in stored_pages(spark, pages).collect())
    assert all((b - a).total_seconds() > 0.15 for a, b in zip(times, times[1:]))
    # A run that stopped early lacks a page; another has turned up in the meantime.
    os.remove(os.path.join(pages, "2024-02-01_0_1.parquet"))
    answer(3)
    assert run(pause=0, attempts=1) == {1: (1, "ok"), 2: (1, "ok"), 3: (3, "ok"), 4: (1, "ok"), 5: (3, "failed")}
    assert stored_pages(spark, pages).count() == 9
