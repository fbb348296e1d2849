"""Streaming jobs: the drained result equals the batch answer, also when the
input arrives in parts and the job is restarted between them."""

import os

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, duckdb_rows
from seismiq.operators.trends_sql import UPSERT_EVENT_REVISIONS_SQL
from seismiq.plans import jobs as batch_jobs
from seismiq.streaming import jobs as S
from seismiq.streaming.common import run_until_drained

HOURLY_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, time) AS window_start,
       time_bucket(INTERVAL 1 HOUR, time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS events, max(mag) AS max_mag
FROM quake_events WHERE time IS NOT NULL GROUP BY 1, 2
"""

SLIDING_SQL = r"""
WITH r AS (
  SELECT coalesce(nullif(regexp_extract(place, ',[\t\n\x0B\f\r\x{85}\p{Z}]*([^,]+)$', 1), ''), place, 'Unknown')
           AS country,
         time_bucket(INTERVAL 1 HOUR, time) AS h
  FROM quake_events WHERE time IS NOT NULL)
SELECT country, h - to_hours(k) AS window_start, h - to_hours(k) + INTERVAL 24 HOUR AS window_end,
       count(*) AS events
FROM r, range(0, 24) t(k) GROUP BY 1, 2, 3
"""

ALERT_SQL = """
SELECT id, min(updated) FILTER (WHERE mag >= 6) AS first_alert_updated, max(mag) AS max_mag,
       count(*) FILTER (WHERE mag >= 6) AS alert_rows
FROM quake_events GROUP BY id HAVING count(*) FILTER (WHERE mag >= 6) > 0
"""


def _split_table(src: str, dst_dir: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    os.makedirs(dst_dir, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(dst_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _folders(tmp_path, name):
    root = tmp_path / name
    return S.StreamFolders(str(root / "checkpoint"), str(root / "output"), str(root / "side"))


def test_feed_stream_equals_batch_flattening(spark, medium_dir, tmp_path):
    folders = _folders(tmp_path, "feed")
    actual = S.stream_feed_ingest(spark, medium_dir, folders).collect()
    expected = batch_jobs.ingest_feed_pages(spark, medium_dir).collect()
    assert_same_rows(actual, expected, "stream_feed_ingest")
    report = S.feed_stream_report(spark, folders).collect()
    assert_same_rows(report, batch_jobs.feed_ingest_report(spark, medium_dir).collect(), "report")


def test_feed_stream_restart_neither_repeats_nor_skips(spark, medium_dir, tmp_path):
    src = os.path.join(medium_dir, "feed_pages.parquet")
    staging = str(tmp_path / "pages")
    parts = _split_table(src, str(tmp_path / "all-pages"), 3)
    os.makedirs(staging)
    folders = _folders(tmp_path, "feed-restart")
    os.link(parts[0], os.path.join(staging, os.path.basename(parts[0])))
    run_until_drained(S.start_feed_ingest(spark, staging, folders))
    for p in parts[1:]:
        os.link(p, os.path.join(staging, os.path.basename(p)))
    run_until_drained(S.start_feed_ingest(spark, staging, folders))
    run_until_drained(S.start_feed_ingest(spark, staging, folders))
    from seismiq.schema import RAW_COLUMNS, RAW_SCHEMA
    from seismiq.streaming.common import read_batches

    actual = read_batches(spark, folders.output, RAW_SCHEMA).select(*RAW_COLUMNS).collect()
    expected = batch_jobs.ingest_feed_pages(spark, medium_dir).collect()
    assert_same_rows(actual, expected, "feed restart")


def test_latest_revision_stream_equals_upsert(spark, medium_dir, tmp_path):
    actual = S.stream_latest_revision(spark, medium_dir, _folders(tmp_path, "latest")).collect()
    assert_same_rows(actual, duckdb_rows(medium_dir, UPSERT_EVENT_REVISIONS_SQL), "stream_latest_revision")


@pytest.mark.parametrize("job,sql", [
    ("stream_hourly_event_counts", HOURLY_SQL),
    ("stream_region_sliding_counts", SLIDING_SQL),
    ("stream_alert_events", ALERT_SQL),
])
def test_windowed_streams_equal_batch(spark, medium_dir, tmp_path, job, sql):
    actual = getattr(S, job)(spark, medium_dir, _folders(tmp_path, job)).collect()
    assert_same_rows(actual, duckdb_rows(medium_dir, sql), job)


def test_alert_stream_restart_alerts_each_event_once(spark, medium_dir, tmp_path):
    src = os.path.join(medium_dir, "quake_events.parquet")
    staging = str(tmp_path / "events")
    parts = _split_table(src, str(tmp_path / "all-events"), 4)
    os.makedirs(staging)
    folders = _folders(tmp_path, "alerts-restart")
    for i, p in enumerate(parts):
        os.link(p, os.path.join(staging, os.path.basename(p)))
        run_until_drained(S.start_alert_events(spark, staging, folders))
    sent = S.alerts_sent(spark, folders).select("id").collect()
    ids = [r["id"] for r in sent]
    assert len(ids) == len(set(ids))
    expected = duckdb_rows(medium_dir, ALERT_SQL)
    assert sorted(ids) == sorted(r[0] for r in expected)
    assert_same_rows(S.alert_table(spark, folders).collect(), expected, "alert table")


def test_sliding_stream_restart_neither_loses_nor_double_counts(spark, medium_dir, tmp_path):
    from seismiq.streaming.common import latest_by_batch, read_batches

    src = os.path.join(medium_dir, "quake_events.parquet")
    staging = str(tmp_path / "events")
    parts = _split_table(src, str(tmp_path / "all-events"), 3)
    os.makedirs(staging)
    folders = _folders(tmp_path, "sliding-restart")
    for p in parts:
        os.link(p, os.path.join(staging, os.path.basename(p)))
        run_until_drained(S.start_region_sliding_counts(spark, staging, folders))
    run_until_drained(S.start_region_sliding_counts(spark, staging, folders))
    hourly = latest_by_batch(read_batches(spark, folders.output, S.REGION_HOURLY_SCHEMA), ["country", "hour"])
    assert_same_rows(S.sliding_windows(hourly).collect(), duckdb_rows(medium_dir, SLIDING_SQL), "restart")
