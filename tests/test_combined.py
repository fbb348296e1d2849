"""Jobs over several sources: revision history, the combined catalog, felt
reports and dashboard series."""

import datetime as dt
import json
from collections import defaultdict

from compare import assert_same_rows
from seismiq.operators import seismology
from seismiq.operators.revisions import catalog_as_of, revision_history
from seismiq.plans import catalog, dashboard, jobs
from seismiq.schema import FELT_FIELDS, RAW_COLUMNS
from seismiq.sources.feed import page_features, page_outcome
from seismiq.sources.tables import FEED_PAGES_SCHEMA, read_event_updates, read_raw_events


def _pages(spark, bodies):
    day, at = dt.date(2024, 1, 1), dt.datetime(2024, 2, 1)
    return spark.createDataFrame(
        [(i, day, day, 0, 2.5, at, 200, body, None) for i, body in enumerate(bodies)], FEED_PAGES_SCHEMA)


def _feature(id_, updated, **properties):
    return {"id": id_, "properties": {"time": 1, "updated": updated, "place": "9 km N of Town, Elland", **properties}}


def test_history_merges_once_and_reads_as_of_a_moment(spark, small_dir, tmp_path):
    target = str(tmp_path / "history")
    history = jobs.event_revision_history(spark, small_dir, location=target)
    before = history.collect()
    assert_same_rows(before, catalog.event_revision_history(spark, small_dir).collect())
    jobs.upsert_into(spark, read_event_updates(spark, small_dir), target, merge=revision_history)
    again = spark.read.parquet(target).select(*RAW_COLUMNS, "revision", "valid_to")
    assert_same_rows(again.collect(), before)
    moment = sorted(r["updated"] for r in before)[len(before) // 2]
    expected = {}
    for row in sorted(before, key=lambda r: r["updated"]):
        if row["updated"] <= moment:
            expected[row["id"]] = row["updated"]
    found = catalog_as_of(again, moment).select("id", "updated").collect()
    assert len(found) == len(expected)
    assert {r["id"]: r["updated"] for r in found} == expected


def test_felt_reports_count_an_event_once(spark):
    # Made-up features: a refetched page, an older revision, an unknown colour, no object.
    pages = _pages(spark, [
        json.dumps({"features": [_feature("a", 5, felt=10, cdi=3.5, alert="green"), 7,
                                 _feature("b", 1, felt=None, mmi=4.0, alert="purple")]}),
        json.dumps({"features": [_feature("a", 5, felt=12, cdi=3.0, alert="orange"),
                                 _feature("a", 4, felt=99, cdi=9.0, alert="red"), {"properties": {"time": 1}}]}),
    ])
    features = page_features(pages, FELT_FIELDS).where("reason IS NULL")
    assert [tuple(r) for r in seismology.felt_reports_by_region(features).collect()] == [
        ("Elland", 2, 12, 3.0, 4.0, "orange")]


def test_only_a_json_object_is_a_readable_page(spark):
    # Made-up bodies, most of them damaged on purpose.
    bodies = ['{"a": 1}', "{'a': 1}", '{"a": 1} rest', '{"a": 1}, {"b": 2}', "[1]", "", None]
    pages = _pages(spark, bodies)
    found = pages.select(page_outcome(pages["status_code"], pages["body"])).collect()
    assert [r[0] for r in found] == ["ok"] + ["malformed"] * 6


def test_combined_catalog_takes_the_newest_of_all_sources(spark, small_dir):
    result = jobs.consolidate_catalog(spark, small_dir).select("id", "updated", "source").collect()
    fed = page_features(catalog.read_feed_pages(spark, small_dir)).where("reason IS NULL").selectExpr(
        "f.id", "timestamp_millis(f.properties.updated) AS updated")
    lines = jobs.load_catalog_csv(spark, small_dir)
    newest = defaultdict(tuple)
    for precedence, source, rows in ((4, "stored", read_raw_events(spark, small_dir)),
                                     (3, "stored", read_event_updates(spark, small_dir)),
                                     (2, "feed", fed), (1, "csv", lines)):
        for r in rows.select("id", "updated").collect():
            rank = (r["updated"] or dt.datetime.min, precedence, r["updated"], source)
            if r["id"] is not None:
                newest[r["id"]] = max(newest[r["id"]], rank, key=lambda x: x[:2])
    assert_same_rows(result, [(i, rank[2], rank[3]) for i, rank in newest.items()])
    assert len({r["source"] for r in result}) > 1


def test_dashboard_series_hold_every_row_of_the_analyses(spark, small_dir):
    series = defaultdict(list)
    for row in dashboard.refresh_dashboard_series(spark, small_dir).collect():
        series[row["analysis"]].append((row["label"], row["value"]))
    for name in dashboard.DASHBOARD_ANALYSES:
        result = getattr(catalog, name)(spark, small_dir).collect()
        assert len(series[name]) == len(result), name
    years = catalog.tsunamis_per_year(spark, small_dir).collect()
    assert_same_rows(series["tsunamis_per_year"], [(str(r[0]), float(r[-1])) for r in years])
    [figure] = series["busiest_year"]
    row = catalog.busiest_year(spark, small_dir).first()
    assert figure == (row.__fields__[0], float(row[0]))
