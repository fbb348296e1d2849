"""Approximate summaries checked against exact answers within their bounds."""

import collections
import os

import pyarrow.parquet as pq
import pytest

from compare import duckdb_rows
from seismiq.operators.analyses_sql import CLEAN_EVENTS_SQL
from seismiq.plans import catalog


@pytest.fixture(scope="module")
def clean_rows(medium_dir):
    return duckdb_rows(medium_dir, f"SELECT country, depth_km, id FROM ({CLEAN_EVENTS_SQL})")


def _rank_ok(values, v, q, slack):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return v in values and below <= (q + slack) * n and at_or_below >= (q - slack) * n


def test_approx_rms_median_rank_error(spark, medium_dir):
    row = catalog.approx_rms_median(spark, medium_dir).collect()[0]
    rms = [r["rms"] for r in pq.read_table(os.path.join(medium_dir, "quake_events.parquet"),
                                           columns=["rms"]).to_pylist()]
    values = [x for x in rms if x is not None]
    assert _rank_ok(values, row["approx_median"], 0.5, 0.01)
    assert row["filled_rows"] == len(rms) - len(values)


def test_depth_quantiles_rank_error(spark, medium_dir, clean_rows):
    by_country = collections.defaultdict(list)
    countries = set()
    for country, depth, _ in clean_rows:
        countries.add(country)
        if depth is not None:
            by_country[country].append(depth)
    got = {r["country"]: r for r in catalog.approx_depth_quantiles_by_region(spark, medium_dir).collect()}
    assert set(got) == countries
    for country in countries:
        values = by_country.get(country, [])
        r = got[country]
        assert r["depth_count"] == len(values)
        if not values:
            assert r["p50"] is None and r["p90"] is None and r["p99"] is None
            continue
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, r[col], q, 0.01), (country, col)


def test_distinct_events_within_tolerance(spark, medium_dir, clean_rows):
    ids = collections.defaultdict(set)
    rows = collections.Counter()
    for country, _, i in clean_rows:
        ids[country].add(i)
        rows[country] += 1
    got = {r["country"]: r for r in catalog.approx_distinct_events_per_region(spark, medium_dir).collect()}
    assert set(got) == set(ids)
    for country, exact in ids.items():
        n = len(exact)
        approx = got[country]["approx_events"]
        assert abs(approx - n) <= (2 if n < 40 else 0.05 * n), country
        assert got[country]["rows"] == rows[country]


def test_frequent_places_support(spark, medium_dir):
    places = [r["place"] for r in pq.read_table(os.path.join(medium_dir, "quake_events.parquet"),
                                                columns=["place"]).to_pylist()]
    n = len(places)
    counts = collections.Counter(p for p in places if p is not None)
    got = {r["place"]: r["approx_count"] for r in catalog.frequent_places(spark, medium_dir).collect()}
    for place, c in counts.items():
        if c >= 0.001 * n:
            assert place in got
        if c < 0.001 * n / 2:
            assert place not in got
    for place, c in got.items():
        assert abs(c - counts[place]) <= 0.0005 * n


def test_frequent_places_of_odd_tables(spark):
    from seismiq.operators.sketches import frequent_places

    rows = spark.createDataFrame([(None,)] * 5 + [("a, B",)] * 3, "place string")
    assert [tuple(r) for r in frequent_places(rows).collect()] == [("a, B", 3)]
    assert frequent_places(rows.where("place is null")).count() == 0
    assert frequent_places(rows.limit(0)).count() == 0
