"""Hand-built rows at every threshold, null rule and region-name case."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seismiq.functions.expressions import (
    alert_level,
    country_of,
    depth_category,
    magnitude_category,
    ratio_rounded_even,
)
from seismiq.operators import analyses as A
from seismiq.operators.cleaning import clean_events, impute_median
from seismiq.operators.stats import exact_median
from seismiq.plans import catalog, jobs
from seismiq.schema import CLEAN_COLUMNS, RAW_SCHEMA
from seismiq.sources.csv_lines import parse_csv_lines
from seismiq.sources.feed import feed_ingest_report, flatten_features


def raw_rows(spark, rows):
    """Raw catalog rows from dicts; absent columns are null."""
    names = [f.name for f in RAW_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMA)


def clean(spark, rows):
    return clean_events(raw_rows(spark, rows))


@pytest.mark.parametrize("place,expected", [
    ("5 km N of A, Chile", "Chile"),
    ("a, b, C", "C"),
    ("Mid Ridge", "Mid Ridge"),
    (None, "Unknown"),
    ("a,", "a,"),
    ("a, ", " "),
    ("a,B ", "B "),
    ("a,,B", "B"),
    ("", ""),
    ("x,  Sølvmark", "Sølvmark"),
    ("x,　", "　"),
])
def test_country_of(spark, place, expected):
    got = spark.createDataFrame([(place,)], "place string").select(country_of("place")).first()[0]
    assert got == expected


def test_classes_and_alert_levels(spark):
    depths = spark.createDataFrame([(-3.0,), (70.0,), (70.01,), (None,), (float("nan"),)], "d double")
    assert [r[0] for r in depths.select(depth_category("d")).collect()] == [
        "shallow", "shallow", "Deep", "shallow", "shallow"]
    mags = spark.createDataFrame([(4.49,), (4.5,), (6.0,), (7.0,), (None,)], "m double")
    assert [r[0] for r in mags.select(magnitude_category("m")).collect()] == [
        "Minor", "Moderate", "Strong", "Destructive", "Minor"]
    m = spark.createDataFrame([(x,) for x in (3.9, 4.0, 5.0, 5.5, 6.0, 7.0, None)], "m double")
    assert [r[0] for r in m.select(alert_level("m", "lower")).collect()] == [
        "green", "yellow", "orange", "orange", "red", "red", "green"]
    assert [r[0] for r in m.select(alert_level("m", "impact")).collect()] == [
        "Green (Minor)", "Yellow (Low)", "Yellow (Low)", "Orange (Moderate)", "Orange (Moderate)",
        "Red (High Alert)", "Green (Minor)"]


def test_exact_median_interpolates_and_skips_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "rms double")
    assert exact_median(df, "rms") == 2.5
    empty = spark.createDataFrame([(None,), (None,)], "rms double")
    assert exact_median(empty, "rms") is None
    assert impute_median(empty).where(F.col("rms").isNull()).count() == 2


@pytest.mark.parametrize("n", [30001, 30000, 5000, 1])
def test_exact_median_matches_sort(spark, n):
    values = [((i * 7919) % 100003) / 7.0 for i in range(n)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "rms double")
    s = sorted(v for v in values if v is not None)
    expected = (s[(len(s) - 1) // 2] + s[len(s) // 2]) / 2
    assert exact_median(df, "rms") == expected


def test_exact_median_with_heavy_ties(spark):
    values = [1.0] * 4000 + [2.0] * 10 + [0.5] * 3000
    df = spark.createDataFrame([(v,) for v in values], "rms double")
    assert exact_median(df, "rms") == 1.0


def test_fill_rules_keep_other_nulls(spark):
    out = clean(spark, [{"id": "a", "updated": dt.datetime(2020, 1, 1)}]).first()
    for c in ("magError", "depthError", "nst", "dmin", "gap", "magNst"):
        assert out[c] == 0
    for c in ("magSource", "locationSource", "net", "type", "place", "magType"):
        assert out[c] == "Unknown"
    for c in ("mag", "sig", "status", "types", "rms"):
        assert out[c] is None
    assert out["country"] == "Unknown"


def test_cleaning_is_idempotent(spark, small_dir):
    from seismiq.plans import catalog

    once = catalog.cleaned_events(spark, small_dir)
    twice = clean_events(once.select(*CLEAN_COLUMNS[:30]))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def _t(s):
    return dt.datetime.fromisoformat(s)


def test_strongest_ties_break_by_id(spark):
    rows = [{"id": f"e{i:02d}", "mag": 5.0, "updated": _t("2020-01-01")} for i in range(11, 0, -1)]
    got = [r["id"] for r in A.strongest_events(clean(spark, rows)).collect()]
    assert got == [f"e{i:02d}" for i in range(1, 11)]


def test_shallow_strong_bounds_are_strict(spark):
    rows = [{"id": "a", "depth_km": 50.0, "mag": 8.0}, {"id": "b", "depth_km": 49.0, "mag": 7.5},
            {"id": "c", "depth_km": 49.0, "mag": 7.6}]
    assert [r["id"] for r in A.shallow_strong_events(clean(spark, rows)).collect()] == ["c"]


def test_product_lists_are_not_split_and_stations_strict(spark):
    rows = [{"id": "a", "types": ",a,b,", "nst": 50}, {"id": "b", "types": ",b,a,", "nst": 51}]
    c = clean(spark, rows)
    assert A.count_by_product_list(c).count() == 2
    assert [r["id"] for r in A.high_coverage_events(c).collect()] == ["b"]


def test_top_countries_recent_cutoff_and_min_count(spark):
    rows = []
    for i in range(5):
        rows.append({"id": f"a{i}", "place": "x, Five", "mag": 6.0, "time": _t("2022-05-01")})
    for i in range(6):
        rows.append({"id": f"b{i}", "place": "x, Six", "mag": 5.0,
                     "time": _t("2021-01-01 00:00:00") if i == 0 else _t("2023-01-01")})
    rows.append({"id": "old", "place": "x, Six", "mag": 9.0, "time": _t("2020-12-31 23:59:59")})
    got = A.top_countries_recent(clean(spark, rows), as_of="2026-01-01").collect()
    assert [(r["country"], r["quake_count"]) for r in got] == [("Six", 6)]


def test_depth_bounds_70_and_300_are_neither(spark):
    rows = [{"id": "a", "place": "p, R", "depth_km": 70.0, "time": _t("2021-02-02")},
            {"id": "b", "place": "p, R", "depth_km": 300.0, "time": _t("2021-02-03")}]
    c = clean(spark, rows)
    assert A.mixed_depth_months(c).count() == 0
    r = A.shallow_deep_ratio(c).first()
    assert (r["shallow_quakes"], r["deep_quakes"], r["shallow_deep_ratio"]) == (0, 0, None)


def test_yoy_growth_never_skips_a_missing_year(spark):
    rows = []
    for year, n in ((2020, 4), (2021, 5), (2023, 2)):
        rows += [{"id": f"{year}-{i}", "time": _t(f"{year}-06-01")} for i in range(n)]
    got = {r["year"]: r["growth_rate_percentage"] for r in A.yoy_growth(clean(spark, rows)).collect()}
    assert got == {2020: None, 2021: 25.0, 2023: None}


def test_growth_ties_round_to_even(spark):
    # 33 events after 32 is exactly 3.125%, a tie at 2 decimals: it goes to 3.12.
    rows = [{"id": f"a{i}", "time": _t("2020-03-01")} for i in range(32)]
    rows += [{"id": f"b{i}", "time": _t("2021-03-01")} for i in range(33)]
    got = {r["year"]: r["growth_rate_percentage"] for r in A.yoy_growth(clean(spark, rows)).collect()}
    assert got[2021] == 3.12


def test_activity_score_uses_row_count_times_mean(spark):
    rows = [{"id": "a", "place": "q, C", "mag": 4.0}, {"id": "b", "place": "q, C", "mag": 6.0},
            {"id": "c", "place": "q, C", "mag": None}]
    r = A.most_active_regions(clean(spark, rows)).first()
    assert (r["frequency"], r["avg_magnitude"], r["seismic_activity_score"]) == (3, 5.0, 15.0)


def test_mean_rounding_ties_to_even(spark):
    rows = [{"id": "a", "magType": "ml", "mag": 4.12}, {"id": "b", "magType": "ml", "mag": 4.13}]
    r = A.avg_magnitude_by_type_rounded(clean(spark, rows)).first()
    assert r["average_magnitude"] == 4.12


def test_equatorial_band_is_inclusive(spark):
    rows = [{"id": "a", "latitude": -5.0, "depth_km": 10.0}, {"id": "b", "latitude": 5.0, "depth_km": 20.0},
            {"id": "c", "latitude": 5.01, "depth_km": 90.0}]
    assert A.equatorial_avg_depth(clean(spark, rows)).first()["avg_depth"] == 15.0


def test_tsunami_gap_without_flagged_events(spark):
    rows = [{"id": "a", "mag": 5.0, "tsunami": 0}, {"id": "b", "mag": 6.0, "tsunami": None}]
    r = A.tsunami_magnitude_gap(clean(spark, rows)).collect()
    assert len(r) == 1
    assert r[0]["avg_mag_tsunami"] is None and r[0]["avg_mag_no_tsunami"] == 5.0
    assert r[0]["magnitude_difference"] is None


def test_filter_events_ands_inclusive_ranges(spark):
    base = {"time": _t("2023-05-05"), "year": 2023, "place": "x, Veldmark"}
    rows = [dict(base, id="in", mag=4.0, depth_km=70.0), dict(base, id="mag_hi", mag=6.01, depth_km=10.0),
            dict(base, id="null_depth", mag=5.0), dict(base, id="other_year", mag=5.0, depth_km=1.0, year=2022)]
    got = A.filter_events(clean(spark, rows), countries=["Veldmark"], years=[2023], mag=(4.0, 6.0),
                          depth=(0.0, 70.0))
    assert [r["id"] for r in got.collect()] == ["in"]
    assert A.filter_events(clean(spark, rows)).count() == 4


def test_exact_median_with_ties_around_many_values(spark):
    values = [0.0] * 3000 + [1 + k / 7919 for k in range(5001)] + [9.0] * 3000
    df = spark.createDataFrame([(v,) for v in values + [float("inf"), float("-inf")]], "rms double")
    assert exact_median(df, "rms") == sorted(values)[len(values) // 2]


def test_analyses_without_rms_start_no_job(spark, small_dir):
    group = "planning-only"
    spark.sparkContext.setJobGroup(group, group)
    catalog.busiest_year(spark, small_dir)
    started = spark.sparkContext.statusTracker().getJobIdsForGroup(group)
    spark.sparkContext.setJobGroup("tests", "tests")
    assert not started


def test_means_are_rounded_once(spark):
    # 4.12500000025 lies just above a tie.
    df = spark.createDataFrame([(16_500_000_001, 4), (4_125_000_000 * 2, 2), (None, 0)], "s long, n long").select(
        ratio_rounded_even(F.col("s").cast("decimal(20,0)"), F.col("n")).alias("mean"))
    assert [r.mean for r in df.collect()] == [4.13, 4.12, None]


def test_feed_page_with_elements_that_are_no_objects(spark):
    good = '{"id": "a", "properties": {"time": 1}}'
    pages = spark.createDataFrame([(1, f'{{"features": [3, "txt", [], null, {good}]}}'), (2, f'{{"features": [{good}]}} trailing')],
                                  "page_id long, body string").selectExpr(
        "page_id", "date'2020-01-01' AS window_start", "0 AS segment", "200 AS status_code", "body")
    report = {r.page_id: (r.outcome, r.record_count, r.rejected_count) for r in feed_ingest_report(pages).collect()}
    assert report == {1: ("ok", 5, 4), 2: ("malformed", None, None)}
    assert [r.id for r in flatten_features(pages).collect()] == ["a"]


def test_csv_file_without_its_first_line_is_quarantined(spark):
    lines = spark.createDataFrame([(1, "f.csv", 2, "a,b"), (2, "f.csv", 3, "c")], "line_id long, file_name string, line_no long, line string")
    accepted, rejected = parse_csv_lines(lines)
    assert accepted.count() == 0 and {r.reason for r in rejected.collect()} == {"file has no header line"}


def test_initial_store_replaces_all_buckets(spark, small_dir, tmp_path):
    raw = catalog.raw_events(spark, small_dir)
    target = str(tmp_path / "events")
    jobs.upsert_into(spark, raw.limit(50), target, initial=True)
    jobs.upsert_into(spark, raw.limit(1), target, initial=True)
    assert spark.read.parquet(target).count() == 1


def test_empty_table_is_stored_and_read_back(spark, small_dir, tmp_path):
    none = catalog.raw_events(spark, small_dir).limit(0)
    assert jobs.store_table(none, "stored_empty", str(tmp_path / "none"), none.columns).count() == 0
