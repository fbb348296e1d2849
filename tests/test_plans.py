"""Physical plans: no Python per row, top-k without a full sort, pushed-down
filters and pruned columns, and results independent of partitioning."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from seismiq.operators.analyses_sql import ANALYSIS_SQL
from seismiq.operators.trends_sql import TREND_SQL
from seismiq.plans import catalog, jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", sorted(set(ANALYSIS_SQL) | set(TREND_SQL) - {"upsert_event_revisions"}))
def test_no_python_in_relational_plans(spark, small_dir, name):
    plan = plan_of(getattr(catalog, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", ["strongest_events", "deepest_events", "highest_impact_events",
                                  "least_reliable_events", "most_active_regions", "busiest_year"])
def test_top_k_keeps_k_rows_per_partition(spark, small_dir, name):
    assert "TakeOrderedAndProject" in plan_of(getattr(catalog, name)(spark, small_dir))


def test_columns_are_pruned_and_filters_pushed(spark, small_dir):
    strongest = plan_of(catalog.strongest_events(spark, small_dir))
    assert "ReadSchema: struct<id:string,updated:timestamp,place:string,mag:double>" in strongest
    shallow = plan_of(catalog.shallow_strong_events(spark, small_dir))
    assert "LessThan(depth_km,50.0)" in shallow and "GreaterThan(mag,7.5)" in shallow
    recent = plan_of(catalog.top_countries_recent(spark, small_dir))
    assert "GreaterThanOrEqual(time," in recent
    filtered = plan_of(catalog.filter_events(spark, small_dir))
    assert "In(year, [2023,2024])" in filtered


@pytest.mark.parametrize("name", ["most_active_regions", "interevent_times", "swarm_sessions",
                                  "rolling_30_day_counts", "latest_event_revisions", "top_events_per_country"])
def test_results_do_not_depend_on_partitioning(spark, small_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = getattr(catalog, name)(spark, small_dir).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = getattr(catalog, name)(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, seven, name)


def test_history_deals_rows_once(spark):
    # Repeats, numbers and periods all come from one exchange of whole rows.
    rows = spark.range(100).select(
        F.lit(4).alias("id_buckets"), (F.col("id") % 4).alias("id_bucket"), F.col("id").cast("string").alias("id"), F.current_timestamp().alias("updated"))
    history = jobs._history_by_bucket(rows.unionByName(rows), ["id_buckets", "id_bucket", "id"])
    assert plan_of(history).count("Exchange hashpartitioning") == 1
    assert history.count() == 100
