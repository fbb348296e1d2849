"""The analysis registry and the SQL entry point."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from seismiq.operators import analyses as A
from seismiq.plans import catalog, registry


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    return catalog.cleaned_events(spark, small_dir).cache()


def test_every_titled_analysis_runs(clean):
    for topic in registry.topics():
        for title in registry.titles(topic):
            df = registry.run_analysis(clean, topic=topic, title=title)
            assert df.columns


def test_lookup_by_title_and_by_name_agree(clean):
    by_title = registry.run_analysis(clean, topic="Patterns and trends", title="Most active regions", k=5)
    by_name = registry.run_analysis(clean, name="most_active_regions", k=5)
    assert_same_rows(by_title.collect(), A.most_active_regions(clean, k=5).collect())
    assert_same_rows(by_name.collect(), by_title.collect())
    assert by_title.count() == 5


def test_unknown_analysis_is_an_error(clean):
    with pytest.raises(KeyError):
        registry.run_analysis(clean, name="no_such_analysis")
    with pytest.raises(ValueError):
        registry.run_analysis(clean, topic="Time")


def test_run_sql_sees_the_clean_table(spark, clean):
    out = registry.run_sql(clean, "SELECT count(*) AS n, count(DISTINCT country) AS c FROM earthquake").first()
    assert out["n"] == clean.count()
    assert out["c"] == clean.select("country").distinct().count()


def test_default_sql_job_counts_every_row(spark, small_dir):
    df = registry.run_sql_job(spark, small_dir)
    total = df.agg(F.sum("quakes")).first()[0]
    assert total == catalog.raw_events(spark, small_dir).count()
