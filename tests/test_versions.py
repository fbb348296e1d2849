"""Published versions: whole for readers, untouched by failures and by later ones."""

import pytest
from pyspark.sql import functions as F

from seismiq.plans import catalog, jobs
from seismiq.sources.versions import publish, read_version, versions


def test_failed_write_leaves_the_current_version(spark, tmp_path):
    location = str(tmp_path / "table")
    assert publish(spark.range(10), location) == 1
    before = read_version(spark, location)
    broken = spark.range(0, 1000, 1, 8).withColumn("id", F.when(F.col("id") == 990, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")))
    with pytest.raises(Exception, match="stop"):
        publish(broken, location)
    assert versions(location) == [1] and read_version(spark, location).count() == 10
    # The next version may have other columns; a reader of the first keeps its rows.
    assert publish(spark.range(3).select("id", F.lit("x").alias("name")), location) == 2
    assert before.count() == 10 and read_version(spark, location, 1).columns == ["id"]
    assert [tuple(r) for r in read_version(spark, location).orderBy("id").collect()] == [(0, "x"), (1, "x"), (2, "x")]


def test_catalog_versions(spark, small_dir, tmp_path):
    location = str(tmp_path / "earthquake")
    report = {r.version: tuple(r)[1:] for r in jobs.publish_catalog_versions(spark, small_dir, location).collect()}
    sources = [catalog.clean_events(spark, small_dir), catalog.upsert_event_revisions(spark, small_dir), jobs.consolidate_catalog(spark, small_dir)]
    for number, rows in enumerate(sources, 1):
        want = rows.agg(F.count("*"), F.count_distinct("id"), F.max("updated")).first()
        assert report[number] == (*want, number == 3)
    assert read_version(spark, location).columns == catalog.clean_events(spark, small_dir).columns
