"""Chart series for a dashboard: the catalog is cleaned and stored once, and all
standing analyses are answered from the stored table."""

from __future__ import annotations

from functools import reduce

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismiq.operators import partials
from seismiq.operators.revisions import latest_revision
from seismiq.plans.jobs import changes_of, clean_events, upsert_into
from seismiq.plans.registry import run_analysis
from seismiq.schema import RAW_COLUMNS
from seismiq.session import use_utc, work_folder
from seismiq.sources.storage import replace_table
from seismiq.sources.tables import read_event_updates, read_raw_events
from seismiq.sources.versions import publish, read_version, versions

DASHBOARD_ANALYSES = (
    "strongest_events_with_country", "deepest_events_brief", "shallow_strong_events",
    "avg_magnitude_by_type_rounded", "busiest_year", "busiest_month", "busiest_weekday", "events_by_hour",
    "most_active_network", "highest_sig_events", "count_by_alert_titled", "count_by_status",
    "count_by_event_type", "count_by_product_list", "high_coverage_events", "tsunamis_per_year",
    "count_by_alert", "top_countries_recent", "mixed_depth_months", "yoy_growth", "most_active_regions",
    "equatorial_avg_depth", "shallow_deep_ratio", "tsunami_magnitude_gap", "least_reliable_events",
    "deep_focus_by_region",
)


def _points(result: DataFrame, analysis: str) -> DataFrame:
    """The rows of one analysis as chart points, and as the single figure that
    they are if there is but one row."""
    numeric = [f.name for f in result.schema if isinstance(f.dataType, T.NumericType)]
    texts = [f.name for f in result.schema if f.name not in numeric]
    return result.select(
        F.lit(analysis).alias("analysis"),
        F.col((texts or numeric)[0]).cast("string").alias("label"), F.col(numeric[-1]).cast("double").alias("value"),
        F.lit(numeric[0]).alias("figure"), F.col(numeric[0]).cast("double").alias("figure_value"))


def chart_series(clean: DataFrame, as_of: str | None = None) -> DataFrame:
    """Every dashboard analysis of the clean catalog as (analysis, label, value)."""
    params = {"top_countries_recent": {"as_of": as_of}} if as_of else {}
    return series_of({name: run_analysis(clean, name=name, **params.get(name, {})) for name in DASHBOARD_ANALYSES})


def series_of(results: dict[str, DataFrame]) -> DataFrame:
    """The results of analyses, by name, as (analysis, label, value).

    A result of one row is a figure: its first number, labelled with the column's
    name. Longer ones give a point a row: the first text and the last number.
    """
    points = reduce(DataFrame.unionByName, [_points(result, name) for name, result in results.items()]).checkpoint()
    # One row per analysis, so small enough to broadcast at any data size.
    sizes = points.groupBy("analysis").agg(F.count(F.lit(1)).alias("rows"))
    alone = F.col("rows") == 1
    return points.join(F.broadcast(sizes), "analysis").select(
        "analysis", F.when(alone, F.col("figure")).otherwise(F.col("label")).alias("label"),
        F.when(alone, F.col("figure_value")).otherwise(F.col("value")).alias("value"))


def refresh_dashboard_series(spark: SparkSession, data_dir: str, location: str | None = None,
                             series_location: str | None = None, as_of: str = "2026-01-01") -> DataFrame:
    """Clean the catalog, replace table `earthquake` with it, answer all dashboard
    analyses from that table, and replace table `dashboard_series` with the answers."""
    stored = clean_events(spark, data_dir, location=location)
    target = series_location or work_folder(spark, "dashboard-series")
    replace_table(chart_series(stored, as_of), "dashboard_series", location=target, partition_by=None)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- kept up to date by deliveries

def _apply_changes(spark: SparkSession, location: str) -> None:
    """Bring the catalog and the partial results up to the last delivery whose changes
    are stored. Steps that an earlier run finished are left as they are."""
    number = len(versions(f"{location}/changes"))
    if len(versions(f"{location}/totals")) == number:
        return
    changes = read_version(spark, f"{location}/changes", number)
    # The first changes are a whole catalog, one row per id already.
    merge = latest_revision if number > 1 else lambda rows, keys: rows
    upsert_into(spark, changes.where("sign = 1"), f"{location}/catalog", initial=number == 1, merge=merge)
    clean = partials.clean_changes(changes)
    if len(versions(f"{location}/listed")) < number:
        publish(partials.listed_rows(clean), f"{location}/listed")
    if len(versions(f"{location}/leaders")) < number:
        before = read_version(spark, f"{location}/leaders") if number > 1 else None
        first = partials.leaders(clean.where("sign = 1"), before, clean.where("sign = -1").select("id")).checkpoint()
        if partials.run_short(first):
            rows = spark.read.parquet(f"{location}/catalog").select(*RAW_COLUMNS, F.lit(1).alias("sign"))
            first = partials.leaders(partials.clean_changes(rows))
        publish(first, f"{location}/leaders")
    publish(partials.totals(clean), f"{location}/totals")


def apply_delivery(spark: SparkSession, delivery: DataFrame, location: str) -> bool:
    """Merge a delivery into the catalog at `location` and into the partial results of
    all analyses; the first one starts them. Returns whether it changed anything.

    What changes is stored first. So a run that stopped is finished by the next one, and
    the same delivery again changes nothing.
    """
    started = bool(versions(f"{location}/changes"))
    if started:
        _apply_changes(spark, location)
        changes = changes_of(spark, delivery, f"{location}/catalog").checkpoint()
        if changes.isEmpty():
            return False
    else:
        changes = latest_revision(delivery.select(*RAW_COLUMNS)).withColumn("sign", F.lit(1))
    publish(changes, f"{location}/changes")
    _apply_changes(spark, location)
    return True


def store_series(spark: SparkSession, location: str, as_of: str) -> list[str]:
    """Answer all analyses from the partial results and rewrite the stored series of
    those whose answer changed; returns their names."""
    every = lambda name: reduce(DataFrame.unionByName, [read_version(spark, f"{location}/{name}", n) for n in versions(f"{location}/{name}")])
    series = series_of(partials.answers(every("totals"), every("listed"), read_version(spark, f"{location}/leaders"), as_of))
    # An analysis without rows keeps an empty mark, which replaces its earlier rows.
    names = spark.createDataFrame([(name,) for name in DASHBOARD_ANALYSES], "analysis string")
    marked = names.join(series.withColumn("filled", F.lit(True)), "analysis", "left").checkpoint()
    digest = F.sum(F.xxhash64("label", "value", "filled").cast("decimal(38,0)"))
    changed = {tuple(r) for r in marked.groupBy("analysis").agg(digest).collect()}
    target = f"{location}/series"
    store, path = fs.FileSystem.from_uri(target)
    if store.get_file_info(f"{path}/_SUCCESS").is_file:
        changed -= {tuple(r) for r in spark.read.parquet(target).groupBy("analysis").agg(digest).collect()}
    changed = sorted(name for name, _ in changed)
    marked.where(F.col("analysis").isin(changed)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("analysis").parquet(target)
    return changed


def refresh_analyses_after_delivery(spark: SparkSession, data_dir: str, location: str | None = None,
                                    as_of: str = "2026-01-01") -> DataFrame:
    """Bring the stored answers of all dashboard analyses up to date with a delivery.

    Without a catalog at `location`, the stored events start one. The answers equal
    those of a full run over the merged catalog.
    """
    use_utc(spark)
    target = location or work_folder(spark, "kept-analyses")
    if not versions(f"{target}/changes"):
        apply_delivery(spark, read_raw_events(spark, data_dir), target)
        store_series(spark, target, as_of)
    apply_delivery(spark, read_event_updates(spark, data_dir), target)
    store_series(spark, target, as_of)
    return spark.read.parquet(f"{target}/series").where("filled").select("analysis", "label", "value")
