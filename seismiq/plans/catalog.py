"""Catalog jobs: each reads the tables of a data folder and runs one operator.

Every function here takes `(spark, data_dir)`, where `data_dir` holds the
catalog's Parquet tables (`quake_events.parquet`, `quake_updates.parquet`,
`feed_pages.parquet`, `csv_lines.parquet`), and returns a lazy DataFrame.
They are the entry points a scheduler or a notebook calls; the operators
they wrap take DataFrames and can be composed freely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismiq.operators import analyses as A
from seismiq.operators import declustering as D
from seismiq.operators import matching, names, nearest
from seismiq.operators import quality as Q
from seismiq.operators import rates
from seismiq.operators import revisions as R
from seismiq.operators import seismology as SE
from seismiq.operators import sketches as SK
from seismiq.operators import spatial as SP
from seismiq.operators import trends as TR
from seismiq.operators.cleaning import clean_events as _clean
from seismiq.operators.cleaning import with_country
from seismiq.operators.revisions import latest_event_revisions as _latest
from seismiq.operators.revisions import latest_revision
from seismiq.operators.revisions import upsert_event_revisions as _upsert
from seismiq.session import use_utc
from seismiq.schema import FELT_FIELDS
from seismiq.sources.feed import page_features
from seismiq.sources.tables import read_event_updates, read_feed_pages, read_raw_events


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_raw_events(spark, data_dir)


def cleaned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw catalog cleaned in memory (no table written)."""
    return _clean(raw_events(spark, data_dir))


def analysis_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalog without `rms`, whose median takes passes over the data
    that most analyses have no use for."""
    return _clean(raw_events(spark, data_dir).drop("rms"))


def latest_events(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per event id, its latest revision.

    With `columns`, only those (plus id and updated) travel through the
    shuffle of the aggregation; rows equal in id and updated are identical,
    so any subset of columns comes from the same revision.
    """
    raw = raw_events(spark, data_dir)
    if columns is None:
        return _latest(raw)
    keep = ["id", "updated"] + [c for c in columns if c not in ("id", "updated")]
    return latest_revision(raw.select(*keep))


# ---------------------------------------------------------------- standing analyses

def strongest_events(spark, data_dir):
    return A.strongest_events(analysis_events(spark, data_dir))


def deepest_events(spark, data_dir):
    return A.deepest_events(cleaned_events(spark, data_dir))


def shallow_strong_events(spark, data_dir):
    return A.shallow_strong_events(analysis_events(spark, data_dir))


def avg_magnitude_by_type(spark, data_dir):
    return A.avg_magnitude_by_type(analysis_events(spark, data_dir))


def busiest_year(spark, data_dir):
    return A.busiest_year(analysis_events(spark, data_dir))


def busiest_month(spark, data_dir):
    return A.busiest_month(analysis_events(spark, data_dir))


def busiest_weekday(spark, data_dir):
    return A.busiest_weekday(analysis_events(spark, data_dir))


def events_by_hour(spark, data_dir):
    return A.events_by_hour(analysis_events(spark, data_dir))


def most_active_network(spark, data_dir):
    return A.most_active_network(analysis_events(spark, data_dir))


def highest_impact_events(spark, data_dir):
    return A.highest_impact_events(analysis_events(spark, data_dir))


def avg_impact_by_alert(spark, data_dir):
    return A.avg_impact_by_alert(analysis_events(spark, data_dir))


def count_by_status(spark, data_dir):
    return A.count_by_status(analysis_events(spark, data_dir))


def count_by_event_type(spark, data_dir):
    return A.count_by_event_type(analysis_events(spark, data_dir))


def count_by_product_list(spark, data_dir):
    return A.count_by_product_list(analysis_events(spark, data_dir))


def high_coverage_events(spark, data_dir):
    return A.high_coverage_events(analysis_events(spark, data_dir))


def tsunamis_per_year(spark, data_dir):
    return A.tsunamis_per_year(analysis_events(spark, data_dir))


def count_by_alert(spark, data_dir):
    return A.count_by_alert(analysis_events(spark, data_dir))


def top_countries_recent(spark, data_dir, as_of="2026-01-01"):
    return A.top_countries_recent(analysis_events(spark, data_dir), as_of=as_of)


def mixed_depth_months(spark, data_dir):
    return A.mixed_depth_months(analysis_events(spark, data_dir))


def yoy_growth(spark, data_dir):
    return A.yoy_growth(analysis_events(spark, data_dir))


def most_active_regions(spark, data_dir):
    return A.most_active_regions(analysis_events(spark, data_dir))


def equatorial_avg_depth(spark, data_dir):
    return A.equatorial_avg_depth(analysis_events(spark, data_dir))


def shallow_deep_ratio(spark, data_dir):
    return A.shallow_deep_ratio(analysis_events(spark, data_dir))


def tsunami_magnitude_gap(spark, data_dir):
    return A.tsunami_magnitude_gap(analysis_events(spark, data_dir))


def least_reliable_events(spark, data_dir):
    return A.least_reliable_events(cleaned_events(spark, data_dir))


def deep_focus_by_region(spark, data_dir):
    return A.deep_focus_by_region(analysis_events(spark, data_dir))


def strongest_events_with_country(spark, data_dir):
    return A.strongest_events_with_country(analysis_events(spark, data_dir))


def deepest_events_brief(spark, data_dir):
    return A.deepest_events_brief(analysis_events(spark, data_dir))


def avg_magnitude_by_type_rounded(spark, data_dir):
    return A.avg_magnitude_by_type_rounded(analysis_events(spark, data_dir))


def highest_sig_events(spark, data_dir):
    return A.highest_sig_events(analysis_events(spark, data_dir))


def count_by_alert_titled(spark, data_dir):
    return A.count_by_alert_titled(analysis_events(spark, data_dir))


def count_by_magnitude_category(spark, data_dir):
    return A.count_by_magnitude_category(analysis_events(spark, data_dir))


def count_by_depth_category(spark, data_dir):
    return A.count_by_depth_category(analysis_events(spark, data_dir))


# ---------------------------------------------------------------- quality and revisions

def null_profile(spark, data_dir):
    return Q.null_profile(raw_events(spark, data_dir))


def columns_with_nulls(spark, data_dir):
    return Q.columns_with_nulls(raw_events(spark, data_dir))


def residual_nulls(spark, data_dir):
    return Q.residual_nulls(cleaned_events(spark, data_dir))


def table_shape(spark, data_dir):
    return Q.table_shape(raw_events(spark, data_dir))


def validate_events(spark, data_dir):
    return Q.validate_events(raw_events(spark, data_dir))


def duplicate_event_report(spark, data_dir):
    return Q.duplicate_event_report(raw_events(spark, data_dir))


def country_name_variants(spark, data_dir):
    return Q.country_name_variants(raw_events(spark, data_dir))


def standardize_region_names(spark, data_dir):
    """The name to use for every spelling of a region, misspelt ones included."""
    return names.standard_names(raw_events(spark, data_dir).select("place"))


def revision_lag_stats(spark, data_dir):
    return Q.revision_lag_stats(raw_events(spark, data_dir))


def monthly_completeness(spark, data_dir):
    return Q.monthly_completeness(raw_events(spark, data_dir), 2020, 2025)


def latest_event_revisions(spark, data_dir):
    return latest_events(spark, data_dir)


def upsert_event_revisions(spark, data_dir):
    """The merged catalog without storing it."""
    use_utc(spark)
    return _upsert(read_raw_events(spark, data_dir), read_event_updates(spark, data_dir))


def event_revision_history(spark, data_dir):
    """Every revision of the catalog and of a later delivery, without storing them."""
    return R.revision_history(raw_events(spark, data_dir).unionByName(read_event_updates(spark, data_dir)))


def delivery_change_report(spark, data_dir):
    return R.delivery_change_report(raw_events(spark, data_dir), read_event_updates(spark, data_dir))


def magnitude_type_agreement(spark, data_dir):
    return R.magnitude_type_agreement(raw_events(spark, data_dir))


def network_reporting_latency(spark, data_dir):
    return R.network_reporting_latency(raw_events(spark, data_dir))


def clean_events(spark, data_dir):
    """The cleaned catalog (33 columns), computed without storing it."""
    return cleaned_events(spark, data_dir)


def events_with_country(spark, data_dir):
    """Raw rows with the region name derived as cleaning does."""
    return with_country(raw_events(spark, data_dir))


def latest_with_country(spark, data_dir, columns=("time", "mag")):
    """One row per event (latest revision) with its region name and the
    given columns."""
    return with_country(latest_events(spark, data_dir, ["place", *columns]))


# ---------------------------------------------------------------- trends and seismology

def filter_events(spark, data_dir, countries=("Halvard Rise", "Veldmark"), years=(2023, 2024),
                  mag=(4.0, 6.0), depth=(0.0, 70.0)):
    return A.filter_events(cleaned_events(spark, data_dir), countries=countries, years=years,
                           mag=mag, depth=depth)


def country_distribution(spark, data_dir):
    return TR.country_distribution(analysis_events(spark, data_dir))


def monthly_counts_by_region(spark, data_dir):
    return TR.monthly_counts_by_region(analysis_events(spark, data_dir))


def rolling_30_day_counts(spark, data_dir):
    return TR.rolling_30_day_counts(analysis_events(spark, data_dir))


def interevent_times(spark, data_dir):
    distinct_rows = raw_events(spark, data_dir).dropDuplicates(["id", "updated"])
    return TR.interevent_times(with_country(distinct_rows))


def swarm_sessions(spark, data_dir):
    return TR.swarm_sessions(latest_with_country(spark, data_dir))


def yoy_growth_by_region(spark, data_dir):
    return TR.yoy_growth_by_region(analysis_events(spark, data_dir))


def weekday_hour_matrix(spark, data_dir):
    return TR.weekday_hour_matrix(raw_events(spark, data_dir))


def top_events_per_country(spark, data_dir):
    return TR.top_events_per_country(analysis_events(spark, data_dir))


def count_by_product(spark, data_dir):
    return SE.count_by_product(raw_events(spark, data_dir))


def magnitude_histogram(spark, data_dir):
    return SE.magnitude_histogram(raw_events(spark, data_dir))


def cumulative_energy_by_region(spark, data_dir):
    return SE.cumulative_energy_by_region(latest_with_country(spark, data_dir))


def gutenberg_richter_b_value(spark, data_dir):
    return SE.gutenberg_richter_b_value(latest_with_country(spark, data_dir))


def magnitude_of_completeness(spark, data_dir):
    return SE.magnitude_of_completeness(latest_with_country(spark, data_dir))


def declustered_catalog(spark, data_dir):
    """Each event's strongest mainshock, null for independent events."""
    return D.decluster(latest_events(spark, data_dir, ["time", "latitude", "longitude", "mag"]))


def nearest_earlier_events(spark, data_dir):
    """Each event's nearest earlier one, which may have set it off."""
    return nearest.nearest_earlier_events(latest_events(spark, data_dir, ["time", "latitude", "longitude", "mag"]))


def seismic_rate_changes(spark, data_dir, first_day=dt.date(2020, 1, 1), last_day=dt.date(2025, 12, 31)):
    """The periods of steady earthquake rate of each region."""
    return rates.rate_changes(latest_with_country(spark, data_dir, ("time",)), first_day, last_day)


def dashboard_filter_cube(spark, data_dir):
    return TR.filter_cube(analysis_events(spark, data_dir))


def monthly_figures_as_published(spark, data_dir, first_year=2020, last_year=2025):
    """How each month's figures stood on the first day of every later month."""
    columns = ["id", "updated", "time", "mag"]
    revisions = raw_events(spark, data_dir).select(*columns).unionByName(read_event_updates(spark, data_dir).select(*columns))
    return TR.monthly_figures_as_published(R.revision_history(revisions), first_year, last_year)


def match_network_reports(spark, data_dir):
    """Reports of the same earthquake under ids of different networks."""
    return matching.match_network_reports(latest_events(spark, data_dir, ["time", "latitude", "longitude", "net"]))


def hazard_rates_by_region(spark, data_dir, first_year=2020, last_year=2025, least_mag=4.0):
    """Yearly rates of moderate, strong and major earthquakes, from independent events."""
    events = latest_with_country(spark, data_dir).where((F.col("mag") >= least_mag) & F.year("time").between(first_year, last_year))
    independent = events.join(declustered_catalog(spark, data_dir).where("parent_id IS NULL"), "id", "left_semi")
    return D.hazard_rates(independent, last_year - first_year + 1, least_mag)


def felt_reports_by_region(spark, data_dir):
    use_utc(spark)
    features = page_features(read_feed_pages(spark, data_dir), FELT_FIELDS)
    return SE.felt_reports_by_region(features.where("reason IS NULL"))


def events_within_radius(spark, data_dir, lat=0.0, lon=0.0, radius_km=2500.0):
    return SP.events_within_radius(raw_events(spark, data_dir), lat, lon, radius_km)


def grid_cell_counts(spark, data_dir):
    return SP.grid_cell_counts(raw_events(spark, data_dir))


# ---------------------------------------------------------------- sketches

def approx_rms_median(spark, data_dir):
    return SK.approx_rms_median(raw_events(spark, data_dir))


def approx_depth_quantiles_by_region(spark, data_dir):
    return SK.approx_depth_quantiles_by_region(analysis_events(spark, data_dir))


def approx_distinct_events_per_region(spark, data_dir):
    return SK.approx_distinct_events_per_region(analysis_events(spark, data_dir))


def frequent_places(spark, data_dir):
    return SK.frequent_places(raw_events(spark, data_dir))


# ---------------------------------------------------------------- models

def tsunami_flag_classifier(spark, data_dir):
    from seismiq.operators.models import MODEL_COLUMNS
    from seismiq.operators.models import tsunami_flag_classifier as fit

    return fit(latest_events(spark, data_dir, [*MODEL_COLUMNS, "tsunami"]))


def event_type_classifier(spark, data_dir):
    from seismiq.operators.models import MODEL_COLUMNS
    from seismiq.operators.models import event_type_classifier as fit

    return fit(latest_events(spark, data_dir, [*MODEL_COLUMNS, "type"]))


def epicenter_kmeans_zones(spark, data_dir):
    from seismiq.operators.models import epicenter_kmeans_zones as fit

    return fit(latest_events(spark, data_dir, ["latitude", "longitude"]))


def aftershock_clusters(spark, data_dir):
    from seismiq.operators.clusters import aftershock_clusters as cluster

    return cluster(latest_events(spark, data_dir, ["time", "latitude", "longitude"]))
