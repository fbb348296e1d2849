"""The catalog's standing analyses, each a function of the cleaned table.

Every function takes the 33-column clean DataFrame and returns a lazy
DataFrame; none collects. Thresholds are arguments with the catalog's usual
defaults. Orderings carry a full tie-break (id, then updated, or the group
key) so that a top-k is the same on every run and partitioning.

Top-k queries compile to `TakeOrderedAndProject`: each partition keeps its
own k best rows and only those meet in the final task. Grouped counts and
means use partial aggregation, so a region or network that holds a third of
all rows is pre-combined on every partition before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.functions.expressions import (
    alert_level,
    billionths,
    growth_percent,
    mean_rounded_even,
    ratio_rounded_even,
    weekday_name,
)


def _top(df: DataFrame, k: int, *order) -> DataFrame:
    return df.orderBy(*order).limit(k)


# ---------------------------------------------------------------- magnitude and depth

def strongest_events(df: DataFrame, k: int = 10) -> DataFrame:
    """The k strongest events by magnitude; a null magnitude ranks last."""
    return _top(df, k, F.desc_nulls_last("mag"), F.asc("id"), F.asc("updated")).select("id", "place", "mag")


def strongest_events_with_country(df: DataFrame, k: int = 10) -> DataFrame:
    """Dashboard form of `strongest_events` that adds the region."""
    return _top(df, k, F.desc_nulls_last("mag"), F.asc("id"), F.asc("updated")).select(
        "id", "place", "mag", "country")


def deepest_events(df: DataFrame, k: int = 10) -> DataFrame:
    """The k deepest events with all their clean columns."""
    return _top(df, k, F.desc_nulls_last("depth_km"), F.asc("id"), F.asc("updated"))


def deepest_events_brief(df: DataFrame, k: int = 10) -> DataFrame:
    """Dashboard form of `deepest_events` with four columns."""
    return deepest_events(df, k).select("id", "place", "depth_km", "country")


def shallow_strong_events(df: DataFrame, max_depth: float = 50.0, min_mag: float = 7.5) -> DataFrame:
    """Shallow, very strong events (both bounds strict), strongest first."""
    return (
        df.where((F.col("depth_km") < max_depth) & (F.col("mag") > min_mag))
        .orderBy(F.desc("mag"), F.asc("id"), F.asc("updated"))
        .select("id", "place", "mag", "depth_km")
    )


def avg_magnitude_by_type(df: DataFrame) -> DataFrame:
    """Unrounded mean magnitude per magnitude scale, highest first."""
    return (
        df.groupBy("magType")
        .agg(F.avg("mag").alias("average_magnitude"))
        .orderBy(F.desc_nulls_last("average_magnitude"), F.asc("magType"))
    )


def avg_magnitude_by_type_rounded(df: DataFrame) -> DataFrame:
    """Dashboard form: the mean rounded to 2 decimals (ties to even), sorted on it."""
    return (
        df.groupBy("magType")
        .agg(mean_rounded_even("mag", 2).alias("average_magnitude"))
        .orderBy(F.desc_nulls_last("average_magnitude"), F.asc("magType"))
    )


# ---------------------------------------------------------------- time

def _busiest(df: DataFrame, key, key_name: str, count_name: str, key_order) -> DataFrame:
    counts = df.groupBy(key.alias(key_name)).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.desc(count_name), key_order).limit(1)


def busiest_year(df: DataFrame) -> DataFrame:
    """The calendar year (of `time`, UTC) with the most events."""
    return _busiest(df, F.year("time"), "year", "total", F.asc_nulls_last("year"))


def busiest_month(df: DataFrame) -> DataFrame:
    """The month of the year with the most events, pooled over all years."""
    return _busiest(df, F.col("month"), "month", "earthquake_count", F.asc_nulls_last("month"))


def busiest_weekday(df: DataFrame) -> DataFrame:
    """The weekday, recomputed from `time`, with the most events."""
    return _busiest(df, weekday_name("time"), "day_of_week", "total_earthquakes",
                    F.asc_nulls_last("day_of_week"))


def events_by_hour(df: DataFrame) -> DataFrame:
    """Events per UTC hour of the day; hours without events are absent."""
    return (
        df.groupBy(F.hour("time").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("total_earthquakes"))
        .orderBy(F.asc_nulls_last("hour_of_day"))
    )


def most_active_network(df: DataFrame) -> DataFrame:
    """The reporting network with the most events ('Unknown' can win)."""
    return _busiest(df, F.col("net"), "net", "total_reports", F.asc("net"))


# ---------------------------------------------------------------- impact

def _highest_sig(df: DataFrame, k: int) -> DataFrame:
    return _top(df, k, F.desc_nulls_last("sig"), F.asc("id"), F.asc("updated"))


def highest_impact_events(df: DataFrame, k: int = 5) -> DataFrame:
    """The k events with the highest significance score; places are not grouped."""
    return _highest_sig(df, k).select("place", "mag", F.col("sig").alias("impact_score"), "country")


def highest_sig_events(df: DataFrame, k: int = 5) -> DataFrame:
    """Dashboard form of `highest_impact_events` keeping the name `sig`."""
    return _highest_sig(df, k).select("place", "mag", "sig", "country")


def avg_impact_by_alert(df: DataFrame) -> DataFrame:
    """Mean significance per impact alert level, highest first."""
    return (
        df.groupBy(alert_level("mag", "impact").alias("derived_alert_level"))
        .agg(F.avg("sig").alias("average_impact_score"))
        .orderBy(F.desc_nulls_last("average_impact_score"), F.asc("derived_alert_level"))
    )


# ---------------------------------------------------------------- type and quality

def _count_by(df: DataFrame, key: str, count_name: str, ordered: bool = True) -> DataFrame:
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    if ordered:
        out = out.orderBy(F.desc(count_name), F.asc_nulls_last(key))
    return out


def count_by_status(df: DataFrame) -> DataFrame:
    """Events per review status; a null status is its own group."""
    return _count_by(df, "status", "total_events", ordered=False)


def count_by_event_type(df: DataFrame) -> DataFrame:
    """Events per event type, most frequent first."""
    return _count_by(df, "type", "total_events")


def count_by_product_list(df: DataFrame) -> DataFrame:
    """Events per whole product-list string (the list is not split)."""
    return _count_by(df, "types", "total_events")


def high_coverage_events(df: DataFrame, min_stations: int = 50) -> DataFrame:
    """Events located with more than `min_stations` stations, in no order: they
    may be a large part of the catalog."""
    return df.where(F.col("nst") > min_stations).select("id", "place", "mag", "nst", "time")


# ---------------------------------------------------------------- tsunamis and alerts

def tsunamis_per_year(df: DataFrame) -> DataFrame:
    """Tsunami-flagged events per calendar year; years without any are absent."""
    return (
        df.where(F.col("tsunami") == 1)
        .groupBy(F.year("time").alias("year"))
        .agg(F.count(F.lit(1)).alias("tsunami_count"))
        .orderBy(F.asc_nulls_last("year"))
    )


def count_by_alert(df: DataFrame) -> DataFrame:
    """Events per lower-case alert colour, most frequent first."""
    return (
        df.groupBy(alert_level("mag", "lower").alias("alert_level"))
        .agg(F.count(F.lit(1)).alias("total_earthquakes"))
        .orderBy(F.desc("total_earthquakes"), F.asc("alert_level"))
    )


def count_by_alert_titled(df: DataFrame) -> DataFrame:
    """Dashboard count of events per capitalised alert colour."""
    return (
        df.groupBy(alert_level("mag", "title").alias("alert_level"))
        .agg(F.count(F.lit(1)).alias("total_events"))
        .orderBy(F.desc("total_events"), F.asc("alert_level"))
    )


# ---------------------------------------------------------------- patterns and trends

def top_countries_recent(df: DataFrame, as_of: dt.date | str | None = None, years: int = 5,
                         min_count: int = 5, k: int = 5) -> DataFrame:
    """Top k regions by mean magnitude since midnight `years` before `as_of`.

    Only regions with more than `min_count` recent events compete. `as_of`
    defaults to today. The cutoff is a constant, so the scan can skip files
    and row groups older than it.
    """
    if as_of is None:
        cutoff = F.add_months(F.current_date(), -12 * years)
    else:
        cutoff = F.add_months(F.lit(str(as_of)).cast("date"), -12 * years)
    recent = df.where(F.col("time") >= cutoff.cast("timestamp"))
    return (
        recent.groupBy("country")
        .agg(F.avg("mag").alias("average_magnitude"), F.count(F.lit(1)).alias("quake_count"))
        .where(F.col("quake_count") > min_count)
        .orderBy(F.desc_nulls_last("average_magnitude"), F.asc("country"))
        .limit(k)
    )


def mixed_depth_months(df: DataFrame, shallow: float = 70.0, deep: float = 300.0) -> DataFrame:
    """Region-months holding both an event shallower than `shallow` and one
    deeper than `deep` (both strict)."""
    return (
        df.groupBy("country", F.year("time").alias("year"), F.month("time").alias("month"))
        .agg(
            F.count_if(F.col("depth_km") < shallow).alias("n_shallow"),
            F.count_if(F.col("depth_km") > deep).alias("n_deep"),
        )
        .where((F.col("n_shallow") > 0) & (F.col("n_deep") > 0))
        .select("country", "year", "month")
    )


def _yearly_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys, F.year("time").alias("year")).agg(F.count(F.lit(1)).alias("total_quakes"))


def yoy_growth(df: DataFrame) -> DataFrame:
    """Growth in event count against the previous calendar year.

    A year whose previous year has no events gets nulls: the join is on
    year - 1, so a missing year is never skipped over. Both sides are one
    row per year, so the join is between two tiny aggregates.
    """
    yearly = _yearly_counts(df, [])
    prev = yearly.select((F.col("year") + 1).alias("year"), F.col("total_quakes").alias("previous_year_quakes"))
    return (
        yearly.join(prev, on="year", how="left")
        .select(
            "year",
            "total_quakes",
            "previous_year_quakes",
            growth_percent(F.col("total_quakes"), F.col("previous_year_quakes")).alias("growth_rate_percentage"),
        )
        .orderBy(F.asc_nulls_last("year"))
    )


def most_active_regions(df: DataFrame, k: int | None = 3) -> DataFrame:
    """Regions ranked by activity score: event count times mean magnitude.

    Mean and score are rounded to 2 decimals, ties to even, from an exact
    decimal sum. `k=None` keeps every region.
    """
    per_country = df.groupBy("country").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum(billionths("mag")).alias("mag_sum"),
        F.count("mag").alias("mag_n"),
    )
    scored = per_country.select(
        "country",
        "frequency",
        ratio_rounded_even(F.col("mag_sum"), F.col("mag_n")).alias("avg_magnitude"),
        ratio_rounded_even(F.col("frequency").cast("decimal(19,0)") * F.col("mag_sum").cast("decimal(28,0)"), F.col("mag_n"))
        .alias("seismic_activity_score"),
    )
    ranked = scored.orderBy(F.desc_nulls_last("seismic_activity_score"), F.asc("country"))
    return ranked if k is None else ranked.limit(k)


# ---------------------------------------------------------------- depth and location

def equatorial_avg_depth(df: DataFrame, band: float = 5.0) -> DataFrame:
    """Mean depth per region for events within `band` degrees of the equator."""
    return (
        df.where(F.col("latitude").between(-band, band))
        .groupBy("country")
        .agg(F.avg("depth_km").alias("avg_depth"))
        .orderBy(F.asc_nulls_first("avg_depth"), F.asc("country"))
    )


def shallow_deep_ratio(df: DataFrame, shallow: float = 70.0, deep: float = 300.0) -> DataFrame:
    """Shallow and deep counts per region and their ratio (null without deep events)."""
    counts = df.groupBy("country").agg(
        F.count_if(F.col("depth_km") < shallow).alias("shallow_quakes"),
        F.count_if(F.col("depth_km") > deep).alias("deep_quakes"),
    )
    return counts.select(
        "country",
        "shallow_quakes",
        "deep_quakes",
        F.when(F.col("deep_quakes") > 0, F.col("shallow_quakes") / F.col("deep_quakes"))
        .cast("double").alias("shallow_deep_ratio"),
    ).orderBy(F.desc_nulls_last("shallow_deep_ratio"), F.asc("country"))


def tsunami_magnitude_gap(df: DataFrame) -> DataFrame:
    """Mean magnitude of tsunami-flagged events against the others; always one row."""
    out = df.agg(
        F.avg(F.when(F.col("tsunami") == 1, F.col("mag"))).alias("avg_mag_tsunami"),
        F.avg(F.when(F.col("tsunami") == 0, F.col("mag"))).alias("avg_mag_no_tsunami"),
    )
    return out.select(
        "avg_mag_tsunami",
        "avg_mag_no_tsunami",
        (F.col("avg_mag_tsunami") - F.col("avg_mag_no_tsunami")).alias("magnitude_difference"),
    )


def least_reliable_events(df: DataFrame, k: int = 20) -> DataFrame:
    """The k events with the largest azimuthal gap, then the largest residual."""
    return (
        df.where(F.col("gap").isNotNull() & F.col("rms").isNotNull())
        .orderBy(F.desc("gap"), F.desc("rms"), F.asc("id"), F.asc("updated"))
        .limit(k)
        .select("id", "place", "mag", "depth_km", "gap", "rms", "time")
    )


def deep_focus_by_region(df: DataFrame, min_depth: float = 300.0) -> DataFrame:
    """Events deeper than `min_depth` per region, most first."""
    return (
        df.where(F.col("depth_km") > min_depth)
        .groupBy(F.col("country").alias("region"))
        .agg(F.count(F.lit(1)).alias("deep_focus_quakes"))
        .orderBy(F.desc("deep_focus_quakes"), F.asc("region"))
    )


# ---------------------------------------------------------------- narrowing

def filter_events(df: DataFrame, countries=None, years=None, mag: tuple[float, float] | None = None,
                  depth: tuple[float, float] | None = None) -> DataFrame:
    """Narrow the clean catalog; every given filter must pass, ranges inclusive.

    Region names compare exactly; the year is the stored `year` column, so on
    a table partitioned by year the filter prunes whole folders. A null value
    fails its filter; a filter left out passes every row.
    """
    cond = F.lit(True)
    if countries is not None:
        cond = cond & F.col("country").isin(list(countries))
    if years is not None:
        cond = cond & F.col("year").isin([int(y) for y in years])
    if mag is not None:
        cond = cond & F.col("mag").between(float(mag[0]), float(mag[1]))
    if depth is not None:
        cond = cond & F.col("depth_km").between(float(depth[0]), float(depth[1]))
    return df.where(cond)


# ---------------------------------------------------------------- derived classes

def count_by_magnitude_category(df: DataFrame) -> DataFrame:
    """Events per magnitude class derived by cleaning, most frequent first."""
    return _count_by(df, "magnitude_category", "total_events")


def count_by_depth_category(df: DataFrame) -> DataFrame:
    """Events per depth class derived by cleaning ('Deep' or 'shallow')."""
    return _count_by(df, "depth_category", "total_events")
