"""Seismological summaries: magnitude-frequency statistics and energy.

All are grouped aggregations with map-side combining; the per-bin and
per-region intermediate tables are tiny compared with the event rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.functions.expressions import LOG10_E, country_of, magnitude_bin_tenths, seismic_energy_joules
from seismiq.schema import ALERT_COLOURS, FELT_FIELDS


def magnitude_histogram(rows: DataFrame) -> DataFrame:
    """Rows per tenth-of-magnitude bin; null magnitudes form a null bin."""
    return rows.groupBy(magnitude_bin_tenths("mag").alias("bin_tenths")).agg(
        F.count(F.lit(1)).alias("events"))


def cumulative_energy_by_region(events: DataFrame) -> DataFrame:
    """Total radiated energy per region and the single equivalent magnitude.

    Input: one row per event with `country` and `mag`.
    """
    per = (
        events.where(F.col("mag").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("events"), F.sum(seismic_energy_joules("mag")).alias("total_energy_joules"))
    )
    return per.select(
        "country", "events", "total_energy_joules",
        ((F.log10("total_energy_joules") - F.lit(4.8)) / F.lit(1.5)).alias("equivalent_magnitude"),
    )


def gutenberg_richter_b_value(events: DataFrame, mc: float = 4.0, dm: float = 0.1,
                              min_events: int = 50) -> DataFrame:
    """Maximum-likelihood b-value per region from events at or above `mc`.

    b = log10(e) / (mean magnitude - (mc - dm/2)), for regions with at least
    `min_events` such events.
    """
    per = (
        events.where(F.col("mag").isNotNull() & (F.col("mag") >= F.lit(mc)))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("events"), F.avg("mag").alias("mean_magnitude"))
        .where(F.col("events") >= min_events)
    )
    return per.select(
        "country", "events", "mean_magnitude",
        (F.lit(LOG10_E) / (F.col("mean_magnitude") - F.lit(mc - dm / 2.0))).alias("b_value"),
    )


def magnitude_of_completeness(events: DataFrame) -> DataFrame:
    """Magnitude of completeness per region by maximum curvature: the most
    populated tenth-of-magnitude bin, ties to the lowest bin."""
    bins = (
        events.where(F.col("mag").isNotNull())
        .groupBy("country", magnitude_bin_tenths("mag").alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = bins.groupBy("country").agg(
        F.max(F.struct(F.col("n"), (-F.col("bin")).alias("neg_bin"))).alias("top"),
        F.sum("n").alias("events"),
    )
    return best.select(
        "country",
        (-F.col("top.neg_bin") / F.lit(10.0)).alias("mc"),
        F.col("top.n").alias("events_at_mc"),
        F.col("events").cast("long").alias("events"),
    )


def count_by_product(rows: DataFrame) -> DataFrame:
    """Rows per individual product, splitting each comma-wrapped product list.

    Empty items are dropped and an item repeated within one list counts once
    for that row. Null lists contribute nothing.
    """
    items = F.array_distinct(F.filter(F.split(F.col("types"), ","), lambda s: s != F.lit("")))
    return (
        rows.where(F.col("types").isNotNull())
        .select(F.explode(items).alias("product"))
        .groupBy("product")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def felt_reports_by_region(features: DataFrame) -> DataFrame:
    """Felt reports, largest intensities and worst alert colour per region.

    Input: feed features with `page_id`, `position` and the decoded feature `f`.
    An event's newest feature counts; of equally new ones, the last fetched.
    """
    properties = F.col("f.properties")
    events = features.groupBy(F.col("f.id").alias("id")).agg(F.max_by(
        F.struct(*[properties[c].alias(c) for c in ("place", *[n for n, _ in FELT_FIELDS])]),
        F.struct(properties["updated"], "page_id", "position")).alias("row")).select("row.*")
    severity = F.array_position(F.array(*[F.lit(c) for c in ALERT_COLOURS]), F.col("alert"))
    per = events.groupBy(country_of("place").alias("country")).agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(F.col("felt").cast("long")), F.lit(0)).alias("felt_reports"),
        F.max("cdi").alias("max_cdi"), F.max("mmi").alias("max_mmi"), F.max(severity).alias("severity"))
    worst = F.when(F.col("severity") > 0, F.element_at(F.array(*[F.lit(c) for c in ALERT_COLOURS]), F.col("severity").cast("int")))
    return per.select("country", "events", "felt_reports", "max_cdi", "max_mmi", worst.alias("max_alert"))
