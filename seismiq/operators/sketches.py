"""Bounded-memory summaries for very large catalogs.

Quantiles use Spark's Greenwald-Khanna sketch (`percentile_approx`), distinct
counts its HyperLogLog++ (`approx_count_distinct`); both merge partial
sketches, so memory per task does not grow with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.schema import UNKNOWN


def approx_rms_median(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median of the fit residual (rank error at most n/accuracy)
    and the number of rows it would fill."""
    return rows.agg(
        F.percentile_approx(F.col("rms"), 0.5, accuracy).alias("approx_median"),
        F.count_if(F.col("rms").isNull()).alias("filled_rows"),
    )


def approx_depth_quantiles_by_region(clean: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate 50th, 90th and 99th depth percentiles per region."""
    q = F.percentile_approx(F.col("depth_km"), F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    per = clean.groupBy("country").agg(F.count("depth_km").alias("depth_count"), q.alias("q"))
    return per.select(
        "country", "depth_count",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_distinct_events_per_region(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct event ids per region, and its rows."""
    return clean.groupBy("country").agg(
        F.approx_count_distinct("id", rsd).alias("approx_events"),
        F.count(F.lit(1)).alias("rows"),
    )


#: Places that a summary of frequent ones tracks; its counts are off by about 0.01 % of the rows.
TRACKED_PLACES = 20_000
#: Parts of the rows that are summed up side by side before the last summary.
SUMMARIES = 64


def frequent_places(rows: DataFrame, support: float = 0.001) -> DataFrame:
    """Place texts reported in at least `support` of all rows, which must be 0.0005 or more.

    One pass with bounded memory: each task keeps a summary of its most frequent places,
    and only summaries are shuffled. Counts are off by up to 0.0002 of all rows; places
    that are so close below the limit may appear too.
    """
    part = F.pmod(F.spark_partition_id(), F.lit(SUMMARIES)).alias("part")
    summary = rows.groupBy(part).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k_accumulate(place, {TRACKED_PLACES})").alias("places"))
    # Grouped by a constant, so that a table without rows has no summary.
    whole = summary.groupBy(F.lit("all")).agg(F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(places, {TRACKED_PLACES})").alias("places"))
    found = whole.select("n", F.explode(F.expr(f"approx_top_k_estimate(places, {int(2 / support)})")).alias("found"))
    return found.where((F.col("found.item").isNotNull()) & (F.col("found.count") >= (support - 0.0002) * F.col("n"))).select(
        F.col("found.item").alias("place"), F.col("found.count").alias("approx_count"))


#: Measures of how well an event is located.
QUALITY_MEASURES = ("rms", "gap", "dmin", "depthError")
#: Size of a quantile sketch: its ranks are off by about 0.2 %.
SKETCH_SIZE = 2000


def quality_sketches(rows: DataFrame) -> DataFrame:
    """What later deliveries need of these rows: (net, measure, value_count, sketch)."""
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in QUALITY_MEASURES]))
    return rows.select(F.coalesce("net", F.lit(UNKNOWN)).alias("net"), values.alias("v")).groupBy("net", "v.measure").agg(
        F.count("v.value").alias("value_count"), F.kll_sketch_agg_double("v.value", SKETCH_SIZE).alias("sketch"))


def quality_quantiles(sketches: DataFrame) -> DataFrame:
    """The sketches of all deliveries together as (net, measure, value_count, p50, p90, p99)."""
    merged = sketches.groupBy("net", "measure").agg(
        F.sum("value_count").alias("value_count"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("net", "measure", "value_count", *[
        F.when(F.col("value_count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100))).alias(f"p{q}") for q in (50, 90, 99)])
