"""Regional and temporal trend analyses.

Ordered-sequence work (rolling counts, inter-event times, sessions) never
sorts a whole region in one task. Rows are first cut into fixed time buckets
(hours or days); the per-bucket summaries form a table whose size is bounded
by the time range, not by the number of events, and only that table is
ordered per region. Row-level work then happens per (region, bucket), which
splits a region that holds a third of all rows into thousands of tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismiq.functions.expressions import growth_percent, weekday_name

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def country_distribution(clean: DataFrame) -> DataFrame:
    """Events per region with the region's share of the whole catalog.

    The total is a scalar subquery, so the per-region counts never meet in
    one partition to be summed.
    """
    total = clean.select(F.count(F.lit(1))).scalar()
    return (
        clean.groupBy("country")
        .agg(F.count(F.lit(1)).alias("quake_count"))
        .select("country", "quake_count", (F.col("quake_count") / total).cast("double").alias("share"))
    )


def monthly_counts_by_region(clean: DataFrame) -> DataFrame:
    """Per region and calendar month: event count, mean and largest magnitude."""
    return (
        clean.where(F.col("time").isNotNull())
        .groupBy("country", F.year("time").alias("year"), F.month("time").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("quake_count"),
            F.avg("mag").alias("avg_magnitude"),
            F.max("mag").alias("max_magnitude"),
        )
    )


def rolling_30_day_counts(clean: DataFrame, days: int = 30) -> DataFrame:
    """For each region and each day with events, events in the `days` days
    ending that day (inclusive).

    Rows are first counted per (region, day); the range window then runs over
    that daily table, whose size per region is bounded by the calendar.
    """
    daily = (
        clean.where(F.col("time").isNotNull())
        .groupBy("country", F.to_date("time").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("day_no", F.unix_date("day"))
    )
    w = Window.partitionBy("country").orderBy("day_no").rangeBetween(-(days - 1), 0)
    return daily.select("country", "day", F.sum("n").over(w).alias("events_30d"))


def interevent_times(rows: DataFrame, bucket_hours: int = 1) -> DataFrame:
    """Seconds since the previous event of the same region, for every row.

    Input: rows with `country`, `time`, `id`, `updated` (repeats removed by
    the caller). Order within a region is time, then id, then updated.

    The previous row is found within the row's (region, hour) bucket; the
    first row of a bucket takes the last time of the region's previous
    non-empty bucket, found on the small per-bucket table.
    """
    us = F.unix_micros("time")
    bucketed = rows.where(F.col("time").isNotNull()).select(
        "id", "updated", "country", "time",
        F.floor(us / F.lit(bucket_hours * MICROS_PER_HOUR)).alias("bucket"),
    )
    in_bucket = Window.partitionBy("country", "bucket").orderBy("time", "id", "updated")
    with_prev = bucketed.withColumn("prev_time", F.lag("time").over(in_bucket))

    buckets = bucketed.groupBy("country", "bucket").agg(F.max("time").alias("last_time"))
    by_bucket = Window.partitionBy("country").orderBy("bucket")
    carried = buckets.select(
        "country", "bucket", F.lag("last_time").over(by_bucket).alias("carried_time"))

    joined = with_prev.join(carried, ["country", "bucket"], "left")
    prev = F.coalesce(F.col("prev_time"), F.col("carried_time"))
    seconds = (F.unix_micros("time") - F.unix_micros(prev)).cast("double") / F.lit(float(MICROS_PER_SECOND))
    return joined.select("id", "updated", "country", "time", seconds.alias("seconds_since_previous"))


def swarm_sessions(events: DataFrame, gap_hours: float = 24.0) -> DataFrame:
    """Split each region's events into sessions separated by quiet gaps longer
    than `gap_hours` (a gap of exactly `gap_hours` continues the session).

    Works on per-(region, UTC day) summaries: for gaps of a day or more, two
    events of the same calendar day are never a break, so every break lies
    between consecutive non-empty days and the row data is read only once.
    """
    if gap_hours < 24.0:
        raise ValueError("day summaries need a gap of at least 24 hours")
    gap_us = int(gap_hours * MICROS_PER_HOUR)
    days = (
        events.where(F.col("time").isNotNull())
        .groupBy("country", F.to_date("time").alias("day"))
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count(F.lit(1)).alias("n"),
            F.max("mag").alias("max_mag"),
        )
    )
    w = Window.partitionBy("country").orderBy("day")
    prev_last = F.lag("last_time").over(w)
    starts = days.withColumn(
        "is_start",
        F.when(prev_last.isNull(), 1)
        .when(F.unix_micros("first_time") - F.unix_micros(prev_last) > F.lit(gap_us), 1)
        .otherwise(0),
    )
    numbered = starts.withColumn(
        "session", F.sum("is_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("country", "session").agg(
        F.min("first_time").alias("session_start"),
        F.max("last_time").alias("session_end"),
        F.sum("n").alias("events"),
        F.max("max_mag").alias("max_mag"),
    ).select("country", "session_start", "session_end", "events", "max_mag")


def yoy_growth_by_region(clean: DataFrame) -> DataFrame:
    """Growth in yearly event count per region against its previous year."""
    yearly = (
        clean.where(F.col("time").isNotNull())
        .groupBy("country", F.year("time").alias("year"))
        .agg(F.count(F.lit(1)).alias("total_quakes"))
    )
    prev = yearly.select(
        "country", (F.col("year") + 1).alias("year"), F.col("total_quakes").alias("previous_year_quakes"))
    return yearly.join(prev, ["country", "year"], "left").select(
        "country", "year", "total_quakes", "previous_year_quakes",
        growth_percent(F.col("total_quakes"), F.col("previous_year_quakes")).alias("growth_rate_percentage"),
    )


def weekday_hour_matrix(rows: DataFrame) -> DataFrame:
    """Event counts per (weekday name, hour of day), UTC."""
    return (
        rows.where(F.col("time").isNotNull())
        .groupBy(weekday_name("time").alias("day_of_week"), F.hour("time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def top_events_per_country(clean: DataFrame, k: int = 3) -> DataFrame:
    """The k strongest events of each region.

    `row_number() <= k` lets Spark keep only k rows per region on each
    partition before the shuffle, so a huge region costs k rows per task.
    """
    w = Window.partitionBy("country").orderBy(F.desc_nulls_last("mag"), F.asc("id"), F.asc("updated"))
    return (
        clean.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("country", F.col("rank").cast("int").alias("rank"), "id", "mag", "time")
    )


FILTERS = ("country", "year", "magnitude_category", "depth_category")


def filter_cube(clean: DataFrame) -> DataFrame:
    """Key figures for every choice of the dashboard's filters; null leaves one unset.

    The rows are summed up for each full choice first, and only these sums are combined.
    """
    figures = clean.groupBy(*FILTERS).agg(
        F.count(F.lit(1)).alias("events"), F.max("mag").alias("max_mag"), F.count_if(F.col("tsunami") == 1).alias("tsunamis"),
        *[f(c).alias(f"{c}_{name}") for c in ("mag", "depth_km", "sig") for name, f in (("sum", F.sum), ("n", F.count))])
    mean = lambda c: F.sum(f"{c}_sum") / F.when(F.sum(f"{c}_n") > 0, F.sum(f"{c}_n"))
    choices = figures.cube(*FILTERS).agg(
        F.sum("events").alias("events"), mean("mag").alias("avg_mag"), F.max("max_mag").alias("max_mag"), mean("depth_km").alias("avg_depth_km"),
        mean("sig").alias("avg_sig"), F.sum("tsunamis").alias("tsunamis"), F.grouping("year").alias("any_year"))
    # A null year is no choice of its own.
    return choices.where("year IS NOT NULL OR any_year = 1").drop("any_year")


def monthly_figures_as_published(history: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Each month's number of events and magnitudes as the catalog had them on the first
    day of every later month.

    `history` holds the revisions with the moment `valid_to` at which each was replaced.
    Revisions that came and went between the same two days are summed up first, so what
    is spread over the days in between does not grow with the catalog.
    """
    months = 12 * (last_year - first_year + 1)
    number = lambda moment: F.year(moment) * 12 + F.month(moment) - 12 * first_year - 1
    date = lambda n: F.add_months(F.lit(f"{first_year}-01-01").cast("date"), n.cast("int"))
    # Number of the first day of a month that is not before the moment.
    seen = lambda moment: number(moment) + (F.col(moment) > F.date_trunc("month", moment)).cast("int")
    spans = history.where(F.col("time").isNotNull()).select(
        number("time").alias("month"), F.greatest(seen("updated"), F.lit(1)).alias("since"),
        F.least(F.coalesce(seen("valid_to"), F.lit(months + 1)), F.lit(months + 1)).alias("until"), "mag",
    ).where((F.col("since") < F.col("until")) & F.col("month").between(0, months - 1))
    summed = spans.groupBy("month", "since", "until").agg(
        F.count(F.lit(1)).alias("n"), F.sum("mag").alias("mag_sum"), F.count("mag").alias("mag_n"), F.max("mag").alias("max_mag"))
    found = summed.withColumn("day", F.explode(F.sequence("since", F.col("until") - 1))).groupBy("day", "month").agg(
        F.sum("n").alias("events"), (F.sum("mag_sum") / F.when(F.sum("mag_n") > 0, F.sum("mag_n"))).alias("avg_mag"), F.max("max_mag").alias("max_mag"))
    grid = history.sparkSession.range(1, months + 1).select(
        F.col("id").cast("int").alias("day"), F.explode(F.sequence(F.lit(0), F.col("id").cast("int") - 1)).alias("month"))
    return grid.join(found, ["day", "month"], "left").select(
        date(F.col("day")).alias("as_of"), date(F.col("month")).alias("event_month"), F.coalesce("events", F.lit(0)).alias("events"), "avg_mag", "max_mag")
