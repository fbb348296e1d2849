"""Data-quality checks of the raw and cleaned catalog.

Null profiles are one aggregation pass that computes every column's count at
once and then unpivots the single result row, so the cost is one scan however
many columns are checked.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.functions.expressions import country_of, name_norm
from seismiq.schema import RESIDUAL_CHECK_COLUMNS


def null_profile(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """One row per column: its name and the number of rows where it is null."""
    names = list(cols) if cols is not None else list(df.columns)
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(names)])
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
        for i, c in enumerate(names)
    ])
    return wide.select(F.inline(pairs))


def columns_with_nulls(df: DataFrame) -> DataFrame:
    """The null profile rows with a count above zero."""
    return null_profile(df).where(F.col("null_count") > 0)


def residual_nulls(clean: DataFrame, cols: Iterable[str] = RESIDUAL_CHECK_COLUMNS) -> DataFrame:
    """Null counts of the filled columns after cleaning, zero counts kept."""
    return null_profile(clean, cols)


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count of a table, as one row."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.lit(len(df.columns)).cast("int").alias("column_count"))


def _first_failed_check():
    lat, lon = F.col("latitude"), F.col("longitude")
    return (
        F.when(F.col("time").isNull(), F.lit("missing time"))
        .when(lat.isNotNull() & ~lat.between(-90.0, 90.0), F.lit("latitude out of range"))
        .when(lon.isNotNull() & ~lon.between(-180.0, 180.0), F.lit("longitude out of range"))
    )


def validate_events(raw: DataFrame) -> DataFrame:
    """Flag rows that cannot be placed in time or on the globe.

    `reason` is the first failed check; `valid` is true when there is none.
    Missing coordinates are not a failure.
    """
    reason = _first_failed_check()
    return raw.select("id", "updated", reason.isNull().alias("valid"), reason.alias("reason"))


def split_valid_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid raw rows unchanged, invalid rows whole and with their `reason`)."""
    reason = _first_failed_check()
    return raw.where(reason.isNull()), raw.withColumn("reason", reason).where("reason IS NOT NULL")


def duplicate_event_report(raw: DataFrame) -> DataFrame:
    """Ids delivered more than once: rows, distinct revisions and exact repeats.

    Counted in two aggregations: first per (id, updated), then per id, both
    with map-side combining, so an id with very many copies never gathers
    its rows in one task.
    """
    per_revision = raw.groupBy("id", "updated").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_revision.groupBy("id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("revisions"))
    return per_id.where(F.col("rows") > 1).select(
        "id", "rows", "revisions", (F.col("rows") - F.col("revisions")).alias("repeats"))


def country_name_variants(raw: DataFrame) -> DataFrame:
    """Region names that differ only by case or surrounding blanks.

    `norm` trims Unicode white space at both ends and lower-cases; rows
    sharing a norm but spelled differently split a region's groups.
    """
    spelled = raw.select(country_of("place").alias("country"))
    per_spelling = spelled.groupBy(name_norm("country").alias("norm"), "country").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy("norm")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def revision_lag_stats(raw: DataFrame, late_hours: float = 720.0) -> DataFrame:
    """Per year of the event, how long after it its revisions were updated."""
    lag_hours = (F.unix_micros("updated") - F.unix_micros("time")).cast("double") / F.lit(3.6e9)
    return (
        raw.where(F.col("time").isNotNull())
        .select(F.year("time").alias("year"), lag_hours.alias("lag"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("lag").alias("avg_lag_hours"),
            F.max("lag").alias("max_lag_hours"),
            F.count_if(F.col("lag") > late_hours).alias("late_rows"),
        )
    )


def month_windows(spark, start_year: int, end_year: int) -> DataFrame:
    """One row per calendar month of the inclusive year range, with its first
    and last day, generated by Spark rather than a driver loop."""
    first = dt.date(start_year, 1, 1)
    last = dt.date(end_year, 12, 1)
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))).alias("window_start"))
    return months.select("window_start", F.last_day("window_start").alias("window_end"))


def monthly_completeness(raw: DataFrame, start_year: int = 2020, end_year: int = 2025) -> DataFrame:
    """Events per calendar month of the range, 0 for a month with none.

    The month list is tiny (12 per year), so it is broadcast against the
    per-month counts; the counts come from a partial aggregation.
    """
    spark = raw.sparkSession
    months = month_windows(spark, start_year, end_year).select(F.col("window_start").alias("month_start"))
    lo = F.lit(f"{start_year:04d}-01-01 00:00:00").cast("timestamp")
    hi = F.lit(f"{end_year + 1:04d}-01-01 00:00:00").cast("timestamp")
    counts = (
        raw.where((F.col("time") >= lo) & (F.col("time") < hi))
        .groupBy(F.trunc("time", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return (
        F.broadcast(months).join(counts, "month_start", "left")
        .select("month_start", F.coalesce("events", F.lit(0)).cast("long").alias("events"))
    )
