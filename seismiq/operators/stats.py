"""Order statistics computed without gathering a column in one place.

`exact_median` narrows a value range round by round. Each round splits the
range into slots and counts the values in each on the executors; the slot that
holds the middle rank becomes the next range. Only the slots' totals reach the
driver, whatever the number of rows or of different values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 1024


def _values(df: DataFrame, column: str | Column) -> DataFrame:
    c = F.col(column) if isinstance(column, str) else column
    v = c.cast("double").alias("v")
    return df.select(v).where(F.col("v").isNotNull() & ~F.isnan("v"))


def exact_median(df: DataFrame, column: str | Column) -> float | None:
    """Exact median of the non-null values; the mean of the two middle ones
    for an even count. None when the column has no values.

    A range runs from a value that occurs to another, so each round parts at
    least these two and the rounds end.
    """
    values, v = _values(df, column), F.col("v")
    span = values.agg(F.count(v).alias("n"), F.min(v).alias("low"), F.max(v).alias("high")).first()
    total, low, high = span["n"], span["low"], span["high"]
    if not total:
        return None
    rank, below, inside = (total - 1) // 2, 0, total
    while low < high:
        width = high - low
        slot = F.least(F.floor((v - low) / width * SLOTS), F.lit(SLOTS - 1)) if math.isfinite(width) else \
            F.when(v == low, 0).when(v == high, 2).otherwise(1)
        found = values.where(v.between(low, high)).groupBy(slot.alias("slot")).agg(
            F.min(v).alias("low"), F.max(v).alias("high"), F.count(v).alias("n")).collect()
        for part in sorted(found, key=lambda r: r["low"]):
            low, high, inside = part["low"], part["high"], part["n"]
            if below + inside > rank:
                break
            below += inside
    if total % 2 or below + inside > rank + 1:
        return float(low)
    return (low + values.where(v > low).agg(F.min(v)).first()[0]) / 2


def approx_median(df: DataFrame, column: str | Column, accuracy: int = 10000) -> float | None:
    """One-pass approximate median with rank error at most n/accuracy."""
    values = _values(df, column)
    return values.agg(F.percentile_approx("v", 0.5, accuracy).alias("m")).first()["m"]


def _holding_middle(counts: DataFrame, group: str, value: str) -> DataFrame:
    """Rows of `counts` (n rows per value, after `below` smaller ones, of `total`)
    that hold one of the group's middle ranks."""
    before = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("below") + F.coalesce(F.sum("n").over(before), F.lit(0))
    return counts.withColumn("below", start).where(
        (F.col("below") <= F.floor(F.col("total") / 2))
        & (F.col("below") + F.col("n") > F.floor((F.col("total") - 1) / 2)))


def median_by_group(df: DataFrame, group: str, value: str, step: float, times: Column | int = 1) -> DataFrame:
    """Exact median of a column per group, as (`group`, `median`). A row's value
    counts as often as `times` says.

    Values are counted in ranges of `step` first; then only those in the ranges
    that hold the middle are counted one by one. So no task sorts a group's rows,
    just its ranges and at most two ranges' distinct values.
    """
    times = times if isinstance(times, Column) else F.lit(times)
    part = F.floor(F.col(value) / F.lit(step))
    ranges = df.groupBy(group, part.alias("part")).agg(F.sum(times).alias("n"))
    ranges = ranges.withColumns({"total": F.sum("n").over(Window.partitionBy(group)), "below": F.lit(0)})
    middle = _holding_middle(ranges, group, "part").select(group, "part", "total", "below")
    near = df.withColumn("part", part).join(middle, [group, "part"]).groupBy(group, value).agg(
        F.sum(times).alias("n"), F.first("total").alias("total"), F.first("below").alias("first_below"))
    near = near.withColumn("below", F.min("first_below").over(Window.partitionBy(group)))
    return _holding_middle(near, group, value).groupBy(group).agg(
        ((F.min(value) + F.max(value)) / 2).alias("median"))
