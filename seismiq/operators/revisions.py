"""Collapsing event revisions: one row per event id, its latest revision.

An event arrives once per revision (same id, later `updated`), and pages
overlap, so exact copies also occur. Rows equal in id and updated are
identical, which makes "the row with the greatest updated" a unique choice.

The choice is an aggregation, `max_by(row, updated)` per id, not a window:
aggregation combines map-side, so an id with millions of copies sends one
row per partition to the shuffle instead of all of them to one task.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismiq.operators.stats import median_by_group
from seismiq.schema import RAW_COLUMNS, UNKNOWN


def latest_revision(rows: DataFrame, key: str | list[str] = "id", order: str = "updated") -> DataFrame:
    """For each key, the full row with the greatest `order` value."""
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in rows.columns if c not in keys]
    packed = F.struct(*[F.col(f"`{c}`") for c in cols])
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(packed, F.col(order)).alias("_row"))
        .select(*[F.col(k) for k in keys], *[F.col(f"_row.`{c}`").alias(c) for c in cols])
        .select(*rows.columns)
    )


def latest_event_revisions(raw: DataFrame) -> DataFrame:
    """One row per event id: its most recently updated revision, 30 columns."""
    return latest_revision(raw.select(*RAW_COLUMNS))


def upsert_event_revisions(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """Merge a new delivery into the stored catalog, newest revision winning.

    Stale revisions in the delivery never replace newer stored ones, and
    applying the same delivery twice gives the same table.
    """
    return latest_revision(stored.select(*RAW_COLUMNS).unionByName(delivery.select(*RAW_COLUMNS)))


def revision_history(rows: DataFrame, key: str | list[str] = "id") -> DataFrame:
    """Every revision once, numbered by rising `updated` within its key, with the
    moment `valid_to` at which the next one replaced it (null for the newest).

    Numbers and periods are derived from the rows alone, so late deliveries take
    their place among the earlier revisions and repeats change nothing.
    """
    keys = [key] if isinstance(key, str) else list(key)
    in_order = Window.partitionBy(*keys).orderBy("updated")
    return rows.dropDuplicates([*keys, "updated"]).select(
        "*", F.row_number().over(in_order).cast("long").alias("revision"),
        F.lead("updated").over(in_order).alias("valid_to"))


def catalog_as_of(history: DataFrame, moment) -> DataFrame:
    """The revisions that were current at `moment`: one row per event known then."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("updated") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def delivery_change_report(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """What a delivery does to each event it names: 'new', 'revised' or 'unchanged',
    with update time, magnitude and status before and after.

    Only the stored events that the delivery names reach the aggregation, which
    finds both states in one pass.
    """
    state = F.struct("updated", "mag", "status")
    named = stored.join(delivery.select("id").distinct(), "id", "left_semi")
    both = named.select("id", state.alias("state"), F.col("updated").alias("stored_at")).unionByName(
        delivery.select("id", state.alias("state"), F.lit(None).cast("timestamp").alias("stored_at")))
    states = both.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by("state", "stored_at").alias("before"), F.max_by("state", "state.updated").alias("after"))
    before, after = F.col("before"), F.col("after")
    return states.select(
        "id",
        F.when(before.isNull(), "new").when(after["updated"] > before["updated"], "revised")
        .otherwise("unchanged").alias("change"),
        *[side[c].alias(f"{c}_{name}") for c in ("updated", "mag", "status")
          for name, side in (("before", before), ("after", after))])


def magnitude_type_agreement(rows: DataFrame) -> DataFrame:
    """How far the revisions of an event disagree in magnitude and in scale, for
    events with several revisions. Scales that differ in case only are one."""
    scale = F.translate("magType", string.ascii_uppercase, string.ascii_lowercase)
    per = (
        rows.where(F.col("id").isNotNull()).dropDuplicates(["id", "updated"])
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("revisions"), F.min("mag").alias("min_mag"), F.max("mag").alias("max_mag"),
             F.count_distinct(scale).alias("mag_types"))
    )
    return per.where(F.col("revisions") > 1).select(
        "id", "revisions", "min_mag", "max_mag", (F.col("max_mag") - F.col("min_mag")).alias("mag_spread"), "mag_types")


def network_reporting_latency(rows: DataFrame) -> DataFrame:
    """Hours from an event's origin time to its first revision, per network:
    events, exact median, mean and maximum."""
    first = rows.groupBy("id").agg(
        F.min("updated").alias("updated"), F.min_by(F.struct("time", "net"), "updated").alias("row"))
    delays = first.where(F.col("row.time").isNotNull()).select(
        F.coalesce("row.net", F.lit(UNKNOWN)).alias("net"),
        (F.unix_micros("updated") - F.unix_micros("row.time")).alias("delay"))
    hour = F.lit(3.6e9)
    totals = delays.groupBy("net").agg(
        F.count(F.lit(1)).alias("events"), (F.avg("delay") / hour).alias("avg_latency_hours"),
        (F.max("delay") / hour).alias("max_latency_hours"))
    return totals.join(median_by_group(delays, "net", "delay", step=60_000_000), "net").select(
        "net", "events", (F.col("median") / hour).alias("median_latency_hours"), "avg_latency_hours", "max_latency_hours")
