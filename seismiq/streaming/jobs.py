"""Structured Streaming jobs over arriving feed pages and event rows.

Every job keeps its progress in a checkpoint folder and writes its output
per micro-batch (see `common`), so a stop at any point followed by a restart
with the same folders neither repeats nor skips input. The job functions
run the stream until the available input is drained and return the
resulting table; `start_*` variants return the running query instead. A batch
takes all files that have arrived, or about `bytes_per_batch` of them ("10g").
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismiq.functions.expressions import country_of
from seismiq.plans.jobs import upsert_into
from seismiq.schema import RAW_COLUMNS, RAW_SCHEMA
from seismiq.session import use_utc, work_folder
from seismiq.sources.feed import feed_ingest_report, flatten_features
from seismiq.sources.tables import FEED_PAGES_SCHEMA, table_path
from seismiq.streaming.common import (
    latest_by_batch,
    read_batches,
    read_parquet_stream,
    run_until_drained,
    write_batch,
)

REPORT_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("segment", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("record_count", T.LongType()),
    T.StructField("rejected_count", T.LongType()),
])


@dataclass
class StreamFolders:
    """Where a streaming job keeps its checkpoint and its outputs."""

    checkpoint: str
    output: str
    side_output: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> StreamFolders:
        root = work_folder(spark, name)
        return cls(f"{root}/checkpoint", f"{root}/output", f"{root}/side")


# ---------------------------------------------------------------- feed pages

def start_feed_ingest(spark: SparkSession, pages_path: str, folders: StreamFolders,
                      bytes_per_batch: str | None = None):
    """Flatten arriving feed pages into raw rows, appending them per batch to
    the raw events folder, with the per-page report as a side output."""
    use_utc(spark)
    pages = read_parquet_stream(spark, pages_path, FEED_PAGES_SCHEMA, bytes_per_batch)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(flatten_features(batch), folders.output, batch_id)
        if folders.side_output:
            write_batch(feed_ingest_report(batch), folders.side_output, batch_id)
        batch.unpersist()

    return pages.writeStream.foreachBatch(sink).option("checkpointLocation", folders.checkpoint)


def stream_feed_ingest(spark: SparkSession, data_dir: str, folders: StreamFolders | None = None) -> DataFrame:
    folders = folders or StreamFolders.fresh(spark, "feed-stream")
    run_until_drained(start_feed_ingest(spark, table_path(data_dir, "feed_pages"), folders))
    return read_batches(spark, folders.output, RAW_SCHEMA).select(*RAW_COLUMNS)


def feed_stream_report(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_batches(spark, folders.side_output, REPORT_SCHEMA).drop("batch_id")


# ---------------------------------------------------------------- latest revision per event

def start_latest_revision(spark: SparkSession, paths: list[str], table_location: str,
                          checkpoint: str, bytes_per_batch: str | None = None):
    """Merge arriving event rows into the table at `table_location` by id.

    The stream itself keeps no state: each micro-batch is merged into the
    stored table with the newest-update-wins upsert, which only rewrites the
    id buckets the batch touches. A replayed batch merges to the same table.
    """
    use_utc(spark)
    streams = [read_parquet_stream(spark, p, RAW_SCHEMA, bytes_per_batch).select(*RAW_COLUMNS) for p in paths]
    rows = streams[0]
    for s in streams[1:]:
        rows = rows.unionByName(s)
    state = {"exists": _has_table(spark, table_location)}

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        upsert_into(spark, batch, table_location, initial=not state["exists"])
        state["exists"] = True

    return rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)


def _has_table(spark: SparkSession, location: str) -> bool:
    """Whether a table is stored there. Any error but a missing or empty folder is
    raised: taken for "no table", it would let the next batch replace the rows."""
    try:
        return bool(spark.read.parquet(location).columns)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def stream_latest_revision(spark: SparkSession, data_dir: str, folders: StreamFolders | None = None) -> DataFrame:
    folders = folders or StreamFolders.fresh(spark, "latest-stream")
    for name in ("quake_events", "quake_updates"):
        run_until_drained(start_latest_revision(
            spark, [table_path(data_dir, name)], folders.output, f"{folders.checkpoint}/{name}"))
    return spark.read.parquet(folders.output).select(*RAW_COLUMNS)


# ---------------------------------------------------------------- windowed counts

def _keyed_change_sink(folders: StreamFolders):
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, folders.output, batch_id)
    return sink


def start_hourly_event_counts(spark: SparkSession, events_path: str, folders: StreamFolders,
                              bytes_per_batch: str | None = None):
    """Events and largest magnitude per UTC hour of event time.

    No watermark: a row is counted in its hour however late it arrives. The
    state holds one entry per hour of the catalog's time range, so it grows
    with the time span, not with the number of rows.
    """
    use_utc(spark)
    rows = read_parquet_stream(spark, events_path, RAW_SCHEMA, bytes_per_batch)
    counts = (
        rows.where(F.col("time").isNotNull())
        .groupBy(F.window("time", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("events"), F.max("mag").alias("max_mag"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events", "max_mag")
    )
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(_keyed_change_sink(folders))
        .option("checkpointLocation", folders.checkpoint)
    )


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("events", T.LongType()),
    T.StructField("max_mag", T.DoubleType()),
])


def stream_hourly_event_counts(spark: SparkSession, data_dir: str,
                               folders: StreamFolders | None = None) -> DataFrame:
    folders = folders or StreamFolders.fresh(spark, "hourly-stream")
    run_until_drained(start_hourly_event_counts(spark, table_path(data_dir, "quake_events"), folders))
    changes = read_batches(spark, folders.output, HOURLY_SCHEMA)
    return latest_by_batch(changes, ["window_start"]).select(
        "window_start", "window_end", "events", "max_mag")


def start_region_sliding_counts(spark: SparkSession, events_path: str, folders: StreamFolders,
                                bytes_per_batch: str | None = None):
    """Per region, events per UTC hour of event time, kept as streaming state.

    The 24-hour windows sliding by one hour are sums of 24 consecutive hours,
    so the state holds one count per (region, hour) instead of 24 window
    counts per row; `sliding_windows` forms the windows when the table is
    read. No watermark, so late rows still count.
    """
    use_utc(spark)
    rows = read_parquet_stream(spark, events_path, RAW_SCHEMA, bytes_per_batch)
    hourly = (
        rows.where(F.col("time").isNotNull())
        .withColumn("country", country_of("place"))
        .groupBy("country", F.date_trunc("hour", "time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return (
        hourly.writeStream.outputMode("update")
        .foreachBatch(_keyed_change_sink(folders))
        .option("checkpointLocation", folders.checkpoint)
    )


REGION_HOURLY_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("events", T.LongType()),
])


def sliding_windows(hourly: DataFrame, hours: int = 24) -> DataFrame:
    """Windows of `hours` hours sliding by one hour, from per-(region, hour)
    counts: each hour adds its count to the windows starting in the `hours`
    hours up to and including it."""
    back = F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("back")
    return (
        hourly.select("country", "hour", "events", back)
        .select("country", (F.col("hour") - F.make_dt_interval(hours=F.col("back"))).alias("window_start"),
                "events")
        .groupBy("country", "window_start")
        .agg(F.sum("events").alias("events"))
        .select("country", "window_start",
                (F.col("window_start") + F.make_dt_interval(hours=F.lit(hours))).alias("window_end"),
                "events")
    )


def stream_region_sliding_counts(spark: SparkSession, data_dir: str,
                                 folders: StreamFolders | None = None) -> DataFrame:
    folders = folders or StreamFolders.fresh(spark, "sliding-stream")
    run_until_drained(start_region_sliding_counts(spark, table_path(data_dir, "quake_events"), folders))
    changes = read_batches(spark, folders.output, REGION_HOURLY_SCHEMA)
    return sliding_windows(latest_by_batch(changes, ["country", "hour"]))


# ---------------------------------------------------------------- alerts

ALERT_STATE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("first_alert_updated", T.TimestampType()),
    T.StructField("max_mag", T.DoubleType()),
    T.StructField("alert_rows", T.LongType()),
])

ALERT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("first_alert_updated", T.TimestampType()),
    T.StructField("max_mag", T.DoubleType()),
])


def start_alert_events(spark: SparkSession, events_path: str, folders: StreamFolders,
                       threshold: float = 6.0, bytes_per_batch: str | None = None):
    """Raise one alert per event whose magnitude reaches `threshold`.

    Only strong rows enter the state: an alerted event's largest magnitude is
    always among its strong rows, so weaker rows never need to be kept. Each
    batch logs the changed alert totals; ids seen for the first time are
    written to the alert sink, checked against earlier batches only, so a
    replayed batch writes the same alerts again rather than fewer or more.
    """
    use_utc(spark)
    rows = read_parquet_stream(spark, events_path, RAW_SCHEMA, bytes_per_batch)
    totals = (
        rows.where(F.col("mag") >= F.lit(threshold))
        .groupBy("id")
        .agg(
            F.min("updated").alias("first_alert_updated"),
            F.max("mag").alias("max_mag"),
            F.count(F.lit(1)).alias("alert_rows"),
        )
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, folders.output, batch_id)
        earlier = read_batches(spark, folders.side_output, ALERT_SCHEMA).where(F.col("batch_id") < batch_id)
        new_alerts = batch.join(earlier.select("id"), "id", "left_anti").select(
            "id", "first_alert_updated", "max_mag")
        write_batch(new_alerts, folders.side_output, batch_id)
        batch.unpersist()

    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", folders.checkpoint)
    )


def stream_alert_events(spark: SparkSession, data_dir: str, folders: StreamFolders | None = None) -> DataFrame:
    folders = folders or StreamFolders.fresh(spark, "alert-stream")
    run_until_drained(start_alert_events(spark, table_path(data_dir, "quake_events"), folders))
    return alert_table(spark, folders)


def alert_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Current totals of every alerted event."""
    changes = read_batches(spark, folders.output, ALERT_STATE_SCHEMA)
    return latest_by_batch(changes, ["id"]).select("id", "first_alert_updated", "max_mag", "alert_rows")


def alerts_sent(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The alert sink: one row per alert raised, with the batch that raised it."""
    return read_batches(spark, folders.side_output, ALERT_SCHEMA)
