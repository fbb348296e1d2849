"""Each region's activity sessions, kept current while event rows arrive.

Late and revised events can lengthen, join, split or remove sessions of any age, so
closed sessions cannot be final. They are not held in the stream's memory either: a
batch logs the revisions that are news, with the region that each event was in before.
The regions named there are the only ones whose sessions change, and theirs are formed
anew from the log.

A batch reads what earlier batches wrote and writes to folders of its own. Run again
after a stop, it starts from the same rows and replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismiq.functions.expressions import country_of
from seismiq.operators.revisions import latest_revision
from seismiq.operators.trends import swarm_sessions
from seismiq.schema import RAW_SCHEMA
from seismiq.session import use_utc
from seismiq.sources.tables import table_path
from seismiq.streaming.common import latest_by_batch, read_batches, read_parquet_stream, run_until_drained, write_batch
from seismiq.streaming.jobs import StreamFolders

def _fields(**kinds: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


EVENT_LOG = _fields(id=T.StringType(), updated=T.TimestampType(), time=T.TimestampType(), mag=T.DoubleType(),
                    country=T.StringType(), country_before=T.StringType())
SESSION_LOG = _fields(country=T.StringType(), sessions=T.ArrayType(_fields(
    session_start=T.TimestampType(), session_end=T.TimestampType(), events=T.LongType(), max_mag=T.DoubleType())))


def start_swarm_sessions(spark: SparkSession, events_path: str, folders: StreamFolders, bytes_per_batch: str | None = None):
    """Keep the sessions in `folders.output` current, with the log of events beside it."""
    use_utc(spark)
    rows = read_parquet_stream(spark, events_path, RAW_SCHEMA, bytes_per_batch).select(
        "id", "updated", "time", "mag", country_of("place").alias("country"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        log = lambda: read_batches(spark, folders.side_output, EVENT_LOG).where(F.col("batch_id") <= batch_id)
        news = latest_revision(batch)
        known = log().where(F.col("batch_id") < batch_id).join(news.select("id"), "id", "left_semi").groupBy("id").agg(
            F.max("updated").alias("known"), F.max_by("country", "updated").alias("country_before"))
        changed = news.join(known, "id", "left").where("known IS NULL OR updated > known")
        write_batch(changed.select("id", "updated", "time", "mag", "country", "country_before"), folders.side_output, batch_id)

        touched = log().where(F.col("batch_id") == batch_id).select(
            F.explode(F.array("country", "country_before")).alias("country")).dropna().distinct()
        # An event that left a region names it as the one before, which hides its earlier revision there.
        entries = log().withColumn("region", F.explode(F.array_distinct(F.array("country", "country_before")))).join(
            touched.withColumnRenamed("country", "region"), "region", "left_semi")
        current = latest_revision(entries.select("region", "id", "updated", "time", "mag", "country"), ["region", "id"])
        sessions = swarm_sessions(current.where("country = region").drop("region")).groupBy("country").agg(
            F.collect_list(F.struct("session_start", "session_end", "events", "max_mag")).alias("sessions"))
        # A region without events keeps an empty list, which replaces its earlier sessions.
        write_batch(touched.join(sessions, "country", "left"), folders.output, batch_id)

    return rows.writeStream.foreachBatch(sink).option("checkpointLocation", folders.checkpoint)


def session_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """The sessions as of the latest batch."""
    regions = latest_by_batch(read_batches(spark, folders.output, SESSION_LOG), ["country"])
    return regions.select("country", F.inline("sessions"))


def stream_swarm_sessions(spark: SparkSession, data_dir: str, folders: StreamFolders | None = None) -> DataFrame:
    """All sessions once the stored events have passed through the stream."""
    folders = folders or StreamFolders.fresh(spark, "swarm-stream")
    run_until_drained(start_swarm_sessions(spark, table_path(data_dir, "quake_events"), folders))
    return session_table(spark, folders)
