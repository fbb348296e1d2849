"""Shared pieces of the streaming jobs: sources, exactly-once batch sinks and
keyed change logs.

Sinks are written per micro-batch into a folder named by the batch id, with
overwrite: if a batch is run again after a failure, it replaces its own
earlier output instead of adding to it, so together with the checkpointed
source offsets every batch lands exactly once.

Streaming aggregations run in update mode and record each changed key in a
change log; the current value of a key is its row from the latest batch,
which `latest_by_batch` reads back with a map-side-combined aggregation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stream_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single
    file through a one-file glob (the source needs a folder or a pattern)."""
    if "://" not in path and os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                        bytes_per_batch: str | None = None) -> DataFrame:
    """Arriving files; each batch takes all of them, or about `bytes_per_batch`."""
    reader = spark.readStream.schema(schema)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(stream_path(path))


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a previous
    attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows written by `write_batch`, with their `batch_id`."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).parquet(root)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], full)
        raise


def latest_by_batch(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Current value of each key in a change log: its row of the latest batch."""
    packed = F.struct(*[F.col(c) for c in changes.columns if c not in keys and c != "batch_id"])
    return (
        changes.groupBy(*keys)
        .agg(F.max_by(packed, F.col("batch_id")).alias("_row"))
        .select(*keys, "_row.*")
    )


def run_until_drained(writer) -> None:
    """Start a stream that processes everything available, then stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


__all__ = [
    "batch_folder",
    "latest_by_batch",
    "read_batches",
    "read_parquet_stream",
    "run_until_drained",
    "stream_path",
    "write_batch",
]
