"""Reading the catalog's Parquet tables from a data folder.

A data folder holds one Parquet file or folder per table, named
`<table>.parquet`. Raw event tables are projected onto the declared 30-column
schema so that a wider or reordered input still gives the same layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismiq.schema import RAW_FIELDS, RAW_SCHEMA

FEED_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("window_start", T.DateType()),
    T.StructField("window_end", T.DateType()),
    T.StructField("segment", T.IntegerType()),
    T.StructField("min_magnitude", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, data_dir: str, name: str,
                       schema: T.StructType | None = None) -> DataFrame:
    """A table of the folder; with a declared schema the files' footers are
    not read up front to infer one."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def conform_raw(df: DataFrame) -> DataFrame:
    """Select the 30 raw columns in table order, cast to their declared types."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in RAW_FIELDS])


def read_raw_events(spark: SparkSession, data_dir: str, name: str = "quake_events") -> DataFrame:
    """The raw catalog table (`quake_events` by default) as 30 typed columns."""
    return conform_raw(read_parquet_table(spark, data_dir, name, RAW_SCHEMA))


def read_event_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """A later delivery of revisions, same layout as the raw catalog."""
    return read_raw_events(spark, data_dir, "quake_updates")


def read_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "feed_pages", FEED_PAGES_SCHEMA)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, data_dir, "csv_lines", CSV_LINES_SCHEMA)
