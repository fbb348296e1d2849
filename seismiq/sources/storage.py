"""Storing and reloading catalog tables: Parquet tables, CSV folders, JDBC.

CSV is written so that it reloads to exactly the same rows: quotes are
doubled, no white space is trimmed, a null is an empty field while an empty
string is `""`, records may span lines, and timestamps carry microseconds and
an explicit zone. Reading always declares the schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismiq.schema import CLEAN_SCHEMA, RAW_SCHEMA

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_events_csv(df: DataFrame, path: str) -> None:
    """Write rows as CSV files with a header line and no index column,
    replacing whatever the folder held."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).option("quoteAll", "false").csv(path)


def read_events_csv(spark: SparkSession, path: str, stage: str = "raw",
                    schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV folder written by `write_events_csv` with the declared schema.

    `stage` picks the raw (30-column) or clean (33-column) layout.
    """
    if schema is None:
        schema = RAW_SCHEMA if stage == "raw" else CLEAN_SCHEMA
    # Integer columns are read as doubles and cast back, so exports that write
    # counts as `12.0` load as well as those that write `12`.
    as_read = T.StructType([
        T.StructField(f.name, T.DoubleType() if isinstance(f.dataType, T.IntegerType) else f.dataType, True)
        for f in schema.fields
    ])
    reader = spark.read.schema(as_read).options(**_CSV_OPTIONS).option("multiLine", "true")
    # An unquoted empty field is null and a quoted one ("") an empty string:
    # the reader's null token is set to a character that never stands alone
    # in a field, so only truly empty fields map to null.
    reader = reader.option("emptyValue", "").option("nullValue", "\u0000").option("mode", "FAILFAST")
    df = reader.csv(path)
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def replace_table(df: DataFrame, name: str = "earthquake", location: str | None = None,
                  jdbc_url: str | None = None, jdbc_properties: dict | None = None,
                  partition_by: str | None = "year") -> None:
    """Replace a whole table with the rows of `df`.

    With `jdbc_url`, the table is replaced in that database. Otherwise it is a
    Parquet table in the session catalog, stored at `location` when given and
    partitioned by `partition_by`, so that year filters skip whole folders.
    """
    if jdbc_url:
        df.write.jdbc(jdbc_url, name, mode="overwrite", properties=jdbc_properties or {})
        return
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def read_table(spark: SparkSession, name: str = "earthquake", jdbc_url: str | None = None,
               jdbc_properties: dict | None = None, columns: list[str] | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Scan a stored table, columns in their original order when given.

    A JDBC read can be split into parallel range reads on a numeric column
    such as `year`.
    """
    if jdbc_url:
        props = dict(jdbc_properties or {})
        if partition_column:
            df = spark.read.jdbc(jdbc_url, name, column=partition_column, lowerBound=lower_bound,
                                 upperBound=upper_bound, numPartitions=num_partitions or 1,
                                 properties=props)
        else:
            df = spark.read.jdbc(jdbc_url, name, properties=props)
    else:
        df = spark.table(name)
    if columns:
        df = df.select(*[F.col(f"`{c}`") for c in columns])
    return df
