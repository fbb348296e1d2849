"""Parsing staged CSV exports, line by line, into typed raw catalog rows.

The input is a table of physical lines `(file_name, line_no, line)`. Each
file's first line is its header (a leading byte-order mark is ignored);
records are split with one regular expression that accepts a field only if it
is unquoted without quotes or commas, or fully quoted with doubled inner
quotes. A line whose fields do not cover it exactly, or that has the wrong
field count, or a field that does not parse as its column's type, is
quarantined with a reason instead of failing the load. All of it runs as
Spark SQL expressions on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismiq.schema import RAW_FIELDS

BOM = "﻿"
# One field followed by its separator; the line gets a trailing comma first.
FIELD_PATTERN = r'("(?:[^"]|"")*+"|[^,"]*+),'
INT_PATTERN = r"^[+-]?[0-9]+(\.0)?$"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$"
    r"|^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z$"
)


def _strip_bom(c: Column) -> Column:
    return F.regexp_replace(c, "^" + BOM, "")


def _split_fields(line: Column) -> Column:
    """The fields of a record line, unquoted; empty fields are null."""
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.nullif(
        F.when(f.startswith('"'), F.regexp_replace(F.substring(f, 2, 1 << 30), '"$', ""))
        .otherwise(f), F.lit("")))


def _unescape(fields: Column) -> Column:
    return F.transform(fields, lambda f: F.when(f.isNotNull(), F.regexp_replace(f, '""', '"')))


def _covers_line(line: Column) -> Column:
    """True when the fields tile the whole line with nothing left over."""
    return F.regexp_replace(F.concat(line, F.lit(",")), FIELD_PATTERN, "") == F.lit("")


def _parse(value: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(parsed value, ok flag) for one text field; null text is a valid null."""
    if isinstance(dtype, T.StringType):
        return value, F.lit(True)
    if isinstance(dtype, T.IntegerType):
        good = value.rlike(INT_PATTERN)
        parsed = F.regexp_replace(value, r"\.0$", "").try_cast("int")
    elif isinstance(dtype, T.DoubleType):
        good = value.rlike(DOUBLE_PATTERN)
        parsed = value.try_cast("double")
    elif isinstance(dtype, T.TimestampType):
        good = value.rlike(TIME_PATTERN)
        parsed = F.regexp_replace(F.regexp_replace(value, "T", " "), "Z$", "").try_cast("timestamp")
    else:
        raise TypeError(f"no text parser for {dtype}")
    ok = value.isNull() | (good & parsed.isNotNull())
    return F.when(good, parsed), ok


def parse_csv_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged CSV lines into (typed rows, quarantined lines).

    Typed rows: `file_name`, `line_no` and the 30 raw columns, one per
    accepted record line. Quarantine: `file_name`, `line_no`, `line`,
    `reason`. Header lines, repeated headers and blank lines are in neither.
    """
    return split_parsed(parse_records(lines))


def split_parsed(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined lines) of `parse_records` output."""
    accepted = typed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", *[F.col(f"row.{n}").alias(n) for n, _ in RAW_FIELDS])
    rejected = typed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return accepted, rejected


def parse_records(lines: DataFrame) -> DataFrame:
    """Every record line with its parsed `row` struct and a `reason`, null
    for a valid record. A job that stores both outcomes can checkpoint this
    once and split it with `split_parsed`."""
    given = [c for c in ("line_id",) if c in lines.columns]
    headers = (
        lines.where(F.col("line_no") == 1)
        .select("file_name", _strip_bom(F.col("line")).alias("header"))
        .withColumn("header_names", F.split("header", ","))
    )
    # Fields are split below the join with the headers: the join output is a
    # plan boundary, so the split runs once per line however many columns
    # read it afterwards.
    records = (
        lines.where((F.col("line_no") > 1) & (F.trim(F.col("line")) != ""))
        .select(
            *given, "file_name", "line_no", "line",
            _unescape(_split_fields(F.col("line"))).alias("fields"),
            _covers_line(F.col("line")).alias("covered"),
        )
    )
    staged = (
        records.join(headers, "file_name", "left")
        .where(F.col("header").isNull() | (_strip_bom(F.col("line")) != F.col("header")))
    )
    values = []
    failures = []
    for name, dtype in RAW_FIELDS:
        pos = F.array_position(F.col("header_names"), F.lit(name))
        text = F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))
        value, ok = _parse(text, dtype)
        values.append(value.alias(name))
        failures.append(F.when(~ok, F.lit(f"bad {name}")))
    # One projection computes every value and every failure once; the reason
    # is then read off the small failure array.
    parsed = staged.select(
        *given, "file_name", "line_no", "line", "covered", F.size("fields").alias("n_fields"),
        F.size("header_names").alias("n_header"), F.col("header").isNull().alias("headless"),
        F.struct(*values).alias("row"),
        F.filter(F.array(*failures), lambda x: x.isNotNull()).alias("failures"),
    )
    n_fields = F.col("n_fields")
    reason = (
        F.when(F.col("headless"), F.lit("file has no header line"))
        .when(~F.col("covered"), F.lit("unbalanced quote or stray character"))
        .when(n_fields != len(RAW_FIELDS), F.concat(F.lit("field count "), n_fields.cast("string")))
        .when(F.col("n_header") != len(RAW_FIELDS), F.lit("bad header"))
        .when(F.size("failures") > 0, F.col("failures")[0])
    )
    return parsed.select(*given, "file_name", "line_no", "line", reason.alias("reason"), "row")
