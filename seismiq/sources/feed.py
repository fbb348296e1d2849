"""Event feed pages: flattening GeoJSON responses into raw catalog rows.

A feed page is one response to a request for one month window and one
segment of the feed. Bodies are decoded with the declared feature schema,
never inferred, by `from_json` on the executors; one page's bad body never
stops the others. A page counts as readable when its status is 200 and its
body is a JSON object.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seismiq.functions.expressions import weekday_name
from seismiq.schema import FEATURE_SCHEMA, FEED_BODY_SCHEMA, PROPERTY_FIELDS, RAW_COLUMNS


def page_outcome(status_code: Column, body: Column) -> Column:
    """'failed' for a non-200 status, 'malformed' for a missing or unparsable
    body, else 'ok'."""
    # As the only element of an array, an object with text after it fails to parse.
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    alone = F.size(listed) == 1
    is_object = F.json_object_keys(body).isNotNull() & F.coalesce(alone, F.lit(False))
    return (
        F.when(status_code.isNull() | (status_code != 200), F.lit("failed"))
        .when(body.isNull() | ~is_object, F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )


def _is_rejected(feature: Column) -> Column:
    return feature.isNull() | feature["id"].isNull() | feature["properties"]["time"].isNull()


def decode_pages(pages: DataFrame) -> DataFrame:
    """Pages with `outcome` and, for ok pages, their decoded `features` array."""
    outcome = page_outcome(F.col("status_code"), F.col("body"))
    # Each element is decoded by itself, so one that is no object costs no other.
    elements = F.from_json(F.col("body"), "features array<string>")["features"]
    feature = FEED_BODY_SCHEMA["features"].dataType.elementType
    return pages.select(
        "*",
        outcome.alias("outcome"),
    ).withColumn(
        "features", F.when(F.col("outcome") == "ok", F.transform(elements, lambda e: F.from_json(e, feature)))
    )


def feed_ingest_report(pages: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per request: outcome, features held and features rejected.

    Counts are null for pages that are not ok; a missing or null `features`
    key counts as zero features. Columns named in `keep` follow unchanged.
    """
    decoded = decode_pages(pages)
    ok = F.col("outcome") == "ok"
    feats = F.coalesce(F.col("features"), F.array().cast(FEED_BODY_SCHEMA["features"].dataType))
    return decoded.select(
        "page_id", "window_start", "segment", "status_code", "outcome",
        F.when(ok, F.size(feats)).cast("long").alias("record_count"),
        F.when(ok, F.size(F.filter(feats, _is_rejected))).cast("long").alias("rejected_count"),
        *keep,
    )


def parse_epoch_times(df: DataFrame, columns: tuple[str, ...] = ("time", "updated")) -> DataFrame:
    """Epoch-millisecond columns → UTC timestamps, in place."""
    for c in columns:
        df = df.withColumn(c, F.timestamp_millis(F.col(c)))
    return df


def add_calendar_parts(df: DataFrame, ts: str = "time") -> DataFrame:
    """Adds year, month, day of month and the English weekday name of `ts`."""
    t = F.col(ts)
    return (
        df.withColumn("year", F.year(t)).withColumn("month", F.month(t))
        .withColumn("day", F.dayofmonth(t)).withColumn("day_of_week", weekday_name(t))
    )


def split_coordinates(df: DataFrame, coordinates: str = "coordinates") -> DataFrame:
    """A [longitude, latitude, depth] array → three columns; a missing array or
    element gives null (`get` never fails on a short array)."""
    c = F.col(coordinates)
    return (
        df.withColumn("longitude", F.get(c, 0)).withColumn("latitude", F.get(c, 1))
        .withColumn("depth_km", F.get(c, 2)).drop(coordinates)
    )


def page_features(pages: DataFrame, extra: list[tuple[str, T.DataType]] = ()) -> DataFrame:
    """One row per element of the `features` array of every ok page.

    Columns: `page_id`, the element's `position` and text, the decoded feature
    `f` (with the `extra` properties besides the catalog's own) and a `reason`,
    null for an accepted feature.
    """
    properties = T.StructType([T.StructField(n, t) for n, t in [*PROPERTY_FIELDS, *extra]])
    schema = T.StructType([T.StructField(c.name, properties if c.name == "properties" else c.dataType)
                           for c in FEATURE_SCHEMA])
    elements = F.from_json(F.col("body"), "features array<string>")["features"]
    f = F.col("f")
    return (
        pages.where(page_outcome(F.col("status_code"), F.col("body")) == "ok")
        .select("page_id", F.posexplode(elements).alias("position", "element"))
        .withColumn("f", F.from_json("element", schema))
        .withColumn("reason", F.when(f.isNull() | f["id"].isNull(), F.lit("no id"))
                    .when(f["properties"]["time"].isNull(), F.lit("no time")))
    )


def flatten_features(pages: DataFrame) -> DataFrame:
    """One raw 30-column row per accepted feature of every ok page.

    A feature without an id or a time is rejected; a missing property is
    null; a missing geometry or coordinate gives null coordinates. A feature
    present in two pages gives two rows.
    """
    return raw_rows(page_features(pages)).select(*RAW_COLUMNS)


def raw_rows(features: DataFrame) -> DataFrame:
    """The accepted rows of `page_features` in the raw layout, each with the
    `page_id` and `position` it came from."""
    flat = features.where(F.col("reason").isNull()).select(
        "page_id", "position",
        F.col("f.id").alias("id"),
        *[F.col("f.properties")[name].alias(name) for name, _ in PROPERTY_FIELDS],
        F.col("f.geometry.coordinates").alias("coordinates"),
    )
    flat = split_coordinates(add_calendar_parts(parse_epoch_times(flat)))
    return flat.select("page_id", "position", *RAW_COLUMNS)


def read_event_feed(spark, start_year: int, end_year: int, root: str, min_magnitude: float = 2.5,
                    segments: tuple[int, ...] = (0,), transport: str = "file") -> DataFrame:
    """Fetch one feed page per month window and segment of the inclusive year
    range, in parallel, as feed page rows (see `feed_source`)."""
    from seismiq.operators.quality import month_windows
    from seismiq.sources.feed_source import read_feed

    windows = [r["window_start"].isoformat() for r in month_windows(spark, start_year, end_year).collect()]
    return read_feed(spark, [(w, s) for w in windows for s in segments], root, transport, min_magnitude)


def month_windows_by_segment(pages: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """(segment, window_start): every month of the years for every segment in `pages`."""
    first = F.lit(f"{start_year:04d}-01-01").cast("date")
    last = F.lit(f"{end_year:04d}-12-01").cast("date")
    months = F.sequence(first, last, F.expr("interval 1 month"))
    return pages.select("segment").distinct().select("segment", F.explode(months).alias("window_start"))


def missing_fetches(pages: DataFrame, start_year: int = 2020, end_year: int = 2025) -> DataFrame:
    """(window, segment) pairs that still need fetching.

    Segments are those present in `pages`. Each segment's month windows are
    generated with `sequence` (no join of windows against segments); a pair
    with at least one ok page is done, any other pair is listed with the
    number of attempts so far, 0 if never requested.
    """
    grid = month_windows_by_segment(pages, start_year, end_year)
    attempts = (
        pages.select("window_start", "segment", page_outcome(F.col("status_code"), F.col("body")).alias("outcome"))
        .groupBy("window_start", "segment")
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("outcome") == "ok").alias("ok_pages"))
    )
    return (
        grid.join(attempts, ["window_start", "segment"], "left")
        .where(F.coalesce(F.col("ok_pages"), F.lit(0)) == 0)
        .select(
            "window_start",
            F.last_day("window_start").alias("window_end"),
            "segment",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
        )
    )
