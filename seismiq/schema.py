"""Schemas and constant lists of the event catalog.

Every reader in the package declares these types instead of inferring them,
so a CSV export, a feed page and a Parquet table all land in the same
30-column raw layout, and cleaning always adds the same three columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 30 raw columns, in table order, with their Spark types.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.StringType()),
    ("ids", T.StringType()),
    ("sources", T.StringType()),
    ("time", T.TimestampType()),
    ("updated", T.TimestampType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("day_of_week", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("depth_km", T.DoubleType()),
    ("place", T.StringType()),
    ("locationSource", T.StringType()),
    ("mag", T.DoubleType()),
    ("magType", T.StringType()),
    ("magError", T.DoubleType()),
    ("magNst", T.IntegerType()),
    ("magSource", T.StringType()),
    ("nst", T.IntegerType()),
    ("dmin", T.DoubleType()),
    ("rms", T.DoubleType()),
    ("gap", T.DoubleType()),
    ("depthError", T.DoubleType()),
    ("sig", T.IntegerType()),
    ("status", T.StringType()),
    ("net", T.StringType()),
    ("type", T.StringType()),
    ("types", T.StringType()),
    ("tsunami", T.IntegerType()),
]

RAW_COLUMNS: list[str] = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# Columns added by cleaning, after the raw ones.
DERIVED_FIELDS: list[tuple[str, T.DataType]] = [
    ("country", T.StringType()),
    ("depth_category", T.StringType()),
    ("magnitude_category", T.StringType()),
]
CLEAN_COLUMNS: list[str] = RAW_COLUMNS + [name for name, _ in DERIVED_FIELDS]
CLEAN_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RAW_FIELDS + DERIVED_FIELDS]
)

# Properties of a feed feature that become raw columns under the same name.
# `time` and `updated` arrive as epoch milliseconds.
PROPERTY_FIELDS: list[tuple[str, T.DataType]] = [
    ("ids", T.StringType()),
    ("sources", T.StringType()),
    ("time", T.LongType()),
    ("updated", T.LongType()),
    ("place", T.StringType()),
    ("locationSource", T.StringType()),
    ("mag", T.DoubleType()),
    ("magType", T.StringType()),
    ("magError", T.DoubleType()),
    ("magNst", T.IntegerType()),
    ("magSource", T.StringType()),
    ("nst", T.IntegerType()),
    ("dmin", T.DoubleType()),
    ("rms", T.DoubleType()),
    ("gap", T.DoubleType()),
    ("depthError", T.DoubleType()),
    ("sig", T.IntegerType()),
    ("status", T.StringType()),
    ("net", T.StringType()),
    ("type", T.StringType()),
    ("types", T.StringType()),
    ("tsunami", T.IntegerType()),
]

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "properties",
            T.StructType([T.StructField(n, t) for n, t in PROPERTY_FIELDS]),
        ),
        T.StructField(
            "geometry",
            T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))]),
        ),
    ]
)

# What people and instruments felt; feed pages carry it, the raw table does not.
FELT_FIELDS: list[tuple[str, T.DataType]] = [
    ("felt", T.DoubleType()),
    ("cdi", T.DoubleType()),
    ("mmi", T.DoubleType()),
    ("alert", T.StringType()),
]

# Alert colours of the feed, in rising order of severity.
ALERT_COLOURS: tuple[str, ...] = ("green", "yellow", "orange", "red")

# A feed response body: only `features` is read, everything else is ignored.
FEED_BODY_SCHEMA = T.StructType(
    [T.StructField("features", T.ArrayType(FEATURE_SCHEMA))]
)

# Fill rules applied by cleaning.
MEDIAN_FILL_COLUMNS: tuple[str, ...] = ("rms",)
ZERO_FILL_COLUMNS: tuple[str, ...] = ("magError", "depthError", "nst", "dmin", "gap", "magNst")
UNKNOWN_FILL_COLUMNS: tuple[str, ...] = (
    "magSource", "locationSource", "net", "type", "place", "magType",
)
UNKNOWN = "Unknown"

# Columns checked for leftover nulls after cleaning, in report order.
RESIDUAL_CHECK_COLUMNS: tuple[str, ...] = (
    "magError", "magType", "depthError", "rms", "gap", "nst", "dmin", "magNst",
)

# Alert schemes: magnitude lower bounds and labels, strongest first; the last
# label has no bound and also takes a null magnitude.
ALERT_SCHEMES: dict[str, list[tuple[float | None, str]]] = {
    "impact": [
        (7.0, "Red (High Alert)"),
        (5.5, "Orange (Moderate)"),
        (4.0, "Yellow (Low)"),
        (None, "Green (Minor)"),
    ],
    "lower": [(6.0, "red"), (5.0, "orange"), (4.0, "yellow"), (None, "green")],
    "title": [(6.0, "Red"), (5.0, "Orange"), (4.0, "Yellow"), (None, "Green")],
}

# Magnitude classes added by cleaning, same convention as the alert schemes.
MAGNITUDE_CLASSES: list[tuple[float | None, str]] = [
    (7.0, "Destructive"),
    (6.0, "Strong"),
    (4.5, "Moderate"),
    (None, "Minor"),
]

# Depth class boundary of cleaning: deeper than this is 'Deep', else 'shallow'.
DEEP_CLASS_KM = 70.0

# Event types that are man-made blasts rather than natural earthquakes.
BLAST_TYPES: tuple[str, ...] = ("quarry blast", "explosion", "mining explosion")

EARTH_RADIUS_KM = 6371.0
