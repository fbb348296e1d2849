"""Distance-based analyses: radius search, grid counts and space-time clusters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.functions.expressions import haversine_km
from seismiq.schema import EARTH_RADIUS_KM


def events_within_radius(rows: DataFrame, lat: float = 0.0, lon: float = 0.0,
                         radius_km: float = 2500.0) -> DataFrame:
    """Rows within `radius_km` great-circle distance of a point.

    A latitude band is tested first: a point farther in latitude than the
    radius allows cannot be inside, and that plain range test reaches the
    Parquet scan, which skips row groups outside the band.
    """
    band = math.degrees(radius_km / EARTH_RADIUS_KM) + 1e-9
    d = haversine_km(F.lit(lat), F.lit(lon), F.col("latitude"), F.col("longitude"))
    near = rows.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & (F.col("latitude") >= F.lit(lat - band)) & (F.col("latitude") <= F.lit(lat + band))
    )
    return near.select("id", "updated", "time", "mag", d.alias("distance_km")).where(
        F.col("distance_km") <= F.lit(radius_km))


def grid_cell_counts(rows: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Event count and largest magnitude per grid cell of `cell_degrees`."""
    lat_cell = F.floor(F.col("latitude") / F.lit(cell_degrees)).cast("int")
    lon_cell = F.floor(F.col("longitude") / F.lit(cell_degrees)).cast("int")
    return (
        rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy(lat_cell.alias("cell_lat"), lon_cell.alias("cell_lon"))
        .agg(F.count(F.lit(1)).alias("events"), F.max("mag").alias("max_mag"))
    )
