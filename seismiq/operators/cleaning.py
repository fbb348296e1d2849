"""Cleaning the raw catalog into the 33-column table every analysis reads.

The steps keep every row: the fit residual's nulls take the exact median,
six measurement columns take 0, six text columns take 'Unknown', and three
columns are derived (region name, depth class, magnitude class). Running the
chain again on its own output changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismiq.functions.expressions import alert_level, country_of, depth_category, magnitude_category
from seismiq.operators.stats import approx_median, exact_median
from seismiq.schema import (
    CLEAN_COLUMNS,
    MEDIAN_FILL_COLUMNS,
    UNKNOWN,
    UNKNOWN_FILL_COLUMNS,
    ZERO_FILL_COLUMNS,
)


def impute_median(df: DataFrame, cols: Iterable[str] = MEDIAN_FILL_COLUMNS,
                  approximate: bool = False) -> DataFrame:
    """Fill nulls with the whole-table median of each column.

    Exact by default; `approximate=True` uses one sketch pass instead, for
    catalogs where the few extra scans of the exact method are too costly.
    An all-null column stays null.
    """
    out = df
    for c in cols:
        m = approx_median(df, c) if approximate else exact_median(df, c)
        if m is not None:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(float(m)).cast(df.schema[c].dataType)))
    return out


def fill_numeric_zero(df: DataFrame, cols: Iterable[str] = ZERO_FILL_COLUMNS) -> DataFrame:
    return df.fillna(0, subset=list(cols))


def fill_text_unknown(df: DataFrame, cols: Iterable[str] = UNKNOWN_FILL_COLUMNS) -> DataFrame:
    return df.fillna(UNKNOWN, subset=list(cols))


def add_country(df: DataFrame) -> DataFrame:
    """Region name from `place`; computed after `place` is filled, so a null
    place gives 'Unknown' either way."""
    return df.withColumn("country", country_of("place"))


def add_depth_category(df: DataFrame) -> DataFrame:
    return df.withColumn("depth_category", depth_category("depth_km"))


def add_magnitude_category(df: DataFrame) -> DataFrame:
    return df.withColumn("magnitude_category", magnitude_category("mag"))


def add_alert_level(df: DataFrame, scheme: str = "lower", name: str = "alert_level") -> DataFrame:
    """Adds the alert label of each event's magnitude under a named scheme
    ('impact', 'lower' or 'title')."""
    return df.withColumn(name, alert_level("mag", scheme))


def clean_events(raw: DataFrame, approximate_median: bool = False, keep: Iterable[str] = ()) -> DataFrame:
    """Raw 30 columns → clean 33 columns, no row dropped or merged.

    Without `rms` in `raw`, the result lacks it too, and no median is computed.
    Columns named in `keep` follow unchanged.
    """
    df = raw.select(*[c for c in raw.columns if c not in ("country", "depth_category", "magnitude_category")])
    df = impute_median(df, [c for c in MEDIAN_FILL_COLUMNS if c in df.columns], approximate=approximate_median)
    df = fill_numeric_zero(df)
    df = fill_text_unknown(df)
    df = add_country(df)
    df = add_depth_category(df)
    df = add_magnitude_category(df)
    return df.select(*[c for c in CLEAN_COLUMNS if c in df.columns], *keep)


def with_country(raw: DataFrame) -> DataFrame:
    """Raw rows plus the region name derived exactly as cleaning does."""
    return raw.withColumn("country", country_of("place"))
