"""Column expressions shared by the catalog operators.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from seismiq.schema import ALERT_SCHEMES, DEEP_CLASS_KM, EARTH_RADIUS_KM, MAGNITUDE_CLASSES, UNKNOWN

# Text after the last comma, past any leading white space (Unicode-aware). A
# tail made only of white space keeps its last character, because the capture
# needs at least one character.
COUNTRY_PATTERN = r"(?U),\s*([^,]+)$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def country_of(place: str | Column = "place") -> Column:
    """Region name taken from a free-text place.

    The text after the last comma without its leading white space; the whole
    place when there is no comma or nothing follows it; 'Unknown' for null.
    """
    p = col_of(place)
    tail = F.regexp_extract(p, COUNTRY_PATTERN, 1)
    return F.coalesce(F.nullif(tail, F.lit("")), p, F.lit(UNKNOWN))


def _is_number(c: Column) -> Column:
    """True for a non-null, non-NaN value (Spark orders NaN above every number)."""
    return c.isNotNull() & ~F.isnan(c)


def banded(value: str | Column, bands: list[tuple[float | None, str]]) -> Column:
    """First band whose lower bound the value reaches; the last label otherwise.

    A null or NaN value falls through to the last label.
    """
    v = col_of(value)
    expr = None
    fallback = None
    for bound, label in bands:
        if bound is None:
            fallback = label
            continue
        cond = _is_number(v) & (v >= F.lit(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(fallback)
    return expr.otherwise(F.lit(fallback))


def alert_level(mag: str | Column = "mag", scheme: str = "lower") -> Column:
    """Alert label of a magnitude under one of the named schemes."""
    return banded(mag, ALERT_SCHEMES[scheme])


def magnitude_category(mag: str | Column = "mag") -> Column:
    return banded(mag, MAGNITUDE_CLASSES)


def depth_category(depth: str | Column = "depth_km", deep_km: float = DEEP_CLASS_KM) -> Column:
    """'Deep' beyond the boundary, 'shallow' for everything else, null included."""
    d = col_of(depth)
    return F.when(_is_number(d) & (d > F.lit(deep_km)), F.lit("Deep")).otherwise(F.lit("shallow"))


def weekday_name(ts: str | Column = "time") -> Column:
    """Full English weekday name, such as 'Monday'."""
    return F.date_format(col_of(ts), "EEEE")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points given in degrees."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.lit(1.0), F.greatest(F.lit(0.0), a))
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def exact_decimal(c: str | Column, scale: int = 9) -> Column:
    """A double as an exact decimal of its shortest printed form."""
    return col_of(c).cast(f"decimal(38,{scale})")


def billionths(c: str | Column) -> Column:
    """A double as a whole number of billionths, exact for up to nine decimals."""
    return (col_of(c).cast("decimal(18,9)") * F.lit(10 ** 9).cast("decimal(10,0)")).cast("decimal(20,0)")


def ratio_rounded_even(billionths_: Column, count: Column, digits: int = 2) -> Column:
    """A sum of billionths over a count, rounded once, half to even.

    Quotient and remainder are whole numbers, so no intermediate rounding can
    turn a value just off a tie into one.
    """
    whole = "decimal(38,0)"
    top = (billionths_ * F.lit(10 ** digits).cast("decimal(4,0)")).cast(whole)
    bottom = (F.when(count > 0, count).cast("decimal(19,0)") * F.lit(10 ** 9).cast("decimal(10,0)")).cast(whole)
    rest = F.pmod(top, bottom)
    low = ((top - rest) / bottom).cast(whole)
    twice = (rest * F.lit(2).cast("decimal(1,0)")).cast(whole)
    up = (twice > bottom) | ((twice == bottom) & (F.pmod(low, F.lit(2).cast(whole)) == 1))
    return (low.cast("double") + up.cast("int")) / F.lit(float(10 ** digits))


def mean_rounded_even(c: str | Column, digits: int = 2) -> Column:
    """Mean of the non-null values, rounded once, half to even."""
    v = col_of(c)
    return ratio_rounded_even(F.sum(billionths(v)), F.count(v), digits)


def round_even(x: Column, digits: int = 2) -> Column:
    """Round a double half to even at `digits` decimals."""
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def growth_percent(current: Column, previous: Column) -> Column:
    """Percent change from previous to current, rounded to 2 decimals, ties to even.

    Both are counts. The quotient is formed once in floating point from exact
    integers, so a true tie arrives exactly at .5 and `rint` rounds it to even.
    """
    hundredths = (current - previous).cast("double") * F.lit(10000.0) / previous.cast("double")
    return F.when(previous.isNotNull() & (previous != 0), F.rint(hundredths) / F.lit(100.0))


def magnitude_bin_tenths(mag: str | Column = "mag") -> Column:
    """Tenth-of-a-unit bin of a magnitude; the small offset keeps 4.3 in bin 43."""
    return F.floor(col_of(mag) * F.lit(10.0) + F.lit(0.000001)).cast("int")


def seismic_energy_joules(mag: str | Column = "mag") -> Column:
    """Radiated energy of one event, 10^(1.5 M + 4.8) joules."""
    return F.pow(F.lit(10.0), F.lit(1.5) * col_of(mag) + F.lit(4.8))


LOG10_E = math.log10(math.e)


def lower_bound_index(value: str | Column, bounds: tuple[float, ...]) -> Column:
    """How many of the rising `bounds` the value reaches."""
    return sum(((col_of(value) >= b).cast("int") for b in bounds), F.lit(0))


def surface_point(latitude: str | Column, longitude: str | Column) -> list[Column]:
    """Columns x, y and z of a point on the Earth's surface, in km from its centre."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    across = F.lit(EARTH_RADIUS_KM) * F.cos(lat)
    return [(across * F.cos(lon)).alias("x"), (across * F.sin(lon)).alias("y"), (F.lit(EARTH_RADIUS_KM) * F.sin(lat)).alias("z")]


def name_norm(name: str | Column) -> Column:
    """The name in lower case without Unicode white space at its ends."""
    return F.lower(F.regexp_replace(col_of(name), r"(?U)^\s+|\s+$", ""))
