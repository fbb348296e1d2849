"""Column expressions: region names, classes, alert levels, distances, rounding."""

from seismiq.functions.expressions import (
    COUNTRY_PATTERN,
    alert_level,
    banded,
    country_of,
    depth_category,
    growth_percent,
    haversine_km,
    magnitude_bin_tenths,
    magnitude_category,
    mean_rounded_even,
    round_even,
    seismic_energy_joules,
    weekday_name,
)

__all__ = [
    "COUNTRY_PATTERN",
    "alert_level",
    "banded",
    "country_of",
    "depth_category",
    "growth_percent",
    "haversine_km",
    "magnitude_bin_tenths",
    "magnitude_category",
    "mean_rounded_even",
    "round_even",
    "seismic_energy_joules",
    "weekday_name",
]
