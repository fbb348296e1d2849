"""The analysis catalog: every standing analysis by topic and title.

`run_analysis` replaces a dashboard's topic and query selectors with a plain
lookup: it finds the operator, applies the caller's parameters over the
defaults, and returns the lazy result. `run_sql` runs caller-given Spark SQL
over the cleaned table registered as the view `earthquake`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from seismiq.operators import analyses as A
from seismiq.operators import seismology as SE
from seismiq.operators import trends as TR
from seismiq.plans.catalog import cleaned_events

Analysis = Callable[..., DataFrame]

CATALOG: dict[str, dict[str, Analysis]] = {
    "Magnitude and depth": {
        "Strongest events": A.strongest_events,
        "Strongest events with country": A.strongest_events_with_country,
        "Deepest events": A.deepest_events,
        "Deepest events, brief": A.deepest_events_brief,
        "Shallow strong events": A.shallow_strong_events,
        "Average magnitude by type": A.avg_magnitude_by_type,
        "Average magnitude by type, rounded": A.avg_magnitude_by_type_rounded,
    },
    "Time": {
        "Busiest year": A.busiest_year,
        "Busiest month": A.busiest_month,
        "Busiest weekday": A.busiest_weekday,
        "Events by hour": A.events_by_hour,
        "Most active network": A.most_active_network,
    },
    "Impact": {
        "Highest impact events": A.highest_impact_events,
        "Highest significance events": A.highest_sig_events,
        "Average impact by alert level": A.avg_impact_by_alert,
        "Count by alert level, titled": A.count_by_alert_titled,
    },
    "Event type and quality": {
        "Count by status": A.count_by_status,
        "Count by event type": A.count_by_event_type,
        "Count by product list": A.count_by_product_list,
        "Count by magnitude class": A.count_by_magnitude_category,
        "Count by depth class": A.count_by_depth_category,
        "High coverage events": A.high_coverage_events,
    },
    "Tsunamis and alerts": {
        "Tsunamis per year": A.tsunamis_per_year,
        "Count by alert level": A.count_by_alert,
    },
    "Patterns and trends": {
        "Top countries, recent years": A.top_countries_recent,
        "Months with shallow and deep events": A.mixed_depth_months,
        "Year-over-year growth": A.yoy_growth,
        "Most active regions": A.most_active_regions,
        "Country distribution": TR.country_distribution,
        "Monthly counts by region": TR.monthly_counts_by_region,
        "Year-over-year growth by region": TR.yoy_growth_by_region,
        "Top events per country": TR.top_events_per_country,
    },
    "Depth and location": {
        "Equatorial average depth": A.equatorial_avg_depth,
        "Shallow to deep ratio": A.shallow_deep_ratio,
        "Tsunami magnitude gap": A.tsunami_magnitude_gap,
        "Least reliable events": A.least_reliable_events,
        "Deep focus by region": A.deep_focus_by_region,
        "Magnitude histogram": SE.magnitude_histogram,
    },
}

# Every analysis also answers to its function name.
BY_NAME: dict[str, Analysis] = {
    fn.__name__: fn for titles in CATALOG.values() for fn in titles.values()
}


def topics() -> list[str]:
    return list(CATALOG)


def titles(topic: str) -> list[str]:
    return list(CATALOG[topic])


def find_analysis(name: str | None = None, topic: str | None = None, title: str | None = None) -> Analysis:
    """Look an analysis up by function name, or by topic and title."""
    if name is not None:
        if name not in BY_NAME:
            raise KeyError(f"unknown analysis {name!r}; known: {sorted(BY_NAME)}")
        return BY_NAME[name]
    if topic is None or title is None:
        raise ValueError("give a name, or a topic and a title")
    try:
        return CATALOG[topic][title]
    except KeyError:
        raise KeyError(f"unknown analysis {topic!r} / {title!r}") from None


def run_analysis(clean: DataFrame, name: str | None = None, topic: str | None = None,
                 title: str | None = None, **params) -> DataFrame:
    """Run one analysis on the clean catalog with the given parameters."""
    return find_analysis(name, topic, title)(clean, **params)


def run_sql(clean: DataFrame, sql: str, view: str = "earthquake") -> DataFrame:
    """Run Spark SQL text over the clean catalog registered as `view`."""
    clean.createOrReplaceTempView(view)
    return clean.sparkSession.sql(sql)


# ---------------------------------------------------------------- jobs over a data folder

DEFAULT_SQL = """
SELECT country, year, count(*) AS quakes, max(mag) AS max_mag
FROM earthquake
GROUP BY country, year
"""


def _clean_table(spark: SparkSession, data_dir: str, stored: str | None) -> DataFrame:
    return spark.read.parquet(stored) if stored else cleaned_events(spark, data_dir)


def run_analysis_by_name(spark: SparkSession, data_dir: str, topic: str = "Patterns and trends",
                         title: str = "Most active regions", stored: str | None = None, **params) -> DataFrame:
    """Run one analysis on the clean table at `stored`; without it, clean the
    catalog of the data folder first."""
    return run_analysis(_clean_table(spark, data_dir, stored), topic=topic, title=title, **params)


def run_sql_job(spark: SparkSession, data_dir: str, sql: str = DEFAULT_SQL, stored: str | None = None) -> DataFrame:
    """Run SQL on the clean table at `stored`, or on the cleaned catalog of the
    data folder, registered as `earthquake`."""
    return run_sql(_clean_table(spark, data_dir, stored), sql)
