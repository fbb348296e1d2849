"""Reference SQL for the catalog analyses, for checking them on another engine.

Each constant states in plain SQL (DuckDB dialect) what the matching
operator returns over the raw table `quake_events`; the tests run both and
compare. They are a specification, not an execution path: the library
itself never runs them.

Conventions: times are read in UTC, the region-name pattern treats every
Unicode white-space character as a blank, and means are taken over non-null
values.
"""

# Unicode white space as an RE2 character class (the pattern engine of DuckDB).
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

CLEAN_EVENTS_SQL = rf"""
SELECT id, ids, sources, time, updated, year, month, day, day_of_week,
       latitude, longitude, depth_km,
       coalesce(place, 'Unknown') AS place,
       coalesce(locationSource, 'Unknown') AS locationSource,
       mag,
       coalesce(magType, 'Unknown') AS magType,
       coalesce(magError, 0) AS magError,
       coalesce(magNst, 0) AS magNst,
       coalesce(magSource, 'Unknown') AS magSource,
       coalesce(nst, 0) AS nst,
       coalesce(dmin, 0) AS dmin,
       coalesce(rms, (SELECT median(rms) FROM quake_events)) AS rms,
       coalesce(gap, 0) AS gap,
       coalesce(depthError, 0) AS depthError,
       sig, status,
       coalesce(net, 'Unknown') AS net,
       coalesce(type, 'Unknown') AS type,
       types, tsunami,
       coalesce(nullif(regexp_extract(place, ',{_WS}*([^,]+)$', 1), ''), place, 'Unknown') AS country,
       CASE WHEN depth_km > 70 THEN 'Deep' ELSE 'shallow' END AS depth_category,
       CASE WHEN mag >= 7 THEN 'Destructive' WHEN mag >= 6 THEN 'Strong'
            WHEN mag >= 4.5 THEN 'Moderate' ELSE 'Minor' END AS magnitude_category
FROM quake_events
"""


def _over_clean(body: str) -> str:
    return f"WITH clean AS ({CLEAN_EVENTS_SQL})\n{body}"


_UTC = "timezone('UTC', time)"

STRONGEST_EVENTS_SQL = _over_clean("""
SELECT id, place, mag FROM clean
ORDER BY mag DESC NULLS LAST, id, updated LIMIT 10
""")

STRONGEST_EVENTS_WITH_COUNTRY_SQL = _over_clean("""
SELECT id, place, mag, country FROM clean
ORDER BY mag DESC NULLS LAST, id, updated LIMIT 10
""")

DEEPEST_EVENTS_SQL = _over_clean("""
SELECT * FROM clean ORDER BY depth_km DESC NULLS LAST, id, updated LIMIT 10
""")

DEEPEST_EVENTS_BRIEF_SQL = _over_clean("""
SELECT id, place, depth_km, country FROM clean
ORDER BY depth_km DESC NULLS LAST, id, updated LIMIT 10
""")

SHALLOW_STRONG_EVENTS_SQL = _over_clean("""
SELECT id, place, mag, depth_km FROM clean WHERE depth_km < 50 AND mag > 7.5
""")

AVG_MAGNITUDE_BY_TYPE_SQL = _over_clean("""
SELECT magType, avg(mag) AS average_magnitude FROM clean GROUP BY magType
""")

AVG_MAGNITUDE_BY_TYPE_ROUNDED_SQL = _over_clean("""
SELECT magType,
       CAST(round_even(sum(CAST(mag AS DECIMAL(38, 9))) / count(mag), 2) AS DOUBLE) AS average_magnitude
FROM clean GROUP BY magType
""")

BUSIEST_YEAR_SQL = _over_clean(f"""
SELECT CAST(year({_UTC}) AS INTEGER) AS year, count(*) AS total FROM clean
GROUP BY 1 ORDER BY total DESC, year NULLS LAST LIMIT 1
""")

BUSIEST_MONTH_SQL = _over_clean("""
SELECT month, count(*) AS earthquake_count FROM clean
GROUP BY month ORDER BY earthquake_count DESC, month NULLS LAST LIMIT 1
""")

BUSIEST_WEEKDAY_SQL = _over_clean(f"""
SELECT dayname({_UTC}) AS day_of_week, count(*) AS total_earthquakes FROM clean
GROUP BY 1 ORDER BY total_earthquakes DESC, day_of_week NULLS LAST LIMIT 1
""")

EVENTS_BY_HOUR_SQL = _over_clean(f"""
SELECT CAST(hour({_UTC}) AS INTEGER) AS hour_of_day, count(*) AS total_earthquakes
FROM clean GROUP BY 1
""")

MOST_ACTIVE_NETWORK_SQL = _over_clean("""
SELECT net, count(*) AS total_reports FROM clean
GROUP BY net ORDER BY total_reports DESC, net LIMIT 1
""")

HIGHEST_IMPACT_EVENTS_SQL = _over_clean("""
SELECT place, mag, sig AS impact_score, country FROM clean
ORDER BY sig DESC NULLS LAST, id, updated LIMIT 5
""")

HIGHEST_SIG_EVENTS_SQL = _over_clean("""
SELECT place, mag, sig, country FROM clean
ORDER BY sig DESC NULLS LAST, id, updated LIMIT 5
""")

AVG_IMPACT_BY_ALERT_SQL = _over_clean("""
SELECT CASE WHEN mag >= 7 THEN 'Red (High Alert)' WHEN mag >= 5.5 THEN 'Orange (Moderate)'
            WHEN mag >= 4 THEN 'Yellow (Low)' ELSE 'Green (Minor)' END AS derived_alert_level,
       avg(sig) AS average_impact_score
FROM clean GROUP BY 1
""")

COUNT_BY_STATUS_SQL = _over_clean("""
SELECT status, count(*) AS total_events FROM clean GROUP BY status
""")

COUNT_BY_EVENT_TYPE_SQL = _over_clean("""
SELECT type, count(*) AS total_events FROM clean GROUP BY type
""")

COUNT_BY_PRODUCT_LIST_SQL = _over_clean("""
SELECT types, count(*) AS total_events FROM clean GROUP BY types
""")

HIGH_COVERAGE_EVENTS_SQL = _over_clean("""
SELECT id, place, mag, nst, time FROM clean WHERE nst > 50
""")

TSUNAMIS_PER_YEAR_SQL = _over_clean(f"""
SELECT CAST(year({_UTC}) AS INTEGER) AS year, count(*) AS tsunami_count
FROM clean WHERE tsunami = 1 GROUP BY 1
""")

COUNT_BY_ALERT_SQL = _over_clean("""
SELECT CASE WHEN mag >= 6 THEN 'red' WHEN mag >= 5 THEN 'orange'
            WHEN mag >= 4 THEN 'yellow' ELSE 'green' END AS alert_level,
       count(*) AS total_earthquakes
FROM clean GROUP BY 1
""")

COUNT_BY_ALERT_TITLED_SQL = _over_clean("""
SELECT CASE WHEN mag >= 6 THEN 'Red' WHEN mag >= 5 THEN 'Orange'
            WHEN mag >= 4 THEN 'Yellow' ELSE 'Green' END AS alert_level,
       count(*) AS total_events
FROM clean GROUP BY 1
""")

TOP_COUNTRIES_RECENT_SQL = _over_clean("""
SELECT country, avg(mag) AS average_magnitude, count(*) AS quake_count
FROM clean WHERE time >= TIMESTAMPTZ '2021-01-01 00:00:00+00'
GROUP BY country HAVING count(*) > 5
ORDER BY average_magnitude DESC NULLS LAST, country LIMIT 5
""")

MIXED_DEPTH_MONTHS_SQL = _over_clean(f"""
SELECT country, CAST(year({_UTC}) AS INTEGER) AS year, CAST(month({_UTC}) AS INTEGER) AS month
FROM clean GROUP BY 1, 2, 3
HAVING count_if(depth_km < 70) > 0 AND count_if(depth_km > 300) > 0
""")

YOY_GROWTH_SQL = _over_clean(f"""
, yearly AS (
  SELECT CAST(year({_UTC}) AS INTEGER) AS year, count(*) AS total_quakes FROM clean GROUP BY 1)
SELECT y.year, y.total_quakes, p.total_quakes AS previous_year_quakes,
       round_even((y.total_quakes - p.total_quakes) * 100.0 / p.total_quakes, 2) AS growth_rate_percentage
FROM yearly y LEFT JOIN yearly p ON p.year = y.year - 1
""")

MOST_ACTIVE_REGIONS_SQL = _over_clean("""
, per AS (
  SELECT country, count(*) AS frequency, sum(CAST(mag AS DECIMAL(38, 9))) AS s, count(mag) AS n
  FROM clean GROUP BY country)
SELECT country, frequency,
       CAST(round_even(s / n, 2) AS DOUBLE) AS avg_magnitude,
       CAST(round_even(frequency * s / n, 2) AS DOUBLE) AS seismic_activity_score
FROM per
ORDER BY seismic_activity_score DESC NULLS LAST, country LIMIT 3
""")

EQUATORIAL_AVG_DEPTH_SQL = _over_clean("""
SELECT country, avg(depth_km) AS avg_depth FROM clean
WHERE latitude BETWEEN -5 AND 5 GROUP BY country
""")

SHALLOW_DEEP_RATIO_SQL = _over_clean("""
SELECT country, count_if(depth_km < 70) AS shallow_quakes, count_if(depth_km > 300) AS deep_quakes,
       count_if(depth_km < 70) / nullif(count_if(depth_km > 300), 0) AS shallow_deep_ratio
FROM clean GROUP BY country
""")

TSUNAMI_MAGNITUDE_GAP_SQL = _over_clean("""
SELECT avg(CASE WHEN tsunami = 1 THEN mag END) AS avg_mag_tsunami,
       avg(CASE WHEN tsunami = 0 THEN mag END) AS avg_mag_no_tsunami,
       avg(CASE WHEN tsunami = 1 THEN mag END) - avg(CASE WHEN tsunami = 0 THEN mag END)
         AS magnitude_difference
FROM clean
""")

LEAST_RELIABLE_EVENTS_SQL = _over_clean("""
SELECT id, place, mag, depth_km, gap, rms, time FROM clean
WHERE gap IS NOT NULL AND rms IS NOT NULL
ORDER BY gap DESC, rms DESC, id, updated LIMIT 20
""")

DEEP_FOCUS_BY_REGION_SQL = _over_clean("""
SELECT country AS region, count(*) AS deep_focus_quakes FROM clean
WHERE depth_km > 300 GROUP BY country
""")

NULL_PROFILE_SQL = """
UNPIVOT (SELECT
  count(*) - count(id) AS "id", count(*) - count(ids) AS "ids", count(*) - count(sources) AS "sources",
  count(*) - count(time) AS "time", count(*) - count(updated) AS "updated", count(*) - count(year) AS "year",
  count(*) - count(month) AS "month", count(*) - count(day) AS "day",
  count(*) - count(day_of_week) AS "day_of_week", count(*) - count(latitude) AS "latitude",
  count(*) - count(longitude) AS "longitude", count(*) - count(depth_km) AS "depth_km",
  count(*) - count(place) AS "place", count(*) - count(locationSource) AS "locationSource",
  count(*) - count(mag) AS "mag", count(*) - count(magType) AS "magType",
  count(*) - count(magError) AS "magError", count(*) - count(magNst) AS "magNst",
  count(*) - count(magSource) AS "magSource", count(*) - count(nst) AS "nst",
  count(*) - count(dmin) AS "dmin", count(*) - count(rms) AS "rms", count(*) - count(gap) AS "gap",
  count(*) - count(depthError) AS "depthError", count(*) - count(sig) AS "sig",
  count(*) - count(status) AS "status", count(*) - count(net) AS "net", count(*) - count(type) AS "type",
  count(*) - count(types) AS "types", count(*) - count(tsunami) AS "tsunami"
FROM quake_events) ON COLUMNS(*) INTO NAME column_name VALUE null_count
"""

COLUMNS_WITH_NULLS_SQL = f"SELECT * FROM ({NULL_PROFILE_SQL}) WHERE null_count > 0"

RESIDUAL_NULLS_SQL = _over_clean("""
SELECT * FROM (UNPIVOT (SELECT
  count(*) - count(magError) AS "magError", count(*) - count(magType) AS "magType",
  count(*) - count(depthError) AS "depthError", count(*) - count(rms) AS "rms",
  count(*) - count(gap) AS "gap", count(*) - count(nst) AS "nst",
  count(*) - count(dmin) AS "dmin", count(*) - count(magNst) AS "magNst"
FROM clean) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
""")

TABLE_SHAPE_SQL = """
SELECT count(*) AS row_count, CAST(30 AS INTEGER) AS column_count FROM quake_events
"""

COUNT_BY_MAGNITUDE_CATEGORY_SQL = _over_clean("""
SELECT magnitude_category, count(*) AS total_events FROM clean GROUP BY magnitude_category
""")

COUNT_BY_DEPTH_CATEGORY_SQL = _over_clean("""
SELECT depth_category, count(*) AS total_events FROM clean GROUP BY depth_category
""")

# Analyses stated in SQL, by the name of their operator.
ANALYSIS_SQL: dict[str, str] = {
    "strongest_events": STRONGEST_EVENTS_SQL,
    "deepest_events": DEEPEST_EVENTS_SQL,
    "shallow_strong_events": SHALLOW_STRONG_EVENTS_SQL,
    "avg_magnitude_by_type": AVG_MAGNITUDE_BY_TYPE_SQL,
    "busiest_year": BUSIEST_YEAR_SQL,
    "busiest_month": BUSIEST_MONTH_SQL,
    "busiest_weekday": BUSIEST_WEEKDAY_SQL,
    "events_by_hour": EVENTS_BY_HOUR_SQL,
    "most_active_network": MOST_ACTIVE_NETWORK_SQL,
    "highest_impact_events": HIGHEST_IMPACT_EVENTS_SQL,
    "avg_impact_by_alert": AVG_IMPACT_BY_ALERT_SQL,
    "count_by_status": COUNT_BY_STATUS_SQL,
    "count_by_event_type": COUNT_BY_EVENT_TYPE_SQL,
    "count_by_product_list": COUNT_BY_PRODUCT_LIST_SQL,
    "high_coverage_events": HIGH_COVERAGE_EVENTS_SQL,
    "tsunamis_per_year": TSUNAMIS_PER_YEAR_SQL,
    "count_by_alert": COUNT_BY_ALERT_SQL,
    "top_countries_recent": TOP_COUNTRIES_RECENT_SQL,
    "mixed_depth_months": MIXED_DEPTH_MONTHS_SQL,
    "yoy_growth": YOY_GROWTH_SQL,
    "most_active_regions": MOST_ACTIVE_REGIONS_SQL,
    "equatorial_avg_depth": EQUATORIAL_AVG_DEPTH_SQL,
    "shallow_deep_ratio": SHALLOW_DEEP_RATIO_SQL,
    "tsunami_magnitude_gap": TSUNAMI_MAGNITUDE_GAP_SQL,
    "least_reliable_events": LEAST_RELIABLE_EVENTS_SQL,
    "deep_focus_by_region": DEEP_FOCUS_BY_REGION_SQL,
    "strongest_events_with_country": STRONGEST_EVENTS_WITH_COUNTRY_SQL,
    "deepest_events_brief": DEEPEST_EVENTS_BRIEF_SQL,
    "avg_magnitude_by_type_rounded": AVG_MAGNITUDE_BY_TYPE_ROUNDED_SQL,
    "highest_sig_events": HIGHEST_SIG_EVENTS_SQL,
    "count_by_alert_titled": COUNT_BY_ALERT_TITLED_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "columns_with_nulls": COLUMNS_WITH_NULLS_SQL,
    "residual_nulls": RESIDUAL_NULLS_SQL,
    "table_shape": TABLE_SHAPE_SQL,
    "clean_events": CLEAN_EVENTS_SQL,
    "count_by_magnitude_category": COUNT_BY_MAGNITUDE_CATEGORY_SQL,
    "count_by_depth_category": COUNT_BY_DEPTH_CATEGORY_SQL,
}
