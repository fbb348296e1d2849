"""Reference SQL (DuckDB dialect) for the trend, seismology, spatial and
quality operators, for checking them on another engine.

Like `analyses_sql`, these state what each operator returns over the raw
tables; the library never executes them.
"""

from seismiq.operators.analyses_sql import CLEAN_EVENTS_SQL, _WS

_COUNTRY = f"coalesce(nullif(regexp_extract(place, ',{_WS}*([^,]+)$', 1), ''), place, 'Unknown')"
_UTC = "timezone('UTC', time)"

LATEST_EVENT_REVISIONS_SQL = """
SELECT * FROM quake_events
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1
"""

UPSERT_EVENT_REVISIONS_SQL = """
SELECT * FROM (SELECT * FROM quake_events UNION ALL SELECT * FROM quake_updates)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1
"""

_LATEST_WITH_COUNTRY = f"SELECT *, {_COUNTRY} AS country FROM ({LATEST_EVENT_REVISIONS_SQL})"


def _with(name: str, sql: str, body: str) -> str:
    return f"WITH {name} AS ({sql})\n{body}"


COUNTRY_DISTRIBUTION_SQL = _with("clean", CLEAN_EVENTS_SQL, """
SELECT country, count(*) AS quake_count, count(*) / (SELECT count(*) FROM clean) AS share
FROM clean GROUP BY country
""")

MONTHLY_COUNTS_BY_REGION_SQL = _with("clean", CLEAN_EVENTS_SQL, f"""
SELECT country, CAST(year({_UTC}) AS INTEGER) AS year, CAST(month({_UTC}) AS INTEGER) AS month,
       count(*) AS quake_count, avg(mag) AS avg_magnitude, max(mag) AS max_magnitude
FROM clean WHERE time IS NOT NULL GROUP BY 1, 2, 3
""")

ROLLING_30_DAY_COUNTS_SQL = _with("clean", CLEAN_EVENTS_SQL, f"""
, daily AS (
  SELECT country, CAST({_UTC} AS DATE) AS day, count(*) AS n
  FROM clean WHERE time IS NOT NULL GROUP BY 1, 2)
SELECT d.country, d.day, sum(e.n) AS events_30d
FROM daily d JOIN daily e
  ON e.country = d.country AND e.day BETWEEN d.day - INTERVAL 29 DAY AND d.day
GROUP BY d.country, d.day
""")

INTEREVENT_TIMES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM quake_events WHERE time IS NOT NULL)
SELECT id, updated, {_COUNTRY} AS country, time,
       (epoch_us(time) - epoch_us(lag(time) OVER (
           PARTITION BY {_COUNTRY} ORDER BY time, id, updated))) / 1e6 AS seconds_since_previous
FROM r
"""

SWARM_SESSIONS_SQL = _with("ev", _LATEST_WITH_COUNTRY, """
, flagged AS (
  SELECT country, time, mag,
         CASE WHEN lag(time) OVER (PARTITION BY country ORDER BY time) IS NULL
                OR epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY country ORDER BY time))
                   > 86400000000 THEN 1 ELSE 0 END AS is_start
  FROM ev WHERE time IS NOT NULL),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY country ORDER BY time
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM flagged)
SELECT country, min(time) AS session_start, max(time) AS session_end, count(*) AS events,
       max(mag) AS max_mag
FROM numbered GROUP BY country, session
""")

YOY_GROWTH_BY_REGION_SQL = _with("clean", CLEAN_EVENTS_SQL, f"""
, yearly AS (
  SELECT country, CAST(year({_UTC}) AS INTEGER) AS year, count(*) AS total_quakes
  FROM clean WHERE time IS NOT NULL GROUP BY 1, 2)
SELECT y.country, y.year, y.total_quakes, p.total_quakes AS previous_year_quakes,
       round_even((y.total_quakes - p.total_quakes) * 100.0 / p.total_quakes, 2) AS growth_rate_percentage
FROM yearly y LEFT JOIN yearly p ON p.country = y.country AND p.year = y.year - 1
""")

WEEKDAY_HOUR_MATRIX_SQL = f"""
SELECT dayname({_UTC}) AS day_of_week, CAST(hour({_UTC}) AS INTEGER) AS hour, count(*) AS events
FROM quake_events WHERE time IS NOT NULL GROUP BY 1, 2
"""

TOP_EVENTS_PER_COUNTRY_SQL = _with("clean", CLEAN_EVENTS_SQL, """
SELECT country, CAST(rank AS INTEGER) AS rank, id, mag, time FROM (
  SELECT country, id, mag, time,
         row_number() OVER (PARTITION BY country ORDER BY mag DESC NULLS LAST, id, updated) AS rank
  FROM clean) WHERE rank <= 3
""")

COUNT_BY_PRODUCT_SQL = """
SELECT product, count(*) AS events FROM (
  SELECT DISTINCT rid, product FROM (
    SELECT row_number() OVER () AS rid, unnest(string_split(types, ',')) AS product
    FROM quake_events WHERE types IS NOT NULL))
WHERE product <> '' GROUP BY product
"""

MAGNITUDE_HISTOGRAM_SQL = """
SELECT CAST(floor(mag * 10 + 0.000001) AS INTEGER) AS bin_tenths, count(*) AS events
FROM quake_events GROUP BY 1
"""

CUMULATIVE_ENERGY_BY_REGION_SQL = _with("ev", _LATEST_WITH_COUNTRY, """
SELECT country, count(*) AS events, sum(pow(10, 1.5 * mag + 4.8)) AS total_energy_joules,
       (log10(sum(pow(10, 1.5 * mag + 4.8))) - 4.8) / 1.5 AS equivalent_magnitude
FROM ev WHERE mag IS NOT NULL GROUP BY country
""")

GUTENBERG_RICHTER_B_VALUE_SQL = _with("ev", _LATEST_WITH_COUNTRY, """
SELECT country, count(*) AS events, avg(mag) AS mean_magnitude,
       log10(exp(1)) / (avg(mag) - (4.0 - 0.1 / 2)) AS b_value
FROM ev WHERE mag >= 4.0 GROUP BY country HAVING count(*) >= 50
""")

MAGNITUDE_OF_COMPLETENESS_SQL = _with("ev", _LATEST_WITH_COUNTRY, """
, bins AS (
  SELECT country, CAST(floor(mag * 10 + 0.000001) AS INTEGER) AS bin, count(*) AS n
  FROM ev WHERE mag IS NOT NULL GROUP BY 1, 2)
SELECT country, arg_max(bin, n * 100000 - bin) / 10.0 AS mc, max(n) AS events_at_mc, sum(n) AS events
FROM bins GROUP BY country
""")

EVENTS_WITHIN_RADIUS_SQL = """
SELECT id, updated, time, mag,
       2 * 6371.0 * asin(sqrt(pow(sin(radians(latitude - 0.0) / 2), 2)
         + cos(radians(0.0)) * cos(radians(latitude)) * pow(sin(radians(longitude - 0.0) / 2), 2)))
         AS distance_km
FROM quake_events
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND distance_km <= 2500
"""

GRID_CELL_COUNTS_SQL = """
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       count(*) AS events, max(mag) AS max_mag
FROM quake_events WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
"""

FILTER_EVENTS_SQL = _with("clean", CLEAN_EVENTS_SQL, """
SELECT * FROM clean
WHERE country IN ('Halvard Rise', 'Veldmark') AND year IN (2023, 2024)
  AND mag BETWEEN 4.0 AND 6.0 AND depth_km BETWEEN 0 AND 70
""")

VALIDATE_EVENTS_SQL = """
SELECT id, updated, reason IS NULL AS valid, reason FROM (
  SELECT id, updated,
         CASE WHEN time IS NULL THEN 'missing time'
              WHEN latitude IS NOT NULL AND NOT latitude BETWEEN -90 AND 90 THEN 'latitude out of range'
              WHEN longitude IS NOT NULL AND NOT longitude BETWEEN -180 AND 180
                THEN 'longitude out of range' END AS reason
  FROM quake_events)
"""

DUPLICATE_EVENT_REPORT_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT updated) AS revisions,
       count(*) - count(DISTINCT updated) AS repeats
FROM quake_events GROUP BY id HAVING count(*) > 1
"""

COUNTRY_NAME_VARIANTS_SQL = f"""
WITH c AS (SELECT {_COUNTRY} AS country FROM quake_events)
SELECT lower(regexp_replace(country, '^{_WS}+|{_WS}+$', '', 'g')) AS norm,
       count(DISTINCT country) AS variants, count(*) AS rows
FROM c GROUP BY 1 HAVING count(DISTINCT country) >= 2
"""

REVISION_LAG_STATS_SQL = f"""
WITH r AS (SELECT CAST(year({_UTC}) AS INTEGER) AS year,
                  (epoch_us(updated) - epoch_us(time)) / 3.6e9 AS lag
           FROM quake_events WHERE time IS NOT NULL)
SELECT year, count(*) AS rows, avg(lag) AS avg_lag_hours, max(lag) AS max_lag_hours,
       count_if(lag > 720) AS late_rows
FROM r GROUP BY year
"""

MONTHLY_COMPLETENESS_SQL = f"""
WITH months AS (
  SELECT CAST(m AS DATE) AS month_start
  FROM generate_series(DATE '2020-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(m)),
counts AS (
  SELECT CAST(date_trunc('month', {_UTC}) AS DATE) AS month_start, count(*) AS n
  FROM quake_events
  WHERE time >= TIMESTAMPTZ '2020-01-01 00:00:00+00' AND time < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  GROUP BY 1)
SELECT months.month_start, coalesce(n, 0) AS events FROM months LEFT JOIN counts USING (month_start)
"""

APPROX_RMS_FILLED_ROWS_SQL = "SELECT count(*) - count(rms) AS filled_rows FROM quake_events"

EVENT_REVISION_HISTORY_SQL = """
WITH revisions AS (SELECT * FROM quake_events UNION SELECT * FROM quake_updates)
SELECT *, row_number() OVER w AS revision, lead(updated) OVER w AS valid_to
FROM revisions WINDOW w AS (PARTITION BY id ORDER BY updated)
"""

DELIVERY_CHANGE_REPORT_SQL = """
WITH before AS (SELECT DISTINCT id, updated, mag, status FROM quake_events
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1),
after AS (SELECT id, updated, mag, status FROM (SELECT * FROM quake_events UNION ALL SELECT * FROM quake_updates)
          WHERE id IN (SELECT id FROM quake_updates)
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1)
SELECT a.id, CASE WHEN b.id IS NULL THEN 'new' WHEN a.updated > b.updated THEN 'revised' ELSE 'unchanged' END AS change,
       b.updated AS updated_before, a.updated AS updated_after, b.mag AS mag_before, a.mag AS mag_after,
       b.status AS status_before, a.status AS status_after
FROM after a LEFT JOIN before b ON a.id = b.id
"""

MAGNITUDE_TYPE_AGREEMENT_SQL = """
SELECT id, count(DISTINCT updated) AS revisions, min(mag) AS min_mag, max(mag) AS max_mag,
       max(mag) - min(mag) AS mag_spread, count(DISTINCT lower(magType)) AS mag_types
FROM quake_events GROUP BY id HAVING count(DISTINCT updated) > 1
"""

NETWORK_REPORTING_LATENCY_SQL = """
WITH firsts AS (SELECT time, coalesce(net, 'Unknown') AS net, updated FROM quake_events
                QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated) = 1),
delays AS (SELECT net, (epoch_us(updated) - epoch_us(time)) / 3.6e9 AS hours FROM firsts WHERE time IS NOT NULL)
SELECT net, count(*) AS events, median(hours) AS median_latency_hours, avg(hours) AS avg_latency_hours,
       max(hours) AS max_latency_hours
FROM delays GROUP BY net
"""

_DISTANCE_KM = """2 * 6371.0 * asin(least(1.0, sqrt(
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""

DECLUSTERED_CATALOG_SQL = _with("ev", LATEST_EVENT_REVISIONS_SQL, f"""
, placed AS (
  SELECT id, time, latitude, longitude, mag, pow(10, 0.1238 * mag + 0.983) AS km,
         86400e6 * pow(10, CASE WHEN mag < 6.5 THEN 0.5409 * mag - 0.547 ELSE 0.032 * mag + 2.7389 END) AS micros
  FROM ev WHERE time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND mag IS NOT NULL),
pairs AS (
  SELECT b.id, a.id AS parent_id, a.mag
  FROM placed a JOIN placed b ON a.mag > b.mag AND b.time >= a.time
  WHERE epoch_us(b.time) - epoch_us(a.time) <= a.micros AND {_DISTANCE_KM} <= a.km
  QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY a.mag DESC, a.id) = 1)
SELECT placed.id, parent_id FROM placed LEFT JOIN pairs ON pairs.id = placed.id
""")

HAZARD_RATES_BY_REGION_SQL = f"""
WITH independent AS (
  SELECT {_COUNTRY} AS country, mag FROM ({LATEST_EVENT_REVISIONS_SQL})
  WHERE id IN (SELECT id FROM ({DECLUSTERED_CATALOG_SQL}) WHERE parent_id IS NULL)
    AND mag >= 4.0 AND year({_UTC}) BETWEEN 2020 AND 2025),
regions AS (
  SELECT country, count(*) AS events, log10(exp(1)) / (avg(mag) - 3.95) AS b_value
  FROM independent GROUP BY country HAVING count(*) >= 50)
SELECT country, events, b_value, events / 6 * pow(10, -b_value) AS annual_rate_m5,
       events / 6 * pow(10, -2 * b_value) AS annual_rate_m6, events / 6 * pow(10, -3 * b_value) AS annual_rate_m7
FROM regions
"""

DASHBOARD_FILTER_CUBE_SQL = _with("clean", CLEAN_EVENTS_SQL, """
SELECT country, year, magnitude_category, depth_category, count(*) AS events, avg(mag) AS avg_mag, max(mag) AS max_mag,
       avg(depth_km) AS avg_depth_km, avg(sig) AS avg_sig, count(*) FILTER (tsunami = 1) AS tsunamis
FROM clean GROUP BY CUBE (country, year, magnitude_category, depth_category)
HAVING year IS NOT NULL OR grouping(year) = 1
""")

MONTHLY_FIGURES_AS_PUBLISHED_SQL = f"""
WITH revisions AS (
  SELECT DISTINCT id, updated, {_UTC} AS time, mag FROM (SELECT * FROM quake_events UNION ALL SELECT * FROM quake_updates)),
days AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2020-02-01', DATE '2026-01-02', INTERVAL 1 MONTH) r(d)),
months AS (SELECT as_of, CAST(m AS DATE) AS event_month FROM days, range(DATE '2020-01-01', as_of, INTERVAL 1 MONTH) r(m)),
known AS (
  SELECT as_of, time, mag FROM days JOIN revisions ON timezone('UTC', updated) <= as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY updated DESC) = 1)
SELECT months.as_of, event_month, count(time) AS events, avg(mag) AS avg_mag, max(mag) AS max_mag
FROM months LEFT JOIN known ON known.as_of = months.as_of AND date_trunc('month', time) = event_month
GROUP BY ALL
"""

# Operators with an exact SQL statement, by name.
TREND_SQL: dict[str, str] = {
    "latest_event_revisions": LATEST_EVENT_REVISIONS_SQL,
    "upsert_event_revisions": UPSERT_EVENT_REVISIONS_SQL,
    "country_distribution": COUNTRY_DISTRIBUTION_SQL,
    "monthly_counts_by_region": MONTHLY_COUNTS_BY_REGION_SQL,
    "rolling_30_day_counts": ROLLING_30_DAY_COUNTS_SQL,
    "interevent_times": INTEREVENT_TIMES_SQL,
    "swarm_sessions": SWARM_SESSIONS_SQL,
    "yoy_growth_by_region": YOY_GROWTH_BY_REGION_SQL,
    "weekday_hour_matrix": WEEKDAY_HOUR_MATRIX_SQL,
    "top_events_per_country": TOP_EVENTS_PER_COUNTRY_SQL,
    "count_by_product": COUNT_BY_PRODUCT_SQL,
    "magnitude_histogram": MAGNITUDE_HISTOGRAM_SQL,
    "cumulative_energy_by_region": CUMULATIVE_ENERGY_BY_REGION_SQL,
    "gutenberg_richter_b_value": GUTENBERG_RICHTER_B_VALUE_SQL,
    "magnitude_of_completeness": MAGNITUDE_OF_COMPLETENESS_SQL,
    "events_within_radius": EVENTS_WITHIN_RADIUS_SQL,
    "grid_cell_counts": GRID_CELL_COUNTS_SQL,
    "filter_events": FILTER_EVENTS_SQL,
    "validate_events": VALIDATE_EVENTS_SQL,
    "duplicate_event_report": DUPLICATE_EVENT_REPORT_SQL,
    "country_name_variants": COUNTRY_NAME_VARIANTS_SQL,
    "revision_lag_stats": REVISION_LAG_STATS_SQL,
    "monthly_completeness": MONTHLY_COMPLETENESS_SQL,
    "event_revision_history": EVENT_REVISION_HISTORY_SQL,
    "delivery_change_report": DELIVERY_CHANGE_REPORT_SQL,
    "magnitude_type_agreement": MAGNITUDE_TYPE_AGREEMENT_SQL,
    "network_reporting_latency": NETWORK_REPORTING_LATENCY_SQL,
    "declustered_catalog": DECLUSTERED_CATALOG_SQL,
    "hazard_rates_by_region": HAZARD_RATES_BY_REGION_SQL,
    "dashboard_filter_cube": DASHBOARD_FILTER_CUBE_SQL,
    "monthly_figures_as_published": MONTHLY_FIGURES_AS_PUBLISHED_SQL,
}
