"""DuckDB reference queries for the data quality checks."""

from hazemill.functions.sql import (
    CITY,
    MAX_TIMESTAMP,
    HAS_VALUE,
    local_time_sql,
    valid_days_sql,
)

READINGS_QUALITY_SQL = """
SELECT year(timestamp)::INT AS year, count(*) AS row_count, count(*) - count(value) AS null_values,
       count(*) FILTER (value = 0) AS zero_values, count(*) FILTER (value < 0) AS negative_values,
       count(*) FILTER (value >= 1000) AS capped_values,
       count(*) FILTER (sensor_id IS NULL OR location_id IS NULL OR location_name IS NULL)
           AS unidentified_rows,
       count(*) FILTER (nth > 1 AND sensor_id IS NOT NULL AND timestamp IS NOT NULL)
           AS repeated_rows
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id, timestamp) AS nth FROM readings)
GROUP BY ALL
"""

DAILY_SUMMARY_CHECKS_SQL = """
WITH known AS (
    SELECT sensor_id, location_id, date_utc, std_dev, nullif(value, 'NaN') AS value,
           nullif(avg, 'NaN') AS mean, nullif(min, 'NaN') AS low, nullif(max, 'NaN') AS high
    FROM daily_rows
)
SELECT sensor_id, location_id, date_utc, rule
FROM (
    SELECT *, 'min_above_max' AS rule FROM known WHERE low > high
    UNION ALL SELECT *, 'avg_outside_range' FROM known WHERE mean < low OR mean > high
    UNION ALL SELECT *, 'value_not_avg' FROM known WHERE value <> mean
    UNION ALL SELECT *, 'negative_std_dev' FROM known WHERE std_dev < 0
)
"""

CATALOG_MISMATCHES_SQL = """
WITH reported AS (
    SELECT sensor_id, location_id, count(*) AS reading_count, min(timestamp) AS first_ts,
           max(timestamp) AS last_ts
    FROM readings GROUP BY ALL
),
checked AS (
    SELECT sensor_id, location_id,
           CASE WHEN sensor_id IS NULL OR location_id IS NULL THEN 'missing_id'
                WHEN NOT EXISTS (FROM sensors WHERE sensor_id = r.sensor_id) THEN 'unknown_sensor'
                WHEN NOT EXISTS (
                    FROM sensors WHERE sensor_id = r.sensor_id AND location_id = r.location_id
                ) THEN 'other_station'
                WHEN NOT EXISTS (
                    FROM sensors WHERE sensor_id = r.sensor_id AND location_id = r.location_id
                    AND parameter = 'pm10'
                ) THEN 'not_pm10'
                WHEN NOT EXISTS (FROM stations WHERE id = r.location_id) THEN 'unknown_station'
           END AS problem,
           reading_count, first_ts, last_ts
    FROM reported r
)
FROM checked WHERE problem IS NOT NULL
"""

EXTRACT_RECONCILIATION_SQL = f"""
SELECT sensor_id, count(*) FILTER (same) AS matched,
       count(*) FILTER (present AND NOT same) AS differing, count(*) FILTER (NOT present) AS missing
FROM (
    SELECT e.sensor_id, count(r.id) > 0 AS present, count(*) FILTER (r.value = e.value) > 0 AS same
    FROM (SELECT sensor_id, {local_time_sql()} AS timestamp, value FROM {valid_days_sql("daily_rows")}) e
    LEFT JOIN readings r USING (sensor_id, timestamp)
    GROUP BY e.sensor_id, e.timestamp, e.value
)
GROUP BY ALL
"""

CITY_SPELLING_VARIANTS_SQL = f"""
SELECT city, folded,
       first_value(city) OVER (PARTITION BY folded ORDER BY reading_count DESC, city) AS main_city,
       reading_count
FROM (
    SELECT city, trim(replace(lower(strip_accents(city)), 'ı', 'i'), ' ') AS folded,
           count(*) AS reading_count
    FROM (SELECT {CITY} AS city FROM readings WHERE location_name IS NOT NULL)
    GROUP BY city
)
QUALIFY count(*) OVER (PARTITION BY folded) > 1
"""

SENSOR_COVERAGE_SQL = f"""
SELECT sensor_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days_reported,
       count(*) / (max(day) - min(day) + 1) AS coverage,
       coalesce(max(gap), 0)::INT AS longest_gap_days,
       ({MAX_TIMESTAMP}::DATE - max(day))::INT AS days_silent
FROM (
    SELECT *, day - lag(day) OVER (PARTITION BY sensor_id ORDER BY day) - 1 AS gap
    FROM (SELECT DISTINCT sensor_id, timestamp::DATE AS day FROM readings WHERE value IS NOT NULL)
    WHERE sensor_id IS NOT NULL AND day IS NOT NULL
)
GROUP BY sensor_id
"""

FEED_DELAYS_SQL = f"""
SELECT day, count(*) AS sample_count, quantile_disc(hours, 0.5) AS median_hours,
       list(hours ORDER BY hours)[(99 * count(*) + 99) // 100] AS p99_hours,
       max(hours) AS max_hours, count(*) FILTER (hours > 72) AS late_count
FROM (
    SELECT min(received_at)::DATE AS day, epoch(min(received_at) - utc) / 3600 AS hours
    FROM {valid_days_sql("live_feed")} GROUP BY sensor_id, utc
)
GROUP BY day
"""

STUCK_SENSOR_RUNS_SQL = f"""
WITH days AS (
    SELECT sensor_id, timestamp::DATE AS day, arg_max(value, id) AS value
    FROM readings WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND {HAS_VALUE}
    GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(lag(value) OVER series <> value OR lag(day) OVER series <> day - 1, true)
        AS starts
    FROM days WINDOW series AS (PARTITION BY sensor_id ORDER BY day)
)
SELECT sensor_id, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS day_count,
       min(value) AS value
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY sensor_id ORDER BY day) AS run FROM marked)
GROUP BY sensor_id, run HAVING count(*) >= 5
"""

SPIKE_READINGS_SQL = """
WITH centred AS (
    SELECT *, quantile_disc(value, 0.5) OVER period AS median_value
    FROM readings
    WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL AND value <> 0 AND value < 1000
    WINDOW period AS (PARTITION BY sensor_id, date_trunc('month', timestamp))
    QUALIFY count(*) OVER period >= 10
)
SELECT id, sensor_id, timestamp, value, median_value,
       quantile_disc(abs(value - median_value), 0.5) OVER period AS median_deviation
FROM centred
WINDOW period AS (PARTITION BY sensor_id, date_trunc('month', timestamp))
QUALIFY median_deviation > 0 AND abs(value - median_value) > 8 * median_deviation
"""
