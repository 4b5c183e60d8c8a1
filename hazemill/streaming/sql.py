"""DuckDB SQL for the expected output of each streaming job after it has processed all its input."""

from hazemill.functions.sql import (
    CITY,
    MAX_TIMESTAMP,
    EXCEED_COUNTS,
    successful_responses_sql,
    local_time_sql,
    valid_days_sql,
)
from hazemill.plans.sql import ANALYSIS_REPORTS_SQL, SENSOR_CATALOG_SQL
from hazemill.reports.sql import (
    ALERT_AGGREGATES,
    ALERTS_BOTH_SQL,
    LATEST_PER_LOCATION_SQL,
)

_DELIVERIES = valid_days_sql("live_feed")

STREAM_CLEAN_LOAD_SQL = f"""
SELECT delivery_id, sensor_id, feed.location_id, location_name, value, {local_time_sql()} AS timestamp
FROM {_DELIVERIES} feed JOIN sensors USING (sensor_id)
WHERE feed.location_id IS NOT NULL AND location_name IS NOT NULL
"""

STREAM_REPORTS_SQL = f"""
WITH fed AS (FROM readings UNION ALL BY NAME FROM ({STREAM_CLEAN_LOAD_SQL}))
FROM (
    WITH readings AS (FROM fed)
    {ANALYSIS_REPORTS_SQL}
    UNION ALL SELECT 'alerts_both', city, worst_value FROM ({ALERTS_BOTH_SQL})
    UNION ALL SELECT 'fact_table', unnest(['rows', 'ids']), count(*) FROM readings
)
"""

REPLAY_SET_ASIDE_SQL = f"""
SELECT delivery_id, sensor_id, feed.location_id, location_name, value, {local_time_sql()} AS timestamp,
       location_name IS NOT NULL AS recovered
FROM {_DELIVERIES} feed
ANTI JOIN (SELECT sensor_id FROM sensors WHERE location_name IS NOT NULL) USING (sensor_id)
LEFT JOIN (FROM ({SENSOR_CATALOG_SQL}) WHERE location_name IS NOT NULL) USING (sensor_id)
WHERE feed.location_id IS NOT NULL
"""

STREAM_DAY_PAGES_SQL = f"""
WITH newest AS (
    FROM {successful_responses_sql("day_pages")}
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, page ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT sensor_id, page, place::INT AS position, fetched_at,
       result ->> '$.period.datetimeFrom.utc' AS date_utc, (result ->> 'value')::DOUBLE AS value
FROM (SELECT *, unnest(results) AS result, generate_subscripts(results, 1) AS place FROM newest)
"""

STREAM_UPSERT_SQL = f"""
SELECT sensor_id, timestamp, location_id, value, received_at,
       count(*) OVER (PARTITION BY sensor_id, timestamp) AS delivery_count
FROM (SELECT *, {local_time_sql()} AS timestamp FROM {_DELIVERIES})
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, timestamp ORDER BY received_at DESC, delivery_id DESC) = 1
"""

STREAM_LATEST_PER_LOCATION_SQL = LATEST_PER_LOCATION_SQL

STREAM_ALERTS_SQL = f"""
WITH readings AS ({STREAM_CLEAN_LOAD_SQL})
SELECT {CITY} AS city, {ALERT_AGGREGATES}, {MAX_TIMESTAMP} AS window_end
FROM readings WHERE value < 1000 AND timestamp >= {MAX_TIMESTAMP} - INTERVAL 7 DAY
GROUP BY city HAVING max(value) >= 15
"""

STREAM_SLIDING_ALERTS_SQL = f"""
WITH punctual AS (
    SELECT DISTINCT sensor_id, location_id, utc, value
    FROM {_DELIVERIES}
    WHERE location_id IS NOT NULL AND value < 1000 AND received_at <= utc + INTERVAL 72 HOUR
)
SELECT location_id, window_start, count(*) AS sample_count, {EXCEED_COUNTS},
       max(value) AS worst_value
FROM (SELECT *, {local_time_sql()}::DATE - unnest(range(7))::INT AS window_start FROM punctual)
GROUP BY ALL HAVING max(value) >= 15
"""

STREAM_ALERT_CHANGES_SQL = f"""
WITH accepted AS (
    SELECT *, CASE WHEN value >= 50 THEN 'tr' WHEN value >= 15 THEN 'who' ELSE 'none' END AS level
    FROM {_DELIVERIES} WHERE value < 1000
    QUALIFY coalesce(utc > max(utc) OVER (
        PARTITION BY sensor_id ORDER BY received_at, delivery_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT delivery_id, sensor_id, {local_time_sql()} AS timestamp, value,
       lag(level, 1, 'none') OVER (PARTITION BY sensor_id ORDER BY utc) AS old_level,
       level AS new_level
FROM accepted QUALIFY old_level <> new_level
"""

STREAM_SILENT_SENSORS_SQL = """
SELECT sensor_id, received_at AS last_seen,
       lead(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT sensor_id, received_at FROM live_feed WHERE sensor_id IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM live_feed))
    > last_seen + INTERVAL 72 HOUR
"""
