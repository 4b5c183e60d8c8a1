"""DuckDB reference SQL for the ingestion queries."""

from hazemill.functions.sql import (
    COMPLETE_ROWS,
    NONZERO_MEAN,
    successful_responses_sql,
    local_time_sql,
    unnest_results_sql,
    valid_days_sql,
)

HAS_COORDINATES = "json_type(result, '$.coordinates') = 'OBJECT'"

STATION_PROFILE_SQL = f"""
SELECT count(*) AS raw_count,
       count(*) FILTER ({HAS_COORDINATES}) AS located_count,
       count(DISTINCT result ->> 'id') FILTER ({HAS_COORDINATES}) AS distinct_ids,
       count(DISTINCT result ->> 'locality') FILTER ({HAS_COORDINATES}) AS distinct_cities
FROM {unnest_results_sql("station_pages")}
"""

PM10_SENSORS_SQL = "SELECT * FROM sensors WHERE parameter = 'pm10'"

CRAWL_HEALTH_SQL = """
WITH attempts AS (
    SELECT *, (status = 200 AND json_valid(body)) IS TRUE AS good
    FROM (
        SELECT 'station_pages' AS endpoint, [page] AS request, status, body FROM station_pages
        UNION ALL SELECT 'station_details', [location_id], status, body FROM station_details
        UNION ALL SELECT 'day_pages', [sensor_id, page], status, body FROM day_pages
    )
)
SELECT endpoint, count(*) AS responses, count(*) FILTER (status = 429) AS rate_limited,
       count(*) FILTER (status NOT IN (200, 429)) AS error_status,
       count(*) FILTER (status IS NULL) AS no_answer,
       count(*) FILTER (status = 200 AND NOT good) AS invalid_body,
       count(DISTINCT request) AS requests,
       count(DISTINCT request) FILTER (answered AND NOT good) AS recovered,
       count(DISTINCT request) FILTER (NOT answered) AS lost
FROM (SELECT *, bool_or(good) OVER (PARTITION BY endpoint, request) AS answered FROM attempts)
GROUP BY endpoint
"""

CRAWL_RESUME_PLAN_SQL = f"""
WITH good AS {successful_responses_sql("day_pages")},
filled AS (
    SELECT sensor_id, page, row_number() OVER (PARTITION BY sensor_id ORDER BY page) AS place
    FROM (SELECT DISTINCT sensor_id, page FROM good WHERE len(results) > 0 AND page >= 1)
),
progress AS (
    SELECT sensor_id,
           (SELECT count(*) FROM filled f WHERE f.sensor_id = s.sensor_id AND page = place) AS done,
           (SELECT count(*) FROM day_pages p WHERE p.sensor_id = s.sensor_id) AS requests,
           (SELECT count(*) FROM good g WHERE g.sensor_id = s.sensor_id) AS answers
    FROM (SELECT DISTINCT sensor_id FROM sensors WHERE parameter = 'pm10') s
    WHERE sensor_id IS NOT NULL
),
checked AS (
    SELECT *, EXISTS (FROM good g WHERE g.sensor_id = p.sensor_id AND page = done + 1) AS ended
    FROM progress p
)
SELECT sensor_id,
       CASE WHEN ended THEN 'complete' WHEN requests = 0 THEN 'not_started' ELSE 'interrupted' END
           AS state,
       done::INT AS pages_done,
       CASE WHEN NOT ended THEN done + 1 END::INT AS next_page,
       requests - answers AS failed_responses
FROM checked
"""

POLLUTANT_SUMMARY_SQL = f"""
SELECT parameter, units, count(DISTINCT sensor_id) AS sensor_count, count(*) AS sample_count,
       {NONZERO_MEAN} AS avg_value, max(value) AS max_value
FROM (SELECT sensor_id, (result ->> 'value')::DOUBLE AS value FROM {unnest_results_sql("day_pages")})
JOIN (SELECT DISTINCT sensor_id, parameter, units FROM sensors) USING (sensor_id)
WHERE value IS NOT NULL
GROUP BY ALL
"""

LOCALIZE_BY_STATION_ZONE_SQL = f"""
WITH zones AS (
    SELECT id AS location_id, min(timezone) AS own_zone
    FROM stations
    WHERE timezone IN (SELECT name FROM pg_timezone_names() WHERE name = 'UTC' OR name LIKE '%/%')
    GROUP BY ALL
)
SELECT sensor_id, location_id, coalesce(own_zone, 'Europe/Istanbul') AS zone,
       {local_time_sql("zone")} AS timestamp, value
FROM {valid_days_sql("daily_rows")} LEFT JOIN zones USING (location_id)
"""

LOAD_AUDIT_SQL = f"""
SELECT count(*) AS rows_read,
       count(*) - (SELECT count(*) FROM {COMPLETE_ROWS}) AS rows_dropped,
       (SELECT count(*) FROM {COMPLETE_ROWS}) AS rows_loaded,
       count(*) - count(sensor_id) AS missing_sensor_id,
       count(*) - count(location_id) AS missing_location_id,
       count(*) - count(location_name) AS missing_location_name,
       count(*) - count(timestamp) AS missing_timestamp,
       count(*) FILTER (value IS NULL OR isnan(value)) AS missing_value
FROM clean_rows
"""

# One row per staged file, with its `header`, `records` (lists of cells) and `missing` columns.
PARSED_FILES = r"""(
WITH split AS (
    SELECT file_id, stage, [
        [
            CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)
        ]
        FOR line IN regexp_extract_all(
            ltrim(coalesce(content, ''), chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
    ] AS lines
    FROM stage_files
),
headed AS (
    SELECT file_id, stage, lines[2:] AS records, [
        CASE WHEN stage = 'sensors' THEN replace(lower(trim(name)), ' ', '_') ELSE name END
        FOR name IN coalesce(lines[1], [])
    ] AS header
    FROM split
)
SELECT *, [
    name FOR name IN CASE WHEN stage = 'sensors' THEN ['location_name', 'sensor_id']
        ELSE ['location_id', 'location_name', 'sensor_id', 'timestamp', 'value'] END
    IF NOT list_contains(header, name)
] AS missing
FROM headed)"""

VALIDATE_STAGE_FILES_SQL = f"""
SELECT file_id, stage, len(missing) = 0 AS accepted,
       coalesce(array_to_string(missing, ','), '') AS missing_columns, len(records) AS record_count
FROM {PARSED_FILES}
"""
