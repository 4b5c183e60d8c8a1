"""DuckDB reference SQL for the batch job outputs. New surrogate ids are arbitrary and omitted."""

from hazemill.functions.sql import (
    CITY,
    COMPLETE_ROWS,
    MAX_TIMESTAMP,
    EXCEED_COUNTS,
    NONZERO_MEAN,
    local_time_sql,
    unnest_results_sql,
    valid_days_sql,
)
from hazemill.ingest.sql import HAS_COORDINATES, PARSED_FILES
from hazemill.quality.sql import SPIKE_READINGS_SQL, STUCK_SENSOR_RUNS_SQL
from hazemill.reports import sql as reports

_STATION_LISTINGS = f"""(
SELECT fetched_at, response_id, place, (result ->> 'id')::BIGINT AS id, result ->> 'name' AS name,
       result ->> 'locality' AS city, result ->> 'timezone' AS timezone,
       (result ->> '$.coordinates.latitude')::DOUBLE AS latitude,
       (result ->> '$.coordinates.longitude')::DOUBLE AS longitude
FROM {unnest_results_sql("station_pages")} WHERE {HAS_COORDINATES})"""

STATION_CATALOG_SQL = (
    f"SELECT * EXCLUDE (fetched_at, response_id, place) FROM {_STATION_LISTINGS}"
)

STATION_CATALOG_MERGE_SQL = f"""
WITH stored AS (
    SELECT DISTINCT ON (id) * FROM stations WHERE id IS NOT NULL
    ORDER BY id, name, city, timezone, latitude, longitude
),
listed AS (
    SELECT DISTINCT ON (id) id, name, city, timezone, latitude, longitude
    FROM {_STATION_LISTINGS} WHERE id IS NOT NULL
    ORDER BY id, fetched_at DESC, response_id DESC, place DESC
)
SELECT *, CASE WHEN id NOT IN (SELECT id FROM stored) THEN 'added'
               WHEN id IN (SELECT id FROM (FROM stored INTERSECT FROM listed)) THEN 'unchanged'
               ELSE 'changed' END AS change
FROM listed
UNION ALL
SELECT *, 'delisted' FROM stored WHERE id NOT IN (SELECT id FROM listed)
"""


def _sensor_catalog_sql(stations: str) -> str:
    return f"""
    SELECT (sensor ->> 'id')::BIGINT AS sensor_id, sensor ->> '$.parameter.name' AS parameter,
           sensor ->> '$.parameter.units' AS units, (result ->> 'id')::BIGINT AS location_id,
           result ->> 'name' AS location_name, result ->> 'locality' AS city,
           result ->> '$.country.code' AS country
    FROM (
        SELECT result, unnest(json_extract(result, '$.sensors[*]')) AS sensor
        FROM {unnest_results_sql("station_details")} JOIN {stations} ON id = location_id
        WHERE place = 1
    )"""


SENSOR_CATALOG_SQL = _sensor_catalog_sql("stations")
SENSOR_CATALOG_TRIAL_SQL = _sensor_catalog_sql(
    "(SELECT id FROM stations ORDER BY id NULLS LAST LIMIT 50)"
)

DAILY_MEASUREMENTS_SQL = f"""
SELECT sensor_id, location_id, city, country, result ->> '$.period.datetimeFrom.utc' AS date_utc,
       (result ->> 'value')::DOUBLE AS value, (result ->> '$.summary.avg')::DOUBLE AS avg,
       (result ->> '$.summary.max')::DOUBLE AS max, (result ->> '$.summary.min')::DOUBLE AS min,
       (result ->> '$.summary.sd')::DOUBLE AS std_dev
FROM {unnest_results_sql("day_pages")} JOIN sensors USING (sensor_id)
WHERE parameter = 'pm10'
"""

CLEAN_MEASUREMENTS_SQL = f"""
SELECT sensor_id, days.location_id, location_name, {local_time_sql()} AS timestamp, value
FROM {valid_days_sql("daily_rows")} AS days LEFT JOIN sensors USING (sensor_id)
"""


def _stage_records_sql(stage: str) -> str:
    return f"""(
    SELECT file_id, header, unnest(records) AS cells, generate_subscripts(records, 1) AS number
    FROM {PARSED_FILES} WHERE stage = '{stage}' AND len(missing) = 0)"""


def _text_column_sql(name: str) -> str:
    cell = f"cells[list_position(header, '{name}')]"
    null_markers = "'', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL'"
    return f"CASE WHEN {cell} NOT IN ({null_markers}) THEN {cell} END"


def _typed_column_sql(name: str, sql_type: str = "BIGINT") -> str:
    pattern = {
        "BIGINT": r"\d+(\.0)?",
        "DOUBLE": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
        "TIMESTAMP": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d",
    }[sql_type]
    text = _text_column_sql(name)
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS {sql_type}), NULL)"


IMPORT_SENSOR_FILES_SQL = f"""
SELECT file_id, {_typed_column_sql("sensor_id")} AS sensor_id, {_text_column_sql("parameter")} AS parameter,
       {_text_column_sql("units")} AS units, {_typed_column_sql("location_id")} AS location_id,
       {_text_column_sql("location_name")} AS location_name, {_text_column_sql("city")} AS city,
       {_text_column_sql("country")} AS country
FROM {_stage_records_sql("sensors")}
"""

IMPORT_CLEAN_FILES_SQL = f"""
FROM (
    SELECT file_id, {_typed_column_sql("sensor_id")} AS sensor_id, {_typed_column_sql("location_id")} AS location_id,
           {_text_column_sql("location_name")} AS location_name, {_typed_column_sql("value", "DOUBLE")} AS value,
           {_typed_column_sql("timestamp", "TIMESTAMP")} AS timestamp
    FROM {_stage_records_sql("clean")}
)
WHERE COLUMNS(*) IS NOT NULL
"""

_CLEAN_TYPES = dict(
    sensor_id="BIGINT", location_id="BIGINT", value="DOUBLE", timestamp="TIMESTAMP"
)
_UNPARSEABLE = " OR ".join(
    f"{_text_column_sql(name)} IS NOT NULL AND {_typed_column_sql(name, sql_type)} IS NULL"
    for name, sql_type in _CLEAN_TYPES.items()
)
_INCOMPLETE = " OR ".join(
    f"{_text_column_sql(name)} IS NULL" for name in [*_CLEAN_TYPES, "location_name"]
)

LOAD_STRICT_SQL = f"""
WITH checked AS (
    SELECT file_id, number, {_UNPARSEABLE} AS bad, {_INCOMPLETE} AS gappy FROM {_stage_records_sql("clean")}
)
SELECT file_id,
       CASE WHEN any_value(len(missing)) > 0 THEN 'missing_columns'
            WHEN bool_or(bad) THEN 'unreadable' ELSE 'loaded' END AS outcome,
       if(outcome = 'loaded', count(*) FILTER (NOT gappy), 0) AS rows_loaded,
       if(outcome = 'loaded', count(*) FILTER (gappy), 0) AS rows_dropped,
       count(*) FILTER (bad) AS bad_records, min(number) FILTER (bad) AS first_bad_record
FROM {PARSED_FILES} LEFT JOIN checked USING (file_id)
WHERE stage = 'clean' GROUP BY file_id
"""

REPLACED_READINGS_SQL = f"FROM {COMPLETE_ROWS}"

APPENDED_READINGS_SQL = f"""
SELECT * EXCLUDE (id), false AS appended FROM readings
UNION ALL
SELECT *, true FROM {COMPLETE_ROWS}
"""

DATABASE_READINGS_SQL = f"FROM {COMPLETE_ROWS} WHERE length(location_name) <= 100"

TWICE_LOADED_DATABASE_SQL = f"""
FROM (
    SELECT * EXCLUDE (file_id), false AS appended FROM ({IMPORT_CLEAN_FILES_SQL})
    UNION ALL
    SELECT *, true FROM {COMPLETE_ROWS}
)
WHERE length(location_name) <= 100
"""

DATABASE_CITY_STATS_SQL = reports.city_stats_sql(f"({DATABASE_READINGS_SQL})")

REFRESHED_READINGS_SQL = f"""
WITH stations AS ({STATION_CATALOG_SQL}), sensors AS ({SENSOR_CATALOG_SQL}),
     daily_rows AS ({DAILY_MEASUREMENTS_SQL}), clean_rows AS ({CLEAN_MEASUREMENTS_SQL})
{REPLACED_READINGS_SQL}
"""

DAILY_TO_ALERTS_SQL = f"""
WITH clean_rows AS ({CLEAN_MEASUREMENTS_SQL}), readings AS ({REPLACED_READINGS_SQL})
{reports.ALERTS_BOTH_SQL}
"""

READINGS_DEDUP_SQL = """
SELECT *, count(*) OVER slot AS copies, count(DISTINCT value) OVER slot > 1 AS conflicting
FROM readings
WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
WINDOW slot AS (PARTITION BY sensor_id, timestamp)
QUALIFY id = max(id) OVER slot
UNION ALL
SELECT *, 1, false FROM readings WHERE sensor_id IS NULL OR timestamp IS NULL
"""

SCREEN_READINGS_SQL = f"""
WITH checked AS (
    SELECT *, CASE
        WHEN sensor_id IS NOT NULL AND timestamp IS NOT NULL
         AND id < max(id) OVER (PARTITION BY sensor_id, timestamp) THEN 'superseded'
        WHEN sensor_id IS NULL OR location_id IS NULL OR location_name IS NULL
          OR timestamp IS NULL OR value IS NULL OR isnan(value) THEN 'incomplete'
        WHEN value <= 0 OR value >= 1000 THEN 'out_of_range' END AS failed
    FROM readings
),
runs AS (WITH readings AS (FROM checked WHERE failed IS NULL) FROM ({STUCK_SENSOR_RUNS_SQL})),
unstuck AS (
    SELECT c.* REPLACE (coalesce(failed, if(first_day IS NULL, NULL, 'stuck')) AS failed)
    FROM checked c LEFT JOIN runs r
      ON c.sensor_id = r.sensor_id AND timestamp::DATE BETWEEN first_day AND last_day
),
spikes AS (WITH readings AS (FROM unstuck WHERE failed IS NULL) FROM ({SPIKE_READINGS_SQL}))
SELECT id, sensor_id, timestamp, value,
       coalesce(failed, if(id IN (SELECT id FROM spikes), 'spike', 'accepted')) AS verdict
FROM unstuck
"""

READINGS_UPSERT_SQL = f"""
WITH stored AS (
    SELECT * EXCLUDE (id) FROM readings WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY sensor_id, timestamp)
),
batch AS (
    SELECT DISTINCT ON (sensor_id, timestamp) * FROM {COMPLETE_ROWS}
    ORDER BY value DESC, location_id, location_name
)
SELECT *, 'kept' AS action FROM stored ANTI JOIN batch USING (sensor_id, timestamp)
UNION ALL
SELECT *, 'inserted' FROM batch ANTI JOIN stored USING (sensor_id, timestamp)
UNION ALL
SELECT *, 'unchanged' FROM (FROM batch INTERSECT FROM stored)
UNION ALL
SELECT *, 'updated' FROM (FROM batch EXCEPT FROM stored) AS differing
SEMI JOIN stored USING (sensor_id, timestamp)
"""

READINGS_BACKFILL_SQL = f"""
WITH covered AS (
    SELECT sensor_id, min(timestamp) AS earliest, max(timestamp) AS latest
    FROM {COMPLETE_ROWS} GROUP BY sensor_id, date_trunc('month', timestamp)
)
SELECT * EXCLUDE (id), false AS backfilled
FROM readings r
WHERE NOT EXISTS (
    FROM covered c WHERE c.sensor_id = r.sensor_id AND timestamp BETWEEN earliest AND latest)
UNION ALL
SELECT *, true FROM {COMPLETE_ROWS}
"""

CITY_DAILY_REFRESH_SQL = f"""
SELECT {CITY} AS city, timestamp::DATE AS day, count(*) AS sample_count,
       {NONZERO_MEAN} AS avg_pm10, max(value) AS max_pm10, {EXCEED_COUNTS}
FROM (FROM readings UNION ALL BY NAME FROM {COMPLETE_ROWS})
WHERE value < 1000 AND timestamp IS NOT NULL
GROUP BY ALL
"""

ANALYSIS_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, {subject_col}::TEXT AS subject, {metric_col}::DOUBLE AS figure"
    f" FROM ({sql})"
    for name, subject_col, metric_col, sql in [
        (
            "latest_per_location",
            "location_id",
            "value",
            reports.LATEST_PER_LOCATION_SQL,
        ),
        ("alert_report", "city", "worst_value", reports.ALERT_REPORT_SQL),
    ]
)

EXPORT_READINGS_CSV_SQL = """
SELECT sensor_id, location_id,
       if(location_name IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL'), NULL, location_name)
           AS location_name,
       date_trunc('second', timestamp) AS timestamp, if(isnan(value), NULL, value) AS value
FROM readings
"""

ALERTS_ALL_WINDOWS_SQL = f"""
SELECT window_days, {CITY} AS city, {reports.ALERT_AGGREGATES}, {MAX_TIMESTAMP} AS window_end
FROM (
    SELECT *, unnest(range(1, 61))::INT AS window_days
    FROM readings WHERE value < 1000 AND timestamp >= {MAX_TIMESTAMP} - INTERVAL 60 DAY
)
WHERE timestamp >= {MAX_TIMESTAMP} - to_days(window_days)
GROUP BY window_days, city HAVING max(value) >= 15
"""

EXACT_ACTIVE_SENSORS_SQL = """
SELECT period, count(*) AS sample_count, count(DISTINCT sensor_id) AS active_sensors,
       count(DISTINCT location_id) FILTER (value >= 50) AS exceeding_stations
FROM (
    SELECT *, unnest([strftime(timestamp, '%Y-%m'), strftime(timestamp, '%Y'), 'all']) AS period
    FROM readings WHERE value < 1000 AND timestamp IS NOT NULL
)
GROUP BY ALL
"""
