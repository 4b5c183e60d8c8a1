"""Shared fragments of the DuckDB reference SQL that defines each package's expected results.

The reference SQL is written for readability, not speed. Tests validate the Spark queries against it.
"""

CITY = "split_part(location_name, ' - ', 1)"
NONZERO_MEAN = "avg(value) FILTER (value <> 0)"
HAS_VALUE = "value IS NOT NULL AND NOT isnan(value)"
MAX_TIMESTAMP = "(SELECT max(timestamp) FROM readings)"

EXCEED_COUNTS = """
count(*) FILTER (value >= 50) AS tr_exceed_count,
count(*) FILTER (value >= 15) AS who_exceed_count"""

COMPLETE_ROWS = f"""(
SELECT sensor_id, location_id, location_name, value, timestamp
FROM clean_rows
WHERE sensor_id IS NOT NULL AND location_id IS NOT NULL AND location_name IS NOT NULL
  AND timestamp IS NOT NULL AND {HAS_VALUE})"""

DAILY_MEANS = """(
SELECT location_id, timestamp::DATE AS day, avg(value) AS day_level
FROM readings
WHERE value > 0 AND value < 1000 AND location_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL)"""

_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"


def round_sql(expr: str) -> str:
    return f"coalesce(round(try_cast({expr} AS DECIMAL(38, 10)), 2)::DOUBLE, {expr})"


def local_time_sql(zone: str = "'Europe/Istanbul'") -> str:
    return f"timezone({zone}, timezone('UTC', utc))"


def valid_days_sql(table: str) -> str:
    """Build a subquery for rows with a sensor ID, a value and a valid date, parsed into `utc`."""
    return rf"""(
    SELECT *, try_cast(date_utc[:19] AS TIMESTAMP) - to_minutes(
        CASE date_utc[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
        * coalesce(try_cast(date_utc[-5:-4] AS INT) * 60 + try_cast(date_utc[-2:] AS INT), 0)
    ) AS utc
    FROM {table}
    WHERE sensor_id IS NOT NULL AND {HAS_VALUE}
      AND regexp_full_match(date_utc, '{_ISO_TIMESTAMP_PATTERN}') AND utc IS NOT NULL)"""


def successful_responses_sql(table: str) -> str:
    """Build a subquery for successful responses, with `results` as a list of JSON values."""
    return f"""(
    SELECT * EXCLUDE (body), json_extract(try_cast(body AS JSON), '$.results[*]') AS results
    FROM {table}
    WHERE status = 200 AND json_valid(body))"""


def unnest_results_sql(table: str) -> str:
    """Build a subquery that unnests successful responses into `result` and its 1-based `place`."""
    return f"""(
    SELECT * EXCLUDE (results), unnest(results) AS result, generate_subscripts(results, 1) AS place
    FROM {successful_responses_sql(table)})"""
