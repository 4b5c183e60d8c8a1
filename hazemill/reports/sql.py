"""DuckDB reference queries for the reports."""

from hazemill.functions.sql import (
    CITY,
    MAX_TIMESTAMP,
    EXCEED_COUNTS,
    NONZERO_MEAN,
    round_sql,
)

_LAST_WEEK = f"timestamp >= {MAX_TIMESTAMP} - INTERVAL 7 DAY"
_WINDOW_COLUMNS = f", {MAX_TIMESTAMP} AS window_end, 7 AS window_days"

ALERT_AGGREGATES = (
    f"{EXCEED_COUNTS}, max(value) AS worst_value, max(timestamp) AS latest_exceed_ts"
)


def _ranked_sql(
    city_query: str, order_by: str, extra_cols: str = "", limit: str = "ALL"
) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY {order_by}, city NULLS LAST)::INT AS position, * {extra_cols}
    FROM ({city_query}) ORDER BY position LIMIT {limit}"""


def _latest_reading_sql(key_col: str, columns: str) -> str:
    return f"""
    SELECT DISTINCT ON ({key_col}) {columns}, location_name, value, timestamp
    FROM (SELECT *, {CITY} AS city FROM readings WHERE value IS NOT NULL)
    ORDER BY {key_col}, timestamp DESC NULLS FIRST, location_id, sensor_id, value DESC, location_name"""


def _city_alerts_sql(value_filter: str, limit_value: int) -> str:
    return f"""
    SELECT {CITY} AS city, {ALERT_AGGREGATES}
    FROM readings WHERE {value_filter} AND {_LAST_WEEK}
    GROUP BY ALL HAVING max(value) >= {limit_value}"""


def city_stats_sql(table: str = "readings", period: str = "true") -> str:
    return f"""
    SELECT {CITY} AS city, {round_sql(NONZERO_MEAN)} AS avg_pm10,
           {round_sql("max(value)")} AS max_pm10, count(*) AS sample_count
    FROM {table} WHERE value < 1000 AND {period}
    GROUP BY city HAVING count(*) >= 5"""


def _exceedances_sql(limit_value: int) -> str:
    counts_query = f"""
    SELECT {CITY} AS city, count(*) AS exceed_count
    FROM readings WHERE value >= {limit_value} GROUP BY ALL"""
    return _ranked_sql(counts_query, "exceed_count DESC", limit="10")


DATA_END_SQL = f"SELECT {MAX_TIMESTAMP} AS tmax"
LATEST_PER_LOCATION_SQL = _latest_reading_sql("location_id", "location_id, city")
LATEST_PER_CITY_SQL = _latest_reading_sql("city", "city, location_id")

ALERTS_BOTH_SQL = _ranked_sql(
    _city_alerts_sql("value < 1000", 15), "worst_value DESC", _WINDOW_COLUMNS
)
ALERTS_TR_SQL = _ranked_sql(
    _city_alerts_sql("value < 1000", 50),
    "tr_exceed_count DESC, worst_value DESC",
    _WINDOW_COLUMNS,
)
ALERTS_WHO_SQL = _ranked_sql(
    _city_alerts_sql("value < 1000", 15),
    "who_exceed_count DESC, worst_value DESC",
    _WINDOW_COLUMNS,
)
ALERT_REPORT_SQL = _ranked_sql(
    _city_alerts_sql("value IS NOT NULL", 15),
    "tr_exceed_count DESC, who_exceed_count DESC, worst_value DESC",
)

_DIRTIEST = "avg_pm10 DESC NULLS FIRST"
_CLEANEST = "avg_pm10 NULLS LAST"
DIRTIEST_CITIES_SQL = _ranked_sql(city_stats_sql(), _DIRTIEST, limit="10")
CLEANEST_CITIES_SQL = _ranked_sql(city_stats_sql(), _CLEANEST, limit="10")
DIRTIEST_RECENT_SQL = _ranked_sql(
    city_stats_sql(period=_LAST_WEEK), _DIRTIEST, _WINDOW_COLUMNS, "10"
)
CLEANEST_RECENT_SQL = _ranked_sql(
    city_stats_sql(period=_LAST_WEEK), _CLEANEST, _WINDOW_COLUMNS, "10"
)

EXCEEDANCES_TR_SQL = _exceedances_sql(50)
EXCEEDANCES_WHO_SQL = _exceedances_sql(15)

YEARLY_TREND_SQL = f"""
SELECT year(timestamp)::INT AS year, {round_sql(NONZERO_MEAN)} AS avg_pm10, count(*) AS sample_count
FROM readings
WHERE value < 1000 AND year(timestamp) IN (2016, 2022)
GROUP BY year ORDER BY year
"""

ALERT_HISTORY_SQL = f"""
SELECT city, day, {EXCEED_COUNTS}, max(value) AS worst_value
FROM (
    SELECT {CITY} AS city, timestamp::DATE + unnest(range(8))::INT AS day, value
    FROM readings WHERE value < 1000
)
WHERE day <= {MAX_TIMESTAMP}::DATE
GROUP BY ALL HAVING max(value) >= 15
"""

POLLUTION_DRILLDOWN_SQL = f"""
SELECT CASE grouping(city, location_id, year) WHEN 7 THEN 'total' WHEN 3 THEN 'city'
           WHEN 1 THEN 'station' ELSE 'station_year' END AS level,
       city, location_id, year, count(*) AS sample_count, {NONZERO_MEAN} AS avg_pm10,
       max(value) AS max_pm10, {EXCEED_COUNTS}
FROM (SELECT *, {CITY} AS city, year(timestamp)::INT AS year FROM readings WHERE value < 1000)
GROUP BY ROLLUP (city, location_id, year) HAVING count(*) > 0
"""
