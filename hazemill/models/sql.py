"""DuckDB SQL for sensor calibration and for the inputs to the other models."""

from hazemill.functions.sql import CITY

SENSOR_CALIBRATION_SQL = """
WITH days AS (
    SELECT location_id, sensor_id, timestamp::DATE AS day, avg(value) AS x
    FROM readings
    WHERE value > 0 AND value < 1000
      AND location_id IS NOT NULL AND sensor_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, avg(x) OVER (
        PARTITION BY location_id, day
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS y
    FROM days QUALIFY y IS NOT NULL
),
fits AS (
    SELECT location_id, sensor_id, count(*) AS day_count, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept
    FROM compared GROUP BY ALL HAVING count(*) >= 30 AND max(x) - min(x) >= 1e-6
)
SELECT fits.*, sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse
FROM fits JOIN compared USING (location_id, sensor_id)
GROUP BY ALL
"""

CITY_DAY_LEVELS_SQL = f"""
SELECT {CITY} AS city, timestamp::DATE AS day, avg(value) AS level
FROM readings WHERE value > 0 AND value < 1000 AND timestamp IS NOT NULL
GROUP BY ALL
"""

STATION_YEAR_LEVELS_SQL = """
SELECT location_id, year(timestamp) AS year, avg(value) AS level
FROM readings
WHERE value > 0 AND value < 1000 AND location_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL HAVING count(*) >= 5
"""

STATION_MONTH_LEVELS_SQL = """
SELECT location_id, month(timestamp) AS month, avg(value) AS level
FROM readings
WHERE value > 0 AND value < 1000 AND location_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ALL
"""
