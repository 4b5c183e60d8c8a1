"""DuckDB reference SQL for the time series queries."""

from hazemill.functions.sql import CITY, DAILY_MEANS, NONZERO_MEAN, round_sql

STATION_ROLLING_MEANS_SQL = f"""
SELECT *, avg(day_level) OVER short AS mean_7d, (count(*) OVER short)::INT AS days_7d,
       avg(day_level) OVER long AS mean_30d, (count(*) OVER long)::INT AS days_30d
FROM {DAILY_MEANS}
WINDOW short AS (PARTITION BY location_id ORDER BY day RANGE INTERVAL 6 DAY PRECEDING),
       long AS (PARTITION BY location_id ORDER BY day RANGE INTERVAL 29 DAY PRECEDING)
"""

FILL_SHORT_GAPS_SQL = f"""
WITH steps AS (
    SELECT *, lead(day) OVER series - day AS step, lead(day_level) OVER series AS next_level
    FROM {DAILY_MEANS} WINDOW series AS (PARTITION BY location_id ORDER BY day)
)
SELECT location_id, day, day_level, false AS filled FROM steps
UNION ALL
SELECT location_id, day + n::INT, (day_level * (step - n) + next_level * n) / step, true
FROM (SELECT *, unnest(range(1, step)) AS n FROM steps WHERE step <= 4)
"""

STATION_YEAR_COMPLIANCE_SQL = f"""
SELECT location_id, year(day)::INT AS year, count(*) AS days_measured,
       count(*) FILTER (round(day_level, 8) >= 50) AS tr_days,
       count(*) FILTER (round(day_level, 8) >= 15) AS who_days,
       avg(day_level) AS annual_mean, max(day_level) AS worst_level
FROM {DAILY_MEANS} GROUP BY ALL
"""

STATION_NAME_HISTORY_SQL = f"""
WITH days AS (
    SELECT location_id, timestamp::DATE AS day, arg_max(location_name, id) AS location_name
    FROM readings
    WHERE location_id IS NOT NULL AND location_name IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY ALL
),
renames AS (
    FROM days
    QUALIFY location_name IS DISTINCT FROM
        lag(location_name) OVER (PARTITION BY location_id ORDER BY day)
)
SELECT location_id, day AS valid_from,
       lead(day) OVER (PARTITION BY location_id ORDER BY day) AS valid_to,
       location_name, {CITY} AS city
FROM renames
"""

POLLUTION_EPISODES_SQL = f"""
SELECT city, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day)::INT AS day_count,
       count(*) AS exceed_count, count(DISTINCT location_id) AS station_count,
       max(value) AS worst_value
FROM (
    SELECT *, day - (dense_rank() OVER (PARTITION BY city ORDER BY day))::INT AS run
    FROM (SELECT *, {CITY} AS city, timestamp::DATE AS day FROM readings)
    WHERE value >= 50 AND value < 1000 AND day IS NOT NULL
)
GROUP BY city, run HAVING day_count >= 3
"""

CITY_YEAR_CHANGE_SQL = f"""
WITH years AS (
    SELECT {CITY} AS city, year(timestamp) AS year, {round_sql(NONZERO_MEAN)} AS mean,
           count(*) AS samples
    FROM readings WHERE value < 1000 GROUP BY city, year HAVING samples >= 5
)
SELECT a.city, a.mean AS avg_2016, b.mean AS avg_2022, {round_sql("b.mean - a.mean")} AS change,
       a.samples AS samples_2016, b.samples AS samples_2022
FROM years a JOIN years b ON a.city IS NOT DISTINCT FROM b.city
WHERE a.year = 2016 AND b.year = 2022
"""

MONTHLY_CITY_RANKS_SQL = f"""
WITH means AS (
    SELECT date_trunc('month', timestamp)::DATE AS month, {CITY} AS city,
           {round_sql(NONZERO_MEAN)} AS avg_pm10, count(*) AS sample_count
    FROM readings WHERE value < 1000 AND timestamp IS NOT NULL
    GROUP BY month, city HAVING sample_count >= 5 AND avg_pm10 IS NOT NULL
),
ranked AS (
    SELECT *, (rank() OVER (PARTITION BY month ORDER BY avg_pm10 DESC))::INT AS city_rank FROM means
)
SELECT r.*, earlier.city_rank AS previous_rank
FROM ranked r LEFT JOIN ranked earlier
  ON r.city IS NOT DISTINCT FROM earlier.city AND r.month = earlier.month + INTERVAL 1 MONTH
"""

CITY_SEASONAL_PROFILE_SQL = f"""
SELECT {CITY} AS city, month(timestamp)::INT AS month_of_year, count(*) AS sample_count,
       list(value ORDER BY value)[(count(*) + 1) // 2] AS median_pm10,
       list(value ORDER BY value)[(9 * count(*) + 9) // 10] AS p90_pm10,
       count(*) FILTER (value >= 50) / count(*) AS tr_share
FROM readings WHERE value <> 0 AND value < 1000 AND timestamp IS NOT NULL
GROUP BY city, month_of_year
"""

SORTED_CITY_VALUES_SQL = f"""
SELECT {CITY} AS city, list(value ORDER BY value) AS ascending
FROM readings WHERE value <> 0 AND value < 1000 GROUP BY city
"""
