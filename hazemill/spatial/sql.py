"""DuckDB reference queries for the spatial analyses, using brute force over all station pairs."""

from hazemill.functions.sql import DAILY_MEANS, NONZERO_MEAN

_POSITIONS = """(
SELECT DISTINCT ON (id) id AS location_id, latitude, longitude
FROM stations WHERE id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
ORDER BY id, latitude, longitude)"""


def _neighbour_pairs_sql(radius_km: int) -> str:
    return f"""(
    SELECT a.location_id, b.location_id AS neighbour_id,
           2 * 6371 * asin(sqrt(least(1, sin(radians(b.latitude - a.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS distance_km
    FROM {_POSITIONS} a JOIN {_POSITIONS} b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
    WHERE a.location_id <> b.location_id AND distance_km <= {radius_km})"""


# Connected components of `nodes` and bidirectional `links`, labelled by their smallest node. Only
# a node with no smaller neighbour can be a label, so the recursion starts from those.
_COMPONENTS = """
reached(node, origin) AS (
    SELECT node, node FROM nodes WHERE node NOT IN (SELECT node FROM links WHERE other < node)
    UNION
    SELECT other, origin FROM reached JOIN links USING (node) WHERE other > origin
),
components AS (SELECT node, min(origin) AS component FROM reached GROUP BY node)"""

NEAREST_STATIONS_SQL = f"""
SELECT location_id,
       (row_number() OVER (PARTITION BY location_id ORDER BY distance_km, neighbour_id))::INT
           AS position,
       neighbour_id, distance_km
FROM {_neighbour_pairs_sql(25)} QUALIFY position <= 3
"""

STATION_NETWORKS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT location_id AS node FROM {_POSITIONS}),
links AS (SELECT location_id AS node, neighbour_id AS other FROM {_neighbour_pairs_sql(5)}),
{_COMPONENTS}
SELECT node AS location_id, component AS network_id,
       count(*) OVER (PARTITION BY component) AS network_size
FROM components
"""

POLLUTION_GRID_SQL = f"""
SELECT floor(latitude * 4) / 4 AS cell_lat, floor(longitude * 4) / 4 AS cell_lon,
       date_trunc('month', timestamp)::DATE AS month, count(DISTINCT location_id) AS station_count,
       count(*) AS sample_count, {NONZERO_MEAN} AS avg_pm10,
       count(*) FILTER (value >= 50) AS tr_exceed_count
FROM readings JOIN {_POSITIONS} USING (location_id)
WHERE value < 1000 AND timestamp IS NOT NULL
GROUP BY ALL
"""

NEIGHBOUR_CORRELATION_SQL = f"""
WITH levels AS {DAILY_MEANS}
SELECT pair.location_id, neighbour_id, count(*) AS shared_days,
       CASE WHEN max(a.day_level) - min(a.day_level) >= 1e-6
             AND max(b.day_level) - min(b.day_level) >= 1e-6
            THEN corr(a.day_level, b.day_level) END AS correlation
FROM {_neighbour_pairs_sql(5)} pair
JOIN levels a ON a.location_id = pair.location_id
JOIN levels b ON b.location_id = neighbour_id AND b.day = a.day
WHERE pair.location_id < neighbour_id
GROUP BY pair.location_id, neighbour_id HAVING count(*) >= 30
"""

NEIGHBOUR_ESTIMATES_SQL = f"""
WITH levels AS {DAILY_MEANS}
SELECT a.location_id, a.day, a.day_level, count(*)::INT AS neighbour_count,
       sum(b.day_level * weight) / sum(weight) AS estimate
FROM (SELECT *, 1 / greatest(distance_km, 0.1) ** 2 AS weight FROM {_neighbour_pairs_sql(5)}) pair
JOIN levels a ON a.location_id = pair.location_id
JOIN levels b ON b.location_id = neighbour_id AND b.day = a.day
GROUP BY a.location_id, a.day, a.day_level
"""

REGIONAL_EPISODES_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT location_id, timestamp::DATE AS day, max(value) AS worst_value,
           row_number() OVER (ORDER BY day, location_id) AS node
    FROM readings JOIN {_POSITIONS} USING (location_id)
    WHERE value >= 50 AND value < 1000 AND timestamp IS NOT NULL
    GROUP BY location_id, day
),
onward AS (
    SELECT a.node, b.node AS other
    FROM nodes a JOIN {_neighbour_pairs_sql(5)} pair USING (location_id)
    JOIN nodes b ON b.location_id = neighbour_id AND b.day = a.day
    UNION ALL
    SELECT a.node, b.node
    FROM nodes a JOIN nodes b ON b.location_id = a.location_id AND b.day = a.day + 1
),
links AS (SELECT DISTINCT * FROM (FROM onward UNION ALL SELECT other, node FROM onward)),
{_COMPONENTS}
SELECT min(day) AS first_day, arg_min(location_id, node) AS first_location_id,
       max(day) AS last_day, count(DISTINCT location_id) AS station_count, count(*) AS hit_count,
       max(worst_value) AS worst_value
FROM nodes JOIN components USING (node)
GROUP BY component HAVING station_count >= 2
"""
