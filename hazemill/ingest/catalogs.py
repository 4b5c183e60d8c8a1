"""The station and sensor catalogs, built from parsed responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.operators.ordering import first_per_group
from hazemill.operators.skew import balanced_join
from hazemill.schemas import STATIONS
from hazemill.standards import POLLUTANT
from hazemill.validation import require_between

_STATION_FIELDS = STATIONS.names[1:]
_MAX_TRIAL_STATIONS = 1_000_000


def extract_stations(pages: DataFrame) -> DataFrame:
    """Extract stations with coordinates from listing pages, without deduplicating."""
    return _explode_listings(pages).select(*STATIONS.names)


def _explode_listings(pages: DataFrame) -> DataFrame:
    return (
        pages.select(
            "fetched_at",
            "response_id",
            F.posexplode("results").alias("place", "station"),
        )
        .filter("station.coordinates IS NOT NULL")
        .selectExpr(
            "fetched_at",
            "response_id",
            "place",
            "station.id",
            "station.name",
            "station.locality AS city",
            "station.timezone",
            "station.coordinates.*",
        )
    )


def profile_listing(pages: DataFrame) -> DataFrame:
    """Count listed stations, stations with coordinates, and distinct IDs and cities in one row.

    The distinct counts include only stations with coordinates.
    """
    has_coordinates = F.isnotnull("coordinates")
    return pages.select(F.inline("results")).agg(
        F.count("*").alias("raw_count"),
        F.count_if(has_coordinates).alias("located_count"),
        F.count_distinct(F.when(has_coordinates, F.col("id"))).alias("distinct_ids"),
        F.count_distinct(F.when(has_coordinates, F.col("locality"))).alias(
            "distinct_cities"
        ),
    )


def merge_stations(stations: DataFrame, pages: DataFrame) -> DataFrame:
    """Upsert a listing into the station catalog, returning one row per ID with its `change` type.

    The latest listing of each ID takes precedence. Delisted stations keep their existing record,
    because historical readings still reference it.
    """
    fields = F.struct(*_STATION_FIELDS)
    tiebreakers = [F.asc_nulls_last(name) for name in _STATION_FIELDS]
    latest_first = [F.desc(name) for name in ("fetched_at", "response_id", "place")]
    existing = first_per_group(stations.filter("id IS NOT NULL"), ["id"], tiebreakers)
    incoming = first_per_group(
        _explode_listings(pages).filter("id IS NOT NULL"), ["id"], latest_first
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "delisted")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("changed")
    )
    return (
        existing.select("id", fields.alias("old"))
        .join(incoming.select("id", fields.alias("new")), "id", "full")
        .select(
            "id", F.coalesce("new", "old").alias("station"), change_type.alias("change")
        )
        .select("id", "station.*", "change")
    )


def limit_stations(stations: DataFrame, limit: int) -> DataFrame:
    """Return the `limit` catalog rows with the lowest IDs, for a trial run."""
    require_between("limit", limit, 1, _MAX_TRIAL_STATIONS)
    return stations.filter("id IS NOT NULL").orderBy("id").limit(limit)


def extract_station_sensors(stations: DataFrame, details: DataFrame) -> DataFrame:
    """Extract sensors and station attributes from the detail responses of catalog stations.

    Only the first result of each response is used. Rows are not deduplicated, so duplicate catalog
    entries or responses produce duplicate sensors.
    """
    station_ids = stations.filter("id IS NOT NULL").select(
        F.col("id").alias("location_id")
    )
    responses = details.select("location_id", F.get("results", 0).alias("station"))
    return (
        balanced_join(responses, station_ids, ["location_id"])
        .selectExpr(
            "explode(station.sensors) AS sensor",
            "station.id AS location_id",
            "station.name AS location_name",
            "station.locality AS city",
            "station.country.code AS country",
        )
        .selectExpr(
            "sensor.id AS sensor_id",
            "sensor.parameter.name AS parameter",
            "sensor.parameter.units AS units",
            "location_id",
            "location_name",
            "city",
            "country",
        )
    )


def filter_sensors_by_pollutant(
    sensors: DataFrame, pollutant: str = POLLUTANT
) -> DataFrame:
    """Return the catalog rows whose `parameter` exactly matches `pollutant`."""
    return sensors.filter(F.col("parameter") == pollutant)
