"""Read-only ingestion queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.ingest import catalogs, crawl, measurements
from hazemill.schemas import DAY_VALUE, DETAIL_RESULT, STATION_RESULT
from hazemill.sources.responses import parse_responses
from hazemill.sources.tables import read_dataset


def station_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crawled stations, stations with coordinates, and their distinct IDs and cities."""
    pages = parse_responses(
        read_dataset(spark, data_dir, "station_pages"), STATION_RESULT
    )
    return catalogs.profile_listing(pages)


def pm10_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog rows of the PM10 sensors to crawl for daily measurements."""
    return catalogs.filter_sensors_by_pollutant(
        read_dataset(spark, data_dir, "sensors")
    )


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rate limits, errors, invalid bodies and unrecovered requests per endpoint."""
    return crawl.summarize_request_outcomes(
        parse_responses(read_dataset(spark, data_dir, "station_pages"), STATION_RESULT),
        parse_responses(
            read_dataset(spark, data_dir, "station_details"), DETAIL_RESULT
        ),
        parse_responses(read_dataset(spark, data_dir, "day_pages"), DAY_VALUE),
    )


def crawl_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl state and the next page to fetch for each PM10 sensor."""
    pages = parse_responses(read_dataset(spark, data_dir, "day_pages"), DAY_VALUE)
    return crawl.build_resume_plan(pages, read_dataset(spark, data_dir, "sensors"))


def pollutant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw daily measurements of all pollutants by parameter and units."""
    pages = parse_responses(read_dataset(spark, data_dir, "day_pages"), DAY_VALUE)
    return measurements.summarize_pollutants(
        pages, read_dataset(spark, data_dir, "sensors")
    )


def localize_by_station_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily rows to their station's time zone."""
    daily = read_dataset(spark, data_dir, "daily_rows")
    return measurements.localize_to_station_zones(
        daily, read_dataset(spark, data_dir, "stations")
    )


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count read, incomplete and loaded rows in the clean batch, plus missing values per column."""
    return measurements.audit_batch(read_dataset(spark, data_dir, "clean_rows"))
