"""Queries that run the data quality checks on a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.quality import consistency, sensor_health
from hazemill.sources.tables import read_dataset


def readings_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per year, null, zero, negative, capped and duplicate readings that distort reports."""
    return consistency.profile_readings(read_dataset(spark, data_dir, "readings"))


def daily_summary_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily rows whose value and provider summary are inconsistent."""
    return consistency.find_summary_violations(
        read_dataset(spark, data_dir, "daily_rows")
    )


def catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the readings' sensor-station pairs missing from or conflicting with the catalogs."""
    return consistency.find_catalog_mismatches(
        read_dataset(spark, data_dir, "readings"),
        read_dataset(spark, data_dir, "sensors"),
        read_dataset(spark, data_dir, "stations"),
    )


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per sensor, extract values that match, differ from or are missing in the readings."""
    daily_rows = read_dataset(spark, data_dir, "daily_rows")
    return consistency.reconcile_extract(
        daily_rows, read_dataset(spark, data_dir, "readings")
    )


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names that reports treat as distinct because of case, whitespace or accents."""
    return consistency.find_spelling_variants(read_dataset(spark, data_dir, "readings"))


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's data coverage, longest outage and time since its last reading."""
    return sensor_health.compute_coverage(read_dataset(spark, data_dir, "readings"))


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily delivery latency and count measurements that arrived too late for alerts."""
    return sensor_health.compute_delivery_delays(
        read_dataset(spark, data_dir, "live_feed")
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that report exactly the same value for five or more consecutive days."""
    return sensor_health.find_stuck_runs(read_dataset(spark, data_dir, "readings"))


def spike_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are below the cap but are outliers for their sensor and month."""
    return sensor_health.find_spikes(read_dataset(spark, data_dir, "readings"))
