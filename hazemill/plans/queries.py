"""Queries that run the batch jobs on a data directory, each writing to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.plans import maintain, publish, refresh, screening
from hazemill.scratch import new_scratch_path
from hazemill.sources.database import create_scratch_table
from hazemill.sources.fact_table import FactTable
from hazemill.sources.tables import dataset_path, read_dataset

TRIAL_STATIONS = 50


def _input_paths(data_dir: str, *names: str) -> list[str]:
    return [dataset_path(data_dir, name) for name in names]


def _new_output_path(spark: SparkSession, name: str) -> str:
    return f"{new_scratch_path(spark, 'job')}/{name}"


def _create_fact_table(readings: DataFrame, gathered: bool = False) -> str:
    table = FactTable(
        readings.sparkSession, _new_output_path(readings.sparkSession, "readings")
    )
    table.replace(readings, gathered)
    return table.path


def screen_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the readings and return the accepted and quarantined rows with their verdicts."""
    output_paths = _new_output_path(spark, "readings"), _new_output_path(
        spark, "quarantine.parquet"
    )
    result = screening.publish_screened(
        spark, dataset_path(data_dir, "readings"), *output_paths
    )
    return result.rows.select("id", "sensor_id", "timestamp", "value", "verdict")


def readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the fact table, keeping the last loaded reading per sensor and timestamp."""
    readings_path = dataset_path(data_dir, "readings")
    return maintain.compact_readings(
        spark, readings_path, _new_output_path(spark, "readings")
    ).rows


def readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the clean batch into a copy of the fact table deduplicated by sensor and timestamp."""
    keyed_readings = read_dataset(spark, data_dir, "readings").dropna(
        subset=maintain.READING_KEY
    )
    target = _create_fact_table(
        maintain.deduplicate_readings(keyed_readings), gathered=True
    )
    return maintain.upsert_readings(
        spark, dataset_path(data_dir, "clean_rows"), target
    ).rows


def readings_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the fact table over the time ranges covered by the clean batch."""
    target = _create_fact_table(read_dataset(spark, data_dir, "readings"))
    return maintain.backfill_readings(
        spark, dataset_path(data_dir, "clean_rows"), target
    ).rows


def city_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary by city and day, then merge the clean batch into it."""
    target = _new_output_path(spark, "city_days")
    maintain.build_city_days(spark, dataset_path(data_dir, "readings"), target)
    return maintain.refresh_city_days(
        spark, dataset_path(data_dir, "clean_rows"), target
    ).rows


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from the raw API responses."""
    input_paths = _input_paths(
        data_dir, "station_pages", "station_details", "day_pages"
    )
    work_dir = new_scratch_path(spark, "job")
    return refresh.refresh_from_responses(
        spark, *input_paths, work_dir, f"{work_dir}/readings"
    ).rows


def daily_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the daily extract, load it as the fact table and return the default alerts."""
    input_paths = _input_paths(data_dir, "daily_rows", "sensors")
    work_dir = new_scratch_path(spark, "job")
    return refresh.run_daily(
        spark, *input_paths, f"{work_dir}/clean.csv", f"{work_dir}/readings"
    ).rows


def analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven analyst reports and return one summary row per row written."""
    readings_path = dataset_path(data_dir, "readings")
    return publish.publish_reports(
        spark, readings_path, _new_output_path(spark, "reports")
    ).rows


def export_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact table as clean CSV and read it back."""
    readings_path = dataset_path(data_dir, "readings")
    return publish.export_readings(
        spark, readings_path, _new_output_path(spark, "readings.csv")
    ).rows


def alerts_all_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute and return the alerts for every window length from 1 to 60 days."""
    readings_path = dataset_path(data_dir, "readings")
    return publish.precompute_alerts(
        spark, readings_path, _new_output_path(spark, "alerts.parquet")
    ).rows


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active sensors and stations with exceedances per month, per year and overall."""
    readings_path = dataset_path(data_dir, "readings")
    return publish.summarize_activity(
        spark, readings_path, _new_output_path(spark, "activity")
    ).rows
