"""Queries that replay a data directory's tables through streaming jobs in cluster scratch space."""

from pyspark.sql import DataFrame, SparkSession
from hazemill.scratch import new_scratch_path
from hazemill.sources.fact_table import FactTable
from hazemill.sources.tables import read_dataset
from hazemill.streaming.alerting import (
    AlertChanges,
    LiveAlerts,
    SilentSensors,
    SlidingAlerts,
)
from hazemill.streaming.follow_up import (
    load_feed_and_report,
    quarantine_rejected_deliveries,
    replay_quarantined_deliveries,
)
from hazemill.streaming.loading import (
    CleanLoad,
    DayPageLoad,
    FeedUpsert,
    LatestReadings,
)


def _make_stream_dirs(spark: SparkSession) -> tuple[str, str]:
    work_dir = new_scratch_path(spark, "stream")
    return f"{work_dir}/landing", f"{work_dir}/output"


def stream_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the live feed as it arrives and append it exactly once."""
    job = CleanLoad(
        spark, *_make_stream_dirs(spark), read_dataset(spark, data_dir, "sensors")
    )
    return job.replay(read_dataset(spark, data_dir, "live_feed"))


def stream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the live feed into a copy of the fact table and return the alerts and analyst reports."""
    target = new_scratch_path(spark, "readings")
    sensors = read_dataset(spark, data_dir, "sensors")
    FactTable(spark, target).replace(read_dataset(spark, data_dir, "readings"))
    job_args = spark, *_make_stream_dirs(spark), sensors, target
    CleanLoad(*job_args).replay(read_dataset(spark, data_dir, "live_feed"))
    return load_feed_and_report(*job_args).rows


def stream_day_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest day pages as they land, keeping the latest successful fetch of each page."""
    return DayPageLoad(spark, *_make_stream_dirs(spark)).replay(
        read_dataset(spark, data_dir, "day_pages")
    )


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a feed with resends and corrections into one current reading per sensor and timestamp."""
    return FeedUpsert(spark, *_make_stream_dirs(spark)).replay(
        read_dataset(spark, data_dir, "live_feed")
    )


def stream_latest_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest reading per station as the fact table grows."""
    return LatestReadings(spark, *_make_stream_dirs(spark)).replay(
        read_dataset(spark, data_dir, "readings")
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities on alert for the last seven days of the live feed."""
    job = LiveAlerts(
        spark, *_make_stream_dirs(spark), read_dataset(spark, data_dir, "sensors")
    )
    return job.replay(read_dataset(spark, data_dir, "live_feed"))


def stream_sliding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exceedances per station in seven-day windows that slide daily."""
    return SlidingAlerts(spark, *_make_stream_dirs(spark)).replay(
        read_dataset(spark, data_dir, "live_feed")
    )


def stream_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row for each time a sensor's alert was raised, escalated, downgraded or cleared."""
    return AlertChanges(spark, *_make_stream_dirs(spark)).replay(
        read_dataset(spark, data_dir, "live_feed")
    )


def stream_silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensors that sent no data for more than three days, and when they resumed."""
    return SilentSensors(spark, *_make_stream_dirs(spark)).replay(
        read_dataset(spark, data_dir, "live_feed")
    )
