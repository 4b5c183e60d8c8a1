"""Entry points that run the standard reports on a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.reports import alerts, recency
from hazemill.sources.tables import read_dataset
from hazemill.standards import TR_LIMIT, WHO_LIMIT, WINDOW_DAYS


def data_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest timestamp, which is the end of every trailing window."""
    return recency.get_latest_timestamp(read_dataset(spark, data_dir, "readings"))


def latest_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each station."""
    return recency.latest(read_dataset(spark, data_dir, "readings"), "location")


def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each city."""
    return recency.latest(read_dataset(spark, data_dir, "readings"), "city")


def alerts_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities that reached either limit in the last seven days of data, worst value first."""
    return alerts.alerts(read_dataset(spark, data_dir, "readings"), threshold="both")


def alerts_tr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national limit alerts for the last seven days of data, most exceedances first."""
    return alerts.alerts(read_dataset(spark, data_dir, "readings"), threshold="tr")


def alerts_who(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return WHO limit alerts for the last seven days of data, most exceedances first."""
    return alerts.alerts(read_dataset(spark, data_dir, "readings"), threshold="who")


def alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day analyst exceedance report, without a value cap."""
    return alerts.exceedance_report(read_dataset(spark, data_dir, "readings"))


def alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the seven-day alerts for every historical date."""
    return alerts.replay_alerts(read_dataset(spark, data_dir, "readings"))
