"""Flatten API pages into daily rows and clean them into readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.functions.evaluation import evaluate_once
from hazemill.functions.times import is_zone_name, parse_utc, to_local
from hazemill.functions.values import (
    combined_mean,
    has_value,
    max_aggs,
    partial_mean_aggs,
    sum_aggs,
)
from hazemill.ingest.catalogs import filter_sensors_by_pollutant
from hazemill.operators.skew import balanced_join
from hazemill.schemas import CLEAN_ROWS
from hazemill.scratch import checkpoint
from hazemill.standards import LOCAL_ZONE, POLLUTANT


def flatten_days(
    pages: DataFrame, sensors: DataFrame, pollutant: str = POLLUTANT
) -> DataFrame:
    """Flatten one pollutant's parsed pages into daily rows with station, city and country.

    The join runs before flattening, when there are a hundred times fewer rows.
    """
    sensor_metadata = filter_sensors_by_pollutant(sensors, pollutant).select(
        "sensor_id", "location_id", "city", "country"
    )
    return (
        balanced_join(
            pages.select("sensor_id", "results"), sensor_metadata, ["sensor_id"]
        )
        .select(*sensor_metadata.columns, F.inline("results"))
        .selectExpr(
            *sensor_metadata.columns,
            "period.datetimeFrom.utc AS date_utc",
            "value",
            "summary.avg",
            "summary.max",
            "summary.min",
            "summary.sd AS std_dev",
        )
    )


def summarize_pollutants(pages: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute sensor count, sample count, mean and max of daily values by parameter and units."""
    sensor_parameters = sensors.select("sensor_id", "parameter", "units").distinct()
    return (
        pages.select("sensor_id", F.explode("results.value").alias("value"))
        .filter("value IS NOT NULL")
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("sample_count"),
            *partial_mean_aggs(),
            F.max("value").alias("max_value"),
        )
        .join(sensor_parameters, "sensor_id")
        .groupBy("parameter", "units")
        .agg(
            F.count("*").alias("sensor_count"),
            *sum_aggs("sample_count"),
            combined_mean().alias("avg_value"),
            *max_aggs("max_value"),
        )
    )


def with_utc(daily: DataFrame) -> DataFrame:
    """Parse `date_utc` into a `utc` column, which is null for missing or invalid dates."""
    return daily.withColumn("utc", evaluate_once(parse_utc(F.col("date_utc"))))


def has_required_fields() -> Column:
    """Check that a daily row has a sensor ID, a value and a date, without validating the date."""
    return F.isnotnull("sensor_id") & has_value() & F.isnotnull("date_utc")


def filter_valid_days(daily: DataFrame) -> DataFrame:
    """Return daily rows with all required fields and a valid date, parsed into `utc`."""
    return with_utc(daily.filter(has_required_fields())).filter("utc IS NOT NULL")


def filter_unparseable_days(daily: DataFrame) -> DataFrame:
    """Return daily rows with all required fields but an unparseable date."""
    return daily.filter(has_required_fields() & parse_utc(F.col("date_utc")).isNull())


def clean_days(
    daily: DataFrame, sensors: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Convert valid daily rows to local time in `zone` and left join the sensor catalog.

    Each row appears once per matching catalog row. Unmatched rows are kept with a null
    `location_name`. Values are not range-checked.
    """
    localized = filter_valid_days(daily).select(
        "sensor_id",
        "location_id",
        to_local(F.col("utc"), zone).alias("timestamp"),
        "value",
    )
    location_names = sensors.select("sensor_id", "location_name")
    return balanced_join(localized, location_names, ["sensor_id"], "left").select(
        *CLEAN_ROWS.names
    )


def localize_to_station_zones(
    daily: DataFrame, stations: DataFrame, fallback: str = LOCAL_ZONE
) -> DataFrame:
    """Convert valid daily rows to their station's time zone, defaulting to `fallback`."""
    station_zones = checkpoint(
        stations.filter(is_zone_name(F.col("timezone")))
        .groupBy(F.col("id").alias("location_id"))
        .agg(F.min("timezone").alias("zone"))
        .filter(F.col("zone") != fallback)
    )
    valid_days = filter_valid_days(daily).select(
        "sensor_id", "location_id", "utc", "value"
    )
    return (
        balanced_join(valid_days, station_zones, ["location_id"], "left")
        .withColumn("zone", F.coalesce("zone", F.lit(fallback)))
        .withColumn("timestamp", to_local(F.col("utc"), F.col("zone")))
        .select("sensor_id", "location_id", "zone", "timestamp", "value")
    )


def _is_present(name: str) -> Column:
    return has_value() if name == "value" else F.isnotnull(name)


def is_complete() -> Column:
    """Check that all five columns of a clean row are populated, as required for loading."""
    not_null_checks = [
        f"{name} IS NOT NULL" for name in CLEAN_ROWS.names if name != "value"
    ]
    return F.expr(" AND ".join(not_null_checks)) & has_value()


def audit_batch(clean: DataFrame) -> DataFrame:
    """Count read, dropped and loadable rows in a clean batch, plus missing values per column."""
    complete = is_complete()
    return clean.agg(
        F.count("*").alias("rows_read"),
        F.count_if(~complete).alias("rows_dropped"),
        F.count_if(complete).alias("rows_loaded"),
        *[
            F.count_if(~_is_present(name)).alias(f"missing_{name}")
            for name in CLEAN_ROWS.names
        ],
    )
