"""Sensor health checks: outages, delivery delays, stuck values and spikes."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.functions.times import day_of, month_of, seconds_between
from hazemill.functions.values import is_below_cap, has_value
from hazemill.ingest.measurements import filter_valid_days
from hazemill.operators.quantiles import MEDIAN, exact_quantiles, find_mad_outliers
from hazemill.operators.series import (
    BLOCK_DAYS,
    run_bounds,
    aggregate_to_blocks,
    explode_to_days,
    with_run_id,
)
from hazemill.operators.skew import estimate_task_count
from hazemill.reports.recency import window_end
from hazemill.scratch import materialize
from hazemill.standards import LATE_HOURS
from hazemill.validation import require_between

_HAS_SENSOR_AND_TIMESTAMP = "sensor_id IS NOT NULL AND timestamp IS NOT NULL"


def compute_coverage(readings: DataFrame) -> DataFrame:
    """Compute each sensor's daily coverage, longest outage and days since its last reading.

    `collect_set` is safe here: its size is bounded by the number of dates, not the row count.
    """
    first_day = F.array_min("days")
    last_day = F.array_max("days")
    days_reported = F.size("days")
    day_diffs = F.transform(
        "days", lambda day, index: F.datediff(F.get("days", index + 1), day)
    )
    return (
        readings.filter(f"{_HAS_SENSOR_AND_TIMESTAMP} AND value IS NOT NULL")
        .groupBy("sensor_id")
        .agg(F.sort_array(F.collect_set(F.to_date("timestamp"))).alias("days"))
        .select(
            "sensor_id",
            first_day.alias("first_day"),
            last_day.alias("last_day"),
            days_reported.cast("long").alias("days_reported"),
            (days_reported / (F.datediff(last_day, first_day) + 1)).alias("coverage"),
            F.coalesce(F.array_max(day_diffs) - 1, F.lit(0)).alias("longest_gap_days"),
            F.datediff(window_end(readings), last_day).alias("days_silent"),
        )
    )


def compute_delivery_delays(feed: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Summarise the delay in hours from measurement start to first delivery, by UTC arrival date.

    Resends and corrections are ignored. `late_count` counts delays longer than `late_hours`.
    """
    delay_hours = (
        seconds_between(F.col("utc"), F.col("received_at")).cast("double") / 3600
    )
    delays = (
        filter_valid_days(feed)
        .groupBy("sensor_id", "utc")
        .agg(F.min("received_at").alias("received_at"))
        .select(day_of("received_at"), delay_hours.alias("hours"))
    )
    quantiles = {
        "median_hours": MEDIAN,
        "p99_hours": Fraction(99, 100),
        "max_hours": Fraction(1),
    }
    count_conditions = {"late_count": F.col("hours") > late_hours}
    return exact_quantiles(
        materialize(delays), ["day"], "hours", quantiles, count_conditions
    )


def find_stuck_runs(readings: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least `min_days` consecutive days on which a sensor's value is unchanged.

    Each day uses its last loaded value. Most days differ from both adjacent days in their block
    and are filtered out before sorting.
    """
    require_between("min_days", min_days, 2, 366)
    valid_readings = readings.filter(F.expr(_HAS_SENSOR_AND_TIMESTAMP) & has_value())
    num_partitions = estimate_task_count(readings)
    blocks = aggregate_to_blocks(
        valid_readings, ["sensor_id"], "max_by(value, id)", num_partitions
    )
    candidate_days = explode_to_days(
        blocks.withColumn("beside", F.col("days")), "value"
    ).filter(
        f"slot IN (0, {BLOCK_DAYS - 1}) OR value IN (get(beside, slot - 1), get(beside, slot + 1))"
    )
    return (
        with_run_id(
            candidate_days.repartition(num_partitions, "sensor_id"),
            ["sensor_id", "value"],
        )
        .groupBy("sensor_id", "value", "run")
        .agg(*run_bounds())
        .filter(F.col("day_count") >= min_days)
        .select("sensor_id", "first_day", "last_day", "day_count", "value")
    )


def find_spikes(
    readings: DataFrame, factor: float = 8.0, min_readings: int = 10
) -> DataFrame:
    """Find readings over `factor` median absolute deviations from their sensor's monthly median.

    Only nonzero values below the cap are considered.
    """
    valid_readings = readings.filter(
        F.expr(_HAS_SENSOR_AND_TIMESTAMP) & is_below_cap() & (F.col("value") != 0)
    )
    valid_readings = valid_readings.select(
        "id", "sensor_id", "timestamp", "value", month_of()
    )
    outliers = find_mad_outliers(
        valid_readings, ["sensor_id", "month"], "value", factor, min_readings
    )
    return outliers.drop("month")
