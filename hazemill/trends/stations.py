"""Daily time series per station.

Readings are aggregated to one row per station and date before any window is applied. This bounds
each window partition by the number of dates, even for a skewed station with a third of all sensors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.functions.names import city
from hazemill.functions.times import year_of
from hazemill.functions.values import is_plausible, meets_threshold
from hazemill.operators.series import (
    daily_series,
    build_slot_array,
    day_ordered_window,
    aggregate_to_blocks,
    explode_to_days,
    trailing_count,
    trailing_mean,
)
from hazemill.standards import TR_LIMIT, WHO_LIMIT


def filter_station_readings(readings: DataFrame) -> DataFrame:
    """Keep plausible readings with a non-null `location_id` and `timestamp`."""
    return readings.filter(
        is_plausible() & F.isnotnull("location_id") & F.isnotnull("timestamp")
    )


def compute_daily_means(readings: DataFrame) -> DataFrame:
    """Compute `day_level`, the mean of plausible readings per station and `day`."""
    return daily_series(
        filter_station_readings(readings), ["location_id"], "avg(value)", "day_level"
    )


def compute_daily_mean_blocks(readings: DataFrame) -> DataFrame:
    """Compute daily means packed into blocks for joins and further aggregation."""
    return aggregate_to_blocks(
        filter_station_readings(readings), ["location_id"], "avg(value)"
    )


def compute_rolling_means(
    readings: DataFrame, window_days: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Return daily means with trailing means over calendar windows, skipping missing dates."""
    window = day_ordered_window("location_id")
    rolling_cols = {}
    for days in window_days:
        rolling_cols[f"mean_{days}d"] = trailing_mean("day_level", window, days)
        rolling_cols[f"days_{days}d"] = trailing_count(window, days).cast("int")
    return compute_daily_means(readings).withColumns(rolling_cols)


def interpolate_gaps(readings: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Linearly interpolate daily means over gaps of up to `max_gap_days`, flagged as `filled`."""
    window = day_ordered_window("location_id")
    delta_cols = {
        "step": F.datediff(F.lead("day").over(window), "day"),
        "rise": F.lead("day_level").over(window) - F.col("day_level"),
    }
    step, offset = F.col("step"), F.col("offset")
    days_to_fill = F.when(step <= max_gap_days + 1, step - 1).otherwise(0)
    increment = F.when(offset > 0, F.col("rise") * offset / step).otherwise(0.0)
    return (
        compute_daily_means(readings)
        .withColumns(delta_cols)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), days_to_fill)))
        .select(
            "location_id",
            F.date_add("day", offset).alias("day"),
            (F.col("day_level") + increment).alias("day_level"),
            (offset > 0).alias("filled"),
        )
    )


def compute_yearly_compliance(readings: DataFrame) -> DataFrame:
    """Count the days (not readings) at or above each limit per station and year."""
    return (
        explode_to_days(compute_daily_mean_blocks(readings), "day_level")
        .groupBy("location_id", year_of("day"))
        .agg(
            F.count("*").alias("days_measured"),
            F.count_if(meets_threshold("day_level", TR_LIMIT)).alias("tr_days"),
            F.count_if(meets_threshold("day_level", WHO_LIMIT)).alias("who_days"),
            F.avg("day_level").alias("annual_mean"),
            F.max("day_level").alias("worst_level"),
        )
    )


def build_name_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station names. A rename can change a station's city.

    Each date uses its last loaded name. `valid_to` is the next period's start, or null if current.
    """
    window = day_ordered_window("location_id")
    named_readings = readings.filter(
        "location_id IS NOT NULL AND location_name IS NOT NULL"
    )
    blocks = aggregate_to_blocks(
        named_readings, ["location_id", "location_name"], "max(id)"
    )
    block_stats = blocks.groupBy("location_id", "block").agg(
        build_slot_array("max(days[{slot}])").alias("last_ids"),
        F.count("*").alias("names"),
        F.expr("min(array_compact(days)[0]) AS opening_id"),
    )
    return (
        explode_to_days(
            blocks.join(block_stats.hint("merge"), ["location_id", "block"]), "id"
        )
        # In a block with a single name, only the first day can start a period.
        .filter("id = if(names = 1, opening_id, last_ids[slot])")
        .withColumn("previous_name", F.lag("location_name").over(window))
        .filter("location_name IS DISTINCT FROM previous_name")
        .select(
            "location_id",
            F.col("day").alias("valid_from"),
            F.lead("day").over(window).alias("valid_to"),
            "location_name",
            city(),
        )
    )
