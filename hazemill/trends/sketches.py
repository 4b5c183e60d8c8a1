"""Approximate aggregations using mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemill.functions.names import city
from hazemill.functions.times import month_of
from hazemill.functions.values import is_below_cap, sum_aggs
from hazemill.standards import TR_LIMIT

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# Distinct counts use 2^14 HyperLogLog buckets, for a standard error of 0.8 percent.
SKETCH_BITS = 14


def estimate_city_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate each city's median, 90th and 99th percentiles over its full history."""
    percentiles = F.percentile_approx("value", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        readings.filter(is_below_cap() & (F.col("value") != 0))
        .groupBy(city())
        .agg(F.count("*").alias("sample_count"), percentiles.alias("q"))
        .selectExpr("city", "sample_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def build_activity_sketches(readings: DataFrame) -> DataFrame:
    """Build monthly HyperLogLog sketches of active sensors and stations with exceedances."""
    exceeding_station_id = F.when(F.col("value") >= TR_LIMIT, F.col("location_id"))
    return (
        readings.filter(is_below_cap() & F.isnotnull("timestamp"))
        .groupBy(month_of())
        .agg(
            F.count("*").alias("sample_count"),
            F.hll_sketch_agg("sensor_id", SKETCH_BITS).alias("sensors"),
            F.hll_sketch_agg(exceeding_station_id, SKETCH_BITS).alias("stations"),
        )
    )


def estimate_activity_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct counts by month, year and overall (`all`)."""

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(column))

    month_start = F.col("month").cast("string")
    periods = [month_start.substr(1, 7), month_start.substr(1, 4), F.lit("all")]
    return (
        sketches.withColumn("period", F.explode(F.array(*periods)))
        .groupBy("period")
        .agg(
            *sum_aggs("sample_count"),
            estimate_distinct("sensors").alias("active_sensors"),
            estimate_distinct("stations").alias("exceeding_stations"),
        )
    )
