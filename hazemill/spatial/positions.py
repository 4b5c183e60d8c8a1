"""Station positions and readings aggregated by grid cell."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.functions.geo import grid_index
from hazemill.functions.times import month_of
from hazemill.functions.values import (
    is_below_cap,
    combined_mean,
    partial_summary_aggs,
    sum_aggs,
)
from hazemill.scratch import checkpoint

CELL_DEGREES = 0.25


def station_positions(stations: DataFrame) -> DataFrame:
    """Deduplicate the catalog to the smallest valid (latitude, longitude) per `location_id`."""
    return checkpoint(
        stations.filter(
            "id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180"
        )
        .groupBy(F.col("id").alias("location_id"))
        .agg(F.min(F.struct("latitude", "longitude")).alias("position"))
        .select("location_id", "position.*")
    )


def station_nodes(stations: DataFrame) -> DataFrame:
    """Return station positions keyed by `node`, as the proximity operators expect."""
    return station_positions(stations).withColumnRenamed("location_id", "node")


def monthly_grid(
    readings: DataFrame, stations: DataFrame, cell_degrees: float = CELL_DEGREES
) -> DataFrame:
    """Compute the mean and the station, sample and exceedance counts per month and grid cell.

    Cells are identified by their south-west corner. Readings are pre-aggregated by station and
    month before the join with positions.
    """
    station_months = (
        readings.filter(is_below_cap() & F.isnotnull("timestamp"))
        .groupBy("location_id", month_of())
        .agg(*partial_summary_aggs())
    )
    return (
        station_months.join(station_positions(stations), "location_id")
        .groupBy(
            (grid_index("latitude", cell_degrees) * cell_degrees).alias("cell_lat"),
            (grid_index("longitude", cell_degrees) * cell_degrees).alias("cell_lon"),
            "month",
        )
        .agg(
            F.count("*").alias("station_count"),
            *sum_aggs("sample_count"),
            combined_mean().alias("avg_pm10"),
            *sum_aggs("tr_exceed_count"),
        )
    )
