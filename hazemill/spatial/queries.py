"""Run the spatial analyses on a data folder with their default settings."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.sources.tables import read_dataset
from hazemill.spatial import neighbours, networks, positions


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours within 25 km, as fallbacks during an outage."""
    return neighbours.find_nearest_stations(read_dataset(spark, data_dir, "stations"))


def station_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into contiguous urban networks by position alone."""
    return networks.find_station_networks(read_dataset(spark, data_dir, "stations"))


def pollution_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readings by month on a quarter-degree grid."""
    readings = read_dataset(spark, data_dir, "readings")
    return positions.monthly_grid(readings, read_dataset(spark, data_dir, "stations"))


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the daily means of stations within 5 km of each other."""
    readings = read_dataset(spark, data_dir, "readings")
    return neighbours.compute_neighbour_correlations(
        readings, read_dataset(spark, data_dir, "stations")
    )


def neighbour_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's daily mean from its neighbours to help identify local pollution."""
    readings = read_dataset(spark, data_dir, "readings")
    return neighbours.compute_idw_estimates(
        readings, read_dataset(spark, data_dir, "stations")
    )


def regional_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pollution episodes across nearby stations and consecutive days."""
    readings = read_dataset(spark, data_dir, "readings")
    return networks.find_regional_episodes(
        readings, read_dataset(spark, data_dir, "stations")
    )
