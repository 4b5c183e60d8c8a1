"""Time series queries that run against a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.sources.tables import read_dataset
from hazemill.trends import cities, sketches, stations


def station_rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily series with trailing 7-day and 30-day means."""
    return stations.compute_rolling_means(read_dataset(spark, data_dir, "readings"))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily series with gaps of up to three days interpolated."""
    return stations.interpolate_gaps(read_dataset(spark, data_dir, "readings"))


def station_year_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days at or above the national and WHO limits per station and year."""
    return stations.compute_yearly_compliance(read_dataset(spark, data_dir, "readings"))


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's name history with validity dates."""
    return stations.build_name_history(read_dataset(spark, data_dir, "readings"))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's runs of three or more consecutive days at or above the national limit."""
    return cities.find_episodes(read_dataset(spark, data_dir, "readings"))


def city_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's annual means for 2016 and 2022."""
    return cities.compare_yearly_means(read_dataset(spark, data_dir, "readings"))


def monthly_city_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by monthly mean and include their rank from the previous month."""
    return cities.rank_cities_by_month(read_dataset(spark, data_dir, "readings"))


def city_seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's median, 90th percentile and exceedance rate by month of the year."""
    return cities.compute_seasonal_profile(read_dataset(spark, data_dir, "readings"))


def approx_city_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's median, 90th and 99th percentiles."""
    return sketches.estimate_city_percentiles(read_dataset(spark, data_dir, "readings"))
