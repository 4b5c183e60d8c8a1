"""Entry points that run each model on a data directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from hazemill.models import clusters, faults, forecast, regressions, surface
from hazemill.scratch import new_scratch_path
from hazemill.sources.tables import read_dataset


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's level one day ahead on held-out dates."""
    readings = read_dataset(spark, data_dir, "readings")
    return forecast.backtest_levels(readings, new_scratch_path(spark, "level-model"))


def exceedance_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next-day probability of reaching the national limit on held-out dates."""
    readings = read_dataset(spark, data_dir, "readings")
    return forecast.backtest_risks(readings, new_scratch_path(spark, "risk-model"))


def tomorrow_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save both models, then predict the day after each station's latest measurement."""
    readings = read_dataset(spark, data_dir, "readings")
    model_paths = new_scratch_path(spark, "level-model"), new_scratch_path(
        spark, "risk-model"
    )
    forecast.fit_warning_models(readings, *model_paths)
    return forecast.predict_next_day(readings, *model_paths)


def station_season_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their seasonal pollution profile."""
    return clusters.cluster_by_seasonality(read_dataset(spark, data_dir, "readings"))


def city_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's long-term trend, controlling for seasonality."""
    return regressions.fit_city_trends(read_dataset(spark, data_dir, "readings"))


def sensor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear calibration for each sensor against the other sensors at its station."""
    return regressions.fit_sensor_calibrations(
        read_dataset(spark, data_dir, "readings")
    )


def network_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly trend, adjusted for stations opening and closing."""
    return regressions.fit_adjusted_trend(read_dataset(spark, data_dir, "readings"))


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sensors by signs of drift, noise or failure."""
    readings = read_dataset(spark, data_dir, "readings")
    return faults.compute_fault_scores(
        readings, read_dataset(spark, data_dir, "stations")
    )


def pollution_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily levels, with prediction intervals, for unmeasured grid cells."""
    readings = read_dataset(spark, data_dir, "readings")
    stations = read_dataset(spark, data_dir, "stations")
    return surface.interpolate_surface(
        readings, stations, new_scratch_path(spark, "variogram")
    )
