"""Least-squares models: city trends, sensor calibration and the network-adjusted trend."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from hazemill.functions.names import city
from hazemill.functions.times import year_of
from hazemill.functions.values import is_plausible
from hazemill.operators.regression import fit_least_squares
from hazemill.operators.series import (
    daily_series,
    slot_totals,
    aggregate_to_blocks,
    explode_to_days,
)
from hazemill.operators.skew import balanced_join, estimate_task_count
from hazemill.scratch import checkpoint, materialize
from hazemill.standards import (
    DAYS_PER_YEAR,
    FLAT_RANGE_TOLERANCE,
    MIN_SAMPLES,
    TREND_YEARS,
)
from hazemill.trends.stations import filter_station_readings


def fit_city_trends(readings: DataFrame, min_days: int = 365) -> DataFrame:
    """Fit a linear trend plus an annual harmonic to each city's daily means."""
    elapsed_years = (
        F.datediff("day", F.expr(f"DATE'{TREND_YEARS[0]}-01-01'")) / DAYS_PER_YEAR
    )
    terms = {
        "t": elapsed_years,
        "sine": F.sin(elapsed_years * math.tau),
        "cosine": F.cos(elapsed_years * math.tau),
    }
    valid_readings = readings.filter(is_plausible()).withColumn("city", city())
    daily_means = daily_series(
        valid_readings, ["city"], "avg(value)", "level"
    ).withColumns(terms)
    return (
        fit_least_squares(daily_means, ["city"], "level", ["t", "sine", "cosine"])
        .filter(F.col("row_count") >= min_days)
        .selectExpr(
            "city",
            "row_count AS day_count",
            "slope_t AS trend_per_year",
            "hypot(slope_sine, slope_cosine) AS seasonal_amplitude",
            "rmse",
        )
    )


def fit_sensor_calibrations(readings: DataFrame, min_days: int = 30) -> DataFrame:
    """Fit a linear calibration of each sensor's daily means against its station's other sensors.

    The leave-one-out mean is derived by subtracting the sensor's value from the station total,
    which avoids a self-join at stations with many sensors.
    """
    sensor_keys = ["location_id", "sensor_id"]
    station_block_keys = ["location_id", "block"]
    valid_readings = filter_station_readings(readings).filter("sensor_id IS NOT NULL")
    num_partitions = estimate_task_count(readings)
    blocks = materialize(
        aggregate_to_blocks(valid_readings, sensor_keys, "avg(value)", num_partitions)
    )
    by_station = blocks.repartition(num_partitions, *station_block_keys).groupBy(
        *station_block_keys
    )
    totals = checkpoint(
        by_station.agg(*slot_totals()).filter(F.array_max("counts") > 1)
    )
    with_peer_means = (
        explode_to_days(
            balanced_join(blocks, totals, station_block_keys).repartition(
                num_partitions, *sensor_keys
            ),
            "x",
        )
        .filter("counts[slot] > 1")
        .selectExpr(*sensor_keys, "x", "(totals[slot] - x) / (counts[slot] - 1) AS y")
    )
    value_range = (F.max("x") - F.min("x")).alias("span")
    return (
        fit_least_squares(with_peer_means, sensor_keys, "y", ["x"], value_range)
        .filter(
            (F.col("row_count") >= min_days) & (F.col("span") >= FLAT_RANGE_TOLERANCE)
        )
        .selectExpr(
            "location_id",
            "sensor_id",
            "row_count AS day_count",
            "slope_x AS slope",
            "intercept",
            "rmse",
        )
    )


def fit_adjusted_trend(
    readings: DataFrame, base_year: int = TREND_YEARS[0], min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Estimate a yearly index (1 in `base_year`), adjusted for stations opening and closing.

    The fixed-effects model is ln(yearly mean) = station effect + year effect. Demeaning by station
    removes the station effects exactly, leaving one normal equation per year. Spark aggregates
    these over all stations, and the resulting system is small enough to solve on the driver.
    """
    station_window = Window.partitionBy("location_id")
    equations = checkpoint(
        filter_station_readings(readings)
        .groupBy("location_id", year_of())
        .agg(F.avg("value").alias("level"), F.count("*").alias("samples"))
        .filter(F.col("samples") >= min_samples)
        .select(
            "year",
            "level",
            (F.ln("level") - F.avg(F.ln("level")).over(station_window)).alias(
                "centred"
            ),
            F.collect_list("year").over(station_window).alias("years"),
        )
        .withColumn("other_year", F.explode("years"))
        .groupBy("year", "other_year")
        .agg(
            F.count("*").alias("station_count"),
            F.avg("level").alias("raw_mean"),
            F.sum("centred").alias("centred"),
            F.sum(1 / F.size("years")).alias("overlap"),
        )
    )
    index_by_year = _solve_year_indexes(equations.collect(), base_year)
    index_map = F.create_map(
        *[F.lit(item) for entry in index_by_year.items() for item in entry]
    )
    return (
        equations.filter(
            (F.col("year") == F.col("other_year")) & F.col("year").isin(*index_by_year)
        )
        .select(
            "year",
            "station_count",
            "raw_mean",
            index_map[F.col("year")].alias("adjusted_index"),
        )
        .orderBy("year")
    )


def _solve_year_indexes(equations: Sequence[Row], base_year: int) -> dict[int, float]:
    """Solve for the index of each year connected to the base year through shared stations."""
    years = [base_year]
    while new_years := {row.other_year for row in equations if row.year in years} - set(
        years
    ):
        years.extend(sorted(new_years))
    position_by_year = {year: position for position, year in enumerate(years)}
    matrix = np.zeros((len(years), len(years)))
    rhs = np.zeros(len(years))
    for row in equations:
        if row.year in position_by_year:
            i = position_by_year[row.year]
            j = position_by_year[row.other_year]
            matrix[i, j] = (row.station_count if i == j else 0) - row.overlap
            if i == j:
                rhs[i] = row.centred
    effects = [0.0, *np.linalg.solve(matrix[1:, 1:], rhs[1:])]
    return {year: math.exp(effect) for year, effect in zip(years, effects)}
