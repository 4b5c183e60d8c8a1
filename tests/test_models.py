"""Test regressions against NumPy, sketches against exact results, and models on held-out data."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazemill.functions.sql import DAILY_MEANS
from hazemill.models import faults, forecast, queries, sql, surface
from hazemill.models.regressions import fit_adjusted_trend
from hazemill.plans.queries import approx_active_sensors
from hazemill.plans.sql import EXACT_ACTIVE_SENSORS_SQL
from hazemill.schemas import STATIONS
from hazemill.sources.files import Folder
from hazemill.sources.tables import read_dataset
from hazemill.spatial.positions import station_positions
from hazemill.trends.queries import approx_city_percentiles
from hazemill.trends.sketches import (
    estimate_activity_by_period,
    build_activity_sketches,
)
from hazemill.trends.sql import SORTED_CITY_VALUES_SQL
from hazemill.trends.stations import compute_daily_means
from tests.support import (
    assert_same_rows,
    get_data_dir,
    connect_duckdb,
    make_df,
    make_readings_df,
    collect_tuples,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def make_readings_from_matrix(spark, levels, first_day="2022-01-01"):
    """Build readings from a station-by-day matrix, using each station's ID as its sensor ID."""
    start = datetime.fromisoformat(first_day)
    rows = [
        (station, station, "Van - Kale", float(level), str(start + timedelta(day)))
        for (station, day), level in np.ndenumerate(levels)
    ]
    return make_readings_df(spark, *rows)


def make_stations_df(spark, positions):
    return make_df(
        spark,
        [(n, "", "", "UTC", *coords) for n, coords in enumerate(positions)],
        STATIONS,
    )


def with_previous_level(predictions_df, readings):
    previous_df = compute_daily_means(readings).withColumn("day", F.date_add("day", 1))
    baseline_df = previous_df.join(
        compute_daily_means(readings), ["location_id", "day"], "left_semi"
    )
    baseline_df = baseline_df.filter("day >= DATE'2022-10-01'")
    joined_pdf = predictions_df.join(
        baseline_df, ["location_id", "day"], "full"
    ).toPandas()
    assert len(joined_pdf) >= 5000 and joined_pdf.notna().all(axis=None)
    return joined_pdf


def test_city_trends_match_numpy_least_squares(spark, data_dir):
    levels = connect_duckdb(data_dir).sql(sql.CITY_DAY_LEVELS_SQL).df()
    expected = []
    for city, city_pdf in levels.groupby("city", dropna=False):
        if len(city_pdf) >= 365:
            t = (city_pdf.day - datetime(2016, 1, 1)).dt.days.to_numpy() / 365.25
            design = np.column_stack(
                [t**0, t, np.sin(math.tau * t), np.cos(math.tau * t)]
            )
            (_, trend, *seasonal), [rss], *_ = np.linalg.lstsq(design, city_pdf.level)
            name = city if isinstance(city, str) else None
            expected.append(
                (name, len(t), trend, math.hypot(*seasonal), math.sqrt(rss / len(t)))
            )
    assert expected
    assert_same_rows(queries.city_trend_model(spark, data_dir), expected)


def test_adjusted_trend_matches_station_fixed_effects_fit(spark, data_dir):
    station_years = connect_duckdb(data_dir).sql(sql.STATION_YEAR_LEVELS_SQL).df()
    years = sorted(set(station_years.year) - {2016})
    dummies = [station_years.year == year for year in years]
    dummies += [
        station_years.location_id == station
        for station in set(station_years.location_id)
    ]
    effects = np.linalg.lstsq(
        np.column_stack(dummies).astype(float), np.log(station_years.level)
    )[0]
    indexes = {2016: 1.0, **dict(zip(years, np.exp(effects)))}
    expected = [
        (y, len(group), group.level.mean(), indexes[y])
        for y, group in station_years.groupby("year")
    ]
    assert_same_rows(queries.network_adjusted_trend(spark, data_dir), expected)


def test_adjusted_trend_includes_only_years_connected_to_base_year(spark):
    station_years = [
        (1, 2016, 10.0),
        (1, 2017, 20.0),
        (2, 2017, 90.0),
        (2, 2019, 45.0),
        (3, 2021, 5.0),
    ]
    readings = make_readings_df(
        spark, *[(n, n, "A", level, f"{y}-05-01") for n, y, level in station_years] * 5
    )
    expected = [(2016, 1, 10.0, 1.0), (2017, 2, 55.0, 2.0), (2019, 1, 45.0, 1.0)]
    assert_same_rows(fit_adjusted_trend(readings), expected)
    assert collect_tuples(fit_adjusted_trend(readings, base_year=2021)) == [
        (2021, 1, 5.0, 1.0)
    ]
    assert collect_tuples(fit_adjusted_trend(readings, base_year=2018)) == []


def test_forecasts_beat_persistence_baseline(spark, sample_dir):
    readings = read_dataset(spark, sample_dir, "readings")
    pdf = with_previous_level(queries.next_day_forecast(spark, sample_dir), readings)
    error, baseline_error = (
        np.linalg.norm(pdf[c] - pdf.actual) for c in ("forecast", "day_level")
    )
    assert pdf.forecast.between(0, 1000).all()
    assert error <= 0.9 * baseline_error


def test_risks_beat_constant_and_persistence_baselines(spark, sample_dir):
    readings = read_dataset(spark, sample_dir, "readings")
    pdf = with_previous_level(queries.exceedance_risk(spark, sample_dir), readings)
    labels = pdf.exceeded.astype(float)
    assert pdf.risk.between(0, 1).all()
    for baseline in (labels.mean(), (pdf.day_level >= 50).astype(float)):
        assert np.mean((pdf.risk - labels) ** 2) <= 0.75 * np.mean(
            (baseline - labels) ** 2
        )


def test_forecast_does_not_leak_same_day_or_future_data(spark, tmp_path):
    levels = np.random.default_rng(1).lognormal(3, 0.5, (6, 60))
    perturbed_levels = np.where(np.arange(60) >= 45, 500.0, levels)
    forecasts = [
        forecast.backtest_levels(
            make_readings_from_matrix(spark, matrix, "2022-09-01"), str(tmp_path)
        )
        .filter("day <= DATE'2022-10-16'")
        .drop("actual")
        for matrix in (levels, perturbed_levels)
    ]
    assert forecasts[0].count() == 6 * 16
    assert_same_rows(*forecasts)


@pytest.mark.parametrize("first_day", ["2022-09-11", "2022-10-11"])
def test_saved_models_predict_next_day_even_without_training_data(
    spark, tmp_path, first_day
):
    readings = make_readings_from_matrix(spark, np.full((2, 30), 10.0), first_day)
    paths = str(tmp_path / "level"), str(tmp_path / "risk")
    forecast.backtest_levels(readings, paths[0])
    forecast.backtest_risks(readings, paths[1])
    warnings = forecast.predict_next_day(readings, *paths).collect()
    assert [row.day for row in warnings] == [
        date.fromisoformat(first_day) + timedelta(30)
    ] * 2
    assert all(
        row.forecast == pytest.approx(10) and 0 <= row.risk < 0.2 for row in warnings
    )
    has_training_data = date.fromisoformat(first_day) < forecast.CUTOFF
    assert [forecast.LinearModel.load(spark, path).fitted for path in paths] == [
        has_training_data
    ] * 2


def test_warnings_track_latest_level_per_station(spark, sample_dir):
    warnings = queries.tomorrow_warnings(spark, sample_dir)
    levels = connect_duckdb(sample_dir).sql(f"FROM {DAILY_MEANS}")
    latest = levels.aggregate(
        "location_id, max(day) + 1, max_by(day_level, day)"
    ).fetchall()
    assert_same_rows(warnings.drop("forecast", "risk"), latest)
    actual = warnings.drop("day").toPandas()
    assert (actual.forecast / actual.last_level).between(0.5, 2).mean() >= 0.8
    assert actual.corr("spearman").last_level[["forecast", "risk"]].min() >= 0.7


def test_season_clusters_are_compact_and_converged(spark, sample_dir):
    monthly_levels = connect_duckdb(sample_dir).sql(sql.STATION_MONTH_LEVELS_SQL).df()
    profiles = monthly_levels.pivot(
        index="location_id", columns="month", values="level"
    ).dropna()
    profiles = profiles.div(profiles.mean(axis=1), axis=0)
    actual = (
        queries.station_season_clusters(spark, sample_dir)
        .orderBy("location_id")
        .toPandas()
    )
    assert list(actual.location_id) == list(profiles.index)
    assert set(actual.cluster) == {0, 1, 2, 3}
    centroids = profiles.groupby(actual.cluster.to_numpy()).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert actual.distance.to_numpy() == pytest.approx(
        distances[actual.index, actual.cluster]
    )
    assert np.mean(distances.argmin(axis=1) == actual.cluster) >= 0.98
    assert np.sum(actual.distance**2) <= 0.5 * np.sum(
        (profiles - profiles.mean()).to_numpy() ** 2
    )


def test_injected_faults_rank_first_with_correct_symptom(spark, any_size):
    rng, days = np.random.default_rng(2), 200
    weather = np.cumsum(rng.normal(0, 0.08, (4, days)), axis=1).repeat(10, axis=0)
    levels = np.exp(
        rng.normal(3, 0.3, (40, 1)) + weather + rng.normal(0, 0.04, (40, days))
    )
    levels[3] *= np.exp(np.linspace(0, 0.8, days))
    levels[14] *= np.exp(rng.normal(0, 0.4, days))
    levels[25, 100:140] = 21.5
    levels[36, ::5] = -999.0
    positions = [(40.1 + 0.3 * (n // 10), 30.1 + 0.001 * n) for n in range(40)]
    ranked = faults.compute_fault_scores(
        make_readings_from_matrix(spark, levels), make_stations_df(spark, positions)
    ).collect()
    injected_faults = {3: "drift", 14: "noise", 25: "stuck_share", 36: "invalid_share"}
    assert {row.sensor_id: row.main_symptom for row in ranked[:4]} == injected_faults
    assert [row.main_symptom for row in ranked[4:]] == [None] * 36
    assert next(row.drift for row in ranked if row.sensor_id == 3) == pytest.approx(
        0.8, abs=0.1
    )


def test_dead_and_intermittent_sensors_rank_first_and_network_outage_is_ignored(spark):
    rng = np.random.default_rng(4)
    levels = np.exp(
        3 + np.cumsum(rng.normal(0, 0.08, 200)) + rng.normal(0, 0.04, (20, 200))
    )
    readings = make_readings_from_matrix(spark, levels).filter("""month(timestamp) <> 3
        AND NOT (sensor_id = 4 AND dayofyear(timestamp) > 150)
        AND NOT (sensor_id = 9 AND dayofyear(timestamp) % 10 IN (3, 4, 5, 6))
        AND NOT (sensor_id = 13 AND dayofyear(timestamp) < 120)""")
    ranked = faults.compute_fault_scores(
        readings, make_stations_df(spark, [(40.1, 30.1)] * 20)
    ).collect()
    dead, intermittent, *healthy = ranked
    assert (dead.sensor_id, dead.main_symptom, dead.silent_days) == (
        4,
        "silent_days",
        50,
    )
    assert (intermittent.sensor_id, intermittent.main_symptom) == (9, "missed_share")
    assert intermittent.missed_share == pytest.approx(68 / 169)
    assert {(row.main_symptom, row.missed_share) for row in healthy} == {(None, 0)}


def test_surface_covers_held_out_cells_and_beats_daily_mean_baseline(spark, tmp_path):
    data_dir = get_data_dir("sf0.1")
    readings, stations = (
        read_dataset(spark, data_dir, name) for name in ("readings", "stations")
    )
    cell_exprs = [
        "floor(latitude * 4) / 4 AS cell_lat",
        "floor(longitude * 4) / 4 AS cell_lon",
    ]
    positions = station_positions(stations).selectExpr("*", *cell_exprs)
    positions = positions.selectExpr(
        "*", "pmod(xxhash64(cell_lat, cell_lon), 10) = 0 AS held_out"
    )
    train_stations = positions.filter("NOT held_out").withColumnRenamed(
        "location_id", "id"
    )
    surface_df = surface.interpolate_surface(readings, train_stations, str(tmp_path))
    levels = (
        compute_daily_means(readings)
        .join(positions, "location_id")
        .selectExpr("*", "ln(day_level) AS y")
    )
    baseline_df = (
        levels.filter("NOT held_out").groupBy("day").avg("y").toDF("day", "flat")
    )
    cell_coverage, interval_coverage, rmse, baseline_rmse = (
        levels.filter("held_out")
        .join(baseline_df, "day")
        .join(surface_df, ["cell_lat", "cell_lon", "day"], "left")
        .selectExpr(
            "count(estimate) / count(*)",
            "avg(int(day_level BETWEEN low AND high))",
            "sqrt(avg(pow(y - ln(estimate), 2)))",
            "sqrt(avg(pow(y - flat, 2)))",
        )
        .first()
    )
    assert cell_coverage > 0.999
    assert interval_coverage == pytest.approx(0.9, abs=0.05)
    assert rmse < baseline_rmse


def test_surface_recovers_latent_field_across_antimeridian(spark, tmp_path):
    rng = np.random.default_rng(3)
    corners = np.array(
        [(row / 4, 178.5 + col / 4) for row in range(-6, 6) for col in range(12)]
    )
    km = 111.2 * np.linalg.norm(corners[:, None] - corners, axis=2)
    covariance = 0.3 * np.exp(-km / 80) + 0.02 * np.eye(len(km))
    field = 3 + np.linalg.cholesky(covariance) @ rng.normal(size=(len(km), 80))
    corners[:, 1] = (corners[:, 1] + 180) % 360 - 180
    has_station = rng.random(len(km)) < 0.7
    readings = make_readings_from_matrix(spark, np.exp(field[has_station])).filter(
        "id % 7 <> 0"
    )
    stations = make_stations_df(spark, (corners[has_station] + 0.125).tolist())

    predictions = {
        row[:3]: row[3:]
        for row in collect_tuples(
            surface.interpolate_surface(readings, stations, str(tmp_path))
        )
    }
    dates = [date(2022, 1, 1) + timedelta(n) for n in range(80)]
    ground_truth = {
        (*corners[cell], dates[day]): level
        for (cell, day), level in np.ndenumerate(field)
    }
    predicted_keys = [key for key in ground_truth if key in predictions]
    unmeasured_count = len(ground_truth) - readings.count()
    assert 0.98 * unmeasured_count <= len(predicted_keys) <= unmeasured_count
    y_true = np.array([ground_truth[key] for key in predicted_keys])
    y_pred, low, high = np.log([predictions[key] for key in predicted_keys]).T
    assert np.std(y_pred - y_true) < 0.7 * np.std(y_true)
    assert np.mean((low <= y_true) & (y_true <= high)) == pytest.approx(0.9, abs=0.03)
    variogram = Folder(spark, str(tmp_path)).read_json("variogram.json")
    semivariance = variogram["nugget"] - variogram["sill"] * math.expm1(
        -30 / variogram["range_km"]
    )
    assert semivariance == pytest.approx(0.02 - 0.3 * math.expm1(-30 / 80), rel=0.1)


def test_variogram_includes_every_station_in_dense_cell(spark, any_size, tmp_path):
    isolated = [(40.1, 30.35), (39.35, 30.1), (40.1, 29.35)]
    colocated = [(40.1, 30.1)] * 8
    offsets = 1 + np.arange(len(colocated)) ** 2 / 100
    log_levels = 3 + np.concatenate([np.zeros(len(isolated)), offsets])
    readings = make_readings_from_matrix(spark, np.exp(np.tile(log_levels[:, None], 4)))
    surface.interpolate_surface(
        readings, make_stations_df(spark, isolated + colocated), str(tmp_path)
    )
    variogram = Folder(spark, str(tmp_path)).read_json("variogram.json")
    assert variogram["nugget"] + variogram["sill"] == pytest.approx(
        np.mean(offsets**2) / 2, rel=1e-4
    )


def test_approximate_percentiles_are_within_rank_error_bound(spark, data_dir):
    city_values = dict(connect_duckdb(data_dir).sql(SORTED_CITY_VALUES_SQL).fetchall())
    actual = collect_tuples(approx_city_percentiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        city: len(v) for city, v in city_values.items()
    }
    for city, n, *estimates in actual:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = math.floor((q - 0.002) * n), math.ceil((q + 0.002) * n) + 1
            low, high = (city_values[city][min(max(rank, 1), n) - 1] for rank in ranks)
            assert low <= estimate <= high


def test_approximate_activity_is_within_five_percent(spark, data_dir):
    exact = {
        row[0]: row[1:]
        for row in connect_duckdb(data_dir).sql(EXACT_ACTIVE_SENSORS_SQL).fetchall()
    }
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(approx_active_sensors(spark, data_dir))
    }
    assert actual.keys() == exact.keys()
    for period, (sample_count, *distinct_counts) in exact.items():
        assert actual[period][0] == sample_count
        assert actual[period][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_sketches_count_distinct_sensors_across_months_at_high_cardinality(spark):
    readings = spark.range(900_000).selectExpr(
        "id % 400000 AS sensor_id",
        "id AS location_id",
        "10D AS value",
        "make_timestamp_ntz(2022, 1 + id div 300000, 1, 0, 0, 0) AS timestamp",
    )
    year_row = (
        estimate_activity_by_period(build_activity_sketches(readings))
        .filter("period = '2022'")
        .first()
    )
    assert year_row.active_sensors == pytest.approx(400_000, rel=0.03)
    assert year_row.exceeding_stations == 0


@pytest.mark.parametrize(
    "query",
    [
        queries.next_day_forecast,
        queries.exceedance_risk,
        queries.station_season_clusters,
        queries.city_trend_model,
        queries.network_adjusted_trend,
        queries.sensor_fault_scores,
        queries.pollution_surface,
        approx_city_percentiles,
        approx_active_sensors,
    ],
)
def test_model_output_is_finite_on_edge_cases_and_empty_on_empty_input(
    spark, awkward_dir, empty_dir, query
):
    rows = collect_tuples(query(spark, awkward_dir))
    assert rows and all(
        math.isfinite(v) for row in rows for v in row if isinstance(v, float)
    )
    assert collect_tuples(query(spark, empty_dir)) == []
