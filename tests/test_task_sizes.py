"""Tests that task counts scale to keep task sizes bounded and that jobs avoid unnecessary shuffles."""

import re
from itertools import pairwise

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hazemill.models import faults, forecast, regressions, surface
from hazemill.operators.series import daily_series
from hazemill.operators.skew import BloomFilter, salted_join
from hazemill.plans import maintain, screening
from hazemill.quality.sensor_health import find_stuck_runs
from hazemill.reports.alerts import replay_alerts
from hazemill.schemas import CLEAN_ROWS, STATIONS
from hazemill.scratch import materialize
from hazemill.session import temporary_conf
from hazemill.sources.fact_table import FactTable
from hazemill.spatial.neighbours import compute_idw_estimates
from hazemill.trends import stations
from tests.support import (
    assert_same_rows,
    parse_ts,
    make_daily_rows,
    make_df,
    get_query_plan,
    make_readings_df,
)

TASKS = 40


@pytest.fixture
def readings(spark):
    """Yield 800 readings from four stations, with the session set to 20 rows per task."""
    values = [10.0 + day % 50 for day in range(200)]
    rows = [
        row
        for station in range(4)
        for row in make_daily_rows(values, "2022-06-01", station)
    ]
    with temporary_conf(spark, {"spark.hazemill.rowsPerTask": str(len(rows) // TASKS)}):
        yield make_readings_df(spark, *rows)


@pytest.fixture
def catalog(spark):
    return make_df(
        spark, [(n, "", "", "UTC", 40.1 + n / 100, 30.1) for n in range(4)], STATIONS
    )


@pytest.fixture
def table(spark, readings, tmp_path):
    fact_table = FactTable(spark, str(tmp_path / "readings"))
    fact_table.replace(readings)
    return fact_table


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame subsequently written as Parquet."""
    written_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: written_dfs.append(args[0]._df) or original_write(*args),
    )
    return written_dfs


def spy_on_join_sizes(monkeypatch, module):
    """Record the left-side row count of each subsequent `balanced_join` call in `module`."""
    left_row_counts = []
    original_join = module.balanced_join
    monkeypatch.setattr(
        module,
        "balanced_join",
        lambda *args: left_row_counts.append(args[0].count()) or original_join(*args),
    )
    return left_row_counts


def max_fixed_shuffle_partitions(df, *keys):
    """Return the largest partition count among shuffles on `keys` that AQE cannot coalesce, or 0."""
    keys_pattern = "".join(rf"{key}#\w+, " for key in keys)
    partition_counts = re.findall(
        rf"hashpartitioning\({keys_pattern}(\d+)\), REPARTITION_BY_NUM",
        get_query_plan(df),
    )
    return max(map(int, partition_counts), default=0)


def test_bloom_filter_split_has_no_false_negatives_and_preserves_rows(spark, any_size):
    candidates_df, unmatched_df = BloomFilter(spark.range(0, 5000, 10)).split(
        spark.range(5000)
    )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert_same_rows(candidates_df.union(unmatched_df), spark.range(5000))


def test_deduplication_counts_hot_key_duplicates_and_keeps_null_key_rows(
    spark, any_size
):
    rows = [(1, 1, "Van", float(n), "2022-01-01") for n in range(30)]
    rows += [(2, 1, "Van", 5.0, "2022-01-01")] * 2 + [
        (None, 1, "Van", 5.0, "2022-01-01")
    ] * 20
    rows += [(3, 1, "Van", 5.0, None)] * 2
    deduplicated_df = maintain.deduplicate_readings(
        make_readings_df(spark, *rows)
    ).select("id", "copies", "conflicting")
    null_key_rows = [(n, 1, False) for n in range(33, 55)]
    assert_same_rows(deduplicated_df, [(30, 30, True), (32, 2, False), *null_key_rows])


def test_upsert_joins_only_rows_that_may_match_the_batch(spark, table, monkeypatch):
    join_sizes = spy_on_join_sizes(monkeypatch, maintain)
    batch_df = make_df(spark, [(1, 1, "Van", parse_ts("2022-07-01"), 99.0)], CLEAN_ROWS)
    merged_df = maintain.upsert_readings(spark, batch_df, table.path).rows
    assert_same_rows(
        merged_df.groupBy("action").count(), [("kept", 799), ("updated", 1)]
    )
    assert max(join_sizes) < 10


def test_screening_joins_only_rejection_candidates(spark, monkeypatch):
    join_sizes = spy_on_join_sizes(monkeypatch, screening)
    values = [7.0] * 5 + [500.0] + [10.0 + day % 9 for day in range(200)]
    screened_df = screening.with_verdict(
        make_readings_df(spark, *make_daily_rows(values))
    )
    expected = [("accepted", 200), ("spike", 1), ("stuck", 5)]
    assert_same_rows(screened_df.groupBy("verdict").count(), expected)
    assert max(join_sizes) < 20


def test_compaction_shuffles_readings_once(spark, table, written, tmp_path):
    result = maintain.compact_readings(spark, table.path, str(tmp_path / "compacted"))
    assert result.counts["rows_kept"] == 800
    assert sum(get_query_plan(df).count(") Exchange\n") for df in written) == 1


def test_yearly_compliance_builds_blocks_with_bounded_task_size(readings):
    assert (
        max_fixed_shuffle_partitions(
            stations.compute_yearly_compliance(readings), "location_id", "block"
        )
        >= TASKS
    )


def test_fault_symptoms_materialize_blocks_instead_of_daily_rows(
    readings, catalog, written
):
    symptoms_df = faults.compute_symptoms(readings, catalog)
    assert [row.day_count for row in symptoms_df.collect()] == [200] * 4
    assert written and all("block" in df.columns for df in written)


def test_gap_interpolation_has_bounded_task_size(readings):
    assert (
        max_fixed_shuffle_partitions(stations.interpolate_gaps(readings), "location_id")
        >= TASKS
    )


def test_warning_models_do_not_materialize_derivable_features(
    readings, written, tmp_path
):
    model_paths = str(tmp_path / "level"), str(tmp_path / "risk")
    forecast.fit_warning_models(readings, *model_paths)
    assert set(written[0].columns) & set(forecast.FEATURES) == {
        "week",
        "month",
        "lifetime",
    }
    assert (
        max_fixed_shuffle_partitions(
            forecast.predict_next_day(readings, *model_paths), "location_id"
        )
        >= TASKS
    )


def test_stuck_run_detection_has_bounded_task_size(readings):
    runs_df = find_stuck_runs(readings)
    assert (
        min(
            max_fixed_shuffle_partitions(runs_df, "sensor_id", "block"),
            max_fixed_shuffle_partitions(runs_df, "sensor_id"),
        )
        >= TASKS
    )


def test_neighbours_are_paired_only_after_the_last_shuffle(readings, catalog):
    estimates_df = compute_idw_estimates(readings, catalog)
    assert (
        get_query_plan(estimates_df).partition("Exchange")[0].count("HashAggregate")
        == 2
    )
    assert max_fixed_shuffle_partitions(estimates_df, "district", "lane") >= TASKS
    assert_same_rows(estimates_df.groupBy("neighbour_count").count(), [(3, 800)])


def test_risk_backtest_builds_features_with_bounded_task_size(
    readings, written, tmp_path
):
    forecast.backtest_risks(readings, str(tmp_path))
    assert max_fixed_shuffle_partitions(written[0], "location_id") >= TASKS


def test_scan_before_large_shuffle_has_bounded_task_size(spark, readings):
    materialized_df = materialize(readings.repartition(TASKS)).withColumn(
        "scan", F.spark_partition_id()
    )
    with temporary_conf(spark, {"spark.hazemill.rowsPerTask": "3"}):
        series_df = daily_series(
            materialized_df, ["location_id"], "max(struct(value, scan))", "reading"
        )
    daily_rows = series_df.select("location_id", "day", "reading.*").collect()
    assert len({row.scan for row in daily_rows}) >= TASKS
    assert_same_rows(
        stations.compute_daily_means(readings), [row[:3] for row in daily_rows]
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_risk_model_training_has_bounded_task_size(readings, monkeypatch):
    training_df = forecast.build_forecast_features(readings).filter(
        "actual IS NOT NULL"
    )
    materialized_df = materialize(training_df.repartition(TASKS))
    baseline_model = forecast.fit_risk_model(materialized_df.coalesce(1))
    partition_counts = []
    original_fit = LogisticRegression.fit
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *args: partition_counts.append(args[1].rdd.getNumPartitions())
        or original_fit(*args),
    )
    distributed_model = forecast.fit_risk_model(materialized_df)
    assert min(partition_counts) >= TASKS
    assert distributed_model.intercept == pytest.approx(baseline_model.intercept)
    assert distributed_model.weights == pytest.approx(baseline_model.weights)


def test_level_backtest_builds_features_with_bounded_task_size(
    readings, written, tmp_path
):
    forecast.backtest_levels(readings, str(tmp_path))
    assert max_fixed_shuffle_partitions(written[0], "location_id") >= TASKS


def test_rolling_means_have_bounded_task_size(readings):
    assert (
        max_fixed_shuffle_partitions(
            stations.compute_rolling_means(readings), "location_id"
        )
        >= TASKS
    )


def test_sensor_calibration_has_bounded_task_size(readings):
    assert (
        max_fixed_shuffle_partitions(
            regressions.fit_sensor_calibrations(readings), "location_id", "sensor_id"
        )
        >= TASKS
    )


def test_surface_interpolation_builds_blocks_with_bounded_task_size(
    readings, catalog, written, tmp_path
):
    surface.interpolate_surface(readings, catalog, str(tmp_path))
    assert max_fixed_shuffle_partitions(written[0], "location_id", "block") >= TASKS


def test_surface_pairing_and_gridding_have_bounded_task_size(
    spark, readings, catalog, written, tmp_path, monkeypatch
):
    pair_dfs = []
    original_station_pairs = surface._station_pairs
    monkeypatch.setattr(
        surface,
        "_station_pairs",
        lambda *args: pair_dfs.append(original_station_pairs(*args)) or pair_dfs[0],
    )
    with temporary_conf(spark, {"spark.hazemill.rowsPerTask": "10"}):
        surface_df = surface.interpolate_surface(readings, catalog, str(tmp_path))
    assert max_fixed_shuffle_partitions(written[1], "row", "col", "block") >= TASKS
    assert (
        min(
            max_fixed_shuffle_partitions(pair_dfs[0], "row", "col", "block"),
            max_fixed_shuffle_partitions(pair_dfs[0], "page"),
        )
        >= TASKS
    )
    assert max_fixed_shuffle_partitions(surface_df, "region", "block") >= TASKS


def test_stations_are_paired_across_page_boundaries(spark, any_size, monkeypatch):
    monkeypatch.setattr(surface, "_PAGE_STATIONS", 4)
    levels_df = spark.range(31).selectExpr(
        "id AS location_id",
        "0L AS row",
        "id DIV 30 AS col",
        "0 AS block",
        *[f"double(id) AS {axis}" for axis in surface.AXES],
        "array(float(id)) AS days",
    )
    dense_cell_df = levels_df.filter("col = 0").orderBy(
        F.xxhash64("location_id", "block")
    )
    ordered_ids = [float(row.location_id) for row in dense_cell_df.collect()]
    expected = [(*pair, 1 / 29) for pair in pairwise(ordered_ids)] + [
        (n, 30.0, 1 / 30) for n in ordered_ids
    ]
    pairs_df = surface._station_pairs(levels_df, surface._Grid(0.25))
    assert_same_rows(
        pairs_df.selectExpr("one.days[0]", "other.days[0]", "weight"), expected
    )


def test_salted_join_uses_requested_partition_count(spark, any_size):
    left_df = spark.range(100).selectExpr("id % 3 AS key", "id")
    right_df = spark.range(40).selectExpr("id % 2 AS key", "id AS other")
    joined_df = salted_join(left_df, right_df, ["key"], "left", tasks=TASKS)
    assert joined_df.rdd.getNumPartitions() == TASKS
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))


def test_alert_replay_has_bounded_task_size(readings):
    history_df = replay_alerts(readings)
    assert (
        min(
            max_fixed_shuffle_partitions(history_df, "city", "day"),
            max_fixed_shuffle_partitions(history_df, "city"),
        )
        >= TASKS
    )
