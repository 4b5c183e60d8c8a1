"""Test data quality checks for crawls, feeds and readings on small, hand-verifiable inputs."""

import math
from datetime import date

from hazemill import schemas
from hazemill.ingest.crawl import summarize_request_outcomes
from hazemill.quality import consistency, sensor_health
from hazemill.sources.responses import parse_responses
from tests.support import (
    assert_same_rows,
    parse_ts,
    make_daily_rows,
    make_df,
    make_readings_df,
)


def test_crawl_health_distinguishes_recovered_from_failed_requests(spark):
    def make_responses_df(schema, *responses):
        rows = [
            (n, *row[:-2], parse_ts("2023-01-01"), *row[-2:])
            for n, row in enumerate(responses)
        ]
        return parse_responses(make_df(spark, rows, schema), schemas.DAY_VALUE)

    actual = summarize_request_outcomes(
        make_responses_df(
            schemas.STATION_PAGES,
            (1, 429, ""),
            (1, 200, "{}"),
            (2, 200, "{}"),
            (3, 500, ""),
        ),
        make_responses_df(
            schemas.STATION_DETAILS, (7, None, None), (7, 200, '{"results": [')
        ),
        make_responses_df(
            schemas.DAY_PAGES, (1, 2, 200, "{}"), (2, 1, 200, "{}"), (2, 1, 200, "{}")
        ),
    )
    assert_same_rows(
        actual,
        [
            ("station_pages", 4, 1, 1, 0, 0, 3, 1, 1),
            ("station_details", 2, 0, 0, 1, 1, 1, 0, 1),
            ("day_pages", 3, 0, 0, 0, 0, 2, 0, 0),
        ],
    )


def test_delivery_delays_use_first_arrival_per_measurement(spark):
    deliveries = [
        ("2023-01-05", 1, "2023-01-04T00:00:00Z"),
        ("2023-01-05", 2, "2023-01-04T00:00:00+03:00"),
        ("2023-01-05", 3, "2023-01-02 00:00:00"),
        ("2023-01-05 00:30", 4, "2023-01-02 00:00:00"),
        ("2023-01-05", 5, "soon"),
        ("2023-01-09", 1, "2023-01-04 00:00:00"),
    ]
    rows = [
        (n, parse_ts(arrival), sensor, 1, day, 5.0)
        for n, (arrival, sensor, day) in enumerate(deliveries)
    ]
    delays = sensor_health.compute_delivery_delays(
        make_df(spark, rows, schemas.LIVE_FEED)
    )
    assert_same_rows(delays, [(date(2023, 1, 5), 4, 27.0, 72.5, 72.5, 1)])


def test_profile_counts_each_data_quality_issue(spark):
    duplicates = [
        (1, 1, "Van", value, "2022-01-01")
        for value in (None, 0.0, -999.0, 1000.0, 999.0)
    ]
    readings = make_readings_df(
        spark, *duplicates, *[(None, 1, "Van", 5.0, "2016-01-01")] * 2
    )
    expected = [(2022, 5, 1, 1, 1, 1, 0, 4), (2016, 2, 0, 0, 0, 0, 2, 0)]
    assert_same_rows(consistency.profile_readings(readings), expected)


def test_summary_check_returns_one_row_per_violated_rule(spark):
    summaries = [
        (5, 5, 5, 5, 0),
        (5, 5, 4, 6, 1),
        (5, 6, 9, 1, -1),
        (math.nan, 5, None, 1, None),
    ]
    rows = [(n, 1, "", "", "", *stats) for n, stats in enumerate(summaries)]
    actual = consistency.find_summary_violations(
        make_df(spark, rows, schemas.DAILY_ROWS)
    )
    rules = ["min_above_max", "avg_outside_range", "value_not_avg", "negative_std_dev"]
    assert_same_rows(actual.select("sensor_id", "rule"), list(zip([1, 1, 2, 2], rules)))


def test_catalog_mismatches_are_classified_by_type(spark):
    sensor_rows = [(1, "pm10", 1), (2, "PM10", 1), (3, "pm10", 9)]
    sensors = make_df(
        spark,
        [(n, p, "", station, "", "", "") for n, p, station in sensor_rows],
        schemas.SENSORS,
    )
    stations = make_df(spark, [(1, "", "", "", 0, 0)], schemas.STATIONS)
    mismatches = [
        (None, 1, "missing_id"),
        (8, 1, "unknown_sensor"),
        (1, 9, "other_station"),
        (2, 1, "not_pm10"),
        (3, 9, "unknown_station"),
    ]
    readings = make_readings_df(
        spark, *[(*ids[:2], "", 5.0, None) for ids in [(1, 1), *mismatches]]
    )
    actual = consistency.find_catalog_mismatches(readings, sensors, stations)
    assert_same_rows(actual.select("sensor_id", "location_id", "problem"), mismatches)


def test_reconciliation_by_local_time_counts_matched_differing_and_missing_rows(
    spark, any_size
):
    extract = [(1, 10.0), (1, 10.0), (2, 21.0), (3, 30.0), (9, 40.0)]
    rows = [
        (1, 1, "", "", f"2022-01-0{day}T21:00:00Z", *[value] * 5)
        for day, value in extract
    ]
    readings = make_readings_df(spark, *make_daily_rows([5.0, 10.0, 20.0, None]))
    actual = consistency.reconcile_extract(
        make_df(spark, rows, schemas.DAILY_ROWS), readings
    )
    assert_same_rows(actual, [(1, 1, 2, 1)])


def test_city_spelling_variants_map_to_most_frequent_spelling(spark):
    names = ["İzmir - A", "İzmir - B", "IZMIR - C", " izmir", "Van - D"]
    readings = make_readings_df(spark, *[(1, 1, name, 5.0, None) for name in names])
    actual = consistency.find_spelling_variants(readings)
    expected = [("İzmir", "İzmir", 2), ("IZMIR", "İzmir", 1), (" izmir", "İzmir", 1)]
    assert_same_rows(actual.drop("folded"), expected)


def test_coverage_counts_reporting_days_gaps_and_inactive_days(spark):
    readings = make_readings_df(
        spark, *make_daily_rows([1.0, 1.0, None, None, None, 1.0, None, 1.0, None])
    )
    expected = [(1, date(2022, 1, 1), date(2022, 1, 8), 4, 0.5, 3, 1)]
    assert_same_rows(sensor_health.compute_coverage(readings), expected)


def test_stuck_run_requires_five_consecutive_days(spark):
    readings = make_readings_df(
        spark, *make_daily_rows([7.0] * 4 + [None] + [7.0] * 5 + [8.0] * 4)
    )
    expected = [(1, date(2022, 1, 6), date(2022, 1, 10), 5, 7.0)]
    assert_same_rows(sensor_health.find_stuck_runs(readings), expected)


def test_spike_must_exceed_eight_median_absolute_deviations(spark, any_size):
    readings = make_readings_df(
        spark, *make_daily_rows([19.0] * 4 + [20.0, 20.0, 21.0, 21.0, 28.0, 28.5])
    )
    assert_same_rows(
        sensor_health.find_spikes(readings),
        [(10, 1, parse_ts("2022-01-10"), 28.5, 20.0, 1.0)],
    )
