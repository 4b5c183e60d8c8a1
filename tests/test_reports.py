"""Tests for the alert and latest-reading reports on small datasets, including row order."""

import math

import pytest

from hazemill.reports.alerts import alerts, alerts_for_every_window, exceedance_report
from hazemill.reports.recency import latest, get_latest_timestamp
from hazemill.sources.tables import read_dataset
from tests.support import assert_same_rows, parse_ts, make_readings_df, collect_tuples

WINDOW = (parse_ts("2022-03-10"), 7)
ANKARA = ("Ankara", 1, 1, 50.0, parse_ts("2022-03-09"))
IZMIR = ("İzmir", 0, 2, 20.0, parse_ts("2022-03-06"))


@pytest.fixture(scope="module")
def readings(spark):
    return make_readings_df(
        spark,
        (10, 1, "Ankara - Kuzey", 80.0, "2022-03-02"),
        (10, 1, "Ankara - Kuzey", 50.0, "2022-03-03"),
        (10, 1, "Ankara - Kuzey", 10.0, "2022-03-09"),
        (20, 2, "Ankara - Güney - 2", 0.0, "2022-03-09"),
        (30, 3, "İzmir - Liman", 15.0, "2022-03-05"),
        (30, 3, "İzmir - Liman", 20.0, "2022-03-06"),
        (30, 3, "İzmir - Liman", 1000.0, "2022-03-08"),
        (40, 4, "Bursa-Merkez", 0.0, "2022-03-07"),
        (40, 4, "Bursa-Merkez", None, "2022-03-10"),
        (50, 5, "Van - Sahil", 1.005, "2016-06-01"),
        (60, 6, "Kars - Kale", -5.0, "2019-06-01"),
    )


def test_latest_timestamp_includes_readings_with_null_values(readings):
    assert collect_tuples(get_latest_timestamp(readings)) == [(parse_ts("2022-03-10"),)]


@pytest.mark.parametrize(
    ("threshold", "cities"),
    [("both", [ANKARA, IZMIR]), ("who", [IZMIR, ANKARA]), ("tr", [ANKARA])],
)
def test_threshold_filters_and_orders_alerts(readings, any_size, threshold, cities):
    expected = [(position, *city, *WINDOW) for position, city in enumerate(cities, 1)]
    assert collect_tuples(alerts(readings, threshold=threshold)) == expected


def test_alerts_respect_custom_window_cap_and_limits(readings):
    alerts_df = alerts(
        readings, days=8, value_cap=2000.0, tr_limit=80.0, who_limit=20.0
    )
    assert [row[:5] for row in collect_tuples(alerts_df)] == [
        (1, "İzmir", 1, 2, 1000.0),
        (2, "Ankara", 1, 2, 80.0),
    ]


def test_exceedance_report_has_no_value_cap(readings):
    uncapped = (1, "İzmir", 1, 3, 1000.0, parse_ts("2022-03-08"))
    assert collect_tuples(exceedance_report(readings)) == [uncapped, (2, *ANKARA)]


def test_latest_skips_null_values_and_breaks_ties_by_station(readings, any_size):
    by_station = [
        (row.location_id, row.value) for row in latest(readings, "location").collect()
    ]
    assert by_station == [
        (1, 10.0),
        (2, 0.0),
        (3, 1000.0),
        (4, 0.0),
        (5, 1.005),
        (6, -5.0),
    ]
    assert sorted(row.location_id for row in latest(readings, "city").collect()) == [
        1,
        3,
        4,
        5,
        6,
    ]


def test_latest_prefers_null_timestamps_and_sorts_null_station_last(spark, any_size):
    edge_cases_df = make_readings_df(
        spark,
        (1, None, None, 5.0, "2022-01-01"),
        (1, 7, "A - x", 9.0, "2030-01-01"),
        (None, 7, "A - x", 8.0, None),
        (2, 7, "A - x", math.inf, None),
        (2, 7, None, math.nan, None),
        (2, 7, "B - x", math.nan, None),
    )
    actual = collect_tuples(latest(edge_cases_df))
    assert [row[:3] for row in actual] == [(7, "B", "B - x"), (None, None, None)]
    assert math.isnan(actual[0][3])


@pytest.mark.parametrize("days", [1, 7, 23, 60])
def test_precomputed_windows_match_on_demand_alerts(spark, awkward_dir, days):
    readings_df = read_dataset(spark, awkward_dir, "readings")
    on_demand_df = alerts(readings_df, days).drop("position")
    precomputed_df = alerts_for_every_window(readings_df).filter(
        f"window_days = {days}"
    )
    assert_same_rows(precomputed_df.select(*on_demand_df.columns), on_demand_df)


@pytest.mark.parametrize(
    ("report", "arguments", "named"),
    [
        (alerts, {"days": 0}, "days"),
        (alerts, {"days": 61}, "days"),
        (alerts, {"days": 1.5}, "days"),
        (alerts, {"threshold": "eu"}, "threshold"),
        (latest, {"scope": "sensor"}, "scope"),
    ],
)
def test_reports_reject_invalid_arguments(readings, report, arguments, named):
    with pytest.raises(ValueError, match=f"^{named} must"):
        report(readings, **arguments)
