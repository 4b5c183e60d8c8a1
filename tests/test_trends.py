"""Tests for station and city trends on datasets small enough to verify by hand."""

from datetime import date

from hazemill.trends import cities, stations
from tests.support import assert_same_rows, make_daily_rows, make_readings_df


def january(day):
    return date(2022, 1, day)


def test_rolling_means_use_calendar_day_windows(spark):
    readings_df = make_readings_df(
        spark, *make_daily_rows([10.0, 20.0, 0.0, *[None] * 3, 30.0, 70.0])
    )
    actual_df = stations.compute_rolling_means(readings_df).drop(
        "location_id", "day_level"
    )
    expected_stats = [
        (10.0, 1, 10.0, 1),
        (15.0, 2, 15.0, 2),
        (20.0, 3, 20.0, 3),
        (40.0, 3, 32.5, 4),
    ]
    assert_same_rows(
        actual_df,
        [(january(day), *row) for day, row in zip((1, 2, 7, 8), expected_stats)],
    )


def test_interpolates_three_day_gaps_but_not_four_day_gaps(spark):
    readings_df = make_readings_df(
        spark, *make_daily_rows([10.0, *[None] * 3, 30.0, *[None] * 4, 5.0])
    )
    levels_by_day = {1: 10.0, 2: 15.0, 3: 20.0, 4: 25.0, 5: 30.0, 10: 5.0}
    expected = [
        (1, january(day), level, 1 < day < 5) for day, level in levels_by_day.items()
    ]
    assert_same_rows(stations.interpolate_gaps(readings_df), expected)


def test_compliance_counts_days_and_not_readings(spark):
    readings_df = make_readings_df(
        spark, *make_daily_rows([60.0, 15.0, 10.0, 1000.0]), *make_daily_rows([40.0])
    )
    assert_same_rows(
        stations.compute_yearly_compliance(readings_df),
        [(1, 2022, 3, 1, 2, 25.0, 50.0)],
    )


def test_reused_station_name_starts_new_validity_period(spark):
    daily_names = [
        (1, "Van - A"),
        (2, "Van - A"),
        (3, "Van - A"),
        (3, "Muş - A"),
        (30, "Van - A"),
    ]
    readings_df = make_readings_df(
        spark, *[(1, 1, name, 5.0, str(january(day))) for day, name in daily_names]
    )
    assert_same_rows(
        stations.build_name_history(readings_df),
        [
            (1, january(1), january(3), "Van - A", "Van"),
            (1, january(3), january(30), "Muş - A", "Muş"),
            (1, january(30), None, "Van - A", "Van"),
        ],
    )


def test_episode_can_span_multiple_stations_in_a_city(spark):
    first_station_rows = make_daily_rows([50.0, 80.0, 49.0, 1000.0, 60.0, 60.0])
    readings_df = make_readings_df(
        spark, *first_station_rows, *make_daily_rows([10.0, 55.0, 70.0], station=2)
    )
    assert_same_rows(
        cities.find_episodes(readings_df),
        [("Van", january(1), january(3), 3, 4, 2, 80.0)],
    )


def test_yearly_comparison_requires_min_samples_in_both_years(spark):
    readings_df = make_readings_df(
        spark,
        *make_daily_rows([40.0, 50.0, 60.0, 0.0, 0.0], "2016-06-01"),
        *make_daily_rows([10.0, 10.0, 10.0, 20.0, 20.0, 30.0]),
        *make_daily_rows([9.0] * 5, name="Muş"),
    )
    assert_same_rows(
        cities.compare_yearly_means(readings_df), [("Van", 50.0, 16.67, -33.33, 5, 6)]
    )


def test_tied_means_share_rank_and_previous_rank_is_null_after_missing_month(spark):
    monthly_means = [
        (1, "A", 9.0),
        (1, "B", 9.0),
        (1, "C", 5.0),
        (2, "C", 7.0),
        (3, "A", 1.0),
    ]
    readings_df = make_readings_df(
        spark,
        *[
            (1, 1, city, mean, f"2022-0{month}-15")
            for month, city, mean in monthly_means
        ],
    )
    actual_df = cities.rank_cities_by_month(readings_df, min_samples=1)
    ranks = [(1, None), (1, None), (3, None), (1, 3), (1, None)]
    expected = [
        (date(2022, month, 1), city, mean, 1, *rank)
        for (month, city, mean), rank in zip(monthly_means, ranks)
    ]
    assert_same_rows(actual_df, expected)


def test_seasonal_profile_aggregates_each_month_across_years(spark, any_size):
    readings_df = make_readings_df(
        spark,
        *make_daily_rows([10.0, 30.0, 50.0, 70.0, 90.0, 0.0], "2016-01-01"),
        *make_daily_rows([20.0, 40.0, 60.0, 80.0, 100.0, 1000.0]),
    )
    assert_same_rows(
        cities.compute_seasonal_profile(readings_df), [("Van", 1, 10, 50.0, 90.0, 0.6)]
    )
