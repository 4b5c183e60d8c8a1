"""The seven analyst reports, computed together."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.functions.names import city
from hazemill.functions.times import year_of
from hazemill.functions.values import (
    is_below_cap,
    combined_mean,
    round_for_report,
    partial_summary_aggs,
    sum_aggs,
)
from hazemill.reports.alerts import exceedance_report
from hazemill.reports.rankings import league_table, most_exceeding
from hazemill.reports.recency import latest
from hazemill.scratch import checkpoint
from hazemill.standards import MIN_SAMPLES, TREND_YEARS

# Maps each report to its key column and primary metric column.
HEADLINE_COLUMNS = {
    "latest_per_location": ("location_id", "value"),
    "alert_report": ("city", "worst_value"),
    "dirtiest_cities": ("city", "avg_pm10"),
    "cleanest_cities": ("city", "avg_pm10"),
    "exceedances_tr": ("city", "exceed_count"),
    "exceedances_who": ("city", "exceed_count"),
    "yearly_trend": ("year", "avg_pm10"),
}


def analyst_report_builders(
    readings: DataFrame, recent_readings: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each report, keyed by report name.

    `recent_readings` only needs to cover the last week of data. The five reports that aggregate
    the full history share one scan, pre-aggregated by city and year.
    """
    city_year_totals = checkpoint(
        readings.groupBy(city(), year_of(), is_below_cap().alias("usable")).agg(
            *partial_summary_aggs()
        )
    )
    usable_totals = city_year_totals.filter("usable")
    avg_pm10 = round_for_report(combined_mean()).alias("avg_pm10")
    city_stats = (
        usable_totals.groupBy("city")
        .agg(
            avg_pm10,
            round_for_report(F.max("max_pm10")).alias("max_pm10"),
            *sum_aggs("sample_count")
        )
        .filter(F.col("sample_count") >= MIN_SAMPLES)
    )
    grouped_by_year = usable_totals.filter(F.col("year").isin(*TREND_YEARS)).groupBy(
        "year"
    )

    def rank_by_exceedances(count_col: str) -> DataFrame:
        counts = city_year_totals.groupBy("city").agg(
            F.sum(count_col).alias("exceed_count")
        )
        return most_exceeding(counts.filter("exceed_count > 0"))

    return {
        "latest_per_location": lambda: latest(readings),
        "alert_report": lambda: exceedance_report(recent_readings),
        "dirtiest_cities": lambda: league_table(city_stats, "dirtiest"),
        "cleanest_cities": lambda: league_table(city_stats, "cleanest"),
        "exceedances_tr": lambda: rank_by_exceedances("tr_exceed_count"),
        "exceedances_who": lambda: rank_by_exceedances("who_exceed_count"),
        "yearly_trend": lambda: grouped_by_year.agg(
            avg_pm10, *sum_aggs("sample_count")
        ).orderBy("year"),
    }
