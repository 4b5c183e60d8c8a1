"""City trends: daily summaries, episodes, monthly ranks, seasonality and year-over-year change."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazemill.functions.names import city
from hazemill.functions.times import day_of, in_years, month_of
from hazemill.functions.values import (
    is_below_cap,
    max_aggs,
    null_if_zero,
    round_for_report,
    partial_summary_aggs,
    sum_aggs,
)
from hazemill.operators.quantiles import MEDIAN, exact_quantiles
from hazemill.operators.series import with_run_id
from hazemill.operators.skew import balanced_join
from hazemill.schemas import DATE, DOUBLE, LONG, TEXT, make_struct
from hazemill.scratch import checkpoint
from hazemill.standards import MIN_SAMPLES, TR_LIMIT, TREND_YEARS

DAILY_TOTALS = make_struct(
    city=TEXT,
    day=DATE,
    sample_count=LONG,
    nonzero_sum=DOUBLE,
    nonzero_count=LONG,
    tr_exceed_count=LONG,
    who_exceed_count=LONG,
    max_pm10=DOUBLE,
)


def _filter_valid_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(is_below_cap() & F.isnotnull("timestamp"))


def compute_daily_totals(readings: DataFrame) -> DataFrame:
    """Compute partial aggregates per city and day that can be merged with those of later readings."""
    return (
        _filter_valid_readings(readings)
        .groupBy(city(), day_of())
        .agg(*partial_summary_aggs())
    )


def merge_daily_totals(totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    additive_columns = [
        name for name in DAILY_TOTALS.names if name.endswith(("_count", "_sum"))
    ]
    combined_df = totals.unionByName(new_totals)
    return combined_df.groupBy("city", "day").agg(
        *sum_aggs(*additive_columns), *max_aggs("max_pm10")
    )


def summarize_daily_totals(totals: DataFrame) -> DataFrame:
    """Format daily totals for reporting, replacing the nonzero sum and count with the mean."""
    return totals.select(
        "city",
        "day",
        "sample_count",
        F.try_divide("nonzero_sum", "nonzero_count").alias("avg_pm10"),
        "max_pm10",
        "tr_exceed_count",
        "who_exceed_count",
    )


def find_episodes(
    readings: DataFrame, limit_value: float = TR_LIMIT, min_days: int = 3
) -> DataFrame:
    """Find each city's runs of at least `min_days` consecutive days with an exceedance.

    An exceedance is a reading at or above `limit_value`. Episodes are detected on a city's distinct
    dates. The readings are then joined to their episode and pre-aggregated by station, so that no
    task holds all of a large city's stations at once.
    """
    # Wrapping the city in a struct makes the join key null-safe.
    exceedances = _filter_valid_readings(readings).filter(F.col("value") >= limit_value)
    exceedances = exceedances.select(
        F.struct(city()).alias("place"), day_of(), "location_id", "value"
    )
    run_window = Window.partitionBy("place", "run")
    day_count = F.datediff("last_day", "first_day") + 1
    episode_days = checkpoint(
        with_run_id(exceedances.select("place", "day").distinct(), ["place"])
        .withColumns(
            {
                "first_day": F.min("day").over(run_window),
                "last_day": F.max("day").over(run_window),
            }
        )
        .filter(day_count >= min_days)
        .drop("run")
    )
    return (
        balanced_join(exceedances, episode_days, ["place", "day"])
        .groupBy(
            F.col("place.city").alias("city"), "first_day", "last_day", "location_id"
        )
        .agg(F.count("*").alias("exceed_count"), F.max("value").alias("worst_value"))
        .groupBy("city", "first_day", "last_day", day_count.alias("day_count"))
        .agg(
            *sum_aggs("exceed_count"),
            F.count("location_id").alias("station_count"),
            *max_aggs("worst_value"),
        )
    )


def compare_yearly_means(
    readings: DataFrame,
    years: tuple[int, int] = TREND_YEARS,
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """Return two years' means and their difference, for cities with at least `min_samples` in each."""
    mean_columns = [f"avg_{year}" for year in years]
    count_columns = [f"samples_{year}" for year in years]
    year_filters = [F.year("timestamp") == year for year in years]
    change = round_for_report(F.col(mean_columns[1]) - F.col(mean_columns[0]))
    return (
        readings.filter(is_below_cap() & in_years(years))
        .groupBy(city())
        .agg(
            *[
                round_for_report(F.avg(F.when(cond, null_if_zero()))).alias(name)
                for cond, name in zip(year_filters, mean_columns)
            ],
            *[
                F.count_if(cond).alias(name)
                for cond, name in zip(year_filters, count_columns)
            ],
        )
        .filter(F.least(*count_columns) >= min_samples)
        .select("city", *mean_columns, change.alias("change"), *count_columns)
    )


def rank_cities_by_month(
    readings: DataFrame, min_samples: int = MIN_SAMPLES
) -> DataFrame:
    """Rank cities by descending monthly mean, and include each city's rank in the previous month.

    A month contains all cities, so this avoids sorting them in one window partition. Ranks are
    running counts over the month's distinct means, which rounding limits to 100 per microgram per
    cubic metre.
    """
    monthly_means = checkpoint(
        _filter_valid_readings(readings)
        .groupBy(month_of(), city())
        .agg(
            round_for_report(F.avg(null_if_zero())).alias("avg_pm10"),
            F.count("*").alias("sample_count"),
        )
        .filter((F.col("sample_count") >= min_samples) & F.isnotnull("avg_pm10"))
    )
    rank_window = Window.partitionBy("month").orderBy(F.desc("avg_pm10"))
    rank = (F.sum("count").over(rank_window) - F.col("count") + 1).cast("int")
    tie_counts = monthly_means.groupBy("month", "avg_pm10").count()
    ranks = checkpoint(tie_counts.select("month", "avg_pm10", rank.alias("city_rank")))
    city_window = Window.partitionBy("city").orderBy("month")
    has_previous_month = F.lag("month").over(city_window) == F.add_months("month", -1)
    previous_rank = F.when(has_previous_month, F.lag("city_rank").over(city_window))
    ranked_df = balanced_join(monthly_means, ranks, ["month", "avg_pm10"])
    return ranked_df.select(
        *monthly_means.columns, "city_rank", previous_rank.alias("previous_rank")
    )


def compute_seasonal_profile(readings: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile and exceedance rate per city and month of year."""
    nonzero_df = _filter_valid_readings(readings).filter("value <> 0")
    nonzero_df = nonzero_df.select(
        city(), F.month("timestamp").alias("month_of_year"), "value"
    )
    group_keys = ["city", "month_of_year"]
    quantiles = {"median_pm10": MEDIAN, "p90_pm10": Fraction(9, 10)}
    count_conditions = {"exceeding": F.col("value") >= TR_LIMIT}
    profile = exact_quantiles(
        nonzero_df, group_keys, "value", quantiles, count_conditions
    )
    return profile.withColumn("tr_share", F.expr("exceeding / sample_count")).drop(
        "exceeding"
    )
