"""Alerts for cities that reached a PM10 limit.

Exceedances are counted per reading, not per day, and a reading at the national limit also exceeds
the WHO limit. `latest_exceed_ts` indicates data freshness: it is the timestamp of the city's latest
valid reading in the window, whether or not that reading is an exceedance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemill.functions.names import city
from hazemill.functions.times import SECONDS_PER_DAY, day_of, seconds_between
from hazemill.functions.values import is_below_cap, exceed_counts
from hazemill.operators.ordering import sort_with_row_number
from hazemill.operators.skew import estimate_task_count
from hazemill.reports.recency import trailing_window, window_end
from hazemill.standards import (
    MAX_WINDOW_DAYS,
    TR_LIMIT,
    VALUE_CAP,
    WHO_LIMIT,
    WINDOW_DAYS,
)
from hazemill.validation import require_between, require_choice

# Maps each threshold to its alert condition and sort columns (all descending).
THRESHOLDS = {
    "tr": ("tr_exceed_count > 0", ["tr_exceed_count", "worst_value"]),
    "who": ("who_exceed_count > 0", ["who_exceed_count", "worst_value"]),
    "both": ("tr_exceed_count > 0 OR who_exceed_count > 0", ["worst_value"]),
}
ANY_EXCEEDANCE = THRESHOLDS["both"][0]

_MERGE_FUNCTIONS = {
    "tr_exceed_count": F.sum,
    "who_exceed_count": F.sum,
    "worst_value": F.max,
    "latest_exceed_ts": F.max,
}


def alert_aggregates(
    tr_limit: float = TR_LIMIT, who_limit: float = WHO_LIMIT
) -> list[Column]:
    """Return the aggregate expressions that compute alert metrics from readings."""
    return [
        *exceed_counts(tr_limit, who_limit),
        F.max("value").alias("worst_value"),
        F.max("timestamp").alias("latest_exceed_ts"),
    ]


def merged_alert_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial `alert_aggregates` results."""
    return [merge_fn(name).alias(name) for name, merge_fn in _MERGE_FUNCTIONS.items()]


def alerts(
    readings: DataFrame,
    days: int = WINDOW_DAYS,
    threshold: str = "both",
    value_cap: float = VALUE_CAP,
    tr_limit: float = TR_LIMIT,
    who_limit: float = WHO_LIMIT,
) -> DataFrame:
    """Return cities that reached the `tr` limit, `who` limit or either (`both`), worst first."""
    require_choice("threshold", threshold, THRESHOLDS)
    alert_condition, severity_cols = THRESHOLDS[threshold]
    recent_readings, window_cols = trailing_window(readings, days)
    city_stats = (
        recent_readings.filter(is_below_cap(value_cap))
        .groupBy(city())
        .agg(*alert_aggregates(tr_limit, who_limit))
    )
    return _rank_by_severity(
        city_stats.filter(alert_condition), severity_cols
    ).withColumns(window_cols)


def exceedance_report(readings: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Build the analyst alert report, with no value cap and the most national exceedances first."""
    recent_readings, _ = trailing_window(readings, days)
    city_stats = (
        recent_readings.filter("value IS NOT NULL")
        .groupBy(city())
        .agg(*alert_aggregates())
    )
    severity_cols = ["tr_exceed_count", "who_exceed_count", "worst_value"]
    return _rank_by_severity(city_stats.filter(ANY_EXCEEDANCE), severity_cols)


def _rank_by_severity(city_stats: DataFrame, severity_cols: Sequence[str]) -> DataFrame:
    return sort_with_row_number(
        city_stats, [*map(F.desc, severity_cols), F.asc_nulls_last("city")]
    )


def alerts_for_every_window(
    readings: DataFrame, max_days: int = MAX_WINDOW_DAYS
) -> DataFrame:
    """Compute alerts for every window length up to `max_days` in one pass over the readings.

    Each reading is aggregated once, into the shortest window that contains it. Longer windows are
    derived from cumulative aggregates over at most `max_days` rows per city.
    """
    recent_readings, window_cols = trailing_window(readings, max_days)
    end = window_cols["window_end"]
    age_days = F.ceil(seconds_between(F.col("timestamp"), end) / SECONDS_PER_DAY)
    cumulative_window = Window.partitionBy("city").orderBy("shortest")
    return (
        recent_readings.filter(is_below_cap())
        .groupBy(city(), F.greatest(age_days, F.lit(1)).cast("int").alias("shortest"))
        .agg(*alert_aggregates())
        .select(
            "city",
            "shortest",
            F.lead("shortest", 1, max_days + 1)
            .over(cumulative_window)
            .alias("superseded"),
            *[
                merge_fn(name).over(cumulative_window).alias(name)
                for name, merge_fn in _MERGE_FUNCTIONS.items()
            ],
        )
        .filter(ANY_EXCEEDANCE)
        .select(
            F.explode(F.sequence("shortest", F.col("superseded") - 1)).alias(
                "window_days"
            ),
            "city",
            *_MERGE_FUNCTIONS,
            end.alias("window_end"),
        )
    )


def replay_alerts(readings: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Return the cities that would have been on alert on each date up to the end of the data."""
    require_between("days", days, 1, MAX_WINDOW_DAYS)
    last_alert_day = F.least(F.date_add("day", days), F.to_date(window_end(readings)))
    num_partitions = estimate_task_count(readings)
    return (
        readings.filter(is_below_cap() & F.isnotnull("timestamp"))
        .select(city(), day_of(), "value", "timestamp")
        .repartition(num_partitions, "city", "day")
        .groupBy("city", "day")
        .agg(*alert_aggregates())
        .filter(ANY_EXCEEDANCE)
        .repartition(num_partitions, "city")
        .withColumn(
            "day",
            F.explode(F.sequence(F.unix_date("day"), F.unix_date(last_alert_day))),
        )
        .groupBy("city", F.date_from_unix_date("day").alias("day"))
        .agg(*merged_alert_aggregates())
        .drop("latest_exceed_ts")
    )
