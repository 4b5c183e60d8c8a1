"""Rank sensors by signs of drift, noise or failure to prioritise maintenance.

Weather affects all sensors in an area alike, so each sensor is compared with its nearby peers.
The baseline for each symptom is then estimated from the whole fleet.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemill.functions.geo import grid_index
from hazemill.functions.names import city
from hazemill.functions.times import month_of
from hazemill.functions.values import max_aggs, is_plausible, sum_aggs
from hazemill.operators.ordering import sort_with_row_number
from hazemill.operators.series import (
    BLOCK_DAYS,
    build_slot_array,
    aggregate_to_blocks,
    explode_to_days,
)
from hazemill.operators.skew import balanced_join, estimate_task_count
from hazemill.scratch import checkpoint, materialize
from hazemill.spatial.positions import CELL_DEGREES, station_positions

# Minimum standard deviation per symptom, so that small deviations do not get high scores in a
# fleet with near-zero variance.
SYMPTOMS = {
    "drift": 0.05,
    "noise": 0.02,
    "stuck_share": 0.01,
    "invalid_share": 0.01,
    "missed_share": 0.01,
    "silent_days": 1.0,
}

# Outage severity is capped at 60 days. After a year the sensor is more likely decommissioned than
# broken: it is still flagged, but is scored as a 10-day outage.
_OUTAGE_SEVERITY_SQL = "if(silent_days > 365, 10, least(silent_days, 60))"

# Number of days a sensor still counts as active after its last report.
_GRACE_DAYS = 30

# Minimum robust z-score for a symptom to be reported as `main_symptom`.
FAULT_SCORE_THRESHOLD = 4.0

# Peer groups for a sensor: its town (the part of its city in one grid cell) and its region.
_AREAS = ("town", "region")
_REGION_DEGREES = 8 * CELL_DEGREES

# SQL templates per day slot: the day-over-day change in log level (`jump`) and the deviation from
# the sensor's mean (`anomaly`). Both are null unless that day and the previous one are plausible.
_PREVIOUS_DAY_LEVEL_SQL = "if({slot} = 0, eve, get(levels, {slot} - 1))"
_METRIC_EXPRESSIONS = {
    "jump": f"ln(levels[{{slot}}]) - ln({_PREVIOUS_DAY_LEVEL_SQL})",
    "anomaly": f"if({_PREVIOUS_DAY_LEVEL_SQL} > 0, ln(levels[{{slot}}]) - usual, NULL)",
}

_MIN_DAYS_FOR_GAP = 7
_MIN_MONTHS_FOR_DRIFT = 3
_IQR_PER_STDDEV = 1.349


def compute_fault_scores(
    readings: DataFrame, stations: DataFrame, min_days: int = 30
) -> DataFrame:
    """Return all sensors with their symptoms, ordered by descending fault score.

    Each symptom gets a robust z-score relative to the fleet median, floored at zero.
    `fault_score` is the L2 norm of the z-scores; `main_symptom` is the highest-scoring symptom, if
    it reaches `FAULT_SCORE_THRESHOLD`.
    """
    sensors = checkpoint(compute_symptoms(readings, stations, min_days))
    magnitudes = {name: F.abs(name) for name in SYMPTOMS} | {
        "silent_days": F.expr(_OUTAGE_SEVERITY_SQL)
    }
    quartiles = sensors.agg(
        *[F.percentile_approx(m, [0.25, 0.5, 0.75]) for m in magnitudes.values()]
    )
    z_scores = {}
    for name, symptom_quartiles in zip(SYMPTOMS, quartiles.first()):
        q1, median, q3 = symptom_quartiles or (0.0, 0.0, 0.0)
        robust_stddev = max((q3 - q1) / _IQR_PER_STDDEV, SYMPTOMS[name])
        z_scores[name] = F.greatest(
            (magnitudes[name] - median) / robust_stddev, F.lit(0.0)
        )
    named_scores = [
        F.struct(z.alias("by"), F.lit(name).alias("name"))
        for name, z in z_scores.items()
    ]
    top_symptom = F.greatest(*named_scores)
    scored = sensors.withColumns(
        {
            "fault_score": F.sqrt(sum(z * z for z in z_scores.values())),
            "main_symptom": F.when(
                top_symptom["by"] >= FAULT_SCORE_THRESHOLD, top_symptom["name"]
            ),
        }
    )
    return sort_with_row_number(scored, [F.desc("fault_score"), F.asc("sensor_id")])


def compute_symptoms(
    readings: DataFrame, stations: DataFrame, min_days: int = 30
) -> DataFrame:
    """Return each sensor's latest station, `day_count` and six symptom metrics.

    - `drift`: change in log level relative to peers, from the first month to the last.
    - `noise`: mean absolute day-over-day change in log level that peers do not explain.
    - `stuck_share`: fraction of reported days with the same level as the previous day.
    - `invalid_share`: fraction of reported days without a plausible value.
    - `missed_share`: fraction of expected reporting days missed between the first and last report.
    - `silent_days`: expected days (at least half the fleet reported) since the last report.

    Each sensor is compared with both its town and its region, and the smaller deviation is used.
    This avoids false positives from a faulty neighbour or local seasonality. A sensor without town
    peers is compared with its region over the same calendar months in different years. Drift and
    noise are null if there is too little data. Fractions use a denominator of at least `min_days`.
    """
    num_partitions = estimate_task_count(readings)
    blocks = materialize(_build_sensor_blocks(readings, stations, num_partitions))
    calendar = F.broadcast(_expected_reporting_days(explode_to_days(blocks, "value")))
    daily_metrics = explode_to_days(
        _with_area_totals(blocks, num_partitions), "value"
    ).withColumns(
        {
            name: F.expr(template.format(slot="slot"))
            for name, template in _METRIC_EXPRESSIONS.items()
        }
    )
    monthly_stats = _monthly_sensor_stats(
        daily_metrics.join(calendar, "day")
    ).repartition(num_partitions, "sensor_id")
    comparison_date = F.when(F.isnotnull("region_gap"), F.col("date"))
    calendar_month_window = Window.partitionBy("sensor_id", F.month("month"))

    slopes = [F.regr_slope(f"{area}_gap", "date") for area in _AREAS]
    conservative_slope = F.greatest(
        F.least(*slopes), F.least(F.greatest(*slopes), F.lit(0.0))
    )
    has_peers = F.count("town_gap") >= _MIN_MONTHS_FOR_DRIFT
    has_multiyear_data = F.count_if(F.col("across_years") > 0) >= _MIN_MONTHS_FOR_DRIFT
    daily_drift = F.when(has_peers, conservative_slope).when(
        has_multiyear_data, F.regr_slope("region_gap", "across_years")
    )
    residual_change = F.least(
        F.sum("jumps"), *[F.sum(f"{area}_jumps") for area in _AREAS]
    )
    denominator_days = F.greatest(F.sum("day_count"), F.lit(min_days))
    expected_days = F.max("due_from") - F.min("due_after")
    missed_days = expected_days - F.sum("due_days")
    return (
        monthly_stats.withColumn(
            "across_years",
            comparison_date - F.avg(comparison_date).over(calendar_month_window),
        )
        .groupBy("sensor_id", "location_id")
        .agg(
            *sum_aggs("day_count"),
            (daily_drift * (F.max("date") - F.min("date"))).alias("drift"),
            F.when(F.sum("steps") >= min_days, residual_change / F.sum("steps")).alias(
                "noise"
            ),
            (F.sum("stuck_days") / denominator_days).alias("stuck_share"),
            (F.sum("invalid_days") / denominator_days).alias("invalid_share"),
            (missed_days / F.greatest(expected_days, F.lit(min_days))).alias(
                "missed_share"
            ),
            F.min("due_after").alias("silent_days"),
        )
    )


def _expected_reporting_days(sensor_days: DataFrame) -> DataFrame:
    """Build a small calendar with an expected-day flag (`due`) and remaining count (`due_from`)."""
    date_ranges = sensor_days.groupBy("sensor_id").agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    fleet_changes = date_ranges.selectExpr(
        f"stack(2, first, 1, date_add(last, {_GRACE_DAYS}), -1) AS (day, joined)",
        "0 AS reported",
    )
    fleet_size = F.sum("joined").over(Window.orderBy("day"))
    return (
        fleet_changes.union(sensor_days.selectExpr("day", "0", "1"))
        .groupBy("day")
        .agg(*sum_aggs("joined", "reported"))
        .select(
            "day",
            ((F.col("reported") > 0) & (2 * F.col("reported") >= fleet_size)).alias(
                "due"
            ),
        )
        .withColumn("due_from", F.count_if("due").over(Window.orderBy(F.desc("day"))))
    )


def _monthly_sensor_stats(daily_metrics: DataFrame) -> DataFrame:
    """Aggregate day counts, mean deviation from peers and residual changes per sensor and month."""
    daily_change, area_aggs = F.col("jump"), []
    for area in _AREAS:
        deviation = F.col("anomaly") - _leave_one_out_mean("anomaly", area)
        residual_change = daily_change - F.coalesce(
            _leave_one_out_mean("jump", area), F.lit(0.0)
        )
        area_aggs += [
            F.when(F.count(deviation) >= _MIN_DAYS_FOR_GAP, F.avg(deviation)).alias(
                f"{area}_gap"
            ),
            F.sum(F.abs(residual_change)).alias(f"{area}_jumps"),
        ]
    return daily_metrics.groupBy("sensor_id", "location_id", month_of("day")).agg(
        F.count("*").alias("day_count"),
        F.avg(F.unix_date("day")).alias("date"),
        F.count(daily_change).alias("steps"),
        F.sum(F.abs(daily_change)).alias("jumps"),
        F.count_if(daily_change == 0).alias("stuck_days"),
        F.count_if(F.col("value") == 0).alias("invalid_days"),
        F.count_if("due").alias("due_days"),
        F.expr("min(due_from - int(due)) AS due_after"),
        *max_aggs("due_from"),
        *area_aggs,
    )


def _build_sensor_blocks(
    readings: DataFrame, stations: DataFrame, num_partitions: int
) -> DataFrame:
    """Build sensor blocks with areas, the preceding day's value (`eve`) and mean log level (`usual`).

    In `days`, a day with only implausible readings is encoded as 0.
    """
    readings = readings.filter("sensor_id IS NOT NULL")
    masked_readings = readings.withColumn(
        "value", F.when(is_plausible(), F.col("value")).otherwise(0.0)
    )
    blocks = aggregate_to_blocks(
        masked_readings, ["sensor_id"], "max(value)", num_partitions
    ).repartition(num_partitions, "sensor_id")
    sensor_window = Window.partitionBy("sensor_id").orderBy("block")
    unbounded_window = sensor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_consecutive = F.col("block") - F.lag("block").over(sensor_window) == BLOCK_DAYS
    previous_value = F.when(
        is_consecutive, F.lag(F.col("days")[BLOCK_DAYS - 1]).over(sensor_window)
    )
    valid_values = F.filter("days", lambda value: value > 0)
    log_sum = F.aggregate(
        valid_values, F.lit(0.0), lambda total, value: total + F.ln(value)
    )
    mean_log_level = F.try_divide(
        F.sum(log_sum).over(unbounded_window),
        F.sum(F.size(valid_values)).over(unbounded_window),
    )
    areas = _get_sensor_areas(readings, stations).repartition(
        num_partitions, "sensor_id"
    )
    return blocks.withColumns({"eve": previous_value, "usual": mean_log_level}).join(
        areas, "sensor_id"
    )


def _get_sensor_areas(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each sensor's latest station and hashed keys for its town and region."""
    recency_key = F.struct(F.isnotnull("location_id"), F.isnotnull("city"), "id")
    latest_stations = checkpoint(
        readings.groupBy("sensor_id", "location_id", city())
        .agg(*max_aggs("id"))
        .groupBy("sensor_id")
        .agg(F.max_by(F.struct("location_id", "city"), recency_key).alias("home"))
        .select("sensor_id", "home.*")
    )

    def grid_indexes(degrees: float) -> list[Column]:
        return [grid_index("latitude", degrees), grid_index("longitude", degrees)]

    # Without coordinates, sensors can only be grouped by a shared city or station.
    fallback_id = F.when(F.isnull("city"), F.coalesce("location_id", "sensor_id"))
    fallback_area_key = F.when(F.isnull("latitude"), F.struct("city", fallback_id))
    return balanced_join(
        latest_stations, station_positions(stations), ["location_id"], "left"
    ).select(
        "sensor_id",
        "location_id",
        F.xxhash64(*grid_indexes(CELL_DEGREES), "city", fallback_area_key).alias(
            "town"
        ),
        F.xxhash64(*grid_indexes(_REGION_DEGREES), fallback_area_key).alias("region"),
    )


def _with_area_totals(blocks: DataFrame, num_partitions: int) -> DataFrame:
    """Add daily sensor counts and metric sums for each block's town and region.

    Totals are null if no day in the block has two sensors to compare. `levels` is a copy of `days`.
    """
    blocks, agg_names = blocks.withColumn("levels", F.col("days")), [
        "sensors",
        *_METRIC_EXPRESSIONS,
    ]
    agg_exprs = [
        f"count({_METRIC_EXPRESSIONS['jump']})",
        *[f"sum({metric})" for metric in _METRIC_EXPRESSIONS.values()],
    ]

    def aggregate_area(area: str) -> DataFrame:
        return materialize(
            blocks.repartition(num_partitions, area, "block")
            .groupBy(area, "block")
            .agg(
                *[
                    build_slot_array(expr).alias(f"{area}_{name}")
                    for name, expr in zip(agg_names, agg_exprs)
                ]
            )
            .filter(F.array_max(f"{area}_sensors") > 1)
        )

    with_town_totals = balanced_join(
        blocks, aggregate_area("town"), ["town", "block"], "left"
    )
    return balanced_join(
        with_town_totals, aggregate_area("region"), ["region", "block"], "left"
    )


def _leave_one_out_mean(metric: str, area: str) -> Column:
    """Return the mean of a metric over the other sensors in an area, without a self-join."""
    return F.expr(
        f"try_divide({area}_{metric}[slot] - {metric}, {area}_sensors[slot] - 1)"
    )
