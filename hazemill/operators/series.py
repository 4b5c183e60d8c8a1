"""Daily time series: block aggregation, consecutive-day runs and trailing-window averages.

A block is one row covering 16 consecutive dates, with the first date's epoch day in `block` and an
array with one slot per date. Aggregating, shuffling and joining blocks moves a sixteenth as many
rows as daily records would. The date range bounds a group's block count regardless of how many
readings it has, so a window over its days is bounded too.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hazemill.operators.skew import scan_parallelism, estimate_task_count
from hazemill.scratch import checkpoint

BLOCK_DAYS = 16

# Spark config key and default: above this many shuffle partitions, map tasks buffer rows in memory.
_BYPASS_MERGE_THRESHOLD = ("spark.shuffle.sort.bypassMergeThreshold", "200")

# Sums of multiples of this step are exact in floating point for any realistic series.
_QUANTIZATION_STEP = 2.0**-20


def build_slot_array(sql_template: str) -> Column:
    """Build an array by filling in `{slot}` in `sql_template` for each date of a block."""
    return F.expr(
        f"array({', '.join(sql_template.format(slot=i) for i in range(BLOCK_DAYS))})"
    )


def slot_totals() -> list[Column]:
    """Return block aggregates for the per-date `counts` and `totals` of non-null slots."""
    return [
        build_slot_array("count(days[{slot}])").alias("counts"),
        build_slot_array("sum(days[{slot}])").alias("totals"),
    ]


def aggregate_to_blocks(
    readings: DataFrame,
    keys: Sequence[Column | str],
    agg_sql: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Aggregate readings by key and block into `days`: each date's `agg_sql` result, or null.

    Readings are repartitioned before aggregation. With map-side partial aggregation, each task
    would buffer a whole block for every key and block that appears in its input split.

    Above the bypass-merge threshold, scan tasks buffer all the readings that they shuffle. The
    scan is then also split by row count, which requires checkpointing the blocks eagerly.
    """
    spark = readings.sparkSession
    num_partitions = num_partitions or estimate_task_count(readings)
    epoch_day = F.unix_date(F.to_date("timestamp"))
    slot = F.pmod(epoch_day, BLOCK_DAYS)
    blocks = (
        readings.filter("timestamp IS NOT NULL")
        .withColumns({"block": epoch_day - slot, "slot": slot})
        .repartition(num_partitions, *keys, "block")
        .groupBy(*keys, "block")
        .agg(build_slot_array(agg_sql + " FILTER (WHERE slot = {slot})").alias("days"))
    )
    if num_partitions <= int(spark.conf.get(*_BYPASS_MERGE_THRESHOLD)):
        return blocks
    with scan_parallelism(spark, num_partitions):
        return checkpoint(blocks)


def explode_to_days(blocks: DataFrame, value_col: str) -> DataFrame:
    """Explode `days` into one row per non-null slot, with its `slot`, `day` and `value_col`."""
    return (
        blocks.select("*", F.posexplode("days").alias("slot", value_col))
        .filter(F.isnotnull(value_col))
        .withColumn("day", F.expr("date_from_unix_date(block + slot)"))
        .drop("block", "days")
    )


def daily_series(
    readings: DataFrame, keys: Sequence[str], agg_sql: str, value_col: str
) -> DataFrame:
    """Compute `agg_sql` as `value_col` per key and `day`, partitioned for windows over `keys`."""
    num_partitions = estimate_task_count(readings)
    blocks = aggregate_to_blocks(readings, keys, agg_sql, num_partitions).repartition(
        num_partitions, *keys
    )
    return explode_to_days(blocks, value_col).select(*keys, "day", value_col)


def day_ordered_window(*keys: str) -> WindowSpec:
    """Return a window over `keys` ordered by `day`, with range frames measured in calendar days."""
    return Window.partitionBy(*keys).orderBy(F.unix_date("day"))


def trailing_count(window: WindowSpec, num_days: int) -> Column:
    """Count the rows on the current row's date and the preceding `num_days - 1` days."""
    current_window = _cumulative_window(window, 0)
    lagged_window = _cumulative_window(window, num_days)
    return F.count("*").over(current_window) - F.count("*").over(lagged_window)


def trailing_mean(value_col: str, window: WindowSpec, num_days: int) -> Column:
    """Compute the moving average of `value_col` over the same rows as `trailing_count`.

    Spark recomputes a sliding frame for every row, so this subtracts two cumulative sums instead.
    Summing the quantized values and their remainders separately avoids catastrophic cancellation.
    """
    current_window = _cumulative_window(window, 0)
    lagged_window = _cumulative_window(window, num_days)
    quantized = F.rint(F.col(value_col) / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
    sum_aggs = [F.sum(term) for term in (quantized, F.col(value_col) - quantized)]
    quantized_sum, remainder_sum = (
        agg.over(current_window) - F.coalesce(agg.over(lagged_window), F.lit(0.0))
        for agg in sum_aggs
    )
    return (quantized_sum + remainder_sum) / trailing_count(window, num_days)


def _cumulative_window(window: WindowSpec, lag_days: int) -> WindowSpec:
    return window.rangeBetween(Window.unboundedPreceding, -lag_days)


def with_run_id(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `run` ID shared by consecutive dates within a group (gaps and islands)."""
    return daily_df.withColumn(
        "run", F.unix_date("day") - F.row_number().over(day_ordered_window(*keys))
    )


def run_bounds() -> list[Column]:
    """Return aggregates for the first date, last date and length of a run."""
    return [
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").cast("int").alias("day_count"),
    ]
