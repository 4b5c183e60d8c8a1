"""Exact order statistics for groups of any size.

The q-quantile of n values is the value at ascending rank ceil(q * n), without interpolation.
Group sizes are estimated first. Groups that fit in one task are sorted there after a single
shuffle. Larger groups are range-partitioned by value and counted in parallel.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemill.functions.evaluation import evaluate_once
from hazemill.operators.skew import split_by_heavy_keys, estimate_task_count
from hazemill.scratch import checkpoint

MEDIAN = Fraction(1, 2)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    count_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each group's `sample_count` and the named quantiles of the non-null `value_col`.

    `count_conditions` maps output names to predicates on that column, counted in the same pass.
    """
    count_conditions = count_conditions or {}
    light_df, heavy_df = split_by_heavy_keys(df.select(*keys, value_col), keys)
    quantile_cols = [
        _quantile_from_sorted(F.col("_sorted"), quantile).alias(name)
        for name, quantile in quantiles.items()
    ]
    light_result = (
        light_df.groupBy(*keys)
        .agg(
            F.count("*").alias("sample_count"),
            F.sort_array(F.collect_list(value_col)).alias("_sorted"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
        )
        .select(*keys, "sample_count", *quantile_cols, *count_conditions)
    )
    if heavy_df is None:
        return light_result
    heavy_df = heavy_df.withColumn("_group", F.struct(*keys))
    heavy_result = _range_partitioned_quantiles(
        heavy_df, value_col, quantiles, count_conditions
    )
    return light_result.unionByName(
        heavy_result.select("_group.*", "sample_count", *quantiles, *count_conditions)
    )


def find_mad_outliers(
    df: DataFrame, keys: Sequence[str], value_col: str, threshold: float, min_rows: int
) -> DataFrame:
    """Return rows more than `threshold` median absolute deviations (MAD) from their group's median.

    The result includes `median_value` and `median_deviation`. Groups with fewer than `min_rows`
    rows or a MAD of zero are skipped.
    """

    def abs_deviation(value: Column) -> Column:
        return F.abs(value - F.col("median_value"))

    def is_outlier(value: Column) -> Column:
        return abs_deviation(value) > F.col("median_deviation") * threshold

    is_eligible = (F.col("sample_count") >= min_rows) & (F.col("median_deviation") > 0)
    output_cols = [*df.columns, "median_value", "median_deviation"]
    light_df, heavy_df = split_by_heavy_keys(df, keys)

    row_struct = F.struct(*[name for name in df.columns if name not in keys])
    values = F.col("_members")[value_col]
    light_outliers = (
        light_df.repartition(estimate_task_count(df), *keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("sample_count"),
            F.collect_list(row_struct).alias("_members"),
        )
        .withColumn("median_value", _array_median(values))
        .withColumn(
            "median_deviation", _array_median(F.transform(values, abs_deviation))
        )
        .filter(is_eligible)
        .select(
            "*", F.inline(F.filter("_members", lambda row: is_outlier(row[value_col])))
        )
        .select(*output_cols)
    )
    if heavy_df is None:
        return light_outliers

    # The number of heavy groups is bounded, and so is the size of these two broadcasts.
    heavy_df = heavy_df.withColumn("_group", F.struct(*keys))
    medians = checkpoint(
        _range_partitioned_quantiles(heavy_df, value_col, {"median_value": MEDIAN})
    )
    with_medians = heavy_df.join(F.broadcast(medians.drop("sample_count")), "_group")
    deviations = with_medians.withColumn("_deviation", abs_deviation(F.col(value_col)))
    mad_df = _range_partitioned_quantiles(
        deviations, "_deviation", {"median_deviation": MEDIAN}
    )
    heavy_outliers = with_medians.join(F.broadcast(mad_df), "_group").filter(
        is_eligible & is_outlier(F.col(value_col))
    )
    return light_outliers.unionByName(heavy_outliers.select(*output_cols))


def _quantile_rank(quantile: Fraction) -> Column:
    numerator, denominator = quantile.as_integer_ratio()
    return F.expr(
        f"greatest((sample_count * {numerator} + {denominator - 1}) div {denominator}, 1)"
    )


def _quantile_from_sorted(sorted_values: Column, quantile: Fraction) -> Column:
    return F.element_at(sorted_values, _quantile_rank(quantile).cast("int"))


def _array_median(values: Column) -> Column:
    return evaluate_once(_quantile_from_sorted(F.sort_array(values), MEDIAN))


def _range_partitioned_quantiles(
    df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, Fraction],
    count_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute quantiles for a bounded number of `_group`s from a range-partitioned histogram.

    A group's row count per partition identifies the partitions that contain the target ranks. Only
    those are reread and sorted.
    """
    count_conditions, frequency = count_conditions or {}, F.col("_copies")
    histogram = checkpoint(
        df.groupBy("_group", value_col)
        .agg(F.count("*").alias("_copies"))
        .repartitionByRange("_group", value_col)
        .withColumn("_range", F.spark_partition_id())
    )
    group_window = Window.partitionBy("_group")
    count_aggs = [
        F.sum(frequency * condition.cast("long")).alias(name)
        for name, condition in count_conditions.items()
    ]
    local_ranks = [
        _quantile_rank(quantile) - F.col("_before") for quantile in quantiles.values()
    ]
    target_partitions = (
        histogram.groupBy("_group", "_range")
        .agg(F.sum(frequency).alias("_size"), *count_aggs)
        .withColumns(
            {name: F.sum(name).over(group_window) for name in count_conditions}
        )
        .withColumn("sample_count", F.sum("_size").over(group_window))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_range")) - F.col("_size"),
        )
        .filter(
            F.exists(
                F.array(*local_ranks), lambda rank: rank.between(1, F.col("_size"))
            )
        )
    )
    cumulative_count = F.sum(frequency).over(
        Window.partitionBy("_group", "_range").orderBy(value_col)
    )
    quantile_aggs = [
        F.min(F.when(F.col("_reached") >= rank, F.col(value_col))).alias(name)
        for name, rank in zip(quantiles, local_ranks)
    ]
    return (
        histogram.join(F.broadcast(target_partitions), ["_group", "_range"])
        .withColumn("_reached", cumulative_count)
        .groupBy("_group", "sample_count", *count_conditions)
        .agg(*quantile_aggs)
    )
