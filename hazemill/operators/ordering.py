"""Top-N selection and row numbering, without sorting a whole table or group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazemill.scratch import checkpoint

SortOrder = Sequence[Column | str]


def top_n(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the top `limit` rows with a 1-based `position`. Only these move to a single task."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group with a 1-based `position`.

    Spark applies the limit within each input partition before the shuffle, so even a large group
    shuffles only a few rows per partition.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    return top_n_per_group(df, keys, order_by, 1).drop("position")


def sort_with_row_number(
    df: DataFrame,
    order_by: SortOrder,
    dtype: str = "int",
    num_partitions: int | None = None,
) -> DataFrame:
    """Sort globally and add a 1-based `position` of SQL type `dtype`.

    The sort uses `num_partitions` range partitions; by default Spark chooses the number.
    """
    partitioned = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    return with_row_number(partitioned.sortWithinPartitions(*order_by), dtype)


def with_row_number(df: DataFrame, dtype: str = "int") -> DataFrame:
    """Add a consecutive 1-based `position`, ordered by partition and then by row order within it.

    Each partition is numbered independently and offset by the row counts of earlier partitions. A
    checkpoint keeps the partitioning stable between the two steps.
    """
    id_cols = {
        "_range": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    indexed = checkpoint(df.withColumns(id_cols))
    offsets = [1] * max(indexed.rdd.getNumPartitions(), 1)
    if len(offsets) > 1:
        partition_stats = (
            indexed.groupBy("_range").agg(F.min("_slot"), F.count("*")).collect()
        )
        next_position = 1
        for partition_id, min_row_id, row_count in sorted(partition_stats):
            offsets[partition_id] = next_position - min_row_id
            next_position += row_count
    position = F.expr(f"{dtype}(_slot + array({', '.join(map(str, offsets))})[_range])")
    return indexed.select(position.alias("position"), *df.columns)
