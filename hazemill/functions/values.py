"""Validity checks, aggregations and threshold comparisons for measurement values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazemill.standards import TR_LIMIT, VALUE_CAP, WHO_LIMIT


def has_value(column: str = "value") -> Column:
    """Check that the column is neither null nor NaN."""
    return F.isnotnull(column) & ~F.isnan(column)


def is_below_cap(value_cap: float = VALUE_CAP) -> Column:
    """Check that `value` is below the report cap. Zeros and negatives pass; null and NaN do not."""
    return F.col("value") < value_cap


def is_plausible() -> Column:
    """Check that `value` is a plausible concentration, for use in time series and models."""
    return (F.col("value") > 0) & is_below_cap()


def null_if_zero() -> Column:
    """Replace a zero `value` with null, since idle instruments report zero."""
    return F.nullif("value", F.lit(0.0))


def round_for_report(value: Column) -> Column:
    """Round to two decimal places for reporting, with ties rounded away from zero.

    Casting to ten decimal places first removes floating-point error, so 1.005 rounds to 1.01
    regardless of summation order. Values that overflow the decimal type have no fractional part
    and are returned unchanged.
    """
    return F.coalesce(
        F.round(value.try_cast("decimal(38,10)"), 2).cast("double"), value
    )


def meets_threshold(mean: Column | str, threshold: float) -> Column:
    """Check whether a mean is at or above `threshold`, ignoring floating-point summation error."""
    return F.round(mean, 8) >= threshold


def exceed_counts(
    tr_limit: float = TR_LIMIT, who_limit: float = WHO_LIMIT
) -> list[Column]:
    """Return aggregates that count the values at or above each limit."""
    value = F.col("value")
    return [
        F.count_if(value >= tr_limit).alias("tr_exceed_count"),
        F.count_if(value >= who_limit).alias("who_exceed_count"),
    ]


def partial_mean_aggs() -> list[Column]:
    """Return the partial sum and count of non-zero values, to be merged by `combined_mean`."""
    return [
        F.sum(null_if_zero()).alias("nonzero_sum"),
        F.count(null_if_zero()).alias("nonzero_count"),
    ]


def partial_summary_aggs() -> list[Column]:
    """Return partial aggregates of readings that can be rolled up to any coarser grouping."""
    sample_count = F.count("*").alias("sample_count")
    max_value = F.max("value").alias("max_pm10")
    return [sample_count, *partial_mean_aggs(), *exceed_counts(), max_value]


def combined_mean() -> Column:
    """Merge `partial_mean_aggs` results into the overall mean of the non-zero values."""
    return F.try_divide(F.sum("nonzero_sum"), F.sum("nonzero_count"))


def sum_aggs(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def max_aggs(*names: str) -> list[Column]:
    """Return a max aggregate for each column, aliased to its original name."""
    return [F.max(name).alias(name) for name in names]
