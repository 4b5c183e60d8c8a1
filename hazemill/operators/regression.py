"""Small per-group least-squares regressions, implemented with Spark expressions."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fit_least_squares(
    df: DataFrame,
    keys: Sequence[str],
    response: str,
    predictors: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Fit an ordinary least-squares model to each group.

    Returns the keys, `row_count`, `intercept`, `slope_<predictor>`, `rmse` and `extra_aggs`.
    Intended for a few predictors and groups of bounded size, such as one row per date.
    Residuals are computed row by row, so `rmse` stays accurate when the fit is nearly perfect.
    The fit is null when the predictors' covariance matrix is singular.
    """
    group_window = Window.partitionBy(*keys)
    variables = [*predictors, response]

    def cov_col_name(a: str, b: str) -> str:
        return "_".join(["_cov", *sorted((a, b))])

    moments = {f"_mean_{name}": F.avg(name).over(group_window) for name in variables}
    for a, b in combinations_with_replacement(variables, 2):
        moments[cov_col_name(a, b)] = F.covar_pop(a, b).over(group_window)

    def determinant(replaced_predictor: str | None = None) -> Column:
        columns = [
            response if name == replaced_predictor else name for name in predictors
        ]
        return F.expr(
            _determinant_sql(
                [[cov_col_name(a, b) for b in columns] for a in predictors]
            )
        )

    slopes = {
        f"slope_{p}": F.try_divide(determinant(p), determinant()) for p in predictors
    }
    intercept_sql = " - ".join(
        [f"_mean_{response}", *[f"slope_{p} * _mean_{p}" for p in predictors]]
    )
    residual_sql = " - ".join(
        [response, "intercept", *[f"slope_{p} * {p}" for p in predictors]]
    )
    return (
        df.withColumns(moments)
        .withColumns(slopes)
        .withColumn("intercept", F.expr(intercept_sql))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            *[F.first(name).alias(name) for name in ["intercept", *slopes]],
            F.expr(f"sqrt(avg(pow({residual_sql}, 2))) AS rmse"),
            *extra_aggs,
        )
    )


def _determinant_sql(matrix: list[list[str]]) -> str:
    """Build SQL for the determinant of a matrix of column names, expanded along its first row."""
    first_row, *other_rows = matrix
    if not other_rows:
        return first_row[0]
    terms = [
        f"{'-' if i % 2 else '+'} {name} * {_determinant_sql([row[:i] + row[i + 1 :] for row in other_rows])}"
        for i, name in enumerate(first_row)
    ]
    return f"({' '.join(terms)})"
