"""Forecast each station's next-day level and the probability of reaching the national limit.

Both models are linear in the station's recent log levels and calendar features. Station id is not
a feature, so the models also apply to new stations.
"""

import logging
import math
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazemill.functions.values import meets_threshold
from hazemill.operators.ordering import first_per_group
from hazemill.operators.series import day_ordered_window, trailing_mean
from hazemill.operators.skew import scan_parallelism, estimate_task_count
from hazemill.scratch import materialize
from hazemill.sources.files import Folder
from hazemill.standards import DAYS_PER_YEAR, TR_LIMIT, VALUE_CAP
from hazemill.trends.stations import compute_daily_means

_LOG = logging.getLogger(__name__)

# Models are trained on dates before the cutoff and tested on the rest.
CUTOFF = date(2022, 10, 1)

FEATURES = "month today before week lifetime weather season_sine season_cosine".split()
_PERSISTENCE_COEFFICIENTS = {"month": 1.0, "today": 1.0}
_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class LinearModel:
    """Linear model coefficients, stored as JSON and applied as a native column expression.

    `fitted` is False for the baseline model used when there is no training data.
    """

    intercept: float
    weights: dict[str, float]
    fitted: bool = True

    def score(self) -> Column:
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def save(self, spark: SparkSession, path: str) -> None:
        if not self.fitted:
            _LOG.warning("%s: nothing to learn from; saving a rule of thumb", path)
        Folder(spark, path).write_json(_MODEL_FILE, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        params = Folder(spark, path).read_json(_MODEL_FILE)
        if params is None:
            raise ValueError(f"{path} holds no saved model")
        return cls(**params)


def build_forecast_features(readings: DataFrame) -> DataFrame:
    """Build features as of each measured day, labelled with the next `day` and its `actual` level.

    `actual` is null if the target day was not measured, such as the day after a station's latest.
    """
    return _derive_features(_build_history_features(readings))


def _build_history_features(readings: DataFrame) -> DataFrame:
    """Compute the label, lags and rolling means, so that features can then be derived per row."""
    station_window = day_ordered_window("location_id")
    log_level = F.col("today")
    next_day = F.date_add("day", 1)
    actual = F.when(
        F.lead("day").over(station_window) == next_day,
        F.lead("day_level").over(station_window),
    )
    history_columns = {
        "actual": actual,
        "last_level": F.col("day_level"),
        "level_before": F.coalesce(
            F.lag("day_level").over(station_window), "day_level"
        ),
        "week": trailing_mean("today", station_window, 7),
        "month": trailing_mean("today", station_window, 30),
        "lifetime": F.avg(log_level).over(station_window),
    }
    return (
        compute_daily_means(readings)
        .withColumn("today", F.log1p("day_level"))
        .withColumns(history_columns)
        .select("location_id", next_day.alias("day"), *history_columns)
    )


def _derive_features(history: DataFrame) -> DataFrame:
    season_angle = F.dayofyear("day") * (math.tau / DAYS_PER_YEAR)
    log_levels = {"today": F.log1p("last_level"), "before": F.log1p("level_before")}
    return history.withColumns(log_levels).select(
        "location_id",
        "day",
        "actual",
        "last_level",
        "month",
        # Centre on the 30-day mean to reduce collinearity and speed up convergence.
        *[
            (F.col(name) - F.col("month")).alias(name)
            for name in (*log_levels, "week", "lifetime")
        ],
        # Clip the deviation: moderate ones reflect weather and persist, but extreme ones do not.
        F.expr("greatest(-1, least(1, today - month)) AS weather"),
        F.sin(season_angle).alias("season_sine"),
        F.cos(season_angle).alias("season_cosine"),
    )


def fit_level_model(examples: DataFrame) -> LinearModel:
    """Fit a linear regression on log `actual`, or return a persistence baseline for empty input."""
    if examples.isEmpty():
        return LinearModel(0.0, _PERSISTENCE_COEFFICIENTS, fitted=False)
    regression = LinearRegression(solver="normal", regParam=1e-6)
    model = regression.fit(_to_training_data(examples, F.log1p("actual")))
    # Add half the residual variance to convert the log-normal median to the mean.
    intercept = model.intercept + model.summary.meanSquaredError / 2
    return LinearModel(
        intercept, dict(zip(FEATURES, model.coefficients.toArray().tolist()))
    )


def fit_risk_model(examples: DataFrame) -> LinearModel:
    """Fit the log odds of reaching the limit, or return a persistence baseline for empty input."""
    if examples.isEmpty():
        return LinearModel(
            -math.log1p(TR_LIMIT), _PERSISTENCE_COEFFICIENTS, fitted=False
        )
    exceeded = meets_threshold("actual", TR_LIMIT).cast("double")
    # Each task caches its training data uncompressed across the solver's iterations.
    with scan_parallelism(examples.sparkSession, estimate_task_count(examples)):
        model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(
            _to_training_data(examples, exceeded)
        )
    return LinearModel(
        model.intercept, dict(zip(FEATURES, model.coefficients.toArray().tolist()))
    )


def _to_training_data(examples: DataFrame, label: Column) -> DataFrame:
    features = array_to_vector(F.array(*FEATURES))
    return examples.select(features.alias("features"), label.alias("label"))


def _predict_level(spark: SparkSession, model_path: str) -> Column:
    level = F.expm1(LinearModel.load(spark, model_path).score())
    return F.greatest(F.lit(0.0), F.least(level, F.lit(VALUE_CAP))).alias("forecast")


def _predict_risk(spark: SparkSession, model_path: str) -> Column:
    return (1 / (1 + F.exp(-LinearModel.load(spark, model_path).score()))).alias("risk")


def backtest_levels(
    readings: DataFrame, model_path: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Fit the level model on dates before `cutoff`, save it, and forecast the remaining dates."""
    spark = readings.sparkSession
    train, test = _train_test_split(readings, cutoff)
    fit_level_model(train).save(spark, model_path)
    return test.select(
        "location_id", "day", "actual", _predict_level(spark, model_path)
    )


def backtest_risks(
    readings: DataFrame, model_path: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Fit the risk model on dates before `cutoff`, save it, and score the remaining dates."""
    spark = readings.sparkSession
    train, test = _train_test_split(readings, cutoff)
    fit_risk_model(train).save(spark, model_path)
    exceeded = meets_threshold("actual", TR_LIMIT).alias("exceeded")
    return test.select("location_id", "day", exceeded, _predict_risk(spark, model_path))


def _train_test_split(readings: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    examples = _derive_features(
        materialize(_build_history_features(readings).filter("actual IS NOT NULL"))
    )
    is_before_cutoff = F.col("day") < F.lit(cutoff.isoformat()).cast("date")
    return examples.filter(is_before_cutoff), examples.filter(~is_before_cutoff)


def fit_warning_models(
    readings: DataFrame,
    level_model_path: str,
    risk_model_path: str,
    cutoff: date = CUTOFF,
) -> None:
    """Fit and save both models on one training set, using the same split as the backtests."""
    train, _ = _train_test_split(readings, cutoff)
    fit_level_model(train).save(readings.sparkSession, level_model_path)
    fit_risk_model(train).save(readings.sparkSession, risk_model_path)


def predict_next_day(
    readings: DataFrame, level_model_path: str, risk_model_path: str
) -> DataFrame:
    """Predict `forecast` and `risk` from saved models for the day after each station's latest."""
    spark = readings.sparkSession
    predictions = _predict_level(spark, level_model_path), _predict_risk(
        spark, risk_model_path
    )
    latest_features = first_per_group(
        build_forecast_features(readings), ["location_id"], [F.desc("day")]
    )
    return latest_features.select("location_id", "day", "last_level", *predictions)
