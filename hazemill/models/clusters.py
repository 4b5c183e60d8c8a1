"""Clustering of stations by seasonal pollution profile, such as winter smog or summer dust."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemill.scratch import checkpoint
from hazemill.trends.stations import filter_station_readings

_MONTH_COLUMNS = [f"month_{month}" for month in range(1, 13)]


def compute_seasonal_profiles(readings: DataFrame) -> DataFrame:
    """Return each station's monthly means, normalized by the average of those means.

    Only stations with readings in all twelve months are included.
    """
    monthly_means = [
        F.expr(f"avg(if(month = {n}, value, NULL)) AS {m}")
        for n, m in enumerate(_MONTH_COLUMNS, 1)
    ]
    return (
        filter_station_readings(readings)
        .withColumn("month", F.month("timestamp"))
        .groupBy("location_id")
        .agg(*monthly_means)
        .withColumn("overall", F.expr(" + ".join(_MONTH_COLUMNS)) / len(_MONTH_COLUMNS))
        .filter("overall IS NOT NULL")
        .selectExpr(
            "location_id",
            *[f"{month} / overall AS {month}" for month in _MONTH_COLUMNS],
        )
    )


def cluster_by_seasonality(
    readings: DataFrame, n_clusters: int = 4, n_init: int = 2
) -> DataFrame:
    """Return each station's k-means `cluster` and its `distance` from the cluster centroid.

    K-means can converge to a poor local optimum, so the best of `n_init` seeded runs is used.
    """
    profiles = checkpoint(compute_seasonal_profiles(readings))
    if profiles.isEmpty():
        return profiles.selectExpr("location_id", "0 AS cluster", "0D AS distance")
    features = profiles.withColumn(
        "features", array_to_vector(F.array(*_MONTH_COLUMNS))
    )
    models = [
        KMeans(k=n_clusters, seed=seed, maxIter=100, predictionCol="cluster").fit(
            features
        )
        for seed in range(n_init)
    ]
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        features
    )
    centroids = assignments.groupBy("cluster").agg(
        *[F.expr(f"avg({m}) AS mean_{m}") for m in _MONTH_COLUMNS]
    )
    squared_distance = " + ".join(
        f"pow({month} - mean_{month}, 2)" for month in _MONTH_COLUMNS
    )
    # Safe to broadcast: there is one centroid per cluster, regardless of input size.
    with_centroids = assignments.join(F.broadcast(centroids), "cluster")
    return with_centroids.selectExpr(
        "location_id", "cluster", f"sqrt({squared_distance}) AS distance"
    )
