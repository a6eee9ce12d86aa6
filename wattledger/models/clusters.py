"""Cluster plants by their daily production profile."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.models.features import (
    HOURS,
    base_profile,
    repartition_deterministically,
)
from wattledger.operators.frames import with_calendar_columns
from wattledger.runtime import materialize, run_concurrently
from wattledger.settings import DEFAULTS


def cluster_plant_profiles(
    clean_df: DataFrame,
    num_clusters: int = 4,
    num_restarts: int = 4,
    threshold: float = DEFAULTS.peak_threshold,
) -> DataFrame:
    """Return each plant's k-means cluster and its Euclidean distance from the centroid.

    A profile is the mean base energy for each hour of day; plants missing an hour are excluded.
    K-means can converge to a poor local optimum, so the best of ``num_restarts`` seeded runs is used.
    """
    profiles_df = materialize(
        with_calendar_columns(clean_df)
        .groupBy("plant")
        .agg(base_profile(threshold).alias("profile"))
        .where(F.array_size(F.array_compact("profile")) == len(HOURS))
    )
    plant_count = profiles_df.count()
    if plant_count < 2:
        return profiles_df.select(
            "plant", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )
    assignments_df = _assign_clusters(
        profiles_df, plant_count, num_clusters, num_restarts
    )
    centroids_df = assignments_df.groupBy("cluster").agg(
        F.array(*(F.avg(F.col("profile")[hour]) for hour in HOURS)).alias("centre")
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda value, mean: (value - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments_df.join(F.broadcast(centroids_df), "cluster").select(
        "plant", "cluster", distance.alias("distance")
    )


def _assign_clusters(
    profiles_df: DataFrame, plant_count: int, num_clusters: int, num_restarts: int
) -> DataFrame:
    features_df = profiles_df.withColumn("features", array_to_vector("profile"))
    training_df = (
        repartition_deterministically(features_df, plant_count, "plant")
        .select("features")
        .checkpoint()
    )
    fit_jobs = [
        partial(
            KMeans(k=num_clusters, seed=seed, maxIter=50, predictionCol="cluster").fit,
            training_df,
        )
        for seed in range(num_restarts)
    ]
    models = run_concurrently(profiles_df.sparkSession, *fit_jobs)
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return best_model.transform(features_df)
