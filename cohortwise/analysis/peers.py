"""Cluster schools with similar results into cross-trust peer groups, using only unsuppressed values."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.concurrent import background_actions
from cohortwise.storage.scratch import checkpointed

PEER_GROUPS = 4
SEEDS = (11, 23, 37, 41, 59)
MAX_ITERATIONS = 100


def build_school_profiles(categories: DataFrame, questions: DataFrame) -> DataFrame:
    """Build an array of pooled adverse rates by category for each school with answers in every category."""
    pooled_rate = F.try_divide(
        F.sum("adverse_question_response_count"),
        F.sum("answered_question_response_count"),
    )
    category_count = questions.select(F.count_distinct("category_code")).scalar()
    return (
        categories.filter(~F.col("is_suppressed"))
        .groupBy("trust_id", "school_id", "category_code")
        .agg(pooled_rate.alias("rate"))
        .filter(F.isnotnull("rate"))
        .groupBy("trust_id", "school_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("category_code", "rate"))).rate.alias(
                "profile"
            )
        )
        .filter(F.size("profile") == category_count)
    )


def assign_peer_groups(profiles: DataFrame, num_groups: int = PEER_GROUPS) -> DataFrame:
    """Cluster the profiles with k-means, numbering the groups from the lowest rates to the highest.

    ``distance`` is a school's distance from its cluster centroid; ``overall_distance`` is from the global mean.
    """
    points = checkpointed(profiles.withColumn("features", array_to_vector("profile")))
    if points.isEmpty():
        placeholder_cols = {
            "peer_group": F.lit(1),
            "distance": F.lit(0.0),
            "overall_distance": F.lit(0.0),
        }
        return points.select("trust_id", "school_id").withColumns(placeholder_cols)
    global_mean = points.select(Summarizer.mean(F.col("features"))).first()[0]

    clustered = _fit_best_model(points, num_groups).transform(points)
    centroids = clustered.groupBy("prediction").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    sorted_centroids = sorted(centroids.take(num_groups), key=lambda row: sum(row.mean))
    peer_group = F.array_position(
        F.lit([row.prediction for row in sorted_centroids]), F.col("prediction")
    ).cast("int")
    centroid = F.element_at(F.lit([row.mean for row in sorted_centroids]), peer_group)
    return clustered.select(
        "trust_id",
        "school_id",
        peer_group.alias("peer_group"),
        _distance_to(centroid).alias("distance"),
        _distance_to(F.lit(global_mean.toArray().tolist())).alias("overall_distance"),
    )


def _fit_best_model(points: DataFrame, num_groups: int) -> KMeansModel:
    """Fit one model per seed and return the best, as k-means can hit a poor local optimum or leave a cluster empty."""
    with background_actions(points.sparkSession) as submit:
        futures = [
            submit(KMeans(k=num_groups, seed=seed, maxIter=MAX_ITERATIONS).fit, points)
            for seed in SEEDS
        ]
    models = (future.result() for future in futures)
    return min(
        models,
        key=lambda model: (
            -sum(map(bool, model.summary.clusterSizes)),
            model.summary.trainingCost,
        ),
    )


def _distance_to(centroid: Column) -> Column:
    squared_diffs = F.zip_with(
        "profile", centroid, lambda rate, mean: (rate - mean) ** 2
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
