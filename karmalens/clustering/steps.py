"""Individual k-means steps (k=2) as DataFrame transformations, for inspection and prediction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import call_function, col, count, expr, least

from karmalens.clustering.model import Model
from karmalens.functions.numbers import exact_sum
from karmalens.schemas import FEATURE_COLUMNS


def compute_centroid_distances(features: DataFrame, model: Model) -> DataFrame:
    """Return one row per user and ``cluster`` with the score ``distance`` to its centroid."""
    stack_args = ", ".join(
        f"{cluster}, abs(score - {centroid_score})"
        for cluster, centroid_score in enumerate(model.scores, start=1)
    )
    return features.selectExpr(
        "user_id", f"stack({len(model.centroids)}, {stack_args}) AS (cluster, distance)"
    )


def assign_nearest(features: DataFrame, model: Model) -> DataFrame:
    """Add ``distance_1``, ``distance_2`` and the nearest ``cluster``. Ties go to cluster 2."""
    return _add_distances(features, model).selectExpr(
        "*", "if(distance_1 < distance_2, 1, 2) AS cluster"
    )


def reassign(assignments: DataFrame, model: Model) -> DataFrame:
    """Reassign users who are strictly closer to the other centroid. Ties keep their cluster.

    Adds ``previous_cluster`` and the ``distance`` to the centroid of the new ``cluster``.
    """
    new_cluster = expr(
        "CASE WHEN distance_1 < distance_2 THEN 1 WHEN distance_2 < distance_1 THEN 2 "
        "ELSE cluster END"
    )
    return _add_distances(assignments, model).withColumns(
        {
            "previous_cluster": col("cluster"),
            "cluster": new_cluster,
            "distance": least("distance_1", "distance_2"),
        }
    )


def compute_cluster_sizes(assignments: DataFrame) -> DataFrame:
    """Return the ``user_count`` of each non-empty cluster."""
    return assignments.groupBy("cluster").agg(count("*").alias("user_count"))


def compute_cluster_centroids(assignments: DataFrame) -> DataFrame:
    """Return each cluster's ``user_count`` and feature means, each truncated toward zero."""
    user_count = count("*")
    means = (
        call_function("div", exact_sum(name), user_count).alias(name)
        for name in FEATURE_COLUMNS
    )
    return assignments.groupBy("cluster").agg(*means, user_count.alias("user_count"))


def predict(features: DataFrame, model: Model) -> DataFrame:
    """Label users with a fitted model. ``margin`` is small near the decision boundary."""
    return assign_nearest(features, model).selectExpr(
        *features.columns,
        "cluster",
        f"{model.label_sql()} AS label",
        "abs(distance_1 - distance_2) AS margin",
    )


def _add_distances(features: DataFrame, model: Model) -> DataFrame:
    centroid_score_1, centroid_score_2 = model.scores
    return features.withColumns(
        {
            "distance_1": expr(f"abs(score - {centroid_score_1})"),
            "distance_2": expr(f"abs(score - {centroid_score_2})"),
        }
    )
