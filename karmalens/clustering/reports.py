"""Summary tables for a completed fit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from karmalens.clustering.fit import Fit
from karmalens.functions.layouts import DESCRIPTION
from karmalens.operators.unions import union_by_name
from karmalens.schemas import FEATURE_COLUMNS, build_ddl
from karmalens.session import create_local_df


def build_cluster_summary(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return each cluster's final centroid, score, last shift, size and label."""
    model = fit.model
    rows = [
        (
            cluster_id,
            *cluster.centroid,
            sum(cluster.centroid),
            shift,
            cluster.user_count,
            model.label_of(cluster_id),
            fit.iterations,
        )
        for cluster_id, (cluster, shift) in enumerate(
            zip(fit.clusters, fit.shifts), start=1
        )
    ]
    metrics_ddl = build_ddl([*FEATURE_COLUMNS, "score", "shift", "user_count"])
    return create_local_df(
        spark, rows, f"cluster int, {metrics_ddl}, label string, rounds int"
    )


def build_iteration_trace(spark: SparkSession, fit: Fit) -> DataFrame:
    """Return the centroid, incoming user count and resulting size per iteration and cluster."""
    rows = [
        (iteration, cluster_id, *cluster.centroid, cluster.moved_in, cluster.user_count)
        for iteration, step in enumerate(fit.steps[1:], start=1)
        for cluster_id, cluster in enumerate(step, start=1)
    ]
    metrics_ddl = build_ddl([*FEATURE_COLUMNS, "moved_in", "user_count"])
    return create_local_df(spark, rows, f"round_no int, cluster int, {metrics_ddl}")


def select_exemplars(profiles: DataFrame, fit: Fit) -> DataFrame:
    """Return the member with the lowest id in each non-empty cluster, with a readable description.

    ``profiles`` must contain the profile and feature columns. If that user has multiple rows, the
    description that sorts first is used.
    """
    descriptions = fit.label(profiles).select(
        "cluster", "user_id", DESCRIPTION.render().alias("description")
    )
    return union_by_name(
        *(
            descriptions.filter(col("cluster") == cluster_id)
            .orderBy("user_id", "description")
            .limit(1)
            for cluster_id in fit.model.ranking
        )
    )
