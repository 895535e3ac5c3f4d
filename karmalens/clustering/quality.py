"""Exact quality metrics for a two-cluster split of user scores."""

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    lit,
    row_number,
    var_pop,
    when,
)

from karmalens.clustering.fit import Cluster, Fit
from karmalens.functions.cases import build_case_sql
from karmalens.functions.numbers import to_wide_decimal
from karmalens.operators.joins import lookup_join
from karmalens.operators.running_totals import running_totals
from karmalens.operators.unions import union_by_name
from karmalens.schemas import BAD, GOOD
from karmalens.sources.scratch import materialize

# Gains within this relative tolerance may be ordered incorrectly when compared as doubles.
_GAIN_PRECISION = 1e-13


def compute_silhouettes(features: DataFrame, fit: Fit) -> DataFrame:
    """Compute each user's silhouette and mean intra-cluster and inter-cluster score distances.

    Avoids a pairwise self-join by deriving intra-cluster distances from running totals over the
    scores. The clusters' score ranges do not overlap, so the inter-cluster distance depends only
    on the other cluster's mean score.
    """
    histogram = _build_score_histogram(fit.label(features), "cluster")
    own_distance_sum_sql = "score * (2 * users_below + users - users_total) + points_total - 2 * points_below - points"
    first, second = fit.clusters
    other_distance_sql = build_case_sql(
        "cluster", {1: _mean_distance_sql(second), 2: _mean_distance_sql(first)}
    )
    distances = running_totals(
        histogram, "score", ["users", "points"], ["cluster"]
    ).selectExpr(
        "score",
        "cluster",
        f"try_divide(double({own_distance_sum_sql}), double(users_total - 1)) AS own_distance",
        f"{other_distance_sql} AS other_distance",
    )
    silhouette_sql = "try_divide(other_distance - own_distance, greatest(own_distance, other_distance))"
    return lookup_join(
        features, "score", materialize(distances, "distances")
    ).selectExpr(
        "user_id",
        "cluster",
        "own_distance",
        "other_distance",
        f"coalesce({silhouette_sql}, 0) AS silhouette",
    )


def find_outliers(
    features: DataFrame, fit: Fit, users: DataFrame, per_cluster: int = 100
) -> DataFrame:
    """Return the members farthest from each centroid, with their display names.

    Runs a top-k per cluster and broadcasts only those rows to look up the names.
    """
    sort_keys = [desc("distance"), "user_id"]
    members = fit.label(features)
    outliers = union_by_name(
        *(
            members.filter(col("cluster") == cluster_id)
            .selectExpr(
                "cluster",
                "user_id",
                "score",
                f"abs(score - {centroid_score}) AS distance",
            )
            .orderBy(*sort_keys)
            .limit(per_cluster)
            for cluster_id, centroid_score in enumerate(fit.model.scores, start=1)
        )
    )
    rank = row_number().over(Window.partitionBy("cluster").orderBy(*sort_keys))
    return users.join(broadcast(outliers), "user_id").select(
        "cluster", rank.alias("place"), "user_id", "display_name", "score", "distance"
    )


def compute_optimal_split(features: DataFrame) -> DataFrame:
    """Summarize both sides of the score threshold that minimizes the sum of squared errors."""
    threshold = find_best_threshold(features)
    label = when(col("score") <= lit(threshold), BAD).when(
        col("score") > lit(threshold), GOOD
    )
    return (
        features.groupBy(label.alias("label"))
        .agg(
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            count("*").alias("user_count"),
            avg("score").alias("mean_score"),
            (var_pop("score") * count("*")).alias("side_cost"),
        )
        .filter("label IS NOT NULL")
    )


def find_best_threshold(features: DataFrame) -> int | None:
    """Return the lower cluster's maximum score in the optimal split.

    Minimizing the error is equivalent to maximizing the between-cluster variance (the gain). Spark
    ranks all candidate thresholds by gain as a double, and only near ties are resolved with exact
    fractions. Returns None if there are fewer than two distinct scores.
    """
    candidates = (
        running_totals(_build_score_histogram(features), "score", ["users", "points"])
        .selectExpr(
            "score",
            "users_below + users AS lower_users",
            "users_total - lower_users AS upper_users",
            "(points_below + points) * users_total - points_total * lower_users AS imbalance",
        )
        .filter("upper_users > 0")
        .selectExpr(
            "*", "pow(imbalance, 2) / double(lower_users * upper_users) AS gain"
        )
    )
    top_candidates = candidates.orderBy(desc("gain")).take(2)
    if not top_candidates:
        return None
    min_tied_gain = top_candidates[0].gain * (1 - _GAIN_PRECISION)
    if len(top_candidates) == 1 or top_candidates[1].gain < min_tied_gain:
        return top_candidates[0].score
    return (
        _select_best_threshold_exact(candidates.filter(col("gain") >= min_tied_gain))
        .first()
        .score
    )


def _select_best_threshold_exact(candidates: DataFrame) -> DataFrame:
    """Select the candidate with the highest exact gain, using fractions to avoid decimal overflow."""

    def ranking_key(candidate: dict) -> tuple[Fraction, int]:
        pair_count = int(candidate["lower_users"]) * int(candidate["upper_users"])
        return (
            Fraction(int(candidate["imbalance"]) ** 2, pair_count),
            -candidate["score"],
        )

    def select_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = []
        for batch in filter(len, batches):
            best = [max(best + batch.to_pylist(), key=ranking_key)]
            schema = batch.schema
        if best:
            yield pa.RecordBatch.from_pylist(best, schema)

    best_per_partition = candidates.mapInArrow(select_best, candidates.schema)
    return best_per_partition.repartition(1).mapInArrow(select_best, candidates.schema)


def _build_score_histogram(features: DataFrame, *group_cols: str) -> DataFrame:
    user_count = count("*")
    return features.groupBy(*group_cols, "score").agg(
        user_count.alias("users"),
        (to_wide_decimal("score") * user_count).alias("points"),
    )


def _mean_distance_sql(cluster: Cluster) -> str:
    total_distance_sql = f"abs(score * {cluster.user_count}BD - {sum(cluster.sums)}BD)"
    return f"try_divide(double({total_distance_sql}), {cluster.user_count})"
