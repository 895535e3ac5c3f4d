"""Exact statistics for the feature table."""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from karmalens.operators.joins import lookup_join
from karmalens.operators.running_totals import running_totals
from karmalens.schemas import FEATURE_AND_SCORE_COLUMNS
from karmalens.sources.scratch import materialize


def rank_by_score(features: DataFrame) -> DataFrame:
    """Return each user's score rank and the fraction of users with a lower score.

    Tied users share a rank. Ranks are computed once per distinct score and then joined back.
    """
    histogram = features.groupBy("score").agg(count("*").alias("users"))
    ranks = running_totals(histogram, "score", ["users"]).selectExpr(
        "score",
        "bigint(users_total - users_below) - users + 1 AS score_rank",
        "double(users_below) / double(users_total) AS share_below",
    )
    ranked = lookup_join(features, "score", materialize(ranks, "ranks"))
    return ranked.select("user_id", "score", "score_rank", "share_below")


def correlations(features: DataFrame) -> DataFrame:
    """Compute pairwise population covariance and Pearson correlation in a single pass."""
    pairs = list(combinations_with_replacement(FEATURE_AND_SCORE_COLUMNS, 2))
    # Detect constant columns on the integer values, since rounding can give a nonzero stddev.
    stddev_exprs = (
        f"if(min({name}) < max({name}), stddev_pop({name}), NULL) AS {name}_spread"
        for name in FEATURE_AND_SCORE_COLUMNS
    )
    moments = features.selectExpr(
        *stddev_exprs, *(f"covar_pop({a}, {b}) AS {a}_{b}" for a, b in pairs)
    )
    stack_args = ", ".join(
        f"'{a}', '{b}', {a}_{b}, try_divide({a}_{b}, {a}_spread * {b}_spread)"
        for a, b in pairs
    )
    return moments.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (feature_a, feature_b, covariance, correlation)"
    ).filter("covariance IS NOT NULL")
