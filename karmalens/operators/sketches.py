"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from karmalens.functions.calendar import month_start
from karmalens.operators.posts import owned_posts
from karmalens.schemas import FEATURE_AND_SCORE_COLUMNS

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# Limits the rank error to 1/10,000 of the user count.
_QUANTILE_ACCURACY = 10_000
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# This many counters per possible heavy hitter limits the count error to a third of the threshold.
_COUNTERS_PER_HEAVY_HITTER = 8
_SUMMARY_BRANCHES = 1024


def feature_quantiles(
    features: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of each ratio and of the score in one pass."""
    probabilities = lit([pct / 100 for pct in percentiles])
    summary = features.agg(
        count("*").alias("user_count"),
        *(
            percentile_approx(feature, probabilities, _QUANTILE_ACCURACY).alias(feature)
            for feature in FEATURE_AND_SCORE_COLUMNS
        ),
    )
    pairs = arrays_zip(lit(list(percentiles)), "estimates")
    return summary.unpivot(
        "user_count", FEATURE_AND_SCORE_COLUMNS, "feature", "estimates"
    ).select("feature", inline(pairs).alias("pct", "estimate"), "user_count")


def estimate_badge_holders(awards: DataFrame) -> DataFrame:
    """Return the exact award count and approximate distinct holder count per badge name."""
    holder_estimate = hll_sketch_estimate(hll_sketch_agg("user_id", _REGISTER_BITS))
    valid_awards = awards.filter("user_id IS NOT NULL AND badge_name IS NOT NULL")
    return valid_awards.groupBy("badge_name").agg(
        count("*").alias("award_count"), holder_estimate.alias("holder_estimate")
    )


def monthly_owner_sketches(posts: DataFrame) -> DataFrame:
    """Return each month's owned post count and a mergeable HyperLogLog sketch of the owners."""
    dated_posts = owned_posts(posts).filter("created_at IS NOT NULL")
    return dated_posts.groupBy(month_start("created_at").alias("month_start")).agg(
        count("*").alias("post_count"),
        hll_sketch_agg("user_id", _REGISTER_BITS).alias("owners"),
    )


def estimate_active_posters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct owners per month and over the trailing 12 months from monthly sketches."""
    exploded = sketches.selectExpr("*", "explode(sequence(0, 11)) AS months_later")
    current_month_filter = "FILTER (WHERE months_later = 0)"
    return (
        exploded.groupBy(add_months("month_start", "months_later").alias("month_start"))
        .agg(
            expr(f"sum(post_count) {current_month_filter} AS post_count"),
            expr(
                f"hll_sketch_estimate(hll_union_agg(owners) {current_month_filter}) AS month_owners"
            ),
            expr("hll_sketch_estimate(hll_union_agg(owners)) AS year_owners"),
        )
        .filter("post_count IS NOT NULL")
    )


def find_heavy_hitters(posts: DataFrame, share: float = 0.002) -> DataFrame:
    """Return the owners who account for more than ``share`` of all owned posts.

    A frequent-items sketch with a fixed number of counters finds candidates with no false
    negatives. Each task builds one, and they are merged in two levels. A second pass counts each
    candidate, grouping all other owners together, which removes false positives and makes the
    counts exact.
    """
    owners = owned_posts(posts).select("user_id")
    num_counters = math.ceil(_COUNTERS_PER_HEAVY_HITTER / share)
    branch = spark_partition_id() % _SUMMARY_BRANCHES
    partial_sketches = (
        owners.withColumn("branch", branch)
        .groupBy("branch")
        .agg(expr(f"approx_top_k_accumulate(user_id, {num_counters}) AS summary"))
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(summary, {num_counters}), {num_counters})"
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"{top_k_sql}.item AS owners")
    )
    candidates = broadcast(merged.select(explode("owners").alias("candidate")))
    counts = (
        owners.join(candidates, col("user_id") == col("candidate"), "left")
        .groupBy(col("candidate").alias("user_id"))
        .agg(count("*").alias("post_estimate"))
    )
    is_heavy = expr(f"post_estimate > {share!r}D * sum(post_estimate) OVER ()")
    heavy_hitters = counts.withColumn("is_heavy", is_heavy).filter(
        "is_heavy AND user_id IS NOT NULL"
    )
    return heavy_hitters.drop("is_heavy")
