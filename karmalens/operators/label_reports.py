"""Reports comparing Good and Bad users. ``labels`` has one row per labelled user."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, try_divide

from karmalens.functions.calendar import month_start
from karmalens.functions.numbers import to_wide_decimal
from karmalens.operators.joins import lookup_join_wide
from karmalens.operators.running_totals import running_totals
from karmalens.operators.updates import get_latest_per_user
from karmalens.schemas import (
    BAD,
    FEATURE_AND_SCORE_COLUMNS,
    GOOD,
    USER_METRIC_COLUMNS,
    OWNERLESS,
    UNLABELLED,
)

SUMMARY_MEASURES = (*USER_METRIC_COLUMNS, "post_count", *FEATURE_AND_SCORE_COLUMNS)

_OWNER_LABEL = (
    f"coalesce(label, if(owner_user_id IS NULL, '{OWNERLESS}', '{UNLABELLED}'))"
)


def summarise_by_label(
    users: DataFrame, measures: Sequence[str] = SUMMARY_MEASURES
) -> DataFrame:
    """Compute the min, max, mean and exact lower median of each measure per ``label``.

    Medians come from running totals over value counts, so no task holds all of a label's users.
    """
    histogram = (
        users.unpivot("label", list(measures), "measure", "value")
        .groupBy("label", "measure", "value")
        .agg(count("*").alias("users"))
    )
    cumulative = running_totals(histogram, "value", ["users"], ["label", "measure"])
    at_or_above_median = "2 * (users_below + users) >= users_total"
    mean = F.sum(to_wide_decimal("value") * col("users")).cast("double") / F.sum(
        "users"
    )
    return cumulative.groupBy("label", "measure").agg(
        F.sum("users").alias("user_count"),
        F.min("value").alias("min_value"),
        expr(f"min(value) FILTER (WHERE {at_or_above_median}) AS median_value"),
        F.max("value").alias("max_value"),
        mean.alias("mean_value"),
    )


def label_posts(
    posts: DataFrame, labels: DataFrame, hot_owners: Sequence[int] | None = None
) -> DataFrame:
    """Add ``owner_score`` and ``owner_label`` to every post, shuffling as few bodies as possible.

    ``hot_owners`` lists the owners with too many posts for one task, if already known.
    """
    return lookup_join_wide(
        posts, "owner_user_id", _key_by_owner(labels), hot_owners
    ).selectExpr(
        *posts.columns, "score AS owner_score", f"{_OWNER_LABEL} AS owner_label"
    )


def monthly_posts(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute monthly post count, distinct owners, mean score and post share per owner label.

    Posts are pre-aggregated by month and owner before the join with the labels.
    """
    per_owner = (
        posts.filter("created_at IS NOT NULL")
        .groupBy(month_start("created_at").alias("month_start"), "owner_user_id")
        .agg(
            count("*").alias("posts"),
            count("post_score").alias("rated_posts"),
            F.sum("post_score").alias("points"),
        )
    )
    per_label = (
        per_owner.join(_key_by_owner(labels), "owner_user_id", "left")
        .groupBy("month_start", expr(f"{_OWNER_LABEL} AS owner_label"))
        .agg(
            F.sum("posts").alias("post_count"),
            count("owner_user_id").alias("owner_count"),
            try_divide(F.sum("points"), F.sum("rated_posts")).alias("mean_post_score"),
        )
    )
    monthly_total = F.sum("post_count").over(Window.partitionBy("month_start"))
    return per_label.withColumn("post_share", col("post_count") / monthly_total)


def badge_lift(awards: DataFrame, labels: DataFrame) -> DataFrame:
    """Count each badge's Good and Bad holders and compute its lift over the overall Good rate."""
    is_good = col("label") == GOOD
    good_share = avg(is_good.cast("double"))
    user_badges = (
        awards.filter("badge_name IS NOT NULL")
        .select("user_id", "badge_name")
        .distinct()
    )
    per_badge = (
        user_badges.join(labels, "user_id")
        .groupBy("badge_name")
        .agg(
            count_if(is_good).alias("good_holders"),
            count_if(~is_good).alias("bad_holders"),
            good_share.alias("good_share"),
        )
    )
    lift = try_divide("good_share", labels.agg(good_share).scalar())
    return per_badge.select(
        "badge_name", "good_holders", "bad_holders", lift.alias("lift")
    )


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each user's latest ``verdict``, considering only Good and Bad reviews."""
    conclusive_reviews = reviews.filter(col("verdict").isin(GOOD, BAD))
    return get_latest_per_user(conclusive_reviews, "reviewed_at", "review_id").select(
        "user_id", "verdict"
    )


def review_agreement(labels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Build the 2x2 confusion matrix of labels against verdicts, including empty cells."""
    cells = list(product((GOOD, BAD), repeat=2))
    counts = labels.join(latest_verdicts(reviews), "user_id").selectExpr(
        *(
            f"count_if(label = '{label}' AND verdict = '{verdict}') AS {label}_{verdict}"
            for label, verdict in cells
        )
    )
    stack_args = ", ".join(
        f"'{label}', '{verdict}', {label}_{verdict}, "
        f"try_divide({label}_{verdict}, {label}_{GOOD} + {label}_{BAD}), "
        f"try_divide({label}_{verdict}, {GOOD}_{verdict} + {BAD}_{verdict})"
        for label, verdict in cells
    )
    return counts.selectExpr(
        f"stack(4, {stack_args}) AS (label, verdict, user_count, share_of_label, share_of_verdict)"
    )


def _key_by_owner(labels: DataFrame) -> DataFrame:
    return labels.selectExpr("user_id AS owner_user_id", "score", "label")
