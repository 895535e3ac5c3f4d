"""Combine posts and scored awards into one event table of additive counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from karmalens.functions import ratios
from karmalens.functions.calendar import month_start
from karmalens.operators.badges import one_hot_encode_tiers, scored_awards
from karmalens.operators.posts import owned_posts
from karmalens.operators.unions import union_by_name
from karmalens.schemas import ACTIVITY_COUNT_COLUMNS


def activity_events(
    posts: DataFrame, awards: DataFrame, catalog: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per owned post and scored award, with a 1 in the matching count column."""
    return union_by_name(
        owned_posts(posts).selectExpr("user_id", *extra_columns, "1L AS post_count"),
        one_hot_encode_tiers(scored_awards(awards, catalog), *extra_columns),
    )


def sum_activity(events: DataFrame, *keys: str) -> DataFrame:
    """Sum the post count and the six tier counts, grouped by user and any additional ``keys``."""
    sums = (
        expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in ACTIVITY_COUNT_COLUMNS
    )
    return events.groupBy("user_id", *keys).agg(*sums)


def deduplicated_events(
    posts: DataFrame, awards: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return distinct activity events with ``is_post``, ``event_id`` and ``loaded_at``."""
    posts = posts.selectExpr("*", "true AS is_post", "post_id AS event_id")
    awards = awards.selectExpr("*", "false AS is_post", "award_id AS event_id")
    return activity_events(
        posts, awards, catalog, "is_post", "event_id", "loaded_at"
    ).distinct()


def find_inflated_counts(
    posts: DataFrame, awards: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the users whose post or scored award counts are inflated by duplicate IDs.

    Rows with a null ID cannot be identified as duplicates, so they never count as surplus.
    """
    events = union_by_name(
        owned_posts(posts).selectExpr("user_id", "true AS is_post", "post_id AS id"),
        scored_awards(awards, catalog).selectExpr(
            "user_id", "false AS is_post", "award_id AS id"
        ),
    )
    counts_by_id = events.groupBy("user_id", "is_post", "id").agg(
        count("*").alias("copies"), expr("if(id IS NULL, 0, count(*) - 1) AS surplus")
    )
    return (
        counts_by_id.groupBy("user_id")
        .agg(
            expr("sum(if(is_post, copies, 0)) AS post_count"),
            expr("sum(if(is_post, surplus, 0)) AS surplus_posts"),
            expr("sum(if(is_post, 0, copies)) AS scored_count"),
            expr("sum(if(is_post, 0, surplus)) AS surplus_awards"),
        )
        .filter("surplus_posts + surplus_awards > 0")
    )


def monthly_history(
    posts: DataFrame, awards: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return each user's cumulative post count and badge ratios at the end of each active month.

    Events are pre-aggregated by month, so a user's window partition has at most one row per month.
    """
    events = activity_events(
        posts.withColumn("month_start", month_start("created_at")),
        awards.withColumn("month_start", month_start("awarded_at")),
        catalog,
        "month_start",
    )
    monthly_counts = sum_activity(
        events.filter("month_start IS NOT NULL"), "month_start"
    )
    user_window = Window.partitionBy("user_id").orderBy("month_start")
    running_totals = monthly_counts.withColumns(
        {column: F.sum(column).over(user_window) for column in ACTIVITY_COUNT_COLUMNS}
    )
    return running_totals.select(
        "user_id",
        "month_start",
        "post_count",
        ratios.question_ratio().alias("question_ratio"),
        ratios.answer_ratio().alias("answer_ratio"),
    )
