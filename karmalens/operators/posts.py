"""Count and summarise posts per owner.

Posts are always aggregated by owner before any join, so even a heavily skewed owner contributes
only one row per input split to the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by

from karmalens.functions.numbers import encode_sort_key

IS_QUESTION = "post_type = 1"
IS_ANSWER = "post_type = 2"


def owned_posts(posts: DataFrame) -> DataFrame:
    """Return posts that have an owner, with ``owner_user_id`` renamed to ``user_id``."""
    return posts.filter("owner_user_id IS NOT NULL").withColumnRenamed(
        "owner_user_id", "user_id"
    )


def post_counts(posts: DataFrame) -> DataFrame:
    """Count post rows per owner, regardless of post type."""
    return owned_posts(posts).groupBy("user_id").agg(count("*").alias("post_count"))


def users_with_post_summary(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each user's reputation with their post counts, total score, time span and top post."""
    summary = (
        owned_posts(posts)
        .groupBy("user_id")
        .agg(
            count("*").alias("post_count"),
            expr(f"count_if({IS_QUESTION}) AS question_count"),
            expr(f"count_if({IS_ANSWER}) AS answer_count"),
            F.sum("post_score").alias("total_score"),
            F.min("created_at").alias("first_post_at"),
            F.max("created_at").alias("last_post_at"),
            min_by("post_id", encode_sort_key("-bigint(post_score)", "post_id")).alias(
                "best_post_id"
            ),
        )
    )
    return (
        users.select("user_id", "reputation")
        .join(summary, "user_id", "left")
        .fillna(0, ["post_count", "question_count", "answer_count", "total_score"])
    )
