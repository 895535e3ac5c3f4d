"""Build user profiles and derive features from them.

A profile is a user's reputation and votes joined with their badge and post counts. Only users
with all three metrics, a scored award and a post have one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_if, when

from karmalens.functions import ratios
from karmalens.operators.badges import enrich_awards
from karmalens.operators.joins import lookup_join
from karmalens.operators.unions import union_by_name
from karmalens.schemas import (
    FEATURE_AND_SCORE_COLUMNS,
    USER_METRIC_COLUMNS,
    PROFILE_COLUMNS,
)

IS_COMPLETE = " AND ".join(f"{metric} IS NOT NULL" for metric in USER_METRIC_COLUMNS)


def filter_complete_users(users: DataFrame) -> DataFrame:
    """Return the id, reputation and votes of users with no null metrics."""
    return users.filter(IS_COMPLETE).select("user_id", *USER_METRIC_COLUMNS)


def join_badges(users: DataFrame, tier_counts: DataFrame) -> DataFrame:
    """Join complete users with their tier counts, dropping users without a scored award."""
    return filter_complete_users(users).join(tier_counts, "user_id")


def join_posts(user_badges: DataFrame, post_counts: DataFrame) -> DataFrame:
    """Add ``post_count``, dropping users without a post."""
    return user_badges.join(post_counts, "user_id")


def add_post_ratio(joined: DataFrame) -> DataFrame:
    """Select the profile columns and add ``post_ratio`` (reputation per post)."""
    return joined.select(*PROFILE_COLUMNS[:-1], ratios.post_ratio().alias("post_ratio"))


def build_profiles(
    users: DataFrame, tier_counts: DataFrame, post_counts: DataFrame
) -> DataFrame:
    """Build profiles from a table with one row per user.

    All three inputs are unique on ``user_id``, so the joins cannot be skewed, and they reuse the
    partitioning from the count aggregations.
    """
    return add_post_ratio(join_posts(join_badges(users, tier_counts), post_counts))


def profiles_from_records(
    records: DataFrame, tier_counts: DataFrame, post_counts: DataFrame
) -> DataFrame:
    """Build one profile per valid user record in a dump, which may hold any number of duplicates."""
    return add_post_ratio(lookup_join(records, "user_id", tier_counts, post_counts))


def add_features(profiles: DataFrame) -> DataFrame:
    """Add the vote, question and answer ratios, and ``score``, the sum of all four ratios."""
    return profiles.withColumns(
        {
            "vote_ratio": ratios.vote_ratio(),
            "question_ratio": ratios.question_ratio(),
            "answer_ratio": ratios.answer_ratio(),
        }
    ).withColumn("score", ratios.score())


def select_features(profiles: DataFrame) -> DataFrame:
    """Return the clustering input: ``user_id``, the four ratios and ``score``."""
    return add_features(profiles).select("user_id", *FEATURE_AND_SCORE_COLUMNS)


def profiles_from_activity(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Build profiles from deduplicated users and a pre-joined table of tier and post counts."""
    return add_post_ratio(filter_complete_users(users).join(activity, "user_id"))


def features_from_activity(
    users: DataFrame, activity: DataFrame, *extra_columns: str
) -> DataFrame:
    """Compute features from users and their activity, passing through any ``extra_columns``."""
    joined = users.filter(IS_COMPLETE).join(activity, "user_id")
    features = add_features(joined.withColumn("post_ratio", ratios.post_ratio()))
    return features.select("user_id", *FEATURE_AND_SCORE_COLUMNS, *extra_columns)


def find_unprofiled_users(
    users: DataFrame, posts: DataFrame, awards: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return user ids that appear in any table but have no profile, with the first matching reason.

    The three tables are unioned and aggregated once, which takes one shuffle and no outer join.
    """
    user_references = union_by_name(
        users.selectExpr("user_id", f"{IS_COMPLETE} AS is_complete"),
        posts.selectExpr("owner_user_id AS user_id", "true AS is_post"),
        enrich_awards(awards, catalog).select("user_id", "is_scored"),
    )
    totals = (
        user_references.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            bool_or("is_complete").alias("is_complete"),
            count("is_post").alias("post_count"),
            count("is_scored").alias("award_count"),
            count_if("is_scored").alias("scored_count"),
        )
    )
    reason = (
        when(col("is_complete").isNull(), "no_user")
        .when(~col("is_complete"), "incomplete_user")
        .when(col("scored_count") == 0, "no_scored_badge")
        .when(col("post_count") == 0, "no_post")
    )
    return totals.select(
        "user_id", reason.alias("reason"), "post_count", "award_count", "scored_count"
    ).filter("reason IS NOT NULL")
