"""Activity features from each user's first days, used to predict their eventual label."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from karmalens.operators.badges import enrich_awards
from karmalens.operators.joins import lookup_join
from karmalens.operators.posts import IS_ANSWER, IS_QUESTION, owned_posts
from karmalens.operators.unions import union_by_name

EARLY_DAYS = 90
EARLY_MEASURES = {
    "early_posts": "count(post_id)",
    "early_questions": f"count_if({IS_QUESTION})",
    "early_answers": f"count_if({IS_ANSWER})",
    "early_post_score": "sum(post_score)",
    "early_best_post_score": "max(post_score)",
    "early_awards": "count(award_id)",
    "early_question_points": "sum(colour) FILTER (WHERE is_scored AND kind = 'question')",
    "early_answer_points": "sum(colour) FILTER (WHERE is_scored AND kind = 'answer')",
}


def add_early_activity(
    users: DataFrame,
    posts: DataFrame,
    awards: DataFrame,
    catalog: DataFrame,
    days: int = EARLY_DAYS,
) -> DataFrame:
    """Return users with a non-null ``joined_at`` and their early activity metrics, defaulting to 0.

    Events cannot be aggregated until they are joined to the user's ``joined_at``, so posts and
    awards share one lookup join that handles skew from highly active users.
    """
    events_df = union_by_name(
        owned_posts(posts).selectExpr(
            "user_id", "created_at AS happened_at", "post_id", "post_type", "post_score"
        ),
        enrich_awards(awards, catalog).selectExpr(
            "user_id",
            "awarded_at AS happened_at",
            "award_id",
            "kind",
            "colour",
            "is_scored",
        ),
    )
    eligible_users_df = users.filter("joined_at IS NOT NULL")
    early_events_df = lookup_join(
        events_df, "user_id", eligible_users_df.select("user_id", "joined_at")
    ).filter(
        f"happened_at >= joined_at AND happened_at < joined_at + INTERVAL {int(days)} DAYS"
    )
    metrics_df = early_events_df.groupBy("user_id").agg(
        *(expr(f"{agg_sql} AS {name}") for name, agg_sql in EARLY_MEASURES.items())
    )
    return eligible_users_df.join(metrics_df, "user_id", "left").fillna(
        0, list(EARLY_MEASURES)
    )
