"""Column groups and explicit schemas for the input tables."""

from collections.abc import Iterable

USER_METRIC_COLUMNS = ("reputation", "up_votes", "down_votes")
QUESTION_TIER_COLUMNS = ("q_bronze", "q_silver", "q_gold")
ANSWER_TIER_COLUMNS = ("a_bronze", "a_silver", "a_gold")
TIER_COLUMNS = QUESTION_TIER_COLUMNS + ANSWER_TIER_COLUMNS
ACTIVITY_COUNT_COLUMNS = ("post_count", *TIER_COLUMNS)
PROFILE_COLUMNS = (
    "user_id",
    *USER_METRIC_COLUMNS,
    *TIER_COLUMNS,
    "post_count",
    "post_ratio",
)
FEATURE_COLUMNS = ("vote_ratio", "post_ratio", "question_ratio", "answer_ratio")
FEATURE_AND_SCORE_COLUMNS = (*FEATURE_COLUMNS, "score")

GOOD = "Good"
BAD = "Bad"
UNLABELLED = "Unlabelled"
OWNERLESS = "Ownerless"

USERS_SCHEMA = (
    "user_id bigint, reputation bigint, up_votes bigint, down_votes bigint, "
    "joined_at timestamp_ntz, display_name string, about_me string"
)
POSTS_SCHEMA = (
    "post_id bigint, owner_user_id bigint, post_type int, post_score int, "
    "created_at timestamp_ntz, loaded_at timestamp_ntz, body string"
)
AWARDS_SCHEMA = (
    "award_id bigint, user_id bigint, badge_name string, "
    "awarded_at timestamp_ntz, loaded_at timestamp_ntz"
)
CATALOG_SCHEMA = "catalog_id bigint, badge_name string, badge_type int, colour int"
UPDATES_SCHEMA = (
    "update_id bigint, user_id bigint, reputation bigint, up_votes bigint, down_votes bigint, "
    "is_deleted boolean, updated_at timestamp_ntz, loaded_at timestamp_ntz"
)
REVIEWS_SCHEMA = (
    "review_id bigint, user_id bigint, verdict string, reviewed_at timestamp_ntz"
)
DUMP_LINES_SCHEMA = "line_id bigint, file_name string, line_text string"
STAGE_LINES_SCHEMA = "line_id bigint, layout string, line_text string"


def build_ddl(columns: Iterable[str], data_type: str = "bigint") -> str:
    """Build a DDL schema fragment for columns that share a data type."""
    return ", ".join(f"{column} {data_type}" for column in columns)
