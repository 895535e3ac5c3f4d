"""The four integer ratios used as clustering features. All divisions truncate toward zero."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from karmalens.schemas import (
    ANSWER_TIER_COLUMNS,
    FEATURE_COLUMNS,
    QUESTION_TIER_COLUMNS,
)


def vote_ratio() -> Column:
    """Return net votes cast. Despite the name, this is a difference and can be negative."""
    return expr("up_votes - down_votes")


def post_ratio() -> Column:
    """Return reputation per post, or null for users with no posts."""
    return expr("CASE WHEN post_count > 0 THEN reputation div post_count END")


def badge_ratio(tier_columns: Sequence[str]) -> Column:
    """Return the mean of the bronze, silver and gold counts, weighted 1, 2 and 3."""
    bronze, silver, gold = tier_columns
    return expr(f"({bronze} + 2 * {silver} + 3 * {gold}) div 6")


def question_ratio() -> Column:
    """Return the weighted mean of the question badge counts."""
    return badge_ratio(QUESTION_TIER_COLUMNS)


def answer_ratio() -> Column:
    """Return the weighted mean of the answer badge counts."""
    return badge_ratio(ANSWER_TIER_COLUMNS)


def score() -> Column:
    """Return the sum of the four ratio columns."""
    return expr(" + ".join(FEATURE_COLUMNS))
