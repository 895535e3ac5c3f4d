"""Score badge awards against the catalog and count them per user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from karmalens.operators.joins import lookup_join
from karmalens.schemas import ANSWER_TIER_COLUMNS, QUESTION_TIER_COLUMNS, TIER_COLUMNS

# Bronze, silver and gold. Badges of any other colour are not scored.
IS_SCORING_COLOUR = "colour IN (1, 2, 3)"

_TIER_CONDITIONS = {
    tier: f"kind = '{kind}' AND colour = {colour}"
    for kind, tiers in (
        ("question", QUESTION_TIER_COLUMNS),
        ("answer", ANSWER_TIER_COLUMNS),
    )
    for colour, tier in enumerate(tiers, start=1)
}


def deduplicate_catalog(catalog: DataFrame, earliest: bool = False) -> DataFrame:
    """Return the latest catalog entry for each badge name, or the first if ``earliest`` is set."""
    entry = struct("catalog_id", "colour", "badge_type")
    return (
        catalog.filter("badge_name IS NOT NULL")
        .groupBy("badge_name")
        .agg((F.min(entry) if earliest else F.max(entry)).alias("entry"))
        .select("entry.catalog_id", "badge_name", "entry.badge_type", "entry.colour")
    )


def classify_badges(entries: DataFrame) -> DataFrame:
    """Return ``badge_name``, ``kind`` and ``colour`` for each catalog entry.

    Type 0 is a question badge; any other type is an answer badge.
    """
    kind = "if(badge_type = 0, 'question', 'answer') AS kind"
    return entries.selectExpr("badge_name", kind, "colour")


def enrich_awards(awards: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``kind``, ``colour`` and ``is_scored`` to every award, joining on exact badge name."""
    badge_lookup = classify_badges(deduplicate_catalog(catalog))
    return lookup_join(awards, "badge_name", badge_lookup, how="left").selectExpr(
        *awards.columns,
        "kind",
        "colour",
        f"user_id IS NOT NULL AND colour IS NOT NULL AND {IS_SCORING_COLOUR} AS is_scored",
    )


def scored_awards(awards: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return bronze, silver and gold awards that have a user, with ``kind`` and ``colour``."""
    return enrich_awards(awards, catalog).filter("is_scored").drop("is_scored")


def one_hot_encode_tiers(scored: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``user_id``, any ``extra_columns`` and six one-hot tier columns for each award."""
    indicators = (
        f"bigint({condition}) AS {tier}" for tier, condition in _TIER_CONDITIONS.items()
    )
    return scored.selectExpr("user_id", *extra_columns, *indicators)


def sum_tiers(slots: DataFrame) -> DataFrame:
    """Sum the six tier columns per user."""
    return slots.groupBy("user_id").agg(
        *(expr(f"sum({tier}) AS {tier}") for tier in TIER_COLUMNS)
    )


def tier_counts(
    awards: DataFrame, catalog: DataFrame, copies: str | None = None
) -> DataFrame:
    """Count scored awards per tier for every user who has any. Awards are not deduplicated.

    ``copies`` names an optional weight column holding the number of awards each row represents.
    """
    scored = scored_awards(awards, catalog)
    if copies is None:
        return sum_tiers(one_hot_encode_tiers(scored))
    weighted = {tier: expr(f"{tier} * {copies}") for tier in TIER_COLUMNS}
    return sum_tiers(one_hot_encode_tiers(scored, copies).withColumns(weighted))


def swap_kinds(counts: DataFrame) -> DataFrame:
    """Swap question and answer counts, as some consumers of the tier count output expect."""
    column_pairs = zip(ANSWER_TIER_COLUMNS + QUESTION_TIER_COLUMNS, TIER_COLUMNS)
    return counts.selectExpr(
        "user_id", *(f"{source} AS {target}" for source, target in column_pairs)
    )


def name_counts(awards: DataFrame) -> DataFrame:
    """Count awards per user and badge name, including badges missing from the catalog."""
    valid_awards = awards.filter("user_id IS NOT NULL AND badge_name IS NOT NULL")
    return valid_awards.groupBy("user_id", "badge_name").agg(
        count("*").alias("award_count")
    )
