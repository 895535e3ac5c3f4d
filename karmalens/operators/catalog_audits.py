"""Audit reports for badge catalog maintainers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    max_by,
    translate,
)

from karmalens.functions import ratios
from karmalens.operators.badges import (
    IS_SCORING_COLOUR,
    classify_badges,
    deduplicate_catalog,
    one_hot_encode_tiers,
)
from karmalens.operators.joins import lookup_join
from karmalens.operators.posts import post_counts
from karmalens.operators.profiles import filter_complete_users
from karmalens.operators.unions import union_by_name
from karmalens.schemas import ANSWER_TIER_COLUMNS, QUESTION_TIER_COLUMNS, TIER_COLUMNS

_WHITESPACE = " \t\N{NO-BREAK SPACE}"


def audit_catalog_coverage(awards: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report the scoring status, award count and holder count of each badge name.

    For unlisted names, ``near_name`` suggests a catalog entry that differs only in case or
    whitespace.
    """
    entries = deduplicate_catalog(catalog)
    statuses = entries.selectExpr(
        "badge_name", f"if({IS_SCORING_COLOUR}, 'scored', 'worthless') AS status"
    )
    normalized_names = entries.groupBy(_normalized_badge_name().alias("spelling")).agg(
        max_by("badge_name", "catalog_id").alias("near_name")
    )
    usage = (
        awards.filter("badge_name IS NOT NULL")
        .groupBy("badge_name")
        .agg(
            count("*").alias("award_count"),
            count_distinct("user_id").alias("holder_count"),
        )
    )
    return (
        usage.join(statuses, "badge_name", "full")
        .join(normalized_names, _normalized_badge_name() == col("spelling"), "left")
        .selectExpr(
            "badge_name",
            "coalesce(status, 'unlisted') AS status",
            "coalesce(award_count, 0) AS award_count",
            "coalesce(holder_count, 0) AS holder_count",
            "CASE WHEN status IS NULL THEN near_name END AS near_name",
        )
    )


def revision_impact(
    users: DataFrame, posts: DataFrame, awards: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return profiled users whose badge ratios differ between the first and latest catalog entries.

    Awards are read and shuffled once for both catalog versions. Ratios are null for a version
    under which the user has no scored award, and therefore no profile.
    """
    versions = {
        "old": deduplicate_catalog(catalog, earliest=True),
        "new": deduplicate_catalog(catalog),
    }
    badge_lookup = union_by_name(
        *(
            classify_badges(entries).withColumn("side", lit(version))
            for version, entries in versions.items()
        )
    )
    encoded = one_hot_encode_tiers(
        lookup_join(awards, "badge_name", badge_lookup.filter(IS_SCORING_COLOUR)),
        "side",
    )
    counts = encoded.groupBy("user_id").agg(
        *(
            expr(f"sum({tier}) FILTER (WHERE side = '{version}') AS {version}_{tier}")
            for version in versions
            for tier in TIER_COLUMNS
        )
    )
    changed = counts.select(
        "user_id",
        *(
            ratios.badge_ratio([f"{version}_{tier}" for tier in tiers]).alias(
                f"{version}_{kind}_ratio"
            )
            for version in versions
            for kind, tiers in (
                ("question", QUESTION_TIER_COLUMNS),
                ("answer", ANSWER_TIER_COLUMNS),
            )
        ),
    ).filter(
        "NOT (old_question_ratio <=> new_question_ratio AND old_answer_ratio <=> new_answer_ratio)"
    )
    complete_users = changed.join(filter_complete_users(users), "user_id", "left_semi")
    return complete_users.join(post_counts(posts), "user_id", "left_semi")


def _normalized_badge_name() -> Column:
    return translate("badge_name", ascii_uppercase + _WHITESPACE, ascii_lowercase)
