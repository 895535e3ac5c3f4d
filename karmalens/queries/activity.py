"""Queries that score and aggregate the badge awards and posts in the typed tables."""

from pyspark.sql import DataFrame, SparkSession

from karmalens.operators import activity, badges, catalog_audits, posts
from karmalens.plans.site_steps import site_post_counts, site_tier_counts
from karmalens.sources.site import Site


def badge_catalog_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each award with its catalog kind and colour, and flag whether it is scored."""
    site = Site(spark, data_dir)
    return badges.enrich_awards(_select_award_columns(site), site.catalog())


def scored_badge_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to scored awards: those with a user and a bronze, silver or gold catalog entry."""
    site = Site(spark, data_dir)
    return badges.scored_awards(_select_award_columns(site), site.catalog())


def badge_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each scored award by kind and tier."""
    return badges.one_hot_encode_tiers(scored_badge_filter(spark, data_dir), "award_id")


def badge_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's scored awards by kind (question, answer) and tier (bronze, silver, gold)."""
    return site_tier_counts(Site(spark, data_dir))


def badge_tier_counts_swapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier counts with the question and answer columns swapped."""
    return badges.swap_kinds(site_tier_counts(Site(spark, data_dir)))


def user_badge_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count awards per user and badge name."""
    return badges.name_counts(Site(spark, data_dir).awards())


def post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per owner."""
    return site_post_counts(Site(spark, data_dir))


def users_with_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a post summary for every user, including users with no posts."""
    site = Site(spark, data_dir)
    return posts.users_with_post_summary(site.users(), site.posts())


def user_activity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cumulative post count and badge ratios at the end of each active month."""
    site = Site(spark, data_dir)
    return activity.monthly_history(site.posts(), site.awards(), site.catalog())


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify badge names as scored, unscored or missing from the catalog, with likely typos."""
    site = Site(spark, data_dir)
    return catalog_audits.audit_catalog_coverage(site.awards(), site.catalog())


def catalog_revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users whose badge ratios changed when catalog entries were revised."""
    site = Site(spark, data_dir)
    return catalog_audits.revision_impact(
        site.users(), site.posts(), site.awards(), site.catalog()
    )


def _select_award_columns(site: Site) -> DataFrame:
    return site.awards().select("award_id", "user_id", "badge_name")
