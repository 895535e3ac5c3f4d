"""Queries for each step of building profiles and features from typed tables, plus statistics."""

from pyspark.sql import DataFrame, SparkSession

from karmalens.functions import ratios
from karmalens.operators import profiles, sampling, statistics
from karmalens.operators.unions import union_by_name
from karmalens.plans.site_steps import (
    site_features,
    site_post_counts,
    site_profiles,
    site_tier_counts,
    materialize_features,
)
from karmalens.schemas import ANSWER_TIER_COLUMNS, QUESTION_TIER_COLUMNS
from karmalens.sources.outputs import publish_table
from karmalens.sources.scratch import create_scratch_dir
from karmalens.sources.site import Site


def users_join_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join complete user records with their tier counts."""
    site = Site(spark, data_dir)
    return profiles.join_badges(site.users(), site_tier_counts(site))


def users_join_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join complete user records with their tier counts and post count."""
    post_counts_df = site_post_counts(Site(spark, data_dir))
    return profiles.join_posts(users_join_badges(spark, data_dir), post_counts_df)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return profiles: user metrics, tier counts, post count and reputation per post."""
    profiles_df = site_profiles(Site(spark, data_dir))
    return publish_table(profiles_df, create_scratch_dir(spark, "tables"), "profiles")


def post_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profiled user's reputation per post and its input columns."""
    profiles_df = site_profiles(Site(spark, data_dir))
    return profiles_df.select("user_id", "reputation", "post_count", "post_ratio")


def vote_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profiled user's net vote count and its input columns."""
    profiles_df = site_profiles(Site(spark, data_dir))
    return profiles_df.select(
        "user_id", "up_votes", "down_votes", ratios.vote_ratio().alias("vote_ratio")
    )


def question_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profiled user's weighted question badge count and its input columns."""
    profiles_df = site_profiles(Site(spark, data_dir))
    return profiles_df.select(
        "user_id",
        *QUESTION_TIER_COLUMNS,
        ratios.question_ratio().alias("question_ratio"),
    )


def answer_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profiled user's weighted answer badge count and its input columns."""
    profiles_df = site_profiles(Site(spark, data_dir))
    return profiles_df.select(
        "user_id", *ANSWER_TIER_COLUMNS, ratios.answer_ratio().alias("answer_ratio")
    )


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profiled user's four ratios and their sum, the score."""
    return site_features(Site(spark, data_dir))


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deterministic samples of 100 post counts and 100 profiles."""
    site = Site(spark, data_dir)
    sources = {"post_counts": site_post_counts(site), "profiles": site_profiles(site)}
    return union_by_name(
        *(
            sampling.seeded_sample(df.select("user_id", "post_count")).selectExpr(
                f"'{source}' AS source", "*"
            )
            for source, df in sources.items()
        )
    )


def profile_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known user ID that has no profile, with the exclusion reason."""
    site = Site(spark, data_dir)
    return profiles.find_unprofiled_users(
        site.users(), site.posts(), site.awards(), site.catalog()
    )


def score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profiled user's score rank and the fraction of users with a lower score."""
    return statistics.rank_by_score(materialize_features(Site(spark, data_dir)))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise covariance and correlation for the four ratios and the score."""
    return statistics.correlations(site_features(Site(spark, data_dir)))
