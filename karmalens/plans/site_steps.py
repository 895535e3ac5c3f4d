"""Pipeline steps from a site's typed tables to user labels, shared by most jobs and queries."""

from pyspark.sql import DataFrame

from karmalens.clustering.fit import Fit
from karmalens.clustering.score_kmeans import fit_scores
from karmalens.operators import badges, posts, profiles
from karmalens.sources.scratch import materialize
from karmalens.sources.site import Site


def site_tier_counts(site: Site) -> DataFrame:
    """Count each user's badge awards by tier."""
    return badges.tier_counts(site.awards(), site.catalog())


def site_post_counts(site: Site) -> DataFrame:
    """Count posts per owner."""
    return posts.post_counts(site.posts())


def site_activity(site: Site) -> DataFrame:
    """Inner join tier counts with post counts on ``user_id``."""
    return site_tier_counts(site).join(site_post_counts(site), "user_id")


def site_profiles(site: Site) -> DataFrame:
    """Build user profiles from the site's users, tier counts and post counts."""
    return profiles.build_profiles(
        site.users(), site_tier_counts(site), site_post_counts(site)
    )


def site_features(site: Site) -> DataFrame:
    """Return the features of all profiled users as a lazy plan, intended for a single use."""
    return profiles.select_features(site_profiles(site))


def materialize_activity(site: Site) -> DataFrame:
    """Materialize user activity to a scratch table for joins with multiple user snapshots."""
    return materialize(site_activity(site), "activity")


def materialize_profiles(site: Site) -> DataFrame:
    """Materialize profiles to a scratch table and return them with feature columns added."""
    return profiles.add_features(materialize(site_profiles(site), "profiles"))


def materialize_features(site: Site) -> DataFrame:
    """Materialize features to a scratch table so that posts and awards are read only once."""
    return materialize(site_features(site), "features")


def site_labels(site: Site) -> DataFrame:
    """Return the features with ``cluster`` and ``label`` columns from the default k-means fit."""
    features_df = materialize_features(site)
    return fit_scores(features_df).label(features_df)


def fit_users(users_df: DataFrame, activity_df: DataFrame) -> tuple[DataFrame, Fit]:
    """Return the materialized features of a user snapshot and their default k-means fit."""
    features_df = materialize(
        profiles.features_from_activity(users_df, activity_df), "features"
    )
    return features_df, fit_scores(features_df)
