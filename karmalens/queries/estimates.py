"""Approximate queries with bounded error."""

from pyspark.sql import DataFrame, SparkSession

from karmalens.operators import sketches
from karmalens.plans.site_steps import site_features
from karmalens.sources.outputs import publish_table
from karmalens.sources.scratch import create_scratch_dir
from karmalens.sources.site import Site


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven percentiles of each ratio and of the score."""
    return sketches.feature_quantiles(site_features(Site(spark, data_dir)))


def approx_badge_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users holding each badge."""
    return sketches.estimate_badge_holders(Site(spark, data_dir).awards())


def approx_active_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct post owners per month and trailing year from stored sketches."""
    sketches_df = sketches.monthly_owner_sketches(Site(spark, data_dir).posts())
    published_df = publish_table(
        sketches_df, create_scratch_dir(spark, "tables"), "monthly_owner_sketches"
    )
    return sketches.estimate_active_posters(published_df)


def approx_heavy_posters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who account for more than 0.2% of all posts with an owner."""
    return sketches.find_heavy_hitters(Site(spark, data_dir).posts(), share=0.002)
