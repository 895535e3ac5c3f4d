"""Reports on the metrics, posts, badges and reviews of Good and Bad users."""

from pyspark.sql import DataFrame, SparkSession

from karmalens.clustering.score_kmeans import fit_scores
from karmalens.operators import label_reports
from karmalens.plans.site_steps import site_labels, materialize_profiles
from karmalens.sources.outputs import publish_table
from karmalens.sources.scratch import create_scratch_dir
from karmalens.sources.site import Site


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and exact median of nine metrics per label."""
    profiles_df = materialize_profiles(Site(spark, data_dir))
    return label_reports.summarise_by_label(fit_scores(profiles_df).label(profiles_df))


def posts_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner's score and label for each post. The published table has all post columns."""
    site = Site(spark, data_dir)
    labelled_df = label_reports.label_posts(site.posts(), site_labels(site))
    published_df = publish_table(
        labelled_df, create_scratch_dir(spark, "tables"), "labelled_posts"
    )
    return published_df.select("post_id", "owner_user_id", "owner_score", "owner_label")


def monthly_posts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post volume and mean post score by month and owner label."""
    site = Site(spark, data_dir)
    return label_reports.monthly_posts(site.posts(), site_labels(site))


def badge_lift_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each badge's lift for the Good label, including badges missing from the catalog."""
    site = Site(spark, data_dir)
    return label_reports.badge_lift(site.awards(), site_labels(site))


def label_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of labels against the latest moderator verdicts."""
    site = Site(spark, data_dir)
    return label_reports.review_agreement(site_labels(site), site.reviews())
