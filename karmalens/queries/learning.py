"""Feature scaling and model training queries."""

from pyspark.sql import DataFrame, SparkSession

from karmalens.learning import components, segments
from karmalens.learning.mixture import fit_mixture
from karmalens.learning.scaling import SCALED_COLUMNS, fit_scaling
from karmalens.plans import training
from karmalens.plans.site_steps import materialize_features
from karmalens.sources.scratch import create_scratch_dir
from karmalens.sources.site import Site


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a signed log transform to the four ratios and standardise them."""
    features_df = materialize_features(Site(spark, data_dir))
    return (
        fit_scaling(features_df).apply(features_df).select("user_id", *SCALED_COLUMNS)
    )


def scaled_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users into Good and Bad, weighting badges equally with votes and reputation."""
    return training.learn_segments(
        Site(spark, data_dir), create_scratch_dir(spark, "model")
    )


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on the scaled features for k = 2 to 8 and return the clusters and costs."""
    return segments.sweep_cluster_counts(
        materialize_features(Site(spark, data_dir)), range(2, 9)
    )


def feature_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each user's scaled features onto the first two principal components."""
    scaled_df = scaled_features(spark, data_dir)
    return components.project(
        scaled_df, components.compute_principal_components(scaled_df)
    )


def mixture_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture model and return each user's Good and Bad membership probabilities."""
    scores_df = materialize_features(Site(spark, data_dir)).select("user_id", "score")
    return fit_mixture(scores_df).memberships(scores_df)


def review_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a Good moderator verdict for each profiled user."""
    return training.learn_verdicts(
        Site(spark, data_dir), create_scratch_dir(spark, "model")
    )


def early_label_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of a final Good label using only their first 90 days."""
    return training.learn_early_labels(
        Site(spark, data_dir), create_scratch_dir(spark, "model")
    )
