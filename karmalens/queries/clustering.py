"""Integer k-means queries on the typed tables: steps, full fits, variants and quality metrics."""

from pyspark.sql import DataFrame, SparkSession

from karmalens.clustering import quality, reports, steps, variants
from karmalens.clustering.euclidean import fit_euclidean
from karmalens.clustering.fit import StoppingCriteria
from karmalens.clustering.model import Model, save_model
from karmalens.clustering.resumable import fit_with_checkpoints
from karmalens.clustering.score_kmeans import fit_scores
from karmalens.clustering.seeds import sample_initial_users
from karmalens.plans.site_steps import (
    site_features,
    site_labels,
    materialize_features,
    materialize_profiles,
)
from karmalens.schemas import FEATURE_COLUMNS, build_ddl
from karmalens.session import create_local_df
from karmalens.sources.outputs import publish_table
from karmalens.sources.scratch import materialize, create_scratch_dir
from karmalens.sources.site import Site


def kmeans_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two users with distinct scores that are sampled as initial centroids."""
    columns = ["user_id", *FEATURE_COLUMNS]
    rows = [
        (cluster, *(user[column] for column in columns))
        for cluster, user in enumerate(
            sample_initial_users(site_features(Site(spark, data_dir))), start=1
        )
    ]
    return create_local_df(spark, rows, f"cluster int, {build_ddl(columns)}")


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance from each user to each initial centroid, one row per pair."""
    return steps.compute_centroid_distances(
        *_features_and_initial_model(spark, data_dir)
    )


def kmeans_initial_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distances to the initial centroids and initial cluster assignment."""
    assignments_df = _first_assignment(spark, data_dir)
    return assignments_df.select("user_id", "distance_1", "distance_2", "cluster")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each cluster after the initial assignment."""
    return steps.compute_cluster_sizes(_first_assignment(spark, data_dir))


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's integer centroid and size after the initial assignment."""
    return steps.compute_cluster_centroids(_first_assignment(spark, data_dir))


def kmeans_reassign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's cluster before and after the first iteration."""
    assignments_df = _first_assignment(spark, data_dir)
    model = Model.from_rows(
        sorted(steps.compute_cluster_centroids(assignments_df).collect())
    )
    reassigned_df = steps.reassign(assignments_df, model)
    return reassigned_df.select("user_id", "previous_cluster", "cluster", "distance")


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's features and final cluster."""
    return site_labels(Site(spark, data_dir)).select(
        "user_id", *FEATURE_COLUMNS, "cluster"
    )


def cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the model, then return its centroids with cluster sizes and labels."""
    fit = fit_scores(materialize_features(Site(spark, data_dir)))
    save_model(spark, fit.model, create_scratch_dir(spark, "model"))
    return reports.build_cluster_summary(spark, fit).drop("shift")


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one example user from each fitted cluster, with a one-line description."""
    profiles_df = materialize_profiles(Site(spark, data_dir))
    return reports.select_exemplars(profiles_df, fit_scores(profiles_df))


def good_bad_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a table of each profiled user's score, cluster and label."""
    labels_df = site_labels(Site(spark, data_dir)).select(
        "user_id", "score", "cluster", "label"
    )
    return publish_table(labels_df, create_scratch_dir(spark, "tables"), "labels")


def kmeans_resumed_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trace of a fit stopped after two iterations and resumed from its checkpoint."""
    features_df = materialize_features(Site(spark, data_dir))
    checkpoint_dir = create_scratch_dir(spark, "fit")
    fit_with_checkpoints(
        features_df, checkpoint_dir, stop=StoppingCriteria(max_iterations=2)
    )
    return reports.build_iteration_trace(
        spark, fit_with_checkpoints(features_df, checkpoint_dir)
    )


def kmeans_threshold_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the clusters of a fit that stops once no centroid score shifts by more than 25."""
    fit = fit_scores(
        materialize_features(Site(spark, data_dir)), stop=StoppingCriteria(max_shift=25)
    )
    return reports.build_cluster_summary(spark, fit).drop("score", "label")


def kmeans_multi_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cluster sizes and cost across ten initializations and flag the best one."""
    return variants.compare_initializations(
        materialize_features(Site(spark, data_dir)), starts=10
    )


def label_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each user's label is stable across ten random initializations."""
    return variants.compute_label_stability(
        materialize_features(Site(spark, data_dir)), starts=10
    )


def kmeans_k_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five tiers ranked by centroid score."""
    return variants.cluster_into_tiers(
        materialize_features(Site(spark, data_dir)), tiers=5
    )


def kmeans_euclidean_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label users by Euclidean distance and flag labels that differ from the score-based fit."""
    features_df = materialize_features(Site(spark, data_dir))
    score_fit = fit_scores(features_df)
    labelled_df = fit_euclidean(features_df, score_fit.start).label(features_df)
    return labelled_df.selectExpr(
        "user_id",
        "cluster",
        "label",
        f"label <> {score_fit.label_sql()} AS label_changed",
    )


def kmeans_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and label users separately within each signup-year cohort."""
    site = Site(spark, data_dir)
    cohorts_df = site.users().selectExpr("user_id", "year(joined_at) AS join_year")
    features_df = materialize(
        site_features(site).join(cohorts_df, "user_id"), "features"
    )
    return variants.label_cohorts(features_df).select(
        "user_id", "join_year", "cluster", "label"
    )


def kmeans_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels that change when each ratio feature is dropped from the fit in turn."""
    features_df = materialize_features(Site(spark, data_dir))
    return variants.run_feature_ablation(features_df, fit_scores(features_df))


def kmeans_sampled_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label all users with centroids fitted on a sample of about 10% of them."""
    features_df = materialize_features(Site(spark, data_dir))
    labelled_df = steps.predict(features_df, variants.fit_on_sample(features_df))
    return labelled_df.select("user_id", "score", "label")


def optimal_score_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the two groups produced by the optimal score threshold."""
    return quality.compute_optimal_split(materialize_features(Site(spark, data_dir)))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette coefficient for each user."""
    features_df = materialize_features(Site(spark, data_dir))
    return quality.compute_silhouettes(features_df, fit_scores(features_df))


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 users farthest from the centroid in each cluster."""
    site = Site(spark, data_dir)
    features_df = materialize_features(site)
    return quality.find_outliers(
        features_df, fit_scores(features_df), site.users(), per_cluster=100
    )


def _features_and_initial_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Model]:
    features_df = materialize_features(Site(spark, data_dir))
    return features_df, Model.from_rows(sample_initial_users(features_df))


def _first_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.assign_nearest(*_features_and_initial_model(spark, data_dir))
