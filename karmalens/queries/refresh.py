"""Incremental refresh queries for stored users, counts, features and labels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from karmalens.clustering.model import load_model, save_model
from karmalens.clustering.score_kmeans import fit_scores
from karmalens.operators.profiles import features_from_activity
from karmalens.operators.updates import apply_updates
from karmalens.plans import incremental
from karmalens.plans.labelling import label_history, predict_labels
from karmalens.plans.site_steps import fit_users, materialize_activity
from karmalens.queries.shared import save_model_to_temp_dir
from karmalens.session import run_concurrently
from karmalens.sources.outputs import publish_table
from karmalens.sources.scratch import materialize, create_scratch_dir
from karmalens.sources.site import Site

HISTORY_END = datetime(2024, 11, 1)


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all updates into the stored user table in monthly batches and return the table."""
    return incremental.upsert_site_users(
        Site(spark, data_dir), create_scratch_dir(spark, "users")
    )


def activity_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored distinct post and award counts, merged monthly from November 2024 onward."""
    activity_dir = create_scratch_dir(spark, "activity")
    return incremental.merge_site_activity(
        Site(spark, data_dir), activity_dir, HISTORY_END
    )


def features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user updates to the stored feature table and return the inserts, updates and deletes."""
    site = Site(spark, data_dir)
    table = incremental.FeatureTable(spark, create_scratch_dir(spark, "features"))
    return incremental.refresh_features(
        table, site.users(), site.updates(), materialize_activity(site)
    )


def saved_model_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict labels for the updated users with the model saved before the updates."""
    site = Site(spark, data_dir)
    activity_df = materialize_activity(site)
    _, fit = fit_users(site.users(), activity_df)
    updated_users_df = apply_updates(site.users(), site.updates())
    return predict_labels(
        updated_users_df, activity_df, save_model_to_temp_dir(site, fit)
    )


def user_label_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each user's Good, Bad and Unlabelled periods under the saved model."""
    site = Site(spark, data_dir)
    activity_df = materialize_activity(site)
    _, fit = fit_users(site.users(), activity_df)
    periods_df = label_history(
        site.users(), site.updates(), activity_df, save_model_to_temp_dir(site, fit)
    )
    return publish_table(
        periods_df, create_scratch_dir(spark, "tables"), "label_periods"
    )


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's label before the updates and after a refit from the saved centroids."""
    site = Site(spark, data_dir)
    activity_df = materialize_activity(site)
    updated_users_df = apply_updates(site.users(), site.updates())
    (old_features_df, old_fit), new_features_df = run_concurrently(
        spark,
        lambda: fit_users(site.users(), activity_df),
        lambda: materialize(
            features_from_activity(updated_users_df, activity_df), "features"
        ),
    )
    model_dir = save_model_to_temp_dir(site, old_fit)
    new_fit = fit_scores(new_features_df, start=load_model(spark, model_dir))
    save_model(spark, new_fit.model, model_dir)
    old_labels_df = old_fit.label(old_features_df).selectExpr(
        "user_id", "label AS old_label"
    )
    new_labels_df = new_fit.label(new_features_df).selectExpr(
        "user_id", "cluster AS new_cluster", "label AS new_label"
    )
    return old_labels_df.join(new_labels_df, "user_id", "full")
