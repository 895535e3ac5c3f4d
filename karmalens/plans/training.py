"""Jobs that train a model on a site's typed tables, save it and return per-user predictions."""

from pyspark.sql import DataFrame

from karmalens.learning.classifier import train_and_predict
from karmalens.learning.early_activity import EARLY_MEASURES, add_early_activity
from karmalens.learning.segments import fit_good_and_bad
from karmalens.operators.label_reports import latest_verdicts
from karmalens.operators.profiles import add_features
from karmalens.plans.site_steps import site_labels, site_profiles, materialize_features
from karmalens.schemas import (
    ACTIVITY_COUNT_COLUMNS,
    FEATURE_AND_SCORE_COLUMNS,
    USER_METRIC_COLUMNS,
)
from karmalens.sources.scratch import materialize
from karmalens.sources.site import Site


def learn_segments(site: Site, model_dir: str) -> DataFrame:
    """Fit two user segments, scaling features so badges weigh as much as votes and reputation."""
    features_df = materialize_features(site)
    model = fit_good_and_bad(features_df)
    model.save(site.spark, model_dir)
    return model.label(features_df).select("user_id", "score", "label")


def learn_verdicts(site: Site, model_dir: str) -> DataFrame:
    """Train a classifier to predict moderator verdicts from user profile metrics."""
    verdicts_df = latest_verdicts(site.reviews())
    users_df = add_features(site_profiles(site)).join(verdicts_df, "user_id", "left")
    feature_columns = [
        *USER_METRIC_COLUMNS,
        *ACTIVITY_COUNT_COLUMNS,
        *FEATURE_AND_SCORE_COLUMNS,
    ]
    predictions_df = train_and_predict(
        users_df, "verdict", feature_columns, "score", model_dir
    )
    return predictions_df.select("user_id", "verdict", "held_out", "good_probability")


def learn_early_labels(site: Site, model_dir: str) -> DataFrame:
    """Train a classifier to predict final labels from users' first 90 days of posts and awards."""
    labelled_df = site_labels(site).join(site.users(), "user_id")
    signups_df = materialize(
        labelled_df.select("user_id", "label", "joined_at"), "labels"
    )
    users_df = add_early_activity(
        signups_df, site.posts(), site.awards(), site.catalog()
    )
    predictions_df = train_and_predict(
        users_df, "label", list(EARLY_MEASURES), "early_posts", model_dir
    )
    return predictions_df.select(
        "user_id", "label", "early_posts", "held_out", "good_probability"
    )


TRAINERS = {
    "segments": learn_segments,
    "verdicts": learn_verdicts,
    "early-labels": learn_early_labels,
}
