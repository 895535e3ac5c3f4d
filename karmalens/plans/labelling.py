"""Jobs that label users from typed tables. ``activity`` is the join of tier and post counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from karmalens.clustering.fit import MAX_ITERATIONS, Fit, StoppingCriteria
from karmalens.clustering.model import load_model, save_model
from karmalens.clustering.reports import build_cluster_summary
from karmalens.clustering.score_kmeans import fit_scores
from karmalens.clustering.seeds import DEFAULT_SEEDS
from karmalens.clustering.steps import predict
from karmalens.operators.periods import label_periods
from karmalens.operators.profiles import (
    features_from_activity,
    select_features,
    profiles_from_activity,
)
from karmalens.operators.updates import scored_history
from karmalens.schemas import UNLABELLED
from karmalens.sources import storage
from karmalens.sources.outputs import publish_parquet, publish_table

_MODEL = "model"


def publish_fit(spark: SparkSession, fit: Fit, output_dir: str) -> None:
    """Write the centroids and cluster sizes to ``clusters``, and save a new ``model`` version."""
    publish_parquet(build_cluster_summary(spark, fit), output_dir, "clusters")
    save_model(spark, fit.model, storage.join(output_dir, _MODEL))


def label_users(
    users: DataFrame,
    activity: DataFrame,
    output_dir: str,
    seeds: Sequence[int] = DEFAULT_SEEDS,
    max_iterations: int = MAX_ITERATIONS,
    warm_start: bool = False,
) -> DataFrame:
    """Publish ``profiles``, ``labels``, ``clusters`` and ``model``, and return the labels.

    With ``warm_start``, centroids are initialized from the latest saved model instead of from
    sampled users.
    """
    spark = users.sparkSession
    initial_model = (
        load_model(spark, storage.join(output_dir, _MODEL)) if warm_start else None
    )
    profiles = publish_table(
        profiles_from_activity(users, activity), output_dir, "profiles"
    )
    features = select_features(profiles)
    fit = fit_scores(features, seeds, initial_model, StoppingCriteria(max_iterations))
    labels = publish_table(fit.label(features), output_dir, "labels")
    publish_fit(spark, fit, output_dir)
    return labels


def predict_labels(users: DataFrame, activity: DataFrame, model_dir: str) -> DataFrame:
    """Return each profiled user's score, cluster, label and margin using the latest saved model."""
    model = load_model(users.sparkSession, model_dir)
    predictions = predict(features_from_activity(users, activity), model)
    return predictions.select("user_id", "score", "cluster", "label", "margin")


def label_history(
    users: DataFrame, updates: DataFrame, activity: DataFrame, model_dir: str
) -> DataFrame:
    """Return the validity periods of each user's labels, holding activity and the model constant."""
    model = load_model(users.sparkSession, model_dir)
    states = predict(scored_history(users, updates, activity), model).selectExpr(
        "user_id", "updated_at", "score", f"nvl2(score, label, '{UNLABELLED}') AS label"
    )
    return label_periods(states)
