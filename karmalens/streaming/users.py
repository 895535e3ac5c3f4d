"""Streaming jobs that keep user features and labels up to date."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from karmalens import schemas
from karmalens.clustering.model import Model
from karmalens.clustering.steps import predict
from karmalens.operators.activity import activity_events, sum_activity
from karmalens.operators.profiles import features_from_activity
from karmalens.operators.updates import newest_states, add_state_features
from karmalens.plans.incremental import FeatureTable
from karmalens.sources.merged_table import MergedTable
from karmalens.sources.scratch import cached
from karmalens.streaming.runner import StreamJob, force_evaluation

_HAS_POST_AND_AWARD = f"post_count > 0 AND {' + '.join(schemas.TIER_COLUMNS)} > 0"


def feature_table(job: StreamJob) -> FeatureTable:
    """Return the table written by the feature job."""
    return FeatureTable(job.spark, job.path("features"))


def start_features(
    job: StreamJob,
    posts_dir: str,
    awards_dir: str,
    users_df: DataFrame,
    catalog_df: DataFrame,
) -> StreamingQuery:
    """Upsert the features of every user with a new post or scored award.

    Both streams feed one stateful aggregation. Its state is seven counts per user, whereas a
    stream-stream join would have to retain every row.
    """
    table = feature_table(job)
    posts_df = job.rows(posts_dir, schemas.POSTS_SCHEMA)
    awards_df = job.rows(awards_dir, schemas.AWARDS_SCHEMA)
    activity_df = sum_activity(activity_events(posts_df, awards_df, catalog_df)).filter(
        _HAS_POST_AND_AWARD
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> bool:
        # Materializing the batch first commits its state even if the join never reads it, and
        # tells the planner whether it is small enough to broadcast and avoid shuffling the users.
        with cached(batch_df) as changed_df:
            force_evaluation(changed_df)
            table.replace(batch_id, features_from_activity(users_df, changed_df))
        return True

    return job.start(activity_df, process_batch)


def label_table(job: StreamJob) -> MergedTable:
    """Return the labelling job's table of labels, each with the update it was derived from."""
    schema = "user_id bigint, updated_at timestamp_ntz, update_id bigint, score bigint, label string"
    return MergedTable(job.spark, job.path("labels"), schema, newest_states)


def start_labels(
    job: StreamJob, input_dir: str, activity_df: DataFrame, model: Model
) -> StreamingQuery:
    """Relabel users with a fixed model as their updates arrive, in any order.

    ``activity_df`` holds tier counts joined with post counts. An update that leaves its user
    without a profile sets the score and label to null.
    """
    table = label_table(job)

    def process_batch(batch_id: int, updates_df: DataFrame) -> bool:
        labelled_df = predict(
            add_state_features(newest_states(updates_df), activity_df), model
        ).selectExpr(
            "user_id",
            "updated_at",
            "update_id",
            "score",
            "nvl2(score, label, NULL) AS label",
        )
        return table.merge(batch_id, labelled_df)

    return job.start(job.rows(input_dir, schemas.UPDATES_SCHEMA), process_batch)
