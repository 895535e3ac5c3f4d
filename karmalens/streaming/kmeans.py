"""Streaming k-means (k=2) over user updates, with exponential time decay.

Each centroid is a weighted mean of the feature vectors assigned to it. A vector's weight halves
with every half-life between its ``updated_at`` and the latest update seen, so a late update has
the same weight as if it had arrived on time. Users in the initial fit decay from the date of the
earliest update. Updates are deduplicated, so weights do not depend on redeliveries or micro-batch
boundaries. Each update is assigned to the nearest centroid as of the start of its batch.
"""

from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from karmalens import schemas
from karmalens.clustering.fit import Fit
from karmalens.clustering.model import Model
from karmalens.clustering.steps import assign_nearest
from karmalens.functions.numbers import exact_sum
from karmalens.operators.profiles import features_from_activity
from karmalens.schemas import FEATURE_COLUMNS
from karmalens.session import create_local_df
from karmalens.sources.documents import DocumentLog
from karmalens.sources.scratch import cached
from karmalens.streaming.deliveries import deduplicate_stream
from karmalens.streaming.runner import StreamJob, force_evaluation

HALF_LIFE_DAYS = 30.0

_EPOCH_DAY_EXPR = "unix_date(CAST(updated_at AS date))"


@dataclass(frozen=True)
class StreamingKMeansState:
    """State of both clusters as of ``day``, the epoch day of the latest update, if any.

    For each cluster, ``fitted`` and ``streamed`` hold a weight followed by the weighted sum of each
    feature. ``fitted`` covers the initial fit without decay; ``streamed`` covers the updates,
    decayed to ``day``.
    """

    centroids: list[list[float]]
    fitted: list[list[float]]
    streamed: list[list[float]]
    batch_updates: list[int]
    first_day: int | None = None
    day: int | None = None
    fitted_fading: float = 1.0

    @property
    def model(self) -> Model:
        """The current centroids as a model for labelling users."""
        return Model(tuple(map(tuple, self.centroids)))

    @property
    def totals(self) -> np.ndarray:
        """The total decayed weight and weighted feature sums of each cluster."""
        return np.array(self.fitted) * self.fitted_fading + self.streamed


def has_kmeans_state(job: StreamJob) -> bool:
    """Return whether the job's output directory contains saved centroids to resume from."""
    return _state_log(job).has(0)


def init_kmeans_state(job: StreamJob, fit: Fit) -> None:
    """Save a batch fit, weighted by its cluster sizes, as the job's initial state."""
    centroids = [list(cluster.centroid) for cluster in fit.clusters]
    fit_totals = np.array(
        [np.array([1, *c.centroid], float) * c.user_count for c in fit.clusters]
    )
    state = StreamingKMeansState(
        centroids, fit_totals.tolist(), (0 * fit_totals).tolist(), [0] * len(centroids)
    )
    _state_log(job).write(0, asdict(state))


def start_streaming_kmeans(
    job: StreamJob,
    input_dir: str,
    activity_df: DataFrame,
    half_life_days: float = HALF_LIFE_DAYS,
) -> StreamingQuery:
    """Update the saved centroids from incoming user updates, saving the state after every batch.

    ``activity_df`` holds tier counts joined with post counts. Updates that leave their user without
    a profile, such as deletions, produce no feature vector.
    """
    state_log = _state_log(job)

    def process_batch(batch_id: int, batch_df: DataFrame) -> bool:
        if state_log.has(batch_id + 1):
            return False
        state = StreamingKMeansState(**state_log.read(batch_id))
        with cached(batch_df) as updates_df:
            # The join may not read the whole batch, but the state store needs it fully evaluated.
            force_evaluation(updates_df)
            state_log.write(
                batch_id + 1,
                asdict(
                    update_kmeans_state(state, updates_df, activity_df, half_life_days)
                ),
            )
        return True

    return job.start(
        deduplicate_stream(job.rows(input_dir, schemas.UPDATES_SCHEMA), "update_id"),
        process_batch,
    )


def update_kmeans_state(
    state: StreamingKMeansState,
    updates_df: DataFrame,
    activity_df: DataFrame,
    half_life_days: float,
) -> StreamingKMeansState:
    """Return the state after one batch of new updates, aggregated in Spark by cluster and day."""
    non_deleted_df = updates_df.filter("NOT is_deleted").withColumn(
        "day", expr(_EPOCH_DAY_EXPR)
    )
    assigned_df = assign_nearest(
        features_from_activity(non_deleted_df, activity_df, "day"), state.model
    )
    sums_df = assigned_df.groupBy("cluster", "day").agg(
        count("*"), *map(exact_sum, FEATURE_COLUMNS)
    )
    rows = sorted(sums_df.collect())
    days = {state.first_day, state.day, *(row.day for row in rows)} - {None}
    first_day = min(days, default=None)
    latest_day = max(days, default=None)

    def decay_factor(day: int | None) -> float:
        return 1.0 if day is None else 0.5 ** ((latest_day - day) / half_life_days)

    stream_totals = np.array(state.streamed) * decay_factor(state.day)
    update_counts = [0] * len(stream_totals)
    for cluster, day, *totals in rows:
        stream_totals[cluster - 1] += np.array(totals, float) * decay_factor(day)
        update_counts[cluster - 1] += totals[0]
    state = replace(
        state, streamed=stream_totals.tolist(), fitted_fading=decay_factor(first_day)
    )
    centroids = [
        (totals[1:] / totals[0]).tolist() if totals[0] else old_centroid
        for old_centroid, totals in zip(state.centroids, state.totals)
    ]
    return replace(
        state,
        centroids=centroids,
        batch_updates=update_counts,
        first_day=first_day,
        day=latest_day,
    )


def read_centroid_history(job: StreamJob) -> DataFrame:
    """Return one row per batch and cluster. Batch 0 is the initial fit."""
    states = (
        StreamingKMeansState(**document) for document in _state_log(job).read_all()
    )
    rows = [
        (
            batch_no,
            state.day,
            cluster_index + 1,
            state.model.label_of(cluster_index + 1),
            *map(float, (*centroid, sum(centroid), state.totals[cluster_index, 0])),
            state.batch_updates[cluster_index],
        )
        for batch_no, state in enumerate(states)
        for cluster_index, centroid in enumerate(state.centroids)
    ]
    metrics_ddl = schemas.build_ddl(
        [*schemas.FEATURE_AND_SCORE_COLUMNS, "weight"], "double"
    )
    schema = f"batch_no int, as_of date, cluster int, label string, {metrics_ddl}, batch_updates bigint"
    return create_local_df(job.spark, rows, schema)


def _state_log(job: StreamJob) -> DocumentLog:
    return DocumentLog(job.spark, job.path("centroids"))
