"""A k-means fit that checkpoints every step and can resume after an interruption."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from karmalens.clustering.bands import ScoreBands
from karmalens.clustering.fit import Cluster, Fit, StoppingCriteria
from karmalens.clustering.model import Model
from karmalens.clustering.score_kmeans import new_fit, run_fits
from karmalens.clustering.seeds import DEFAULT_SEEDS, sample_initial_users
from karmalens.sources.documents import DocumentLog


def fit_with_checkpoints(
    features: DataFrame,
    state_dir: str,
    seeds: Sequence[int] = DEFAULT_SEEDS,
    stop: StoppingCriteria = StoppingCriteria(),
) -> Fit:
    """Resume the fit checkpointed in ``state_dir``, or start a new one from ``seeds``.

    Completed steps are not rerun. Resuming with different features is an error.
    """
    checkpoint_log = DocumentLog(features.sparkSession, state_dir)

    def save_checkpoint(fit: Fit) -> None:
        checkpoint_log.write(
            fit.iterations, [asdict(cluster) for cluster in fit.clusters]
        )

    fit = _restore_fit(checkpoint_log) or new_fit(
        Model.from_rows(sample_initial_users(features, seeds))
    )
    return run_fits(features, {None: fit}, stop, on_step=save_checkpoint)[None]


def _restore_fit(checkpoint_log: DocumentLog) -> Fit | None:
    steps = tuple(
        tuple(_deserialize_cluster(**record) for record in step)
        for step in checkpoint_log.read_all()
    )
    if not steps:
        return None
    bands = ScoreBands()
    for step in steps:
        bands = bands.reassigned([sum(cluster.centroid) for cluster in step])
    return Fit(Model(tuple(cluster.centroid for cluster in steps[0])), bands, steps)


def _deserialize_cluster(
    centroid: list[int], user_count: int, sums: list[int], moved_in: int
) -> Cluster:
    return Cluster(tuple(centroid), user_count, tuple(sums), moved_in)
