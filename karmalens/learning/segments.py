"""Euclidean k-means on the scaled features, fitting several values of k in the same passes."""

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc

from karmalens.clustering.fit import MAX_ITERATIONS
from karmalens.clustering.seeds import TooFewUsersError
from karmalens.learning.grid_start import build_grid_histogram
from karmalens.learning.scaling import SCALED_COLUMNS, ScalingParams, fit_scaling
from karmalens.schemas import BAD, GOOD, build_ddl
from karmalens.session import create_local_df
from karmalens.sources.documents import DocumentLog

# The last digits of a floating-point sum depend on summation order. Rounding them off keeps
# centroids and costs reproducible across runs.
_ROUNDING_DIGITS = 9
_SAME_POINT_TOLERANCE = 1e-16


@dataclass(frozen=True)
class Segment:
    """A cluster's centroid and statistics. ``cost`` is the within-cluster sum of squares."""

    centre: tuple[float, ...]
    mean: tuple[float, ...]
    user_count: int
    cost: float
    mean_score: float


@dataclass(frozen=True)
class SegmentModel:
    """Scaling parameters and the centroids of the Good and Bad segments."""

    scaling: ScalingParams
    good_centre: tuple[float, ...]
    bad_centre: tuple[float, ...]

    def label(self, features: DataFrame) -> DataFrame:
        """Add a ``label`` column based on the nearest centroid."""
        good_distance, bad_distance = (
            _squared_distance_sql(f"{value!r}D" for value in centroid)
            for centroid in (self.good_centre, self.bad_centre)
        )
        return self.scaling.apply(features).selectExpr(
            *features.columns,
            f"if({good_distance} < {bad_distance}, '{GOOD}', '{BAD}') AS label",
        )

    def save(self, spark: SparkSession, model_dir: str) -> int:
        """Save the model as a new version in ``model_dir``."""
        return DocumentLog(spark, model_dir).append(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SegmentModel":
        """Load the latest saved version of the model."""
        payload = DocumentLog(spark, model_dir).read()
        scaling = ScalingParams(
            **{name: tuple(values) for name, values in payload["scaling"].items()}
        )
        return cls(scaling, tuple(payload["good_centre"]), tuple(payload["bad_centre"]))


def fit_good_and_bad(features: DataFrame) -> SegmentModel:
    """Fit two segments on scaled features and label the one with the higher mean score Good."""
    scaling = fit_scaling(features)
    segments_by_k = fit_segments(scaling.apply(features), [2], tolerance=0.002)
    if not segments_by_k:
        raise TooFewUsersError("2 segments need 2 distinct feature vectors")
    bad, good = sorted(segments_by_k[2], key=lambda segment: segment.mean_score)
    return SegmentModel(scaling, good.centre, bad.centre)


def sweep_cluster_counts(features: DataFrame, k_values: Iterable[int]) -> DataFrame:
    """Return the centroid, size and cost of every cluster for each k in ``k_values``."""
    segments_by_k = fit_segments(
        fit_scaling(features).apply(features), k_values, tolerance=0.025
    )
    rows = [
        (k, cluster_id, *segment.centre, segment.user_count, segment.cost)
        for k, segments in sorted(segments_by_k.items())
        for cluster_id, segment in enumerate(segments, start=1)
    ]
    ddl = f"k int, cluster int, {build_ddl(SCALED_COLUMNS, 'double')}, user_count bigint, cost double"
    return create_local_df(features.sparkSession, rows, ddl)


def fit_segments(
    scaled_df: DataFrame,
    k_values: Iterable[int],
    tolerance: float,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, list[Segment]]:
    """Fit k non-empty segments for each k, skipping any k above the number of distinct vectors.

    Each iteration runs one map-side aggregation for all active fits. A fit converges once every
    centroid is within ``tolerance`` of its cluster's mean. Raises ``RuntimeError`` if any fit has
    not converged after ``max_iterations``.
    """
    grid = build_grid_histogram(scaled_df)
    active = {
        k: grid.starting_centres(k).round(_ROUNDING_DIGITS)
        for k in k_values
        if grid.counts.size
    }
    converged = {}
    for _ in range(max_iterations):
        if not active:
            break
        for k, segments in _compute_segment_stats(scaled_df, active).items():
            centroids = active.pop(k)
            if len(segments) < k:
                if (farthest := _find_farthest_point(scaled_df, centroids)) is not None:
                    centroids[min(set(range(k)) - segments.keys())] = farthest
                    active[k] = centroids
                continue
            means = np.array([segments[idx].mean for idx in range(k)])
            if np.linalg.norm(means - centroids, axis=1).max() <= tolerance:
                converged[k] = [segments[idx] for idx in range(k)]
            else:
                active[k] = means
    if active:
        raise RuntimeError(
            f"k = {sorted(active)} did not settle in {max_iterations} iterations"
        )
    return converged


def _compute_segment_stats(
    scaled_df: DataFrame, centroids_by_k: Mapping[int, np.ndarray]
) -> dict[int, dict[int, Segment]]:
    """Return the non-empty segments for each k, keyed by centroid index."""
    stats_df = (
        _nearest(scaled_df, centroids_by_k)
        .groupBy("k", "place")
        .agg(count("*"), F.sum("cost"), avg("score"), *map(avg, SCALED_COLUMNS))
    )
    segments_by_k: dict[int, dict[int, Segment]] = {k: {} for k in centroids_by_k}
    for k, idx, user_count, cost, mean_score, *mean in stats_df.collect():
        segments_by_k[k][idx] = Segment(
            centre=tuple(centroids_by_k[k][idx].tolist()),
            mean=tuple(round(value, _ROUNDING_DIGITS) for value in mean),
            user_count=user_count,
            cost=round(float(f"{cost:.{_ROUNDING_DIGITS}e}"), _ROUNDING_DIGITS),
            mean_score=mean_score,
        )
    return segments_by_k


def _find_farthest_point(
    scaled_df: DataFrame, centroids: np.ndarray
) -> np.ndarray | None:
    """Return the farthest point to reseed an empty cluster, or None if all points are centroids."""
    assigned_df = _nearest(scaled_df, {len(centroids): centroids})
    cost, *point = (
        assigned_df.select("cost", *SCALED_COLUMNS)
        .orderBy(desc("cost"), *SCALED_COLUMNS)
        .first()
    )
    return np.round(point, _ROUNDING_DIGITS) if cost > _SAME_POINT_TOLERANCE else None


def _nearest(
    scaled_df: DataFrame, centroids_by_k: Mapping[int, np.ndarray]
) -> DataFrame:
    """Return the nearest centroid's index (``place``) and ``cost`` for each user and ``k``.

    Centroids are passed as an array literal so that Spark reuses generated code across iterations.
    """
    num_features = len(SCALED_COLUMNS)
    centroids_sql = ", ".join(
        f"struct({k} AS k, array({', '.join(f'{x!r}D' for x in centroids.ravel().tolist())}) AS flat)"
        for k, centroids in centroids_by_k.items()
    )
    distances_sql = ", ".join(
        _squared_distance_sql(
            f"get(flat, {idx * num_features + axis})" for axis in range(num_features)
        )
        for idx in range(max(centroids_by_k))
    )
    return (
        scaled_df.selectExpr(
            "score", *SCALED_COLUMNS, f"inline(array({centroids_sql}))"
        )
        .selectExpr("*", f"array({distances_sql}) AS distances")
        .selectExpr(
            "*",
            "array_min(distances) AS cost",
            "array_position(distances, cost) - 1 AS place",
        )
    )


def _squared_distance_sql(centroid: Iterable[str]) -> str:
    return " + ".join(
        f"({col} - {value}) * ({col} - {value})"
        for col, value in zip(SCALED_COLUMNS, centroid)
    )
