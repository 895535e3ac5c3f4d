"""State and stopping criteria for an integer k-means fit."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from karmalens.clustering.model import Model, Vector
from karmalens.schemas import FEATURE_COLUMNS

MAX_ITERATIONS = 1000


class Membership(Protocol):
    """A bounded-size rule that assigns each user to their current cluster.

    Storing a rule instead of a cluster column avoids rewriting the user rows on each iteration
    and keeps the query plan from growing.
    """

    def sql(self) -> str:
        """Return a SQL expression that maps a feature row to its cluster number."""


class ClusterTransition(NamedTuple):
    """Count and feature sums of the users with the same source and target cluster in a step."""

    source: int | None
    target: int
    user_count: int
    sums: Vector


@dataclass(frozen=True)
class Cluster:
    """A centroid and aggregate statistics for the users assigned to it."""

    centroid: Vector
    user_count: int
    sums: Vector
    moved_in: int

    def next_centroid(self) -> Vector:
        """Return the feature means, truncated toward zero. An empty cluster keeps its centroid."""
        if self.user_count == 0:
            return self.centroid
        return tuple(
            total // self.user_count if total >= 0 else -(-total // self.user_count)
            for total in self.sums
        )


IterationState = tuple[Cluster, ...]


@dataclass(frozen=True)
class Fit:
    """The state of a fit. Step 0 is the initial assignment; each later step is one iteration."""

    start: Model
    membership: Membership
    steps: tuple[IterationState, ...] = ()

    @property
    def iterations(self) -> int:
        """The number of iterations run."""
        return len(self.steps) - 1

    @property
    def clusters(self) -> IterationState:
        """The latest centroids, with cluster sizes after the latest reassignment."""
        return self.steps[-1]

    @property
    def model(self) -> Model:
        """The model defined by the latest centroids."""
        return Model(tuple(cluster.centroid for cluster in self.clusters))

    @property
    def shifts(self) -> list[int]:
        """The absolute change in each centroid's score in the last iteration."""
        prev_step = self.steps[max(self.iterations - 1, 0)]
        return [
            abs(sum(old.centroid) - new)
            for old, new in zip(prev_step, self.model.scores)
        ]

    def next_model(self) -> Model:
        """Return the centroids for the next assignment step."""
        if not self.steps:
            return self.start
        return Model(tuple(cluster.next_centroid() for cluster in self.clusters))

    def advanced(
        self, membership: Membership, transitions: Iterable[ClusterTransition]
    ) -> "Fit":
        """Return a new fit with one more step, built from the given cluster transitions."""
        transitions = list(transitions)
        step = tuple(
            _build_cluster(
                cluster_id, centroid, [t for t in transitions if t.target == cluster_id]
            )
            for cluster_id, centroid in enumerate(self.next_model().centroids, start=1)
        )
        if self.steps and _compute_grand_totals(step) != _compute_grand_totals(
            self.clusters
        ):
            raise ValueError(
                "the features differ from those that this fit was started on"
            )
        return Fit(self.start, membership, (*self.steps, step))

    def label_sql(self) -> str:
        """Return a SQL expression that maps a feature row to its label."""
        return self.model.label_sql(self.membership.sql())

    def label(self, features: DataFrame) -> DataFrame:
        """Add ``cluster`` and ``label`` to the fitted rows, without a join or a shuffle."""
        return features.selectExpr(
            "*", f"{self.membership.sql()} AS cluster", f"{self.label_sql()} AS label"
        )


@dataclass(frozen=True)
class StoppingCriteria:
    """Stops a fit on convergence, at the iteration limit, or when no shift exceeds ``max_shift``."""

    max_iterations: int = MAX_ITERATIONS
    max_shift: int | None = None

    def reached(self, fit: Fit) -> bool:
        """Return whether the fit should stop."""
        if not fit.steps:
            return False
        if fit.iterations >= self.max_iterations:
            return True
        converged = not any(cluster.moved_in for cluster in fit.clusters)
        within_tolerance = (
            self.max_shift is not None and max(fit.shifts) <= self.max_shift
        )
        return fit.iterations > 0 and (converged or within_tolerance)


def _build_cluster(
    cluster_id: int, centroid: Vector, transitions: list[ClusterTransition]
) -> Cluster:
    return Cluster(
        centroid=centroid,
        user_count=sum(t.user_count for t in transitions),
        sums=tuple(
            sum(t.sums[axis] for t in transitions)
            for axis in range(len(FEATURE_COLUMNS))
        ),
        moved_in=sum(t.user_count for t in transitions if t.source != cluster_id),
    )


def _compute_grand_totals(step: IterationState) -> list[int]:
    return [sum(column) for column in zip(*((c.user_count, *c.sums) for c in step))]
