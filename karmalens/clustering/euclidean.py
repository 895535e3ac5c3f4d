"""Integer k-means (k=2) with exact comparison of squared Euclidean distances."""

from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from karmalens.clustering.fit import Fit, ClusterTransition, StoppingCriteria
from karmalens.clustering.model import Model
from karmalens.functions.numbers import exact_sum
from karmalens.schemas import FEATURE_COLUMNS

_INITIAL_TIE_CLUSTER = 2
# Below this magnitude, squared distances and feature sums fit in 64-bit integers, which are much
# faster than decimals.
_SMALL_VALUE_LIMIT = 2**24


@dataclass(frozen=True)
class StickyTieMembership:
    """Assigns each user by the most recent centroid pair that is not a tie for that user.

    ``pairs`` is ordered newest to oldest and retains only pairs that determine at least one
    assignment. Each pair reduces the subspace of still-tied users by one dimension, so there are
    at most five.
    """

    needs_decimals: bool
    pairs: tuple[Model, ...] = ()

    def sql(self) -> str:
        """Return a SQL expression that maps a feature row to its cluster."""
        return f"coalesce({', '.join([*map(self.nearer, self.pairs), str(_INITIAL_TIE_CLUSTER)])})"

    def nearer(self, pair: Model) -> str:
        """Return a SQL expression for the strictly closer of two centroids, or null on a tie.

        The difference of the two squared distances is linear in the features.
        """
        first, second = pair.centroids
        type_suffix = "BD" if self.needs_decimals else "L"
        linear_terms = " + ".join(
            f"{2 * (b - a)}{type_suffix} * {feature}"
            for a, b, feature in zip(first, second, FEATURE_COLUMNS)
        )
        intercept = sum(a * a - b * b for a, b in zip(first, second))
        return f"CASE signum({linear_terms} + {intercept}{type_suffix}) WHEN -1 THEN 1 WHEN 1 THEN 2 END"


def fit_euclidean(
    features: DataFrame, start: Model, stop: StoppingCriteria = StoppingCriteria()
) -> Fit:
    """Cluster users from two initial centroids, with one map-side aggregation per iteration."""
    bounds = features.agg(
        *map(F.min, FEATURE_COLUMNS), *map(F.max, FEATURE_COLUMNS)
    ).collect()[0]
    max_abs_value = max(abs(value or 0) for value in chain(bounds, *start.centroids))
    fit = Fit(
        start, StickyTieMembership(needs_decimals=max_abs_value >= _SMALL_VALUE_LIMIT)
    )
    while not stop.reached(fit):
        fit = _run_iteration(features, fit)
    return fit


def _run_iteration(features: DataFrame, fit: Fit) -> Fit:
    membership = fit.membership
    pairs = (fit.next_model(), *membership.pairs)
    group_totals = features.groupBy(
        *(expr(membership.nearer(pair)) for pair in pairs)
    ).agg(
        count("*"),
        *map(exact_sum if membership.needs_decimals else F.sum, FEATURE_COLUMNS),
    )
    transitions, used_pair_indices = [], set()
    for row in group_totals.collect():
        assignments, (user_count, *sums) = row[: len(pairs)], row[len(pairs) :]
        prev_cluster = next(filter(None, assignments[1:]), _INITIAL_TIE_CLUSTER)
        source = prev_cluster if fit.steps else None
        transitions.append(
            ClusterTransition(
                source,
                assignments[0] or prev_cluster,
                user_count,
                tuple(map(int, sums)),
            )
        )
        used_pair_indices.add(
            next((i for i, cluster in enumerate(assignments) if cluster), None)
        )
    retained_pairs = tuple(
        pair for i, pair in enumerate(pairs) if i in used_pair_indices
    )
    return fit.advanced(replace(membership, pairs=retained_pairs), transitions)
