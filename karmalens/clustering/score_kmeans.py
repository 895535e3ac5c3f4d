"""Integer k-means using the score distance.

The distance between two vectors is the absolute value of the sum of their signed differences,
that is, the difference of their scores. Centroids are truncated integer means. MLlib's k-means
supports neither.

Each pass is one Spark aggregation that computes user counts and feature sums between the cluster
boundaries. It uses map-side partial aggregation, so user rows are never shuffled. Scores near a
boundary are aggregated individually, so the same pass gives exact results for later iterations
until a boundary moves outside that radius. The result size depends on the number of boundaries,
not on the data volume.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import accumulate, chain, pairwise
from operator import add, sub

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from karmalens.clustering.bands import ScoreBands, get_representative_scores
from karmalens.clustering.fit import Fit, ClusterTransition, StoppingCriteria
from karmalens.clustering.model import Model
from karmalens.clustering.seeds import (
    DEFAULT_SEEDS,
    sample_initial_users,
    sample_initial_users_by_group,
)
from karmalens.functions.cases import GroupKey, build_case_sql
from karmalens.functions.numbers import exact_sum, to_wide_decimal
from karmalens.schemas import FEATURE_COLUMNS

# Number of scores on each side of a boundary that a pass aggregates individually.
BOUNDARY_RADIUS = 512


def fit_scores(
    features: DataFrame,
    seeds: Sequence[int] = DEFAULT_SEEDS,
    start: Model | None = None,
    stop: StoppingCriteria = StoppingCriteria(),
) -> Fit:
    """Cluster users, initialising from the ``start`` centroids or from one sampled user per seed.

    ``features`` is scanned several times, so it should be materialized.
    """
    start = start or Model.from_rows(sample_initial_users(features, seeds))
    return run_fits(features, {None: new_fit(start)}, stop)[None]


def fit_groups(
    features: DataFrame,
    by: str,
    seeds: Sequence[int] = DEFAULT_SEEDS,
    stop: StoppingCriteria = StoppingCriteria(),
) -> dict[GroupKey, Fit]:
    """Fit an independent model for each value of the low-cardinality integer column ``by``.

    All groups share every pass, and large groups are distributed across tasks, avoiding skew.
    Groups with fewer distinct scores than seeds are skipped.
    """
    initial_users = sample_initial_users_by_group(features, seeds, by)
    fits = {
        group: new_fit(Model.from_rows(users)) for group, users in initial_users.items()
    }
    return run_fits(features, fits, stop, by)


def label_groups(
    features: DataFrame, fits: Mapping[GroupKey, Fit], by: str
) -> DataFrame:
    """Add ``cluster`` and ``label`` using each group's fit; both are null for unfitted groups."""
    cluster_sql = build_case_sql(
        by, {group: fit.membership.sql() for group, fit in fits.items()}
    )
    label_sql = build_case_sql(
        by, {group: fit.label_sql() for group, fit in fits.items()}
    )
    return features.selectExpr(
        "*", f"int({cluster_sql}) AS cluster", f"string({label_sql}) AS label"
    )


def new_fit(start: Model) -> Fit:
    """Create an initial fit with no cluster assignments."""
    return Fit(start, ScoreBands())


def run_fits(
    features: DataFrame,
    fits: Mapping[GroupKey, Fit],
    stop: StoppingCriteria = StoppingCriteria(),
    by: str | None = None,
    on_step: Callable[[Fit], None] | None = None,
    reach: int = BOUNDARY_RADIUS,
    weight: str | None = None,
) -> dict[GroupKey, Fit]:
    """Iterate several fits in shared passes until each meets the stopping criteria.

    With ``by``, each fit uses the rows where that column equals its key. Otherwise every fit
    uses all rows. ``weight`` names an integer column with the number of users each row represents.
    """
    fits = dict(fits)
    while active_keys := [key for key, fit in fits.items() if not stop.reached(fit)]:
        boundaries = {key: _compute_next_bands(fits[key])[1] for key in active_keys}
        for key, sums in _aggregate_near_boundaries(
            features, boundaries, by, reach, weight
        ).items():
            while not stop.reached(fits[key]) and (
                next_fit := _try_advance_fit(fits[key], sums)
            ):
                fits[key] = next_fit
                if on_step:
                    on_step(next_fit)
    return fits


class _RangeSums:
    """Prefix sums of user counts and features over score ranges that cover all users."""

    def __init__(self, ranges: Iterable[Sequence[int]]) -> None:
        ranges = sorted(ranges)
        self._lows = [low for low, *_ in ranges]
        self._highs = [high for _, high, *_ in ranges]
        self._running = list(
            accumulate(
                (totals for _, _, *totals in ranges),
                lambda acc, totals: list(map(add, acc, totals)),
                initial=[0] * (1 + len(FEATURE_COLUMNS)),
            )
        )

    def split_at(self, cuts: Sequence[int]) -> list[list[int]] | None:
        """Return the totals between ascending cut points, or None if one falls inside a range."""
        indices = [bisect_right(self._lows, cut) for cut in cuts]
        if any(
            index and self._highs[index - 1] > cut for index, cut in zip(indices, cuts)
        ):
            return None
        prefix_sums = [self._running[index] for index in (0, *indices, -1)]
        return [list(map(sub, upper, lower)) for lower, upper in pairwise(prefix_sums)]


def _compute_next_bands(fit: Fit) -> tuple[ScoreBands, list[int]]:
    """Return the next iteration's bands and the sorted union of the current and next boundaries."""
    bands = fit.membership.reassigned(fit.next_model().scores)
    return bands, sorted({*fit.membership.cuts, *bands.cuts})


def _try_advance_fit(fit: Fit, sums: _RangeSums) -> Fit | None:
    """Advance the fit by one iteration, or return None if that requires a new pass."""
    bands, cuts = _compute_next_bands(fit)
    totals = sums.split_at(cuts)
    if totals is None:
        return None
    transitions = (
        ClusterTransition(
            fit.membership.cluster_of(score),
            bands.cluster_of(score),
            user_count,
            tuple(feature_sums),
        )
        for score, (user_count, *feature_sums) in zip(
            get_representative_scores(cuts), totals
        )
    )
    return fit.advanced(bands, transitions)


def _aggregate_near_boundaries(
    features: DataFrame,
    boundaries: Mapping[GroupKey, list[int]],
    by: str | None,
    reach: int,
    weight: str | None,
) -> dict[GroupKey, _RangeSums]:
    """Run one aggregation pass and return the range sums for each fit."""
    if by is None:
        group_cols = [expr(_range_id_sql(chain(*boundaries.values()), reach))]
    else:
        range_id_exprs = {
            key: _range_id_sql(cuts, reach) for key, cuts in boundaries.items()
        }
        group_cols = [col(by), expr(build_case_sql(by, range_id_exprs))]
    agg_exprs = [count("*"), *map(exact_sum, FEATURE_COLUMNS)]
    if weight:
        agg_exprs = [
            F.sum(weight),
            *(F.sum(to_wide_decimal(name) * col(weight)) for name in FEATURE_COLUMNS),
        ]
    sums_df = features.groupBy(*group_cols).agg(
        F.min("score"), F.max("score"), *agg_exprs
    )
    ranges = defaultdict(list)
    for row in sums_df.collect():
        ranges[row[0] if by else None].append(
            [int(value) for value in row[len(group_cols) :]]
        )
    if by is None:
        return dict.fromkeys(boundaries, _RangeSums(ranges[None]))
    return {key: _RangeSums(ranges[key]) for key in boundaries}


def _range_id_sql(cuts: Iterable[int], reach: int) -> str:
    """Build SQL for an ID that increases with score within ``reach`` of a cut and is constant elsewhere."""
    terms = [
        f"(least(greatest(score, {cut - reach}), {cut + reach + 1}) - {cut})"
        for cut in sorted(set(cuts))
    ]
    return f"bigint({' + '.join(terms) or 0})"
