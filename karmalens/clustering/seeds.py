"""Deterministic sampling of users with distinct scores as initial centroids."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, struct, when

from karmalens.functions.cases import GroupKey, build_case_sql
from karmalens.operators.sampling import shuffle_key
from karmalens.schemas import FEATURE_COLUMNS

DEFAULT_SEEDS = (50, 100)

SampledUsers = dict[GroupKey, list[Row]]


class TooFewUsersError(ValueError):
    """Raised when there are fewer distinct scores than requested clusters."""


def get_default_seeds(num_clusters: int) -> list[int]:
    """Return one seed per cluster: 50, 100, 150 and so on."""
    return [DEFAULT_SEEDS[0] * cluster for cluster in range(1, num_clusters + 1)]


class SamplingSpec(NamedTuple):
    """One seed per cluster, and an optional feature to set to 0 for every user."""

    seeds: Sequence[int] = DEFAULT_SEEDS
    without: str | None = None


def sample_initial_users(
    features: DataFrame, seeds: Sequence[int] = DEFAULT_SEEDS
) -> list[Row]:
    """Return the first user in each seed's random order, skipping scores already sampled."""
    samples = sample_initial_users_batch(features, [SamplingSpec(seeds)])
    if not samples:
        raise TooFewUsersError(
            f"{len(seeds)} clusters need {len(seeds)} distinct scores"
        )
    return samples[0]


def sample_initial_users_batch(
    features: DataFrame, specs: Sequence[SamplingSpec]
) -> SampledUsers:
    """Sample users for each spec, keyed by spec index, omitting specs with too few distinct scores.

    All specs must have the same number of seeds. They share one global aggregation, so user rows
    are neither duplicated nor sorted.
    """

    def find_candidates(samples: SampledUsers) -> SampledUsers:
        agg_exprs = (
            _first_users_agg(spec, _unused_score_sql(samples.get(i, [])))
            for i, spec in enumerate(specs)
        )
        return dict(enumerate(features.agg(*agg_exprs).collect()[0]))

    return _sample_with_distinct_scores(find_candidates, len(specs[0].seeds))


def sample_initial_users_by_group(
    features: DataFrame, seeds: Sequence[int], by: str
) -> SampledUsers:
    """Sample users within each group of ``by``, omitting groups with too few distinct scores."""

    def find_candidates(samples: SampledUsers) -> SampledUsers:
        predicate = build_case_sql(
            by,
            {group: _unused_score_sql(users) for group, users in samples.items()},
            "true",
        )
        return dict(
            features.groupBy(by)
            .agg(_first_users_agg(SamplingSpec(seeds), predicate))
            .collect()
        )

    return _sample_with_distinct_scores(find_candidates, len(seeds))


def _sample_with_distinct_scores(
    find_candidates: Callable[[SampledUsers], SampledUsers], size: int
) -> SampledUsers:
    """Sample one user per seed, running another pass only when two candidates share a score."""
    samples: SampledUsers = {}
    has_collision = True
    while has_collision:
        has_collision = False
        for group, candidates in find_candidates(samples).items():
            users = samples.setdefault(group, [])
            for candidate in filter(None, candidates[len(users) :]):
                if any(candidate.score == user.score for user in users):
                    has_collision = True
                    break
                users.append(candidate)
    return {group: users for group, users in samples.items() if len(users) == size}


def _unused_score_sql(sampled_users: Sequence[Row]) -> str:
    """Build a SQL predicate, with a ``{score}`` placeholder, that excludes these users' scores."""
    return (
        " AND ".join(f"{{score}} <> {user.score}" for user in sampled_users) or "true"
    )


def _first_users_agg(spec: SamplingSpec, predicate_template: str) -> Column:
    """Build an aggregate that selects the first user with an unused score in each seed's order."""
    feature_exprs = {
        name: "0L" if name == spec.without else name for name in FEATURE_COLUMNS
    }
    score_sql = " + ".join(feature_exprs.values()) if spec.without else "score"
    fields = [
        expr(f"{sql} AS {name}")
        for name, sql in {"score": score_sql, **feature_exprs}.items()
    ]
    is_eligible = expr(predicate_template.format(score=score_sql))
    users = (
        struct(shuffle_key(seed).alias("draw"), "user_id", *fields)
        for seed in spec.seeds
    )
    return array(*(F.min(when(is_eligible, user)) for user in users))
