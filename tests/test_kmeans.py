"""Tests for integer k-means against a row-by-row reference implementation."""

import hashlib
import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from karmalens.clustering import quality, variants
from karmalens.clustering.bands import ScoreBands
from karmalens.clustering.euclidean import fit_euclidean
from karmalens.clustering.fit import StoppingCriteria
from karmalens.clustering.model import Model, load_model, save_model
from karmalens.clustering.reports import build_cluster_summary
from karmalens.clustering.resumable import fit_with_checkpoints
from karmalens.clustering.score_kmeans import (
    fit_scores,
    label_groups,
    new_fit,
    run_fits,
)
from karmalens.clustering.seeds import TooFewUsersError, sample_initial_users
from tests.support import as_vector, assert_rows, create_features_df


def score_distance(a, b):
    return abs(sum(a) - sum(b))


def squared_distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def choose_nearest_cluster(distances, current_cluster):
    nearest = [
        n for n, distance in enumerate(distances, start=1) if distance == min(distances)
    ]
    return current_cluster if current_cluster in nearest else nearest[-1]


def reference_kmeans(vectors, centroids, distance_fn=score_distance):
    """Run k-means locally and return the final assignments, centroids and iteration count."""
    clusters, centroids = [None] * len(vectors), list(centroids)
    for iteration in range(1001):
        for i in range(len(centroids)):
            if members := [
                v for v, cluster in zip(vectors, clusters) if cluster == i + 1
            ]:
                centroids[i] = tuple(
                    int(Fraction(sum(x), len(x))) for x in zip(*members)
                )
        previous_clusters = clusters
        clusters = [
            choose_nearest_cluster(
                [distance_fn(vector, centroid) for centroid in centroids], cluster
            )
            for vector, cluster in zip(vectors, previous_clusters)
        ]
        if clusters == previous_clusters:
            break
    return clusters, tuple(centroids), iteration


def summarize_fit(fit, features_df):
    clusters = [row.cluster for row in sorted(fit.label(features_df).collect())]
    return clusters, fit.model.centroids, fit.iterations


def model(*vectors):
    return Model(tuple(map(as_vector, vectors)))


def random_vectors(rng, count, spread):
    return [tuple(rng.randint(-spread, spread) for _ in range(4)) for _ in range(count)]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-6, 6), min_size=4, max_size=4), min_size=1, max_size=6
    )
)
def test_score_bands_match_reference_for_any_centroid_history(history):
    bands, clusters = ScoreBands(), dict.fromkeys(range(-9, 10))
    for centroids in history:
        bands = bands.reassigned(centroids)
        clusters = {
            s: choose_nearest_cluster([abs(s - c) for c in centroids], prev)
            for s, prev in clusters.items()
        }
        assert {score: bands.cluster_of(score) for score in clusters} == clusters


@pytest.mark.parametrize("reach", [0, 3, 512])
def test_grouped_fits_match_independent_reference_fits(spark, reach):
    rng, group_size = random.Random(reach), 25
    groups = [
        random_vectors(rng, group_size, spread) for spread in [1, 2, 30, 10**6] * 10
    ]
    initial_models = [model(*vectors[: rng.randint(2, 5)]) for vectors in groups]
    features_df = create_features_df(spark, sum(groups, [])).selectExpr(
        "*", f"user_id div {group_size} AS part"
    )

    fits = run_fits(
        features_df,
        dict(enumerate(map(new_fit, initial_models))),
        by="part",
        reach=reach,
    )

    clusters = [
        row.cluster for row in sorted(label_groups(features_df, fits, "part").collect())
    ]
    for group_id, fit in fits.items():
        actual = (
            clusters[group_id * group_size : (group_id + 1) * group_size],
            fit.model.centroids,
            fit.iterations,
        )
        assert actual == reference_kmeans(
            groups[group_id], initial_models[group_id].centroids
        )


def test_fit_matches_reference_when_score_range_exceeds_reach(spark):
    rng = random.Random(4)
    vectors = [as_vector(int(1000 * rng.paretovariate(1.5))) for _ in range(20_000)]
    features_df = create_features_df(spark, vectors)
    fit = fit_scores(features_df)
    assert summarize_fit(fit, features_df) == reference_kmeans(
        vectors, fit.start.centroids
    )


@pytest.mark.parametrize(
    ("scores", "start", "expected"),
    [
        pytest.param([0, 2, 4], (0, 4), [1, 2, 2], id="first tie goes to 2"),
        pytest.param([0, 4, 6], (4, 6), [1, 1, 2], id="tie stays in 1"),
        pytest.param([0, 4, 6], (6, 4), [2, 2, 1], id="tie stays in 2"),
    ],
)
@pytest.mark.parametrize("fit_with", [fit_scores, fit_euclidean])
def test_tie_breaking(spark, fit_with, scores, start, expected):
    features_df = create_features_df(spark, scores)
    assert (
        summarize_fit(fit_with(features_df, start=model(*start)), features_df)[0]
        == expected
    )


@pytest.mark.parametrize(("seed", "spread"), [(1, 1), (2, 2), (3, 2), (4, 10**17)])
def test_euclidean_fit_matches_reference(spark, seed, spread):
    vectors = random_vectors(random.Random(seed), 60, spread)
    features_df = create_features_df(spark, vectors)
    fit = fit_euclidean(features_df, model(*vectors[:2]))
    assert summarize_fit(fit, features_df) == reference_kmeans(
        vectors, vectors[:2], squared_distance
    )
    assert len(fit.membership.pairs) <= 5


def test_empty_cluster_keeps_previous_centroid(spark):
    vectors = [(2, 3, 1, 0), (2, 3, 0, 0), (1, 2, 1, 1)]
    features_df = create_features_df(spark, vectors)
    fit = fit_scores(
        features_df, start=model(*vectors[:2]), stop=StoppingCriteria(max_iterations=1)
    )
    summary_df = build_cluster_summary(spark, fit).select(
        "cluster", "score", "user_count"
    )
    assert_rows(summary_df, [(1, 6, 3), (2, 3, 0)])
    assert fit.next_model().centroids[1] == (1, 2, 0, 0)
    assert_rows(
        quality.compute_silhouettes(features_df, fit),
        [(0, 1, 1.0, None, 0.0), (1, 1, 0.5, None, 0.0), (2, 1, 0.5, None, 0.0)],
    )


def test_sums_beyond_int64_do_not_overflow(spark):
    max_int64 = 2**63 - 1
    fit = fit_scores(
        create_features_df(spark, [max_int64, max_int64 - 2, -max_int64, -max_int64]),
        start=model(max_int64, -max_int64),
    )
    assert fit.model == model(max_int64 - 1, -max_int64)


def test_initial_users_have_distinct_scores_and_ignore_partitioning(spark):
    scores = [5] * 40 + [6, 6, 7]
    seeds = (50, 100, 150)
    expected = []
    for seed in seeds:
        candidates = [
            u
            for u, score in enumerate(scores)
            if all(score != scores[e] for e in expected)
        ]
        expected.append(
            min(
                candidates,
                key=lambda u: hashlib.md5(f"{seed}:{u}".encode()).hexdigest(),
            )
        )
    features_df = create_features_df(spark, scores)
    for df in (features_df, features_df.repartition(5)):
        assert [user.user_id for user in sample_initial_users(df, seeds)] == expected


@pytest.mark.parametrize("vectors", [[], [5], [5, 5, (10, -5, 0, 0)]])
def test_split_requires_two_distinct_scores(spark, vectors):
    features_df = create_features_df(spark, vectors)
    with pytest.raises(TooFewUsersError):
        fit_scores(features_df)
    assert quality.compute_optimal_split(features_df).count() == 0


def test_fit_resumes_from_latest_checkpoint(spark, tmp_path):
    features_df = create_features_df(spark, [n * n for n in range(200)])
    full_fit = fit_scores(features_df, seeds=(1, 2))
    assert full_fit.iterations > 2
    assert (
        fit_with_checkpoints(
            features_df, str(tmp_path), (1, 2), StoppingCriteria(2)
        ).iterations
        == 2
    )
    checkpoint_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("*.json")
    }

    with pytest.raises(ValueError, match="features differ"):
        fit_with_checkpoints(features_df.filter("user_id > 0"), str(tmp_path))
    assert fit_with_checkpoints(features_df, str(tmp_path)) == full_fit
    assert {
        path: path.stat().st_mtime_ns for path in checkpoint_mtimes
    } == checkpoint_mtimes


def test_save_model_preserves_previous_versions(spark, tmp_path):
    models = [model(1, 2), model((4, -3, 2, 1), 9)]
    assert [save_model(spark, m, str(tmp_path)) for m in models] == [0, 1]
    assert [
        load_model(spark, str(tmp_path), 0),
        load_model(spark, str(tmp_path)),
    ] == models


def test_cluster_one_is_labelled_good_when_centroid_scores_tie():
    assert [model((10, 0, 0, 0), 10).label_of(cluster) for cluster in (1, 2)] == [
        "Good",
        "Bad",
    ]


@pytest.mark.parametrize(
    ("scores", "cut"),
    [
        ([0, 1, 2], 0),
        ([0, 10**17, 2 * 10**17], 0),
        ([0, 10**17, 2 * 10**17 + 1], 10**17),
    ],
)
def test_best_threshold_is_exact_and_prefers_lowest_on_tie(spark, scores, cut):
    assert quality.find_best_threshold(create_features_df(spark, scores)) == cut


def test_ablation_skips_fit_with_one_distinct_score(spark):
    features_df = create_features_df(spark, [1, 2, 90])
    ablation_df = variants.run_feature_ablation(
        features_df, fit_scores(features_df)
    ).select("dropped_feature")
    assert_rows(ablation_df, zip(["vote_ratio", "question_ratio", "answer_ratio"]))


def test_small_sample_retains_single_outlier(spark):
    features_df = create_features_df(spark, [3] * 300 + [50])
    assert sorted(
        variants.fit_on_sample(features_df, share=0.01, min_users=1).scores
    ) == [3, 50]
