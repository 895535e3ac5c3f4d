"""Tests for trained models against NumPy reference implementations and a holdout set."""

import numpy as np
import pandas as pd
import pytest

from karmalens.clustering.seeds import TooFewUsersError
from karmalens.learning import segments
from karmalens.learning.classifier import LogisticModel, train_and_predict
from karmalens.learning.mixture import fit_mixture
from karmalens.learning.scaling import SCALED_COLUMNS, fit_scaling
from karmalens.queries import labels_sql, learning, learning_sql, shared_sql
from karmalens.session import create_local_df
from karmalens.sources.documents import DocumentLog
from tests.support import (
    assert_rows,
    run_duckdb,
    create_features_df,
    collect_row_counts,
)

EARLY_POSTS = f"""
SELECT user_id, label,
       (SELECT count(*) FROM forum_posts WHERE owner_user_id = user_id
        AND created_at >= joined_at AND created_at < joined_at + INTERVAL 90 DAYS),
       user_id % 5 = 0
FROM ({shared_sql.LABELS}) JOIN forum_users USING (user_id) WHERE joined_at IS NOT NULL"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def known_users(data_dir):
    sql = f"FROM ({learning_sql.SCALED_FEATURES}) JOIN ({shared_sql.LABELS}) USING (user_id)"
    return run_duckdb(data_dir, sql).df().set_index("user_id").sort_index()


def to_pandas_by_user(df):
    return df.toPandas().set_index("user_id").sort_index()


def squared_distances(points, centroids):
    return ((np.asarray(points)[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)


def within_cluster_sse(points, labels):
    return ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()


def area_under_roc(scores, is_good):
    good_scores = scores[is_good].to_numpy()
    bad_scores = scores[~is_good].to_numpy()
    return (np.sign(good_scores[:, None] - bad_scores).mean() + 1) / 2


def assert_beats_baselines(users_pdf, target_col, baseline_col):
    labelled_pdf = users_pdf[users_pdf[target_col].notna()]
    is_good = labelled_pdf[target_col] == "Good"
    holdout_pdf = labelled_pdf[labelled_pdf.held_out]
    y_true = is_good[labelled_pdf.held_out]
    assert min(y_true.sum(), (~y_true).sum()) >= 20
    min_auc = area_under_roc(holdout_pdf[baseline_col], y_true) - 0.05
    assert area_under_roc(holdout_pdf.good_probability, y_true) >= min_auc
    baseline_mse = ((y_true - is_good[~labelled_pdf.held_out].mean()) ** 2).mean()
    assert ((y_true - holdout_pdf.good_probability) ** 2).mean() < baseline_mse


def test_constant_feature_scales_to_zero(spark):
    features_df = create_features_df(spark, [(7, -3, 0, 1), (7, 3, 0, 1)] * 3)
    scaled_df = fit_scaling(features_df).apply(features_df).select(*SCALED_COLUMNS)
    assert_rows(scaled_df, [(0.0, -1.0, 0.0, 0.0), (0.0, 1.0, 0.0, 0.0)] * 3)


def test_segments_converge_with_sse_no_worse_than_score_labels(spark, data_dir):
    users_pdf = known_users(data_dir)
    points = users_pdf[list(SCALED_COLUMNS)]
    segments_pdf = to_pandas_by_user(learning.scaled_kmeans_segments(spark, data_dir))

    centroids = points.groupby(segments_pdf.label).mean()
    nearest_labels = centroids.index[
        squared_distances(points, centroids).argmin(axis=1)
    ]
    assert (nearest_labels == segments_pdf.label).mean() >= 0.99
    assert within_cluster_sse(points, segments_pdf.label) <= within_cluster_sse(
        points, users_pdf.label
    )
    assert segments_pdf.groupby("label").score.mean().idxmax() == "Good"


def test_segment_model_round_trips_and_labels_users(spark, tmp_path):
    features_df = create_features_df(spark, [1, 2, 3, 500, 600])
    model = segments.fit_good_and_bad(features_df)
    model.save(spark, str(tmp_path))
    assert segments.SegmentModel.load(spark, str(tmp_path)) == model
    assert_rows(
        model.label(features_df).where("label = 'Good'").select("score"),
        [(500,), (600,)],
    )


def test_sweep_reports_correct_sizes_and_costs_for_converged_centroids(spark, data_dir):
    points = known_users(data_dir)[list(SCALED_COLUMNS)].to_numpy()
    sweep_pdf = learning.cluster_count_sweep(spark, data_dir).toPandas()

    for k, fit_pdf in sweep_pdf.groupby("k"):
        assert list(fit_pdf.cluster) == list(range(1, k + 1))
        centroids = fit_pdf[list(SCALED_COLUMNS)].to_numpy()
        distances = squared_distances(points, centroids)
        for i, centroid in enumerate(centroids):
            in_cluster = distances.argmin(axis=1) == i
            assert fit_pdf.user_count.iloc[i] == in_cluster.sum() > 0
            assert fit_pdf.cost.iloc[i] == pytest.approx(distances[in_cluster, i].sum())
            assert np.linalg.norm(points[in_cluster].mean(axis=0) - centroid) <= 0.05
    costs = sweep_pdf.groupby("k").cost.sum()
    assert list(costs.index) == list(range(2, 9))
    assert costs.is_monotonic_decreasing


def test_sweep_caps_k_at_distinct_vector_count_and_ignores_partitioning(spark):
    features_df = create_features_df(spark, [0] * 9 + [1000, 1001, 1001, 1002])
    sweep_df = segments.sweep_cluster_counts(features_df, range(2, 7))
    assert_rows(sweep_df.groupBy("k").count(), [(2, 2), (3, 3), (4, 4)])
    repartitioned_sweep_df = segments.sweep_cluster_counts(
        features_df.repartition(3), range(2, 7)
    )
    assert collect_row_counts(repartitioned_sweep_df) == collect_row_counts(sweep_df)


@pytest.mark.parametrize("fit", [segments.fit_good_and_bad, fit_mixture])
@pytest.mark.parametrize("scores", [[], [4, 4]])
def test_segmentation_raises_on_empty_or_constant_input(spark, fit, scores):
    with pytest.raises(TooFewUsersError):
        fit(create_features_df(spark, scores))


def test_principal_components_match_numpy_svd(spark, data_dir):
    points = known_users(data_dir)[list(SCALED_COLUMNS)].to_numpy()
    components = np.linalg.svd(points, full_matrices=False).Vh[:2]
    components *= [[np.sign(max(component, key=abs))] for component in components]
    projected_pdf = to_pandas_by_user(learning.feature_components(spark, data_dir))
    np.testing.assert_allclose(projected_pdf, points @ components.T, atol=1e-9)


def test_mixture_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sqrt_scores = np.concatenate([rng.normal(10, 8, 7000), rng.normal(40, 8, 3000)])
    mixture = fit_mixture(
        create_features_df(
            spark, (sqrt_scores * abs(sqrt_scores)).round().astype(int).tolist()
        )
    )
    actual = (mixture.good_share, mixture.good_mean, mixture.bad_mean, mixture.variance)
    assert actual == pytest.approx((0.3, 40, 10, 64), rel=0.05)


def test_mixture_separates_two_close_scores(spark):
    features_df = create_features_df(spark, [100_000] * 50 + [100_100] * 50)
    memberships_df = fit_mixture(features_df).memberships(features_df)
    assert_rows(
        memberships_df.groupBy(
            "score", "good_probability", "label", "converged"
        ).count(),
        [(100_000, 0.0, "Bad", True, 50), (100_100, 1.0, "Good", True, 50)],
    )


def test_mixture_matches_reference_em_and_reports_non_convergence(spark, caplog):
    scores = np.random.default_rng(1).exponential(300, 500).astype(int) - 20
    sqrt_scores = np.sign(scores) * np.sqrt(abs(scores))
    p_good = (sqrt_scores > sqrt_scores.mean()).astype(float)
    for _ in range(6):
        good_mean, bad_mean = np.average(sqrt_scores, weights=p_good), np.average(
            sqrt_scores, weights=1 - p_good
        )
        variance = np.mean(
            p_good * (sqrt_scores - good_mean) ** 2
            + (1 - p_good) * (sqrt_scores - bad_mean) ** 2
        )
        prior = p_good.mean()
        good_density, bad_density = (
            np.exp(-((sqrt_scores - m) ** 2) / variance / 2)
            for m in (good_mean, bad_mean)
        )
        p_good = (
            prior * good_density / (prior * good_density + (1 - prior) * bad_density)
        )

    mixture = fit_mixture(create_features_df(spark, scores.tolist()), max_iterations=6)
    actual = (mixture.good_share, mixture.good_mean, mixture.bad_mean, mixture.variance)
    assert actual == pytest.approx((prior, good_mean, bad_mean, variance), rel=1e-9)
    assert not mixture.converged
    assert "not converged" in caplog.text


def test_fit_segments_raises_on_non_convergence(spark):
    features_df = create_features_df(
        spark, [(n, n * n % 97, n % 7, n % 3) for n in range(300)]
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        segments.fit_segments(
            fit_scaling(features_df).apply(features_df), [3], -1, max_iterations=2
        )


def test_memberships_are_monotonic_in_score_and_agree_with_hard_labels(spark, data_dir):
    memberships_pdf = to_pandas_by_user(learning.mixture_segments(spark, data_dir))
    assert memberships_pdf.sort_values("score").good_probability.is_monotonic_increasing
    assert memberships_pdf.good_probability.between(0, 1).all()
    np.testing.assert_allclose(
        memberships_pdf.good_probability + memberships_pdf.bad_probability, 1
    )
    assert (memberships_pdf.label == known_users(data_dir).label).mean() > 0.85


def test_review_classifier_beats_baselines(spark, sample_dir):
    predictions_df = learning.review_classifier(spark, sample_dir)
    sql = f"FROM ({shared_sql.PROFILES}) LEFT JOIN ({labels_sql.VERDICTS}) USING (user_id)"
    expected = run_duckdb(
        sample_dir, f"SELECT user_id, verdict, user_id % 5 = 0 {sql}"
    ).fetchall()
    assert_rows(predictions_df.drop("good_probability"), expected)
    users_pdf = to_pandas_by_user(predictions_df).assign(
        score=known_users(sample_dir).score
    )
    assert_beats_baselines(users_pdf, "verdict", "score")


def test_early_label_prediction_beats_baselines(spark, sample_dir):
    predictions_df = learning.early_label_prediction(spark, sample_dir)
    assert_rows(
        predictions_df.drop("good_probability"),
        run_duckdb(sample_dir, EARLY_POSTS).fetchall(),
    )
    assert_beats_baselines(to_pandas_by_user(predictions_df), "label", "early_posts")


def test_early_posts_window_covers_exactly_first_90_days(spark, awkward_dir):
    predictions_df = learning.early_label_prediction(spark, awkward_dir)
    assert_rows(
        predictions_df.drop("good_probability"),
        run_duckdb(awkward_dir, EARLY_POSTS).fetchall(),
    )
    assert to_pandas_by_user(predictions_df).good_probability.between(0, 1).all()


def train(spark, model_dir, verdicts):
    rows = [
        (user_id, user_id % 17, verdict) for user_id, verdict in enumerate(verdicts)
    ]
    users_df = create_local_df(
        spark, rows, "user_id bigint, points bigint, verdict string"
    )
    return to_pandas_by_user(
        train_and_predict(users_df, "verdict", ["points"], "points", str(model_dir))
    )


def test_holdout_labels_are_evaluated_without_leaking_into_training(spark, tmp_path):
    verdicts = [
        "Good" if user_id % 17 + user_id % 7 > 11 else "Bad" for user_id in range(200)
    ]
    predictions_pdf = train(spark, tmp_path, verdicts)
    model = LogisticModel.load(spark, str(tmp_path))
    metrics = DocumentLog(spark, str(tmp_path)).read()["held_out"]
    holdout_pdf = predictions_pdf[predictions_pdf.held_out]
    y_true = holdout_pdf.verdict == "Good"
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(holdout_pdf.good_probability, y_true)
    )
    assert metrics["squared_error"] == pytest.approx(
        ((y_true - holdout_pdf.good_probability) ** 2).mean()
    )

    verdicts[::5] = ["Bad"] * 40
    retrained_pdf = train(spark, tmp_path, verdicts)
    pd.testing.assert_series_equal(
        retrained_pdf.good_probability, predictions_pdf.good_probability
    )
    assert LogisticModel.load(spark, str(tmp_path)).weights == pytest.approx(
        model.weights
    )


@pytest.mark.parametrize(("verdict", "expected"), [(None, 0.5), ("Good", 0.9)])
def test_predicts_constant_probability_with_fewer_than_two_classes(
    spark, tmp_path, verdict, expected
):
    np.testing.assert_allclose(
        train(spark, tmp_path, [verdict] * 10).good_probability, expected
    )
