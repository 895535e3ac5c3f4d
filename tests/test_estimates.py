"""Tests that approximate results stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from pathlib import Path

import numpy as np
import pytest

from karmalens.clustering.score_kmeans import fit_scores
from karmalens.clustering.steps import predict
from karmalens.clustering.variants import fit_on_sample
from karmalens.operators import sketches
from karmalens.operators.sampling import sample_by_score
from karmalens.queries import clustering, estimates, shared_sql
from tests.support import assert_rows, run_duckdb, create_features_df


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 3)


def split_cost(scores_and_labels):
    clusters = (
        [s for s, label in scores_and_labels if label == target]
        for target in ("Good", "Bad")
    )
    return sum(np.var(scores) * len(scores) for scores in clusters)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    features_pdf = run_duckdb(data_dir, shared_sql.FEATURES).df()
    rows = estimates.approx_feature_quantiles(spark, data_dir).collect()
    assert len(rows) == 35
    for feature, pct, estimate, user_count in rows:
        values = sorted(features_pdf[feature])
        assert user_count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (pct / 100 + 0.002) * user_count + 1
        assert bisect_right(values, estimate) >= (pct / 100 - 0.002) * user_count - 1


def test_empty_input_returns_no_quantiles(spark):
    assert sketches.feature_quantiles(create_features_df(spark, [])).count() == 0


def test_approx_badge_holders_are_within_tolerance(spark, data_dir):
    exact_rows = run_duckdb(
        data_dir,
        "SELECT badge_name, count(*), count(DISTINCT user_id) FROM badge_awards "
        "WHERE badge_name IS NOT NULL AND user_id IS NOT NULL GROUP BY 1",
    ).fetchall()
    approx_rows = estimates.approx_badge_holders(spark, data_dir).collect()
    for row, expected in zip(sorted(approx_rows), sorted(exact_rows), strict=True):
        assert row[:2] == expected[:2] and is_within_tolerance(row[2], expected[2])


def test_approx_active_posters_are_within_tolerance(spark, data_dir):
    posts_pdf = (
        run_duckdb(data_dir, "SELECT created_at, owner_user_id FROM forum_posts")
        .df()
        .dropna()
    )
    months = posts_pdf.created_at.dt.year * 12 + posts_pdf.created_at.dt.month
    rows = estimates.approx_active_posters(spark, data_dir).collect()
    assert len(rows) == months.nunique()
    for row in rows:
        months_ago = row.month_start.year * 12 + row.month_start.month - months
        assert row.post_count == (months_ago == 0).sum()
        assert is_within_tolerance(
            row.month_owners, posts_pdf.owner_user_id[months_ago == 0].nunique()
        )
        assert is_within_tolerance(
            row.year_owners,
            posts_pdf.owner_user_id[months_ago.between(0, 11)].nunique(),
        )


def test_approx_heavy_posters_match_exact_result(spark, data_dir):
    sql = f"FROM ({shared_sql.POST_COUNTS}) QUALIFY post_count > 0.002 * sum(post_count) OVER ()"
    assert_rows(
        estimates.approx_heavy_posters(spark, data_dir),
        run_duckdb(data_dir, sql).fetchall(),
    )


def test_finds_heavy_hitter_just_above_threshold(spark):
    owner_expr = "CASE WHEN id % 490 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END"
    posts_df = spark.range(98_000).selectExpr(f"{owner_expr} AS owner_user_id")
    assert_rows(sketches.find_heavy_hitters(posts_df), [(-1, 200)])


def test_sampled_fit_is_within_cost_bound_on_fully_sampled_site(spark, data_dir):
    sampled_rows = (
        clustering.kmeans_sampled_fit(spark, data_dir)
        .select("score", "label")
        .collect()
    )
    full_rows = run_duckdb(
        data_dir, f"SELECT score, label FROM ({shared_sql.LABELS})"
    ).fetchall()
    assert len(sampled_rows) == len(full_rows)
    assert split_cost(sampled_rows) <= 1.1 * split_cost(full_rows)


def test_sampled_fit_is_within_cost_bound_on_downsampled_site(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    sampled_rows, full_rows = (
        query(spark, data_dir).select("score", "label").collect()
        for query in (clustering.kmeans_sampled_fit, clustering.good_bad_labels)
    )
    assert len(sampled_rows) == len(full_rows) > 3000
    assert split_cost(sampled_rows) <= 1.1 * split_cost(full_rows)


def test_stratified_sample_has_expected_size_weights_and_top_scores(spark):
    scores = (
        (1000 * (1 + np.random.default_rng(0).pareto(1.5, 20_000))).astype(int).tolist()
    )
    sample_pdf = sample_by_score(
        create_features_df(spark, scores), 0.1, 1000, seed=1
    ).toPandas()
    assert len(sample_pdf) == pytest.approx(2000, rel=0.1)
    assert sample_pdf.weight.sum() == pytest.approx(20_000, rel=0.1)
    assert sorted(sample_pdf.score)[-100:] == sorted(scores)[-100:]


@pytest.mark.parametrize(
    ("tail", "seed"), [(None, 0), *((1.5, seed) for seed in range(5)), (3, 0)]
)
def test_sampled_fit_is_within_cost_bound_on_skewed_scores(spark, tail, seed):
    rng = np.random.default_rng(seed)
    draws = 1 + rng.pareto(tail, 20_000) if tail else rng.exponential(0.3, 20_000)
    scores = (1000 * draws).astype(int).tolist()
    features_df = create_features_df(spark, scores)
    sampled_rows = (
        predict(features_df, fit_on_sample(features_df))
        .select("score", "label")
        .collect()
    )
    full_rows = (
        fit_scores(features_df).label(features_df).select("score", "label").collect()
    )
    assert split_cost(sampled_rows) <= 1.1 * split_cost(full_rows)
    assert [label for _, label in sorted(sampled_rows)] == sorted(
        label for _, label in sampled_rows
    )
