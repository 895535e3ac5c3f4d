"""Edge-case tests for empty sites, constant features, and extreme or unexportable values."""

from datetime import datetime

import pytest

from karmalens.operators.statistics import correlations
from karmalens.plans.export import export_site
from karmalens.queries import (
    activity,
    dumps,
    estimates,
    jobs,
    learning,
    profiles,
    refresh,
    streams,
)
from karmalens.sources.site import Site
from tests.support import assert_rows, create_features_df, read_sorted_lines, write_site

MAX_TIMESTAMP = datetime(9999, 12, 31)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_site(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "query",
    [
        jobs.user_profile_job,
        jobs.post_archive_job,
        dumps.record_validation,
        dumps.dump_repeated_ids,
        activity.catalog_coverage,
        profiles.score_ranking,
        profiles.feature_correlations,
        refresh.activity_counts_merge,
        refresh.features_refresh,
        streams.stream_dump_ingest,
        streams.stream_daily_awards,
        estimates.approx_active_posters,
        estimates.approx_heavy_posters,
        learning.feature_components,
        learning.cluster_count_sweep,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_site_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_streams_without_users_or_catalog_write_no_rows(spark, tmp_path):
    data_dir = write_site(
        tmp_path,
        forum_posts=[(post_id, 1, 1, 1, None, MAX_TIMESTAMP, "") for post_id in (1, 2)],
        badge_awards=[
            (award_id, 1, "Guru", None, MAX_TIMESTAMP) for award_id in (1, 2)
        ],
    )
    assert streams.stream_user_features(spark, data_dir).collect() == []
    assert streams.stream_tier_counts(spark, data_dir).collect() == []


def test_upsert_merges_update_loaded_at_max_timestamp(spark, tmp_path):
    data_dir = write_site(
        tmp_path, user_updates=[(1, 2, 3, 4, 5, False, MAX_TIMESTAMP, MAX_TIMESTAMP)]
    )
    assert_rows(refresh.users_upsert(spark, data_dir), [(2, 3, 4, 5, 1)])


def test_constant_feature_has_null_correlation(spark):
    features_df = create_features_df(
        spark, [(1, user_id, 29, 0) for user_id in range(49 * 8 + 3)]
    )
    non_null_df = (
        correlations(features_df).filter("correlation IS NOT NULL").drop("covariance")
    )
    pairs = [("post_ratio", "post_ratio"), ("post_ratio", "score"), ("score", "score")]
    assert_rows(non_null_df, [(*pair, 1.0) for pair in pairs])


def test_export_quarantines_badge_name_containing_line_feed(spark, tmp_path):
    awards = [
        (1, 5, "Guru", None, MAX_TIMESTAMP),
        (2, 5, "two\nlines", None, MAX_TIMESTAMP),
    ]
    export_site(
        Site(spark, write_site(tmp_path, badge_awards=awards)), f"{tmp_path}/out"
    )
    assert read_sorted_lines(tmp_path / "out/name_counts") == [
        '(UserId="5" Name="Guru" ,1)'
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/quarantine/name_counts")
    assert_rows(quarantined_df, [(5, "two\nlines", 1, "line_feed_in_name")])
