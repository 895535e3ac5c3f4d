"""Check that each deterministic query matches its DuckDB SQL and avoids slow plan operators."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from karmalens.queries import (
    activity,
    activity_sql,
    clustering,
    clustering_sql,
    dumps,
    dumps_sql,
    jobs,
    jobs_sql,
    labels,
    labels_sql,
    learning,
    learning_sql,
    profiles,
    profiles_sql,
    refresh,
    refresh_sql,
    stages,
    stages_sql,
    streams,
    streams_sql,
)
from tests.support import assert_matches_sql, watched_plans

QUERY_SQL_PAIRS = [
    (jobs.badge_tier_swapped_job, jobs_sql.SWAPPED_TIER_LINES),
    (jobs.badge_tier_words_job, jobs_sql.TIER_WORD_LINES),
    (jobs.badge_name_count_job, jobs_sql.NAME_COUNT_LINES),
    (jobs.post_count_job, jobs_sql.POST_COUNT_LINES),
    (jobs.user_profile_job, jobs_sql.PROFILE_LINES),
    (jobs.profile_clustering_job, jobs_sql.PROFILE_CLUSTERS),
    (jobs.dumps_to_labels, jobs_sql.DUMP_LABELS),
    (jobs.post_archive_job, dumps_sql.FULL_POSTS),
    (jobs.question_threads_job, jobs_sql.QUESTION_THREADS),
    (dumps.dump_scan, dumps_sql.SCANNED_RECORDS),
    (dumps.record_validation, dumps_sql.REJECT_REASONS),
    (dumps.reject_counts, dumps_sql.REJECT_COUNTS),
    (dumps.users_ingest, dumps_sql.LOADED_USERS),
    (dumps.posts_ingest, dumps_sql.LOADED_POSTS),
    (dumps.badges_ingest, dumps_sql.LOADED_BADGES),
    (dumps.badge_catalog_ingest, dumps_sql.LOADED_CATALOG),
    (dumps.dump_attribute_census, dumps_sql.ATTRIBUTE_PROFILE),
    (dumps.dump_repeated_ids, dumps_sql.DUPLICATE_IDS),
    (dumps.dump_repeat_impact, dumps_sql.INFLATED_COUNTS),
    (dumps.dump_dropouts, dumps_sql.UNPROFILED_USERS),
    (stages.stage_text_sink, stages_sql.EXPORTED_LINES),
    (stages.stage_text_scan, stages_sql.IMPORTED_STAGES),
    (stages.profile_text_ingest, stages_sql.IMPORTED_PROFILES),
    (stages.stage_export_audit, stages_sql.EXPORT_AUDIT),
    (activity.badge_catalog_lookup, activity_sql.ENRICHED_AWARDS),
    (activity.scored_badge_filter, activity_sql.SCORED_AWARDS),
    (activity.badge_one_hot, activity_sql.ONE_HOT_AWARDS),
    (activity.badge_tier_counts, activity_sql.TIER_COUNTS),
    (activity.badge_tier_counts_swapped, activity_sql.SWAPPED_TIER_COUNTS),
    (activity.user_badge_name_counts, activity_sql.NAME_COUNTS),
    (activity.post_counts, activity_sql.POST_COUNTS),
    (activity.users_with_posts, activity_sql.USER_POST_SUMMARIES),
    (activity.user_activity_history, activity_sql.MONTHLY_HISTORY),
    (activity.catalog_coverage, activity_sql.CATALOG_COVERAGE),
    (activity.catalog_revision_impact, activity_sql.REVISION_IMPACT),
    (profiles.users_join_badges, profiles_sql.USER_BADGES),
    (profiles.users_join_posts, profiles_sql.USER_BADGES_POSTS),
    (profiles.user_profiles, profiles_sql.PROFILES),
    (profiles.post_ratio, profiles_sql.POST_RATIOS),
    (profiles.vote_ratio, profiles_sql.VOTE_RATIOS),
    (profiles.question_ratio, profiles_sql.QUESTION_RATIOS),
    (profiles.answer_ratio, profiles_sql.ANSWER_RATIOS),
    (profiles.user_features, profiles_sql.FEATURES),
    (profiles.seeded_sample, profiles_sql.PREVIEWS),
    (profiles.profile_dropouts, profiles_sql.DROPOUTS),
    (profiles.score_ranking, profiles_sql.SCORE_RANKS),
    (profiles.feature_correlations, profiles_sql.CORRELATIONS),
    (clustering.kmeans_seeds, clustering_sql.INITIAL_CENTROID_USERS),
    (clustering.centroid_distances, clustering_sql.INITIAL_DISTANCES),
    (clustering.kmeans_initial_assign, clustering_sql.FIRST_ASSIGNMENT),
    (clustering.cluster_sizes, clustering_sql.FIRST_SIZES),
    (clustering.cluster_centroids, clustering_sql.FIRST_CENTROIDS),
    (clustering.kmeans_reassign, clustering_sql.FIRST_REASSIGNMENTS),
    (clustering.kmeans_fit, clustering_sql.FINAL_CLUSTERS),
    (clustering.cluster_report, clustering_sql.CLUSTER_SUMMARY),
    (clustering.cluster_exemplars, clustering_sql.EXEMPLARS),
    (clustering.good_bad_labels, clustering_sql.FINAL_LABELS),
    (clustering.kmeans_resumed_trace, clustering_sql.ITERATION_TRACE),
    (clustering.kmeans_threshold_stop, clustering_sql.CLUSTERS_AT_SMALL_SHIFT),
    (clustering.kmeans_multi_start, clustering_sql.TEN_STARTS),
    (clustering.label_stability, clustering_sql.LABEL_VOTES),
    (clustering.kmeans_k_segments, clustering_sql.FIVE_TIERS),
    (clustering.kmeans_euclidean_fit, clustering_sql.EUCLIDEAN_LABELS),
    (clustering.kmeans_by_cohort, clustering_sql.COHORT_LABELS),
    (clustering.kmeans_feature_ablation, clustering_sql.ABLATION),
    (clustering.optimal_score_split, clustering_sql.OPTIMAL_SPLIT),
    (clustering.cluster_silhouette, clustering_sql.SILHOUETTES),
    (clustering.cluster_outliers, clustering_sql.OUTLIERS),
    (labels.label_summary, labels_sql.MEASURES_BY_LABEL),
    (labels.posts_with_labels, labels_sql.LABELLED_POSTS),
    (labels.monthly_posts_by_label, labels_sql.MONTHLY_POSTS),
    (labels.badge_lift_by_label, labels_sql.BADGE_LIFT),
    (labels.label_review_agreement, labels_sql.REVIEW_AGREEMENT),
    (refresh.users_upsert, refresh_sql.UPDATED_USERS),
    (refresh.activity_counts_merge, refresh_sql.DISTINCT_ACTIVITY),
    (refresh.features_refresh, refresh_sql.FEATURE_CHANGES),
    (refresh.saved_model_labels, refresh_sql.LABELS_FROM_OLD_MODEL),
    (refresh.user_label_periods, refresh_sql.LABEL_PERIODS),
    (refresh.kmeans_warm_start, refresh_sql.LABELS_BEFORE_AND_AFTER_REFIT),
    (streams.stream_dump_ingest, streams_sql.FILE_RECORD_COUNTS),
    (streams.stream_post_counts, streams_sql.DUMP_POST_COUNTS),
    (streams.stream_tier_counts, refresh_sql.DISTINCT_TIER_COUNTS),
    (streams.stream_daily_awards, streams_sql.DAILY_AWARDS),
    (streams.stream_user_features, profiles_sql.FEATURES),
    (streams.stream_user_labels, streams_sql.UPDATE_LABELS),
    (learning.scaled_features, learning_sql.SCALED_FEATURES),
]

SLOW_OPERATORS = re.compile("CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow")


def assert_scalable(plan):
    assert not SLOW_OPERATORS.search(plan)


def compare(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Yield futures for the selected comparisons, run concurrently as each uses only one core."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(6)
    data_dirs = sample_dir, awkward_dir
    with watched_plans(assert_scalable):
        yield {
            case["query"]: [
                pool.submit(compare, spark, data_dir, **case) for data_dir in data_dirs
            ]
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(comparisons, query, sql):
    for future in comparisons[query]:
        future.result()
