"""Scalability tests: scan pruning, broadcast size checks and skew handling."""

import random
import re
from collections import Counter

import pytest

from karmalens.clustering.seeds import SamplingSpec, sample_initial_users_batch
from karmalens.operators.joins import lookup_join, lookup_join_wide
from karmalens.operators.label_reports import label_posts
from karmalens.operators.running_totals import running_totals
from karmalens.operators.sketches import find_heavy_hitters
from karmalens.operators.updates import newest_states
from karmalens.queries import (
    activity,
    activity_sql,
    jobs,
    jobs_sql,
    labels,
    labels_sql,
    profiles,
)
from karmalens.session import overridden, create_local_df
from karmalens.sources.scratch import cached, materialize
from karmalens.sources.site import Site
from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_features_df,
    get_physical_plan,
    collect_row_counts,
    watched_plans,
)


@pytest.fixture
def facts(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(6000, numPartitions=12).selectExpr(key_expr)


@pytest.fixture
def table(spark):
    return spark.range(3000).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_plain_join(facts, table, no_broadcasts, how):
    other_df = table.filter("key < 99").withColumnRenamed("value", "other")
    expected_df = facts.join(table, "key", how).join(other_df, "key", how)
    assert collect_row_counts(
        lookup_join(facts, "key", table, other_df, how=how)
    ) == collect_row_counts(expected_df)


def test_salting_spreads_hot_keys_across_partitions(spark, facts, table, no_broadcasts):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        key_partitions_df = lookup_join(facts, "key", table, how="left").selectExpr(
            "key", "spark_partition_id()"
        )
        partitions_per_key = Counter(
            key for key, _ in collect_row_counts(key_partitions_df)
        )
    assert partitions_per_key[7] > 1 and partitions_per_key[None] > 1


def test_lost_cache_and_shuffle_files_are_recomputed(
    spark, facts, table, no_broadcasts
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with cached(lookup_join(facts, "key", table, how="left")) as joined_df:
        materialized_df = materialize(joined_df, "joined")
        # Simulate executor loss: Spark drops only the shuffle outputs and cached blocks.
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        assert (
            collect_row_counts(joined_df)
            == collect_row_counts(materialized_df)
            == collect_row_counts(facts.join(table, "key", "left"))
        )


def test_only_small_tables_are_broadcast(spark, facts, table):
    assert "_salt" not in get_physical_plan(lookup_join(facts, "key", table))
    assert "_salt" in get_physical_plan(
        lookup_join(facts, "key", spark.range(10**9).toDF("key"))
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (activity.badge_catalog_lookup, activity_sql.ENRICHED_AWARDS),
        (labels.posts_with_labels, labels_sql.LABELLED_POSTS),
        (jobs.user_profile_job, jobs_sql.PROFILE_LINES),
        (jobs.question_threads_job, jobs_sql.QUESTION_THREADS),
    ],
    ids=["catalog", "labels", "profiles", "threads"],
)
def test_results_match_sql_with_broadcasts_disabled(
    spark, awkward_dir, no_broadcasts, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_wide_lookup_join_does_not_shuffle_null_or_hot_keys(
    spark, facts, table, no_broadcasts
):
    facts = materialize(facts, "facts")
    joined_df = lookup_join_wide(facts, "key", table)
    assert collect_row_counts(joined_df) == collect_row_counts(
        facts.join(table, "key", "left")
    )
    assert "PushedFilters: [IsNotNull(key), Not(EqualTo(key,7))]" in get_physical_plan(
        joined_df
    )
    for unskewed_df in (facts.filter("key > 7"), facts.limit(0)):
        assert collect_row_counts(
            lookup_join_wide(unskewed_df, "key", table)
        ) == collect_row_counts(unskewed_df.join(table, "key", "left"))


def test_post_and_update_plans_avoid_sorts(spark, sample_dir, no_broadcasts):
    site = Site(spark, sample_dir)
    scores_df = site.users().selectExpr(
        "user_id", "reputation AS score", "'Good' AS label"
    )
    assert "Sort" not in get_physical_plan(label_posts(site.posts(), scores_df))
    assert "Sort" not in get_physical_plan(newest_states(site.updates()))
    assert "SortAggregate" not in get_physical_plan(
        activity.users_with_posts(spark, sample_dir)
    )


def test_batch_sampling_runs_one_query_without_explode_or_sort(spark):
    plans = []
    with watched_plans(plans.append):
        sample_initial_users_batch(
            create_features_df(spark, range(50)),
            [SamplingSpec(), SamplingSpec((1, 2), "vote_ratio")],
        )
    assert len(plans) == 1
    assert not re.search(r"Generate|Sort \[", plans[0])


def test_heavy_hitters_use_two_scans_without_coalesce(spark, sample_dir):
    plan = get_physical_plan(find_heavy_hitters(Site(spark, sample_dir).posts()))
    assert plan.count("FileScan") == 2
    assert "Coalesce" not in plan


def test_feature_scans_prune_columns_and_push_down_filters(spark, sample_dir):
    plan = get_physical_plan(profiles.user_features(spark, sample_dir))
    assert "struct<owner_user_id:bigint>" in plan
    assert "struct<user_id:bigint,badge_name:string>" in plan
    assert "PushedFilters: [IsNotNull(owner_user_id)]" in plan
    assert "about_me" not in plan


def test_profiles_shuffle_each_input_by_user_only_once(
    spark, sample_dir, no_broadcasts
):
    plan = get_physical_plan(profiles.user_features(spark, sample_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(user_id", plan)) == 3
    assert "struct<user_id:bigint,badge_name:string>" in plan


def test_running_totals_match_sequential_sum_and_avoid_single_partition(spark):
    rng = random.Random(0)
    rows = [
        (group, value, rng.randrange(-(2**62), 2**63))
        for group in "ab"
        for value in [*rng.sample(range(-500, 500), 300), 2**63 - 1, 2**63 - 2]
    ]
    histogram_df = create_local_df(
        spark, rows, "part string, value bigint, amount bigint"
    )
    result_df = running_totals(histogram_df, "value", ["amount"], ["part"])

    assert "SinglePartition" not in get_physical_plan(result_df)
    assert_rows(
        result_df.select("part", "value", "amount_below", "amount_total"),
        [
            (
                group,
                value,
                sum(amount for g, v, amount in rows if g == group and v < value),
                sum(amount for g, _, amount in rows if g == group),
            )
            for group, value, _ in rows
        ],
    )
