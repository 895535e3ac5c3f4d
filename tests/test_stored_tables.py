"""Tests for published outputs and merged tables under reruns, replays and failures."""

import re
from datetime import datetime

import pytest

from karmalens import schemas
from karmalens.cli import main
from karmalens.clustering.model import load_model
from karmalens.operators.profiles import features_from_activity
from karmalens.operators.updates import apply_updates
from karmalens.plans import incremental
from karmalens.plans.site_steps import materialize_activity
from karmalens.plans.stages import StageStore
from karmalens.queries import refresh_sql, shared_sql
from karmalens.session import overridden, create_local_df
from karmalens.sources import storage
from karmalens.sources.merged_table import MergedTable
from karmalens.sources.outputs import publish_table
from karmalens.sources.scratch import create_scratch_dir
from karmalens.sources.site import Site
from tests.support import (
    assert_matches_sql,
    assert_rows,
    run_duckdb,
    get_physical_plan,
    collect_row_counts,
    watched_plans,
    write_parquet,
)

COUNTS_SCHEMA = "key bigint, total bigint"
APRIL = datetime(2025, 4, 1)
MAY = datetime(2025, 5, 1)


def count_table(spark, table_dir, **options):
    def sum_by_key(df):
        return df.groupBy("key").sum("total").toDF("key", "total")

    return MergedTable(
        spark, str(table_dir), COUNTS_SCHEMA, sum_by_key, ["key"], **options
    )


def failing_rows(spark):
    return spark.range(4).selectExpr(
        "id AS key", "if(id = 3, raise_error('lost'), id) AS total"
    )


def test_failed_rerun_preserves_published_table(spark, tmp_path):
    publish_table(
        create_local_df(spark, [(1, 1)], COUNTS_SCHEMA), str(tmp_path), "counts"
    )
    with pytest.raises(Exception, match="lost"):
        publish_table(failing_rows(spark), str(tmp_path), "counts")
    assert_rows(spark.read.parquet(str(tmp_path / "counts")), [(1, 1)])

    published_df = publish_table(
        create_local_df(spark, [(2, 2)], COUNTS_SCHEMA), str(tmp_path), "counts"
    )
    assert_rows(published_df, [(2, 2)])
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert_rows(spark.read.parquet(str(backup_dir)), [(1, 1)])


def test_interrupt_between_renames_leaves_complete_table(spark, tmp_path, monkeypatch):
    store = StageStore(spark, str(tmp_path))
    original_rename = storage.rename
    initial_df = store.write("counts", create_local_df(spark, [(1, 1)], COUNTS_SCHEMA))
    store.complete("counts", initial_df.schema, "a")

    def rename_then_interrupt(*args):
        original_rename(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "rename", rename_then_interrupt)
        store.write("counts", create_local_df(spark, [(2, 2)], COUNTS_SCHEMA))
    assert store.is_current("counts", "a")
    assert_rows(store.read("counts"), [(1, 1)])

    with pytest.raises(Exception, match="lost"):
        store.write("counts", failing_rows(spark))
    assert_rows(spark.read.parquet(str(tmp_path / "counts")), [(2, 2)])


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    scratch_dir = create_scratch_dir(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_dir.startswith(checkpoint_dir)
    assert scratch_dir != create_scratch_dir(spark, "test")


def part_names(paths, segment_index):
    return {path.split("/")[segment_index][19:] for path in paths}


def test_merge_is_idempotent_across_restarts_and_snapshots(spark, tmp_path):
    publish_table(spark.range(1), str(tmp_path), "unrelated")
    assert count_table(spark, tmp_path).read().count() == 0
    initial_df = spark.range(20_000).selectExpr("id AS key", "1L AS total")
    for batch_no in range(5):
        table = count_table(spark, tmp_path, max_change_sets=2)
        batch_df = (
            create_local_df(spark, [(-1, 1), (batch_no, 10)], COUNTS_SCHEMA)
            if batch_no
            else initial_df
        )
        assert table.merge(batch_no, batch_df)
        assert not table.merge(batch_no, batch_df)
        assert not table.merge(0, batch_df)

    merged_df = count_table(spark, tmp_path).read()
    assert_rows(
        merged_df,
        [(-1, 4), *((key, 11 if 0 < key < 5 else 1) for key in range(20_000))],
    )
    assert part_names(merged_df.inputFiles(), -2) == {"3-snapshot", "4-changes"}
    assert part_names(table.superseded(), -1) == {
        "0-snapshot",
        "1-changes",
        "2-changes",
    }


def test_large_change_sets_trigger_early_snapshot(spark, tmp_path):
    table = count_table(spark, tmp_path)
    for batch_no in range(3):
        table.merge(batch_no, spark.range(100).selectExpr("id AS key", "1L AS total"))
    assert_rows(table.read(), [(key, 3) for key in range(100)])
    assert part_names(table.read().inputFiles(), -2) == {"2-snapshot"}


def test_small_change_sets_avoid_shuffling_unchanged_snapshot_rows(spark, tmp_path):
    table = count_table(spark, tmp_path, max_change_sets=1)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        table.merge(0, spark.range(20_000).selectExpr("id AS key", "1L AS total"))
        for batch_no in (1, 2, 3):
            table.merge(
                batch_no, create_local_df(spark, [(-1, 5), (0, 5)], COUNTS_SCHEMA)
            )
        merged_df = table.read()
        assert "LeftAnti, BuildRight" in get_physical_plan(merged_df)
        assert_rows(
            merged_df, [(-1, 15), (0, 16), *((key, 1) for key in range(1, 20_000))]
        )


def test_failed_merge_preserves_previous_table(spark, tmp_path):
    count_table(spark, tmp_path).merge(
        0, create_local_df(spark, [(1, 1)], COUNTS_SCHEMA)
    )
    with pytest.raises(Exception, match="lost"):
        count_table(spark, tmp_path).merge(1, failing_rows(spark))

    table = count_table(spark, tmp_path)
    assert_rows(table.read(), [(1, 1)])
    assert table.merge(1, create_local_df(spark, [(1, 2)], COUNTS_SCHEMA))
    assert_rows(count_table(spark, tmp_path).read(), [(1, 3)])


def test_late_update_does_not_overwrite_newer_state_or_restore_deleted_user(
    spark, tmp_path
):
    january, february, march = (datetime(2025, month, 1) for month in (1, 2, 3))
    users_df = create_local_df(
        spark, [(n, 1, 1, 1, None, None, None) for n in (1, 2, 3)], schemas.USERS_SCHEMA
    )
    updates = [
        (10, 1, None, None, None, True, february, february),
        (11, 2, 5, None, 5, False, february, february),
        (12, 1, 9, 9, 9, False, january, march),
        (13, 2, 9, 9, 9, False, january, march),
        (14, 4, 9, 9, 9, False, january, march),
    ]
    updates = create_local_df(spark, updates, schemas.UPDATES_SCHEMA)

    def upsert(until=None):
        table = incremental.user_table(spark, str(tmp_path))
        return incremental.upsert_users(table, users_df, updates, until)

    expected_before_march = [(2, 5, None, 5, 11), (3, 1, 1, 1, None)]
    assert_rows(upsert(until=march), expected_before_march)
    for _ in range(2):
        assert_rows(upsert(), [*expected_before_march, (4, 9, 9, 9, 14)])


def test_merged_counts_are_independent_of_batch_boundaries_and_restarts(
    spark, awkward_dir, tmp_path
):
    def run_merge(*options):
        main(["merge-activity", awkward_dir, str(tmp_path), *options])
        return incremental.activity_table(spark, str(tmp_path)).read()

    partial_df = run_merge("--history-end", "2024-12-17", "--until", "2025-01-20")
    expected_sql = (
        "SELECT count(DISTINCT post_id) FROM forum_posts "
        "WHERE owner_user_id IS NOT NULL AND loaded_at < '2025-01-20'"
    )
    assert_rows(
        partial_df.selectExpr("sum(post_count)"),
        run_duckdb(awkward_dir, expected_sql).fetchall(),
    )
    for _ in range(2):
        assert_matches_sql(run_merge(), awkward_dir, refresh_sql.DISTINCT_ACTIVITY)


def test_upsert_includes_new_updates_with_equal_or_earlier_load_time(spark, tmp_path):
    def write_and_upsert(file_name, *updates):
        rows = [
            (update_id, user_id, update_id, 0, 0, False, ts, ts)
            for update_id, user_id, ts in updates
        ]
        write_parquet(
            tmp_path / "user_updates.parquet" / file_name, rows, schemas.UPDATES_SCHEMA
        )
        users_df = incremental.upsert_site_users(
            Site(spark, str(tmp_path)), str(tmp_path / "out")
        )
        return users_df.select("user_id", "last_update_id")

    write_parquet(tmp_path / "forum_users.parquet", [], schemas.USERS_SCHEMA)
    assert_rows(write_and_upsert("a", (10, 1, MAY)), [(1, 10)])
    assert_rows(
        write_and_upsert("b[0] c", (11, 2, MAY), (9, 1, APRIL)), [(1, 10), (2, 11)]
    )
    assert_rows(
        write_and_upsert("a", (10, 1, MAY), (8, 3, APRIL)), [(1, 10), (2, 11), (3, 8)]
    )


def test_merge_counts_late_posts_and_deduplicates_across_failures(
    spark, tmp_path, monkeypatch
):
    def write_and_merge(file_name, *posts):
        rows = [(post_id, 1, 1, 0, None, loaded_at, "") for post_id, loaded_at in posts]
        write_parquet(
            tmp_path / "forum_posts.parquet" / file_name, rows, schemas.POSTS_SCHEMA
        )
        plans = []
        with watched_plans(plans.append):
            counts_df = incremental.merge_site_activity(
                Site(spark, str(tmp_path)), f"{tmp_path}/out"
            )
        paths_per_scan = re.findall(
            r"FileScan parquet \[post_id.*?\((\d+) paths\)", "".join(plans)
        )
        return counts_df.first().post_count, paths_per_scan

    write_parquet(tmp_path / "badge_awards.parquet", [], schemas.AWARDS_SCHEMA)
    write_parquet(tmp_path / "badge_catalog.parquet", [], schemas.CATALOG_SCHEMA)
    assert write_and_merge("a", (1, MAY)) == (1, ["1"])
    assert write_and_merge("b", (1, MAY), (2, MAY), (3, APRIL), (3, APRIL)) == (
        3,
        ["1"],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(MergedTable, "merge", lambda *_: 1 / 0)
        write_and_merge("c", (4, APRIL))
    assert write_and_merge("d", (3, APRIL), (5, MAY)) == (5, ["2"])


def test_incremental_feature_changes_match_full_recompute(spark, awkward_dir, tmp_path):
    site = Site(spark, awkward_dir)
    activity_df = materialize_activity(site)
    table = incremental.FeatureTable(spark, str(tmp_path))
    table.replace(0, features_from_activity(site.users(), activity_df))
    changes_df = table.changes_after(site.updates(), activity_df)
    expected = collect_row_counts(
        features_from_activity(apply_updates(site.users(), site.updates()), activity_df)
    )

    for batch_no in (1, 1, 2):
        table.apply_changes(batch_no, changes_df)
        assert collect_row_counts(table.read()) == expected
    assert table.changes_after(site.updates(), activity_df).count() == 0


def test_relabelling_overwrites_labels_and_keeps_both_model_versions(
    spark, awkward_dir, tmp_path
):
    main(["label-tables", awkward_dir, str(tmp_path)])
    main(["label-tables", awkward_dir, str(tmp_path), "--warm-start"])
    labels_df = spark.read.parquet(str(tmp_path / "labels")).drop(
        *schemas.FEATURE_COLUMNS
    )
    assert_matches_sql(labels_df, awkward_dir, shared_sql.LABELS)
    model_dir = str(tmp_path / "model")
    assert load_model(spark, model_dir, 0) == load_model(spark, model_dir, 1)
