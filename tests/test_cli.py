"""Tests for CLI subcommands that are not covered elsewhere."""

import shutil
from pathlib import Path

import pytest

from karmalens.cli import main
from karmalens.operators.updates import filter_deleted_users
from karmalens.plans import incremental
from karmalens.queries import activity_sql, profiles_sql, refresh_sql, streams_sql
from karmalens.streaming import awards, dumps, kmeans, users
from karmalens.streaming.runner import StreamJob
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_sorted_lines,
    write_lines,
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def inbox_of(awkward_dir, tmp_path):
    def create_input_dir(table):
        (tmp_path / table).mkdir()
        shutil.copy(Path(awkward_dir, f"{table}.parquet"), tmp_path / table)
        return str(tmp_path / table)

    return create_input_dir


def test_help_lists_jobs_and_queries(capsys):
    for arguments in (["--help"], ["query", "--help"]):
        with pytest.raises(SystemExit):
            main(arguments)
    help_text = capsys.readouterr().out
    assert "label-dumps" in help_text and "good_bad_labels" in help_text


def test_query_saves_result_as_parquet(spark, awkward_dir, out):
    main(["query", "post_counts", awkward_dir, "--save", out])
    saved_df = spark.read.parquet(f"{out}/post_counts")
    assert_matches_sql(saved_df, awkward_dir, activity_sql.POST_COUNTS)


def test_ingests_and_counts_dump_files(spark, tmp_path, out):
    record = (
        '<row Id="3" UserId="07" OwnerUserId="8" Name="A &amp; B" Type="0" Colour="2">'
    )
    path = write_lines(tmp_path / "dump" / "rows.xml", [record])
    main(["ingest", "badges", path, out])
    main(["ingest-catalog", path, out])
    main(["name-counts", path, out])
    main(["stream-post-counts", str(tmp_path / "dump"), out])

    assert_rows(spark.read.parquet(f"{out}/badges"), [(3, 7, "A &amp; B")])
    assert_rows(spark.read.parquet(f"{out}/badge_catalog"), [(3, "A &amp; B", 0, 2)])
    assert read_sorted_lines(f"{out}/name_counts") == [
        '(UserId="7" Name="A &amp; B" ,1)'
    ]
    assert_rows(dumps.post_count_table(StreamJob(spark, out)).read(), [(8, 1)])


def test_profiles_round_trip_through_export_and_import(spark, awkward_dir, out):
    main(["export-stages", awkward_dir, f"{out}/text"])
    main(["import-stage", "profiles", f"{out}/text/profiles", out])
    assert_matches_sql(
        spark.read.parquet(f"{out}/profiles"), awkward_dir, profiles_sql.PROFILES
    )


def test_upserts_users_and_refreshes_features(spark, awkward_dir, out, capsys):
    main(["upsert-users", awkward_dir, f"{out}/users", "--until", "2025-02-14"])
    main(["upsert-users", awkward_dir, f"{out}/users"])
    users_df = filter_deleted_users(
        incremental.user_table(spark, f"{out}/users").read()
    )
    assert_matches_sql(users_df, awkward_dir, refresh_sql.UPDATED_USERS)
    for has_changes in (True, False):
        main(["refresh-features", awkward_dir, f"{out}/features"])
        assert ("update" in capsys.readouterr().out) == has_changes


def test_saved_model_labels_tables_and_streams(spark, awkward_dir, inbox_of, out):
    main(["label-tables", awkward_dir, out])
    main(["predict", awkward_dir, f"{out}/model", f"{out}/new", "--with-updates"])
    main(
        [
            "stream-labels",
            inbox_of("user_updates"),
            awkward_dir,
            f"{out}/model",
            f"{out}/live",
        ]
    )
    main(["label-periods", awkward_dir, f"{out}/model", out])

    periods_df = spark.read.parquet(f"{out}/label_periods")
    assert_matches_sql(periods_df, awkward_dir, refresh_sql.LABEL_PERIODS)
    predictions_df = spark.read.parquet(f"{out}/new/labels")
    assert_matches_sql(predictions_df, awkward_dir, refresh_sql.LABELS_FROM_OLD_MODEL)
    streamed_df = (
        users.label_table(StreamJob(spark, f"{out}/live")).read().drop("updated_at")
    )
    assert_matches_sql(streamed_df, awkward_dir, streams_sql.UPDATE_LABELS)


def test_train_writes_model_and_predictions(spark, awkward_dir, out):
    main(["train", "verdicts", awkward_dir, out])
    assert Path(out, "model", "000000.json").is_file()
    assert "good_probability" in spark.read.parquet(f"{out}/predictions").columns


def test_activity_streams_process_available_data_and_terminate(
    spark, awkward_dir, inbox_of, out
):
    posts_dir = inbox_of("forum_posts")
    awards_dir = inbox_of("badge_awards")
    tier_job, daily_job, feature_job = (
        StreamJob(spark, f"{out}/{i}") for i in range(3)
    )
    main(["stream-tier-counts", awards_dir, awkward_dir, tier_job.output_dir])
    main(["stream-daily-awards", awards_dir, awkward_dir, daily_job.output_dir])
    main(
        ["stream-features", posts_dir, awards_dir, awkward_dir, feature_job.output_dir]
    )

    for table, sql in [
        (awards.tier_count_table(tier_job), refresh_sql.DISTINCT_TIER_COUNTS),
        (awards.daily_count_table(daily_job), streams_sql.DAILY_AWARDS),
        (users.feature_table(feature_job), profiles_sql.FEATURES),
    ]:
        assert_matches_sql(table.read(), awkward_dir, sql)


def test_streaming_kmeans_fits_initial_centroids_only_once(
    spark, awkward_dir, inbox_of, out
):
    command = ["stream-kmeans", inbox_of("user_updates"), awkward_dir, out]
    main(command)
    main(command)
    batches_df = kmeans.read_centroid_history(StreamJob(spark, out)).select("batch_no")
    assert_rows(batches_df, zip([0, 0, 1, 1]))
