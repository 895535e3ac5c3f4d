"""Tests for streaming jobs under redelivery, small batches and failures between write and commit."""

import os
from datetime import date, datetime, timedelta

import pytest

from karmalens import schemas
from karmalens.cli import main
from karmalens.clustering.model import Model
from karmalens.clustering.score_kmeans import fit_scores
from karmalens.operators.dumps import POSTS
from karmalens.queries.streams import stream_kmeans
from karmalens.session import create_local_df
from karmalens.sources.standard_catalog import create_standard_catalog
from karmalens.streaming import awards, dumps, kmeans
from karmalens.streaming.runner import StreamJob
from tests.support import assert_rows, create_features_df, write_lines, write_parquet

NOON = datetime(2024, 3, 9, 12)
WEEK = timedelta(hours=168)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def job(spark, tmp_path):
    """Return a job that processes one file per micro-batch."""
    return StreamJob(spark, str(tmp_path / "out"), max_batch_bytes=1)


def delete_last_commit(tmp_path):
    """Delete the latest checkpoint commit to simulate a crash right after the last batch write."""
    commits_dir = tmp_path / "out" / "_checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in (last_commit, commits_dir / f".{last_commit.name}.crc"):
        path.unlink(missing_ok=True)


def test_awards_are_counted_exactly_once_across_batches_and_crash(
    spark, job, inbox, tmp_path
):
    def write_awards(file_name, *award_ids):
        rows = [(award_id, 1, "Guru", None, NOON) for award_id in award_ids]
        write_parquet(inbox / file_name, rows, schemas.AWARDS_SCHEMA)

    def run_stream():
        awards.start_tier_counts(
            job, str(inbox), create_standard_catalog(spark)
        ).awaitTermination()
        return awards.tier_count_table(job).read().select("user_id", "a_silver")

    write_awards("first", 1, 1, 2)
    write_awards("second", 2, 3)
    assert_rows(run_stream(), [(1, 3)])
    delete_last_commit(tmp_path)
    write_awards("third", 1, 3, 4)
    assert_rows(run_stream(), [(1, 4)])
    assert awards.tier_count_table(job).last_batch == 2


def test_job_with_trigger_interval_stays_active(spark, inbox, tmp_path):
    inbox.mkdir()
    job = StreamJob(
        spark, str(tmp_path / "out"), interval="100 milliseconds", state_partitions=2
    )
    query = awards.start_tier_counts(job, str(inbox), create_standard_catalog(spark))
    try:
        for count in (1, 2):
            rows = [(award_id, 1, "Guru", None, NOON) for award_id in range(count)]
            write_parquet(tmp_path / "draft", rows, schemas.AWARDS_SCHEMA)
            (tmp_path / "draft").rename(inbox / f"awards-{count}")
            query.processAllAvailable()
            assert_rows(
                awards.tier_count_table(job).read().select("a_silver"), [(count,)]
            )
        assert query.isActive
    finally:
        query.stop()


def test_state_store_config_applies_to_job_without_changing_session(
    spark, inbox, tmp_path
):
    original_conf = spark.conf.getAll
    write_parquet(inbox / "only", [(1, 1, "Guru", None, NOON)], schemas.AWARDS_SCHEMA)
    job = StreamJob(spark, str(tmp_path), state_partitions=3)
    awards.start_tier_counts(
        job, str(inbox), create_standard_catalog(spark)
    ).awaitTermination()
    assert len(list(tmp_path.glob("_checkpoint/state/0/*/1.changelog"))) == 3
    assert spark.conf.getAll == original_conf


def test_late_and_undated_awards_are_routed_to_late_table(
    spark, job, inbox, tmp_path, no_broadcasts
):
    rows = [
        (1, 1, "Guru", NOON, NOON + WEEK),
        (2, 1, "Guru", NOON, NOON + WEEK + timedelta(microseconds=1)),
        (3, 1, "Guru", None, NOON),
        (4, 1, "Tumbleweed", None, NOON),
    ]
    write_parquet(inbox / "only", rows * 2, schemas.AWARDS_SCHEMA)
    for _ in range(2):
        awards.start_daily_counts(
            job, str(inbox), create_standard_catalog(spark)
        ).awaitTermination()
        assert_rows(
            awards.daily_count_table(job).read(), [(NOON.date(), "answer", 2, 1)]
        )
        assert_rows(
            awards.late_award_table(job).read().select("award_id"), [(2,), (3,)]
        )
        delete_last_commit(tmp_path)


def test_ingest_writes_records_exactly_once_after_crash(job, inbox, tmp_path):
    command = ["stream-ingest", "posts", str(inbox), job.output_dir]
    write_lines(
        inbox / "a.xml", ['<row Id="1" OwnerUserId="5"/><row Id="2"/>', "</posts>"]
    )
    main(command)
    delete_last_commit(tmp_path)
    write_lines(inbox / "b.xml", ['<row OwnerUserId="6"/>', '<row OwnerUserId="six"/>'])
    main(command)

    assert_rows(
        dumps.record_table(job, POSTS).read().drop("file_name"), [(1, 5), (None, 6)]
    )
    counts_df = dumps.count_records_by_file(job, POSTS).selectExpr(
        "right(file_name, 5)", *dumps.RECORD_COUNT_COLUMNS
    )
    assert_rows(counts_df, [("a.xml", 1, 1, 1, 0), ("b.xml", 1, 0, 0, 1)])
    quarantined_df = dumps.quarantine_table(job).read().select("record")
    assert_rows(
        quarantined_df, zip(['<row Id="2"/>', "</posts>", '<row OwnerUserId="six"/>'])
    )


def test_file_with_old_modification_time_is_processed(job, inbox):
    for file_name, modified_at in [
        ("new.xml", datetime.now()),
        ("old.xml", datetime(2001, 1, 1)),
    ]:
        path = write_lines(inbox / file_name, ['<row OwnerUserId="5"/>'])
        os.utime(path, (modified_at.timestamp(),) * 2)
        dumps.start_post_counts(job, str(inbox)).awaitTermination()
    assert_rows(dumps.post_count_table(job).read(), [(5, 2)])


def create_streaming_kmeans_job(spark, base_dir):
    """Return a job with initial centroids at 10 and 100, and a function to process one batch."""
    job = StreamJob(spark, str(base_dir / "out"), state_partitions=2)
    activity = [(user_id, 1, 1, 0, 0, 0, 0, 0) for user_id in (1, 2, 3)]
    activity = create_local_df(
        spark, activity, schemas.build_ddl(["user_id", *schemas.ACTIVITY_COUNT_COLUMNS])
    )
    initial_model = Model(((0, 10, 0, 0), (0, 100, 0, 0)))
    kmeans.init_kmeans_state(
        job,
        fit_scores(create_features_df(spark, [10, 10, 10, 100]), start=initial_model),
    )

    def process_batch(file_name, *updates):
        rows = [
            (
                update_id,
                user_id,
                reputation,
                0,
                0,
                False,
                NOON + timedelta(days=day_offset),
                NOON,
            )
            for update_id, user_id, reputation, day_offset in updates
        ]
        write_parquet(base_dir / "inbox" / file_name, rows, schemas.UPDATES_SCHEMA)
        kmeans.start_streaming_kmeans(
            job, f"{base_dir}/inbox", activity, half_life_days=10
        ).awaitTermination()

    return job, process_batch


def test_centroid_updates_apply_half_life_decay(spark, tmp_path):
    job, process_batch = create_streaming_kmeans_job(spark, tmp_path)
    process_batch(
        "first", (1, 1, 5000, 0), (2, 1, 30, 0), (2, 1, 30, 0), (3, 99, 5000, 0)
    )
    delete_last_commit(tmp_path)
    process_batch("second", (4, 2, 4000, 10), (5, 3, 40, 0))
    process_batch("copies", (1, 1, 5000, 0), (4, 2, 4000, 10))
    final_centroids = [
        ("Bad", (2 * 15 + 0.5 * 40) / 2.5, 2.5),
        ("Good", (2550 + 4000) / 2, 2.0),
    ]
    assert_rows(
        kmeans.read_centroid_history(job).select(
            "batch_no", "as_of", "label", "score", "weight"
        ),
        [
            (0, None, "Bad", 10.0, 3.0),
            (0, None, "Good", 100.0, 1.0),
            (1, date(2024, 3, 9), "Bad", (3 * 10 + 30) / 4, 4.0),
            (1, date(2024, 3, 9), "Good", (100 + 5000) / 2, 2.0),
            *(
                (batch_no, date(2024, 3, 19), *row)
                for batch_no in (2, 3)
                for row in final_centroids
            ),
        ],
    )


@pytest.mark.parametrize("cut", [[(0, 1, 2)], [(0,), (1, 2)], [(2,), (1, 2), (0,)]])
def test_weights_are_independent_of_batch_boundaries(spark, tmp_path, cut):
    updates = [(1, 1, 300, 0), (2, 1, 20, 10), (3, 2, 4, 20)]
    job, process_batch = create_streaming_kmeans_job(spark, tmp_path)
    for batch_no, indices in enumerate(cut):
        process_batch(f"batch-{batch_no}", *(updates[index] for index in indices))
    final_centroids_df = kmeans.read_centroid_history(job).filter(
        f"batch_no = {len(cut)}"
    )
    expected = [((0.75 * 10 + 0.5 * 20 + 4) / 2.25, 2.25), (200.0, 0.5)]
    assert_rows(final_centroids_df.select("score", "weight"), expected)


def test_streaming_centroids_drift_but_remain_separated(spark, sample_dir):
    history = sorted(stream_kmeans(spark, sample_dir).collect())
    good_scores, bad_scores = (
        [row.score for row in history if row.label == label]
        for label in ("Good", "Bad")
    )
    assert len(set(good_scores)) > 2 and len(set(bad_scores)) > 2
    assert min(good_scores) > 3 * max(bad_scores)
