"""Queries that replay full tables through the streaming jobs, restarting after each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from karmalens.clustering.model import load_model
from karmalens.operators.dumps import SITE_DUMPS, DumpFormat
from karmalens.operators.unions import union_by_name
from karmalens.plans.site_steps import fit_users, materialize_activity
from karmalens.queries.shared import save_model_to_temp_dir
from karmalens.session import run_concurrently
from karmalens.sources.site import Site
from karmalens.streaming import awards, dumps, kmeans, users
from karmalens.streaming.replay import (
    Feed,
    batch_by_load_month,
    batch_round_robin,
    replay,
    restore_file_names,
    create_scratch_job,
)


def stream_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid records and the quarantined records by reason for each ingested dump file."""
    site = Site(spark, data_dir)
    return union_by_name(
        *run_concurrently(
            spark, *(partial(_run_ingest, site, dump) for dump in SITE_DUMPS)
        )
    )


def stream_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all post dump files and return the stored post counts."""
    feed = Feed.of_lines(Site(spark, data_dir).dump_lines("posts"), batch_round_robin())
    job = create_scratch_job(feed)
    replay(lambda: dumps.start_post_counts(job, feed.inbox), feed)
    return dumps.post_count_table(job).read()


def stream_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream and deduplicate all awards, and return the stored tier counts."""
    site = Site(spark, data_dir)
    feed = Feed.of_rows(site.awards(), batch_round_robin())
    job = create_scratch_job(feed)
    replay(lambda: awards.start_tier_counts(job, feed.inbox, site.catalog()), feed)
    return awards.tier_count_table(job).read()


def stream_daily_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all awards and return the daily counts of scored awards loaded within a week."""
    site = Site(spark, data_dir)
    feed = Feed.of_rows(site.awards(), batch_round_robin())
    job = create_scratch_job(feed)
    replay(lambda: awards.start_daily_counts(job, feed.inbox, site.catalog()), feed)
    return awards.daily_count_table(job).read()


def stream_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all posts and awards and return the stored user features."""
    site = Site(spark, data_dir)
    feeds = run_concurrently(
        spark,
        lambda: Feed.of_rows(site.posts().drop("body"), batch_round_robin()),
        lambda: Feed.of_rows(site.awards(), batch_round_robin()),
    )
    input_dirs = [feed.inbox for feed in feeds]
    job = create_scratch_job(*feeds)
    replay(
        lambda: users.start_features(job, *input_dirs, site.users(), site.catalog()),
        *feeds
    )
    return users.feature_table(job).read()


def stream_user_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each updated user's label, predicted from their latest update by the saved model."""
    site = Site(spark, data_dir)
    activity_df = materialize_activity(site)
    (_, fit_result), feed = run_concurrently(
        spark,
        lambda: fit_users(site.users(), activity_df),
        lambda: Feed.of_rows(site.updates(), batch_round_robin()),
    )
    model = load_model(spark, save_model_to_temp_dir(site, fit_result))
    job = create_scratch_job(feed)
    replay(lambda: users.start_labels(job, feed.inbox, activity_df, model), feed)
    return users.label_table(job).read().drop("updated_at")


def stream_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream user updates in monthly batches and return the history of the two fitted centroids."""
    site = Site(spark, data_dir)
    activity_df = materialize_activity(site)
    (_, fit_result), feed = run_concurrently(
        spark,
        lambda: fit_users(site.users(), activity_df),
        lambda: Feed.of_rows(site.updates(), batch_by_load_month()),
    )
    job = create_scratch_job(feed)
    kmeans.init_kmeans_state(job, fit_result)
    replay(lambda: kmeans.start_streaming_kmeans(job, feed.inbox, activity_df), feed)
    return kmeans.read_centroid_history(job)


def _run_ingest(site: Site, dump: DumpFormat) -> DataFrame:
    lines_df = site.dump_lines(dump.name)
    feed = Feed.of_lines(lines_df, batch_round_robin())
    job = create_scratch_job(feed)
    replay(lambda: dumps.start_ingest(job, feed.inbox, dump), feed)
    return (
        restore_file_names(dumps.count_records_by_file(job, dump), lines_df)
        .groupBy(lit(dump.name).alias("dump"), "file_name")
        .agg(*(F.sum(column).alias(column) for column in dumps.RECORD_COUNT_COLUMNS))
    )
