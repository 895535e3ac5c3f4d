"""Queries that run the text jobs and end-to-end pipeline on archived dumps and exports."""

from pyspark.sql import DataFrame, SparkSession

from karmalens.functions import layouts
from karmalens.plans import archive, chain, counts
from karmalens.plans.clustering import cluster_profiles
from karmalens.plans.profiles import assemble_profiles
from karmalens.plans.stages import StageStore
from karmalens.plans.threads import build_threads
from karmalens.queries.shared import extract_all_dumps
from karmalens.session import run_concurrently
from karmalens.sources import storage
from karmalens.sources.scratch import create_scratch_dir
from karmalens.sources.site import Site

_ARCHIVE_BATCHES = 3


def badge_tier_swapped_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return ``tier_counts`` lines with question and answer counts swapped."""
    input_dirs = Site(spark, data_dir).unpack_dumps("badges", "catalog")
    return counts.count_tiers(
        spark, *input_dirs, create_scratch_dir(spark, "job"), swap_kinds=True
    ).output


def badge_tier_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return ``tier_words`` lines listing each user's badges by kind and tier."""
    input_dirs = Site(spark, data_dir).unpack_dumps("badges", "catalog")
    return counts.count_tiers(
        spark, *input_dirs, create_scratch_dir(spark, "job"), words=True
    ).output


def badge_name_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return ``name_counts`` lines with the award count per user and badge."""
    (badges_dir,) = Site(spark, data_dir).unpack_dumps("badges")
    return counts.count_badge_names(
        spark, badges_dir, create_scratch_dir(spark, "job")
    ).output


def post_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return ``post_counts`` lines with the post count per owner."""
    (posts_dir,) = Site(spark, data_dir).unpack_dumps("posts")
    return counts.count_posts(spark, posts_dir, create_scratch_dir(spark, "job")).output


def user_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the user dump with tier and post counts and return the written ``profiles`` lines."""
    paths = extract_all_dumps(Site(spark, data_dir))
    output_dir = create_scratch_dir(spark, "job")
    tiers_result, posts_result = run_concurrently(
        spark,
        lambda: counts.count_tiers(spark, paths.badges, paths.catalog, output_dir),
        lambda: counts.count_posts(spark, paths.posts, output_dir),
    )
    return assemble_profiles(
        spark, paths.users, tiers_result.path, posts_result.path, output_dir
    ).output


def profile_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two clusters to the exported profiles and return their centroids, sizes and exemplars."""
    (profiles_dir,) = Site(spark, data_dir).unpack_stages(layouts.PROFILES.name)
    return cluster_profiles(
        spark, profiles_dir, create_scratch_dir(spark, "job")
    ).output


def dumps_to_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features, cluster and label of each active user record in the raw dumps."""
    store = StageStore(spark, create_scratch_dir(spark, "chain"))
    chain.label_dumps(extract_all_dumps(Site(spark, data_dir)), store)
    return store.read("labels")


def post_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the post dump files in batches and return the archive of full post records."""
    dump_dir = Site(spark, data_dir).unpack_dump_files("posts")
    archive_dir = create_scratch_dir(spark, "archive")
    batch_bytes = min(
        storage.get_dir_size(spark, dump_dir) // _ARCHIVE_BATCHES, archive.BATCH_BYTES
    )
    archive.archive_posts(spark, dump_dir, archive_dir, batch_bytes)
    return archive.read_archive(spark, archive_dir)


def question_threads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the answers from Good and Bad users for each question in the raw dumps."""
    site = Site(spark, data_dir)
    posts_dir, (users_dir, badges_dir, catalog_dir) = run_concurrently(
        spark,
        lambda: site.unpack_dump_files("posts"),
        lambda: site.unpack_dumps("users", "badges", "catalog"),
    )
    paths = chain.DumpPaths(users_dir, posts_dir, badges_dir, catalog_dir)
    return build_threads(spark, paths, create_scratch_dir(spark, "job")).output
