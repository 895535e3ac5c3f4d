"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from karmalens.clustering.fit import MAX_ITERATIONS
from karmalens.clustering.model import load_model
from karmalens.clustering.seeds import DEFAULT_SEEDS, TooFewUsersError
from karmalens.functions.layouts import STAGE_LAYOUTS
from karmalens.operators.dumps import SITE_DUMPS
from karmalens.operators.updates import apply_updates
from karmalens.plans import (
    chain,
    clustering,
    counts,
    export,
    incremental,
    ingest,
    labelling,
)
from karmalens.plans.archive import BATCH_BYTES, archive_posts
from karmalens.plans.profiles import assemble_profiles
from karmalens.plans.site_steps import fit_users, site_activity, materialize_activity
from karmalens.plans.stages import StageStore
from karmalens.plans.threads import build_threads
from karmalens.plans.training import TRAINERS
from karmalens.queries.directory import all_queries
from karmalens.session import get_session
from karmalens.sources import storage
from karmalens.sources.outputs import publish_parquet
from karmalens.sources.site import Site
from karmalens.streaming import awards, dumps, kmeans, users
from karmalens.streaming.runner import StreamJob

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], StreamingQuery | None]

_DUMPS = {dump.name: dump for dump in SITE_DUMPS}
_ARGUMENTS = {
    "users": {"help": "file, folder or glob of the user dump"},
    "posts": {"help": "file, folder or glob of the post dump"},
    "badges": {"help": "file, folder or glob of the badge dump"},
    "tier_counts": {"help": "text folder written by tier-counts"},
    "post_counts": {"help": "text folder written by post-counts"},
    "profiles": {"help": "text folder written by profiles"},
    "input": {"help": "file, folder or glob of text files"},
    "inbox": {"help": "folder in which new files arrive"},
    "posts_inbox": {"help": "folder in which Parquet files of posts arrive"},
    "awards_inbox": {"help": "folder in which Parquet files of awards arrive"},
    "data": {"help": "folder of the site's Parquet tables"},
    "model": {"help": "model folder written by label-dumps or label-tables"},
    "output": {"help": "folder for the job's outputs"},
    "dump": {"choices": list(_DUMPS)},
    "layout": {"choices": list(STAGE_LAYOUTS)},
    "kind": {"choices": list(TRAINERS)},
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "a query listed below",
    },
    "--catalog": {"help": "catalog file; the standard badges apply without it"},
    "--words": {"action": "store_true", "help": "write the tier_words layout"},
    "--swap-kinds": {
        "action": "store_true",
        "help": "exchange question and answer counts",
    },
    "--seeds": {
        "type": int,
        "nargs": 2,
        "default": DEFAULT_SEEDS,
        "help": "default: 50 100",
    },
    "--max-iterations": {
        "type": int,
        "default": MAX_ITERATIONS,
        "help": "default: %(default)s",
    },
    "--resume": {
        "action": "store_true",
        "help": "keep complete stages with unchanged inputs",
    },
    "--warm-start": {
        "action": "store_true",
        "help": "start from the output's latest model",
    },
    "--with-updates": {
        "action": "store_true",
        "help": "apply user_updates to the users first",
    },
    "--history-end": {
        "type": datetime.fromisoformat,
        "default": datetime.min,
        "help": "count everything loaded before this time in one batch",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "merge only rows loaded before this time",
    },
    "--interval": {"help": "keep running, with a batch this often, such as '1 minute'"},
    "--max-batch-bytes": {
        "type": int,
        "help": "split a backlog into batches of this size",
    },
    "--state-partitions": {
        "type": int,
        "help": "parallelism of the state, fixed at first start",
    },
    "--save": {
        "help": "folder to store the result in, instead of showing its first rows"
    },
}
_STREAM_OPTIONS = ("--interval", "--max-batch-bytes", "--state-partitions")
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    logging.getLogger("karmalens").setLevel(logging.INFO)
    command, _ = _COMMANDS[args.job]
    try:
        streaming_query = command(get_session(args.job), args)
    except TooFewUsersError as error:
        sys.exit(f"karmalens {args.job}: {error}")
    if streaming_query:
        streaming_query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="karmalens")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (command, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    query_descriptions = (
        f"{name}\n    {query.__doc__}" for name, query in all_queries().items()
    )
    subparsers.choices["query"].epilog = "\n".join(query_descriptions)
    return parser


def _register_command(name: str, *arg_names: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, arg_names
        return command

    return register


def _load_users_and_activity(
    spark: SparkSession, args: Args
) -> tuple[DataFrame, DataFrame]:
    site = Site(spark, args.data)
    users_df = (
        apply_updates(site.users(), site.updates())
        if args.with_updates
        else site.users()
    )
    return users_df, site_activity(site)


def _build_stream_job(spark: SparkSession, args: Args) -> StreamJob:
    return StreamJob(
        spark, args.output, args.interval, args.max_batch_bytes, args.state_partitions
    )


@_register_command(
    "tier-counts", "badges", "output", "--catalog", "--words", "--swap-kinds"
)
def _run_tier_counts(spark: SparkSession, args: Args) -> None:
    """Count each user's badges by kind and tier, and write the result as text."""
    counts.count_tiers(
        spark, args.badges, args.catalog, args.output, args.words, args.swap_kinds
    )


@_register_command("name-counts", "badges", "output")
def _run_name_counts(spark: SparkSession, args: Args) -> None:
    """Count awards per user and badge name, and write the result as text."""
    counts.count_badge_names(spark, args.badges, args.output)


@_register_command("post-counts", "posts", "output")
def _run_post_counts(spark: SparkSession, args: Args) -> None:
    """Count posts per owner and write the result as text."""
    counts.count_posts(spark, args.posts, args.output)


@_register_command("profiles", "users", "tier_counts", "post_counts", "output")
def _run_profiles(spark: SparkSession, args: Args) -> None:
    """Join the user dump with tier and post counts, and write three text outputs."""
    assemble_profiles(
        spark, args.users, args.tier_counts, args.post_counts, args.output
    )


@_register_command("cluster", "profiles", "output", "--seeds", "--max-iterations")
def _run_cluster(spark: SparkSession, args: Args) -> None:
    """Group profiles into two clusters and summarize them."""
    clustering.cluster_profiles(
        spark, args.profiles, args.output, args.seeds, args.max_iterations
    )


@_register_command(
    "label-dumps",
    *("users", "posts", "badges", "output"),
    *("--catalog", "--seeds", "--max-iterations", "--resume"),
)
def _run_label_dumps(spark: SparkSession, args: Args) -> None:
    """Run the full pipeline from raw dumps to Good and Bad labels."""
    paths = chain.DumpPaths(args.users, args.posts, args.badges, args.catalog)
    store = StageStore(spark, args.output)
    reused_stages = chain.label_dumps(
        paths, store, args.seeds, args.max_iterations, args.resume
    )
    chain.stage_totals(store, reused_stages).show()


@_register_command(
    "label-tables",
    *("data", "output"),
    *("--seeds", "--max-iterations", "--warm-start", "--with-updates"),
)
def _run_label_tables(spark: SparkSession, args: Args) -> None:
    """Publish profiles, clusters, a model and labels for typed tables."""
    inputs = _load_users_and_activity(spark, args)
    labelling.label_users(
        *inputs, args.output, args.seeds, args.max_iterations, args.warm_start
    )


@_register_command("predict", "data", "model", "output", "--with-updates")
def _run_predict(spark: SparkSession, args: Args) -> None:
    """Publish labels from a stored model, without fitting."""
    labels = labelling.predict_labels(
        *_load_users_and_activity(spark, args), args.model
    )
    publish_parquet(labels, args.output, "labels")


@_register_command("label-periods", "data", "model", "output")
def _run_label_periods(spark: SparkSession, args: Args) -> None:
    """Publish each user's label history (Good, Bad or unlabelled) using a stored model."""
    site = Site(spark, args.data)
    sources = site.users(), site.updates(), materialize_activity(site)
    publish_parquet(
        labelling.label_history(*sources, args.model), args.output, "label_periods"
    )


@_register_command(
    "question-threads", "users", "posts", "badges", "output", "--catalog"
)
def _run_question_threads(spark: SparkSession, args: Args) -> None:
    """Join the dumps' questions with their answers and their authors' labels."""
    paths = chain.DumpPaths(args.users, args.posts, args.badges, args.catalog)
    build_threads(spark, paths, args.output)


@_register_command("archive-posts", "posts", "output", "--max-batch-bytes")
def _run_archive_posts(spark: SparkSession, args: Args) -> None:
    """Merge new post dump files into a deduplicated archive of full posts."""
    archive_posts(spark, args.posts, args.output, args.max_batch_bytes or BATCH_BYTES)


@_register_command("train", "kind", "data", "output")
def _run_train(spark: SparkSession, args: Args) -> None:
    """Train a segmentation model or classifier, and publish it with its predictions."""
    predictions = TRAINERS[args.kind](
        Site(spark, args.data), storage.join(args.output, "model")
    )
    publish_parquet(predictions, args.output, "predictions")


@_register_command("ingest", "dump", "input", "output")
def _run_ingest(spark: SparkSession, args: Args) -> None:
    """Load a raw dump into a typed table."""
    ingest.ingest_dump(spark, args.dump, args.input, args.output)


@_register_command("ingest-catalog", "input", "output")
def _run_ingest_catalog(spark: SparkSession, args: Args) -> None:
    """Load a catalog file into a table with one entry per badge name."""
    ingest.ingest_catalog(spark, args.input, args.output)


@_register_command("import-stage", "layout", "input", "output")
def _run_import_stage(spark: SparkSession, args: Args) -> None:
    """Load an exported text folder into a typed table."""
    ingest.import_stage(spark, STAGE_LAYOUTS[args.layout], args.input, args.output)


@_register_command("export-stages", "data", "output")
def _run_export_stages(spark: SparkSession, args: Args) -> None:
    """Write typed tables as text folders in all seven layouts."""
    export.export_site(Site(spark, args.data), args.output)


@_register_command("upsert-users", "data", "output", "--until")
def _run_upsert_users(spark: SparkSession, args: Args) -> None:
    """Upsert newly loaded user updates into a stored user table."""
    incremental.upsert_site_users(Site(spark, args.data), args.output, args.until)


@_register_command("merge-activity", "data", "output", "--history-end", "--until")
def _run_merge_activity(spark: SparkSession, args: Args) -> None:
    """Add newly loaded posts and awards to stored counts."""
    site = Site(spark, args.data)
    incremental.merge_site_activity(site, args.output, args.history_end, args.until)


@_register_command("refresh-features", "data", "output")
def _run_refresh_features(spark: SparkSession, args: Args) -> None:
    """Apply user updates to a stored feature table, and count the changes."""
    site = Site(spark, args.data)
    table = incremental.FeatureTable(spark, args.output)
    sources = site.users(), site.updates(), materialize_activity(site)
    incremental.refresh_features(table, *sources).groupBy("change_type").count().show()


@_register_command("stream-ingest", "dump", "inbox", "output", *_STREAM_OPTIONS)
def _run_stream_ingest(spark: SparkSession, args: Args) -> StreamingQuery:
    """Stream dump files into a typed table, quarantining invalid records."""
    return dumps.start_ingest(
        _build_stream_job(spark, args), args.inbox, _DUMPS[args.dump]
    )


@_register_command("stream-post-counts", "inbox", "output", *_STREAM_OPTIONS)
def _run_stream_post_counts(spark: SparkSession, args: Args) -> StreamingQuery:
    """Update post counts as post dump files arrive."""
    return dumps.start_post_counts(_build_stream_job(spark, args), args.inbox)


@_register_command("stream-tier-counts", "inbox", "data", "output", *_STREAM_OPTIONS)
def _run_stream_tier_counts(spark: SparkSession, args: Args) -> StreamingQuery:
    """Update tier counts as awards arrive."""
    catalog = Site(spark, args.data).catalog()
    return awards.start_tier_counts(_build_stream_job(spark, args), args.inbox, catalog)


@_register_command("stream-daily-awards", "inbox", "data", "output", *_STREAM_OPTIONS)
def _run_stream_daily_awards(spark: SparkSession, args: Args) -> StreamingQuery:
    """Count incoming awards per day, routing late records to a separate output."""
    catalog = Site(spark, args.data).catalog()
    return awards.start_daily_counts(
        _build_stream_job(spark, args), args.inbox, catalog
    )


@_register_command(
    "stream-features", "posts_inbox", "awards_inbox", "data", "output", *_STREAM_OPTIONS
)
def _run_stream_features(spark: SparkSession, args: Args) -> StreamingQuery:
    """Update features as posts and awards arrive."""
    site = Site(spark, args.data)
    input_dirs = (args.posts_inbox, args.awards_inbox)
    return users.start_features(
        _build_stream_job(spark, args), *input_dirs, site.users(), site.catalog()
    )


@_register_command(
    "stream-labels", "inbox", "data", "model", "output", *_STREAM_OPTIONS
)
def _run_stream_labels(spark: SparkSession, args: Args) -> StreamingQuery:
    """Relabel users with a stored model as their updates arrive."""
    activity = materialize_activity(Site(spark, args.data))
    model = load_model(spark, args.model)
    return users.start_labels(
        _build_stream_job(spark, args), args.inbox, activity, model
    )


@_register_command("stream-kmeans", "inbox", "data", "output", *_STREAM_OPTIONS)
def _run_stream_kmeans(spark: SparkSession, args: Args) -> StreamingQuery:
    """Incrementally update the fitted centroids as user updates arrive."""
    site = Site(spark, args.data)
    job = _build_stream_job(spark, args)
    activity = materialize_activity(site)
    if not kmeans.has_kmeans_state(job):
        kmeans.init_kmeans_state(job, fit_users(site.users(), activity)[1])
    return kmeans.start_streaming_kmeans(job, args.inbox, activity)


@_register_command("query", "name", "data", "--save")
def _run_query(spark: SparkSession, args: Args) -> None:
    """Run one of the predefined queries."""
    result = all_queries()[args.name](spark, args.data)
    if args.save:
        publish_parquet(result, args.save, args.name)
    else:
        result.show()
