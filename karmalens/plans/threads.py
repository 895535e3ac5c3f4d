"""Build threads from raw dumps by joining questions with their answers and author labels."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from karmalens.operators import post_records, threads
from karmalens.operators.dumps import (
    POSTS,
    nullify_unless_rejected,
    parse_dump,
    validate_records,
)
from karmalens.operators.joins import lookup_join
from karmalens.operators.label_reports import label_posts
from karmalens.plans.chain import DumpPaths, label_dumps
from karmalens.plans.result import JobResult, log_report
from karmalens.plans.screening import TextInputs
from karmalens.plans.stages import StageStore
from karmalens.schemas import BAD, GOOD
from karmalens.session import run_concurrently, can_broadcast, get_shuffle_partitions
from karmalens.sources.outputs import publish_parquet, publish_table
from karmalens.sources.scratch import cached, materialize
from karmalens.sources.text import read_dump_lines


def build_threads(spark: SparkSession, paths: DumpPaths, output_dir: str) -> JobResult:
    """Publish the ``threads`` table, plus ``orphan_answers`` for answers with no matching question.

    Labels come from the labelling pipeline, which runs in the same output directory and reuses
    any up-to-date stages.
    """
    store = StageStore(spark, output_dir)
    with TextInputs(spark, output_dir) as inputs:
        dump = _PostDump(inputs, paths.posts)
        label_dumps(paths, store, resume=True, parse_posts=dump.owners)
        posts_df = _deduplicate_posts(dump)
    labels_df = materialize(_deduplicate_labels(store.read("labels")), "user_labels")
    hot_owner_ids = (
        [] if can_broadcast(labels_df) else _find_hot_owners(store.read("post_counts"))
    )

    threads_df = threads.question_threads(
        label_posts(posts_df, labels_df, hot_owner_ids)
    )
    path, orphans_df = run_concurrently(
        spark,
        lambda: publish_parquet(threads_df, output_dir, "threads"),
        lambda: publish_table(
            _labelled_orphans(posts_df, labels_df, hot_owner_ids),
            output_dir,
            "orphan_answers",
        ),
    )
    report = log_report([f"{orphans_df.count()} answers have no question"])
    return JobResult(spark, path, threads_df.schema, inputs.rejects, report)


@dataclass
class _PostDump:
    """Lazily loaded post dump, parsed once for both the labelling pipeline and the threads job.

    Labelling requires an owner and threads require a post id, so every record is validated
    against both rules. Raw text is cached only for rejected records.
    """

    inputs: TextInputs
    path: str

    @cached_property
    def records(self) -> DataFrame:
        """Full records, validated on post id. The data is not cached, so each action rereads it."""
        lines_df = read_dump_lines(self.inputs.spark, self.path)
        with_path_df = lines_df.withColumn("file_path", col("_metadata.file_path"))
        return parse_dump(with_path_df, post_records.POSTS_WITH_ID)

    def owners(self) -> DataFrame:
        """Return each record's owner id, or a reject reason if it has no valid owner."""
        return self._parsed.selectExpr(
            "owner_user_id",
            "file_path AS file_name",
            "record",
            "owner_reason AS reject_reason",
        )

    def facts(self) -> DataFrame:
        """Return post metadata for records with a valid id and quarantine the rest."""
        parsed_df = self._parsed.withColumnRenamed("id_reason", "reject_reason")
        columns = ["post_id", "file_name", *post_records.POST_METADATA_COLUMNS]
        return self.inputs.set_aside(
            parsed_df, post_records.POSTS_WITH_ID.name, columns
        )

    @cached_property
    def _parsed(self) -> DataFrame:
        id_validated_df = self.records.withColumnRenamed("reject_reason", "id_reason")
        df = (
            validate_records(id_validated_df, POSTS.required_only())
            .withColumnRenamed("reject_reason", "owner_reason")
            .withColumn("reject_reason", coalesce("id_reason", "owner_reason"))
        )
        metadata_exprs = zip(
            post_records.POST_METADATA_COLUMNS,
            post_records.parse_post_metadata(),
            strict=True,
        )
        df = df.select(
            "*", *(expr for name, expr in metadata_exprs if name not in df.columns)
        )
        pruned_df = nullify_unless_rejected(
            df.drop("record_no", "is_row"), "file_path", "record"
        )
        return self.inputs.enter_context(cached(pruned_df.drop("reject_reason")))


def _deduplicate_labels(labels_df: DataFrame) -> DataFrame:
    """Return one label per user. ``score`` is null because threads do not include user scores."""
    # A user duplicated in the dump may have both labels, in which case Good takes precedence.
    label = when(bool_or(col("label") == GOOD), GOOD).otherwise(BAD).alias("label")
    return (
        labels_df.groupBy("user_id")
        .agg(label)
        .withColumn("score", lit(None).cast("bigint"))
    )


def _find_hot_owners(post_counts_df: DataFrame) -> list[int]:
    """Return skewed join keys: owners with more posts than the average shuffle partition holds.

    There are always fewer such owners than shuffle partitions, so they are safe to collect.
    """
    total_posts = post_counts_df.agg(F.sum("post_count")).scalar()
    skew_threshold = total_posts / get_shuffle_partitions(post_counts_df.sparkSession)
    return [
        row.user_id
        for row in post_counts_df.filter(col("post_count") > skew_threshold).collect()
    ]


def _labelled_orphans(
    posts_df: DataFrame, labels_df: DataFrame, hot_owner_ids: list[int]
) -> DataFrame:
    orphans_df = materialize(threads.find_orphan_answers(posts_df), "orphans")
    return label_posts(orphans_df, labels_df, hot_owner_ids).drop("owner_score")


def _deduplicate_posts(dump: _PostDump) -> DataFrame:
    """Return one metadata row per post, using the same deduplication rules as the archive.

    Raw record text is shuffled only for posts with conflicting duplicates.
    """
    posts_df = materialize(
        post_records.deduplicate_post_metadata(dump.facts()), "posts"
    )

    conflict_ids_df = materialize(
        posts_df.filter("is_disputed").select("post_id"), "disputed"
    )
    non_conflicting_df = posts_df.filter("NOT is_disputed").drop("is_disputed")
    if conflict_ids_df.isEmpty():
        return non_conflicting_df
    resolved_df = post_records.deduplicate_post_records(
        lookup_join(dump.records, "post_id", conflict_ids_df)
    )
    resolved_df = materialize(
        resolved_df.select("post_id", *post_records.parse_post_metadata()), "decided"
    )
    return non_conflicting_df.unionByName(resolved_df)
