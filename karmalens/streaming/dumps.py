"""Streaming jobs that ingest raw dump files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from karmalens.operators.dumps import (
    POSTS,
    REJECT_REASONS,
    DumpFormat,
    nullify_unless_rejected,
    parse_dump,
)
from karmalens.operators.posts import post_counts
from karmalens.operators.unions import union_by_name
from karmalens.plans.screening import QUARANTINE
from karmalens.sources.merged_table import MergedTable
from karmalens.sources.scratch import cached
from karmalens.streaming.batch_table import BatchTable
from karmalens.streaming.runner import StreamJob

RECORD_COUNT_COLUMNS = (
    "valid_count",
    *(f"{reason}_count" for reason in REJECT_REASONS),
)


def record_table(job: StreamJob, dump_format: DumpFormat) -> BatchTable:
    """Return the ingest job's table of valid records, each with its source file name."""
    columns = (
        f"{f.column} {'bigint' if f.numeric else 'string'}" for f in dump_format.fields
    )
    return BatchTable(
        job.spark, job.path(dump_format.name), f"{', '.join(columns)}, file_name string"
    )


def quarantine_table(job: StreamJob) -> BatchTable:
    """Return the ingest job's table of rejected records."""
    schema = "file_name string, record string, reject_reason string"
    return BatchTable(job.spark, job.path(QUARANTINE), schema)


def start_ingest(
    job: StreamJob, input_dir: str, dump_format: DumpFormat
) -> StreamingQuery:
    """Append valid records from incoming files to a typed table and quarantine the rest."""

    def process_batch(batch_id: int, batch_df: DataFrame) -> bool:
        with cached(batch_df) as records_df:
            record_table(job, dump_format).append(
                batch_id, records_df.filter("reject_reason IS NULL")
            )
            quarantine_table(job).append(
                batch_id, records_df.filter("reject_reason IS NOT NULL")
            )
        return True

    parsed_df = nullify_unless_rejected(
        parse_dump(job.lines(input_dir), dump_format), "record"
    )
    return job.start(parsed_df.drop("record_no", "is_row"), process_batch)


def count_records_by_file(job: StreamJob, dump_format: DumpFormat) -> DataFrame:
    """Count each ingested file's valid records and its quarantined records by reject reason."""
    records_df = union_by_name(
        record_table(job, dump_format).read(), quarantine_table(job).read()
    )
    return records_df.groupBy("file_name").agg(
        *(
            count_if(col("reject_reason").eqNullSafe(reason)).alias(count_column)
            for reason, count_column in zip(
                (None, *REJECT_REASONS), RECORD_COUNT_COLUMNS
            )
        )
    )


def post_count_table(job: StreamJob) -> MergedTable:
    """Return the table of per-user post counts written by the post count job."""
    return MergedTable(
        job.spark,
        job.path("post_counts"),
        "user_id bigint, post_count bigint",
        lambda df: df.groupBy("user_id").agg(F.sum("post_count").alias("post_count")),
    )


def start_post_counts(job: StreamJob, input_dir: str) -> StreamingQuery:
    """Incrementally update per-user post counts from incoming dump files.

    Counts are additive, so the output table is the only state.
    """
    table = post_count_table(job)
    owners_df = parse_dump(job.lines(input_dir), POSTS.required_only()).select(
        "owner_user_id"
    )
    return job.start(
        owners_df,
        lambda batch_id, batch_df: table.merge(batch_id, post_counts(batch_df)),
    )
