"""Job that incrementally loads dump files into a typed archive of full posts."""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from karmalens.operators.dumps import parse_dump
from karmalens.operators.post_records import (
    POSTS_WITH_ID,
    POST_METADATA_COLUMNS,
    parse_post_metadata,
    parse_post_text,
    deduplicate_post_records,
)
from karmalens.plans.screening import write_quarantine
from karmalens.schemas import build_ddl
from karmalens.sources.files import ProcessedFileLog, list_files, get_escaped_paths
from karmalens.sources.ledger import TransactionalLog
from karmalens.sources.merged_table import MergedTable
from karmalens.sources.scratch import cached
from karmalens.sources.text import relative_file_name, read_dump_lines

BATCH_BYTES = 1 << 40

_CONTENT_COLUMNS = (*POST_METADATA_COLUMNS, "title", "body")
_ARCHIVE_SCHEMA = (
    f"{build_ddl(['post_id', 'record_count', *POST_METADATA_COLUMNS[:-1]])}, created_at timestamp_ntz, "
    "title string, body string, file_name string, batch_no bigint"
)
_LEDGER_SCHEMA = "file_name string, post_id bigint, record_count bigint"


def archive_posts(
    spark: SparkSession, dump_dir: str, archive_dir: str, batch_bytes: int = BATCH_BYTES
) -> dict[str, int]:
    """Merge new and modified dump files into the archive and return reject counts by reason.

    A ledger tracks the number of records loaded per file and post. Reloading a file, even from a
    different directory, therefore counts only the records added since its last load.
    """
    table = _table(spark, archive_dir)
    file_log = ProcessedFileLog(spark, archive_dir)
    reject_counts = Counter()
    ledger = TransactionalLog(table, _LEDGER_SCHEMA)
    for files in _batch_files(file_log, dump_dir, batch_bytes):
        lines = read_dump_lines(spark, dump_dir, get_escaped_paths(files))
        parsed = parse_dump(lines, POSTS_WITH_ID).drop("record_no", "is_row")
        with cached(parsed) as records:
            rejected = records.filter("reject_reason IS NOT NULL").drop("post_id")
            reject_counts.update(
                write_quarantine(rejected, archive_dir, f"batch_no={table.next_batch}")
            )
            valid = records.filter("reject_reason IS NULL")
            existing_entries = ledger.read().filter(
                col("file_name").isin({file.name for file in files})
            )
            all_new = existing_entries.isEmpty()
            deltas = ledger.enter(
                _compute_ledger_deltas(valid, existing_entries, all_new)
            )
            table.merge(
                table.next_batch,
                _build_upserts(valid, deltas, all_new, table.next_batch),
            )
        file_log.record(files)
    return dict(reject_counts)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return all archived posts, each with the number of source records for its id."""
    return _table(spark, archive_dir).read().drop("file_name", "batch_no")


def _table(spark: SparkSession, archive_dir: str) -> MergedTable:
    def merge_post_versions(df: DataFrame) -> DataFrame:
        latest = F.max(struct("file_name", "batch_no", *_CONTENT_COLUMNS)).alias(
            "winner"
        )
        merged = df.groupBy("post_id").agg(
            F.sum("record_count").alias("record_count"), latest
        )
        return merged.select("post_id", "record_count", "winner.*")

    return MergedTable(
        spark, archive_dir, _ARCHIVE_SCHEMA, merge_post_versions, keys=["post_id"]
    )


def _batch_files(
    file_log: ProcessedFileLog, dump_dir: str, batch_bytes: int
) -> Iterator[list[Row]]:
    """Yield pending files in batches of about ``batch_bytes``, keeping a file's parts together."""
    listing = list_files(file_log.spark, dump_dir)
    listing = listing.withColumn(
        "name", relative_file_name(file_log.spark, dump_dir, col("path"))
    )
    pending = file_log.unread(listing)
    if not file_log.is_empty():
        # Reload the whole file if any of its parts is new or modified.
        pending = listing.join(pending.select("name"), "name", "left_semi")
    batch = []
    size_bytes = 0
    get_name = attrgetter("name")
    for _, parts in groupby(sorted(pending.collect(), key=get_name), get_name):
        for part in parts:
            batch.append(part)
            size_bytes += part.length
        if size_bytes >= batch_bytes:
            yield batch
            batch, size_bytes = [], 0
    if batch:
        yield batch


def _compute_ledger_deltas(
    records: DataFrame, existing_entries: DataFrame, all_new: bool
) -> DataFrame:
    """Return ledger entries that sum to the increase in record count per file and post."""
    incoming = records.selectExpr("file_name", "post_id", "1L AS record_count")
    if all_new:
        # All records are new and are read file by file, so no shuffle or sort is needed.
        return incoming
    signed_counts = incoming.unionByName(
        existing_entries.withColumn("record_count", -col("record_count"))
    )
    deltas = (
        signed_counts.groupBy("file_name", "post_id")
        .sum("record_count")
        .toDF(*incoming.columns)
    )
    # Sort by file name to enable data skipping when later batches filter the ledger.
    return deltas.filter("record_count > 0").sortWithinPartitions("file_name")


def _build_upserts(
    records: DataFrame, deltas: DataFrame, all_new: bool, batch_no: int
) -> DataFrame:
    if all_new:
        posts = deduplicate_post_records(records, count("*").alias("record_count"))
    else:
        counts = deltas.groupBy("post_id").agg(
            F.sum("record_count").alias("record_count")
        )
        posts = (
            deduplicate_post_records(records)
            .join(counts, "post_id", "left")
            .fillna({"record_count": 0})
        )
    return posts.select(
        "*",
        *parse_post_metadata(),
        *parse_post_text(),
        expr(f"{batch_no}L AS batch_no"),
    )
