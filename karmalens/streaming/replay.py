"""Replay stored tables into a streaming job as batches of files, for backfills and test runs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
)
from pyspark.sql.streaming import StreamingQuery

from karmalens.session import get_shuffle_partitions
from karmalens.sources import storage
from karmalens.sources.scratch import create_scratch_dir
from karmalens.streaming.runner import StreamJob

NUM_BATCHES = 3

_BYTES_PER_STATE_PARTITION = 16 * 2**20


def batch_round_robin(num_batches: int = NUM_BATCHES) -> Column:
    """Assign rows to batches round-robin.

    This is the worst case: events arrive out of order and duplicates are split across batches.
    """
    return pmod(monotonically_increasing_id(), lit(num_batches))


def batch_by_load_month() -> Column:
    """Assign rows to one batch per month of ``loaded_at``, following the original arrival order."""
    return expr("year(loaded_at) * 100 + month(loaded_at)")


@dataclass(frozen=True)
class Feed:
    """A table's rows, staged in numbered batches until they are moved to the input directory."""

    spark: SparkSession
    folder: str

    @classmethod
    def of_rows(cls, df: DataFrame, batch_col: Column) -> "Feed":
        """Create a feed of Parquet files."""
        return cls._hold(df.withColumn("delivery", batch_col), "parquet")

    @classmethod
    def of_lines(cls, archive_df: DataFrame, batch_col: Column) -> "Feed":
        """Create a feed of text files. Each archived file, of any size, gets its own part files."""
        source_col = md5("file_name").alias("source")
        lines_df = archive_df.select(
            "line_text", batch_col.alias("delivery"), source_col
        )
        return cls._hold(lines_df, "text", "source")

    @property
    def inbox(self) -> str:
        """The input directory for the job to watch."""
        return storage.join(self.folder, "inbox")

    def pending(self) -> set[int]:
        """Return the numbers of the batches that are still staged."""
        dir_names = storage.list_names(self.spark, storage.join(self.folder, "held"))
        return {int(name.removeprefix("delivery=")) for name in dir_names}

    def deliver(self, batch_no: int) -> None:
        """Move the given batch to the input directory, if it is staged."""
        staged_path = storage.join(self.folder, "held", f"delivery={batch_no}")
        if storage.exists(self.spark, staged_path):
            storage.rename(
                self.spark,
                staged_path,
                storage.join(self.inbox, f"delivery-{batch_no}"),
            )

    @classmethod
    def _hold(cls, df: DataFrame, file_format: str, *partition_columns: str) -> "Feed":
        feed = cls(df.sparkSession, create_scratch_dir(df.sparkSession, "feed"))
        writer = df.write.format(file_format).partitionBy(
            "delivery", *partition_columns
        )
        writer.save(storage.join(feed.folder, "held"))
        storage.make_dir(feed.spark, feed.inbox)
        return feed


def restore_file_names(replayed_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Replace the replayed file paths in ``file_name`` with the original names from the archive."""
    file_names_df = (
        archive_df.select("file_name").distinct().withColumn("source", md5("file_name"))
    )
    source_col = regexp_extract("file_name", "/source=([0-9a-f]+)/[^/]*$", 1)
    keyed_df = replayed_df.withColumn("source", source_col).drop("file_name")
    return keyed_df.join(file_names_df, "source").drop("source")


def create_scratch_job(*feeds: Feed) -> StreamJob:
    """Create a job in a new scratch directory, with state partitions sized to its feeds."""
    spark = feeds[0].spark
    total_bytes = sum(storage.get_dir_size(spark, feed.folder) for feed in feeds)
    target_partitions = max(
        total_bytes // _BYTES_PER_STATE_PARTITION, spark.sparkContext.defaultParallelism
    )
    num_partitions = min(target_partitions, get_shuffle_partitions(spark))
    return StreamJob(
        spark, create_scratch_dir(spark, "stream"), state_partitions=num_partitions
    )


def replay(start_query: Callable[[], StreamingQuery], *feeds: Feed) -> None:
    """Deliver the batches in order, restarting the query and running it to completion after each."""
    for batch_no in sorted(set().union(*(feed.pending() for feed in feeds))):
        for feed in feeds:
            feed.deliver(batch_no)
        query = start_query()
        try:
            query.awaitTermination()
        finally:
            query.stop()
