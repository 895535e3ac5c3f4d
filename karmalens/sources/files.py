"""Input file listing and processed-file tracking for incremental jobs."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from karmalens.session import create_local_df
from karmalens.sources import storage

_FILE_LISTING_SCHEMA = "path string, length bigint, modified_ms bigint"


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the data files in a path or glob without reading their contents.

    The result has the columns ``path``, ``length`` and ``modified_ms``.
    """
    files_df = spark.read.format("binaryFile").load(pattern, recursiveFileLookup=True)
    listing_df = files_df.selectExpr(
        "path", "length", "unix_millis(modificationTime) AS modified_ms"
    )
    # Spark sizes splits as if the contents were read, so coalesce to avoid one task per large file.
    return listing_df.coalesce(spark.sparkContext.defaultParallelism)


def get_escaped_paths(files: Iterable[Row]) -> list[str]:
    """Return the file paths with glob characters escaped so that readers treat them literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in files]


@dataclass(frozen=True)
class ProcessedFileLog:
    """Tracks processed files so that later runs can skip them. Modified files are reprocessed.

    Files are recorded only after their rows have been merged, so the files of an interrupted run
    are also reprocessed. The job's merge must therefore be idempotent.
    """

    spark: SparkSession
    output_dir: str

    def is_empty(self) -> bool:
        """Return whether the log has no recorded files."""
        return not storage.exists(self.spark, self._folder)

    def unread(self, listing_df: DataFrame) -> DataFrame:
        """Filter a file listing to the unprocessed files."""
        if self.is_empty():
            return listing_df
        processed_df = self.spark.read.schema(_FILE_LISTING_SCHEMA).parquet(
            self._folder
        )
        return listing_df.join(processed_df, processed_df.columns, "left_anti")

    def record(self, files: Iterable[Row]) -> None:
        """Mark the given files as processed."""
        if rows := [(file.path, file.length, file.modified_ms) for file in files]:
            create_local_df(self.spark, rows, _FILE_LISTING_SCHEMA).coalesce(
                1
            ).write.parquet(self._folder, "append")

    @contextmanager
    def new_rows(self, path: str, ddl: str, finish: bool = True) -> Iterator[DataFrame]:
        """Yield the rows of a Parquet table's unprocessed files and record the files on success.

        Pass ``finish=False`` to skip recording if the block defers some rows to a later run.
        """
        files = self.unread(list_files(self.spark, path)).collect()
        reader = self.spark.read.schema(ddl).option("recursiveFileLookup", True)
        yield reader.parquet(*get_escaped_paths(files))
        if finish:
            self.record(files)

    @property
    def _folder(self) -> str:
        return storage.join(self.output_dir, "_files")
