"""Shared setup for streaming jobs: directories, triggers and micro-batch handling."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from karmalens.session import overridden
from karmalens.sources import storage
from karmalens.sources.text import read_lines

# State grows with the number of awards and users seen, so keep it on disk in RocksDB unless the
# session configures otherwise.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default Spark skips files a week older than the newest one, but late files must be processed.
_MAX_FILE_AGE = "36500d"


def force_evaluation(batch_df: DataFrame) -> None:
    """Evaluate the whole micro-batch, which stateful operators require to commit their state."""
    batch_df.write.format("noop").mode("append").save()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's trigger settings and output directory, which also holds its checkpoint.

    Without a trigger ``interval``, such as "1 minute", the job processes the available files and
    stops. ``max_batch_bytes`` splits a backlog into several micro-batches. Restarting the job on
    the same directory resumes from the checkpoint. ``state_partitions`` is fixed on the first run
    and defaults to the session's shuffle partitions.
    """

    spark: SparkSession
    output_dir: str
    interval: str | None = None
    max_batch_bytes: int | None = None
    state_partitions: int | None = None

    def path(self, *parts: str) -> str:
        """Return a path under the output directory."""
        return storage.join(self.output_dir, *parts)

    def lines(self, input_dir: str) -> DataFrame:
        """Read the text files arriving in a directory as a stream of lines."""
        return read_lines(self._reader(), input_dir)

    def rows(self, input_dir: str, schema: str) -> DataFrame:
        """Read the Parquet files arriving in a directory as a stream of rows."""
        return (
            self._reader().schema(schema).parquet(input_dir, recursiveFileLookup=True)
        )

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[int, DataFrame], bool]
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch's ID and rows.

        After a failure, the last batch is retried with the same ID, so ``process_batch`` must be
        idempotent: it either overwrites its earlier output or does nothing. It returns whether it
        consumed the rows.
        """

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not process_batch(batch_id, batch_df):
                force_evaluation(batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(handle_batch)
        )
        # A query captures the session config at start, so a temporary override is enough.
        with overridden(self.spark, self._state_settings()):
            return writer.start(checkpointLocation=self.path("_checkpoint"))

    def _state_settings(self) -> dict[str, str]:
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings

    def _reader(self) -> DataStreamReader:
        rate_limits = (
            {"maxBytesPerTrigger": self.max_batch_bytes} if self.max_batch_bytes else {}
        )
        return self.spark.readStream.options(maxFileAge=_MAX_FILE_AGE, **rate_limits)
