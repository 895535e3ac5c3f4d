"""Reader for the Parquet tables in a corpus directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from karmalens.sources import storage


@dataclass(frozen=True)
class CorpusReader:
    """Reads ``<folder>/<table>.parquet``, which may be a file or a directory."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._table("documents")

    def labels(self) -> DataFrame:
        """Read the ``quality`` and ``toxic`` labels (0 or 1) for a subset of ``doc_id`` values."""
        return self._table("labels")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items (``item_id``, ``text``) to exclude from training data."""
        return self._table("benchmark")

    def pages(self) -> DataFrame:
        """Read the crawled pages: ``page_id``, ``url`` and ``html``."""
        return self._table("pages")

    def conversations(self) -> DataFrame:
        """Read conversations, one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
        return self._table("conversations")

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        return storage.join(self.folder, f"{table}.parquet")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
