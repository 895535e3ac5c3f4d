"""A log of the records counted in each batch of a merged table, to prevent double counting."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from karmalens.session import create_local_df
from karmalens.sources import storage
from karmalens.sources.merged_table import MergedTable
from karmalens.sources.outputs import publish_table


@dataclass(frozen=True)
class TransactionalLog:
    """A log whose entries are committed atomically with the table's next merge.

    If the job fails before that merge, the entries are ignored and the next run overwrites them.
    """

    table: MergedTable
    ddl: str

    def read(self) -> DataFrame:
        """Return the entries of all committed batches."""
        if self.table.last_batch is None:
            return create_local_df(self.table.spark, [], self.ddl)
        entries_df = self.table.spark.read.schema(
            f"{self.ddl}, batch_no bigint"
        ).parquet(self._folder)
        return entries_df.filter(col("batch_no") <= self.table.last_batch).drop(
            "batch_no"
        )

    def enter(self, entries_df: DataFrame) -> DataFrame:
        """Write the entries for the next batch and return a DataFrame that reads them back."""
        return publish_table(
            entries_df, self._folder, f"batch_no={self.table.next_batch}"
        )

    @property
    def _folder(self) -> str:
        return storage.join(self.table.folder, "ledger")
