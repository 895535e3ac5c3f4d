"""An append-only streaming sink table with one partition per micro-batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from karmalens.session import create_local_df
from karmalens.sources import storage
from karmalens.sources.outputs import publish_parquet


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with idempotent appends: a replayed batch overwrites its own partition."""

    spark: SparkSession
    folder: str
    ddl: str

    def append(self, batch_id: int, batch_df: DataFrame) -> None:
        """Write a batch to its partition."""
        columns = StructType.fromDDL(self.ddl).names
        publish_parquet(batch_df.select(*columns), self.folder, f"batch_no={batch_id}")

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        if not storage.exists(self.spark, self.folder):
            return create_local_df(self.spark, [], self.ddl)
        return self.spark.read.schema(self.ddl).parquet(self.folder).drop("batch_no")
