"""Scratch directories and intermediate tables under the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from karmalens.sources import storage


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory that all executors can access. It is deleted on application exit."""
    return storage.make_temp_dir(spark, _get_scratch_root(spark), f"karmalens-{prefix}")


def materialize(
    rows: DataFrame, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write rows to a scratch Parquet table and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss, does not need to be unpersisted, supports
    column pruning on each read and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = storage.join(create_scratch_dir(spark, name), name)
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="karmalens-"))
    return sc.getCheckpointDir()
