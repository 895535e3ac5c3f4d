"""Streaming deduplication with no limit on how late a duplicate can arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

_NUM_SALT_BUCKETS = 32


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, emitting one row per key in the batch where it first appears.

    The state store holds only keys. Rows are first deduplicated on a salted key to avoid skew, so
    that a heavily duplicated key does not send all of its rows to a single task.
    """
    salted_df = stream_df.withColumn("_salt", spark_partition_id() % _NUM_SALT_BUCKETS)
    return salted_df.dropDuplicates([key, "_salt"]).drop("_salt").dropDuplicates([key])
