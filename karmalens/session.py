"""SparkSession setup and utilities."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Static configs that must be set before the session starts. None affects results: they disable the
# Spark UI and per-expression Python call site capture, and cache generated code for repeated plans.
SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_OVERRIDE_LOCK = threading.RLock()


def get_session(job_name: str) -> SparkSession:
    """Get or create a session. The deployment configures master, memory and shuffle partitions."""
    return (
        SparkSession.builder.appName(f"karmalens {job_name}")
        .config(map=SPARK_CONF)
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's file-based size estimate is within the broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(size_bytes)) <= threshold


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override session configs, restoring the previous values on exit."""
    with _OVERRIDE_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a small collection of rows on the driver.

    Converting through Arrow produces a local relation of known size that needs no Python workers.
    """
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Results are returned in input order. Exceptions propagate only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
