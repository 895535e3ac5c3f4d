"""Search a corpus with an index of any size by broadcasting one bounded chunk at a time."""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import Any

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from karmalens.llm.frames import stored


def iter_hash_chunks(
    df: DataFrame, row_size: Column, chunk_size: int
) -> Iterator[list[tuple]]:
    """Yield distinct rows, hash partitioned into lists with a total size near ``chunk_size``."""
    deduplicated = df.distinct()
    num_chunks = math.ceil(
        (deduplicated.agg(F.sum(row_size)).first()[0] or 0) / chunk_size
    )
    for chunk_id in range(num_chunks):
        if rows := deduplicated.filter(
            pmod(xxhash64("*"), lit(num_chunks)) == chunk_id
        ).collect():
            yield [*map(tuple, rows)]


def search_indexes_sequentially(
    df: DataFrame,
    indexes: Iterable[Any],
    search: Callable[[DataFrame, Broadcast], DataFrame],
) -> DataFrame:
    """Apply ``search`` with each broadcast index in turn, without shuffling the rows.

    Each result is materialized before the next search, so a worker holds only one index at a time.
    """
    broadcast_index = None
    for index in indexes:
        if broadcast_index is not None:
            df = stored(df, "searched")
            broadcast_index.unpersist()
        broadcast_index = df.sparkSession.sparkContext.broadcast(index)
        df = search(df, broadcast_index)
    return df
