"""Lookup joins for large fact tables with skewed join keys."""

import math
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    grouping,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from karmalens.session import can_broadcast, get_shuffle_partitions, create_local_df

_STREAMING_SALT_BUCKETS = 32


def lookup_join(
    facts: DataFrame, key: str, *lookups: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``facts`` with each lookup table on ``key``, using an inner or a left join.

    The lookup tables are broadcast if all are under the session's broadcast threshold. Otherwise
    the facts are shuffled once for all tables: hot keys are salted across several tasks, and only
    their lookup rows are replicated. Hot key detection runs eagerly and reads only the key column.
    """
    if all(can_broadcast(lookup) for lookup in lookups):
        for lookup in lookups:
            facts = facts.join(broadcast(lookup), key, how)
        return facts

    # Hot keys cannot be detected up front on a stream, so every key is salted.
    hot_keys = None if facts.isStreaming else _find_hot_keys(facts, key)
    # Salting by input partition id spreads identical rows and is stable under task retries.
    joined = _add_salt(facts, key, hot_keys, pmod(spark_partition_id(), "_salts"))
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    for lookup in lookups:
        joined = joined.join(
            _add_salt(lookup, key, hot_keys, all_salts), [key, "_salt"], how
        )
    return joined.drop("_salt")


def lookup_join_wide(
    facts: DataFrame, key: str, lookup: DataFrame, hot_keys: Iterable[Any] | None = None
) -> DataFrame:
    """Left join wide facts, which are expensive to shuffle, to a lookup table unique on ``key``.

    Above the broadcast threshold, facts with a null or hot key avoid the shuffle by joining to a
    broadcast of their few lookup rows. The rest use a shuffle hash join, so nothing is sorted.
    Detecting hot keys takes an extra pass over the facts unless ``hot_keys`` is provided.
    """
    if can_broadcast(lookup):
        return facts.join(broadcast(lookup), key, "left")
    if hot_keys is None:
        hot_keys = _estimate_tasks_per_hot_key(facts, key)
    is_hot = col(key).isin([value for value in hot_keys if value is not None])
    is_null_or_hot = col(key).isNull() | is_hot
    hot_joined = facts.filter(is_null_or_hot).join(
        broadcast(lookup.filter(is_hot)), key, "left"
    )
    return hot_joined.unionByName(
        facts.filter(~is_null_or_hot).join(lookup.hint("shuffle_hash"), key, "left")
    )


def _estimate_tasks_per_hot_key(facts: DataFrame, key: str) -> dict[Any, int]:
    """Map each key with more rows than an average partition to the number of tasks it needs.

    There are always fewer such keys than shuffle partitions, regardless of data size.
    """
    num_partitions = get_shuffle_partitions(facts.sparkSession)
    counts = facts.groupBy(key).agg(F.count("*").alias("_rows"))
    rollup = counts.rollup(key).agg(
        F.sum("_rows").alias("_rows"), grouping(key).alias("_all")
    )
    top_counts = rollup.orderBy(desc("_all"), desc("_rows")).take(num_partitions)
    skew_factors = {
        value: count * num_partitions / top_counts[0]["_rows"]
        for value, count, _ in top_counts[1:]
    }
    return {
        value: math.ceil(factor) for value, factor in skew_factors.items() if factor > 1
    }


def _find_hot_keys(facts: DataFrame, key: str) -> DataFrame:
    ddl = f"_hot_key {facts.schema[key].dataType.simpleString()}, _salts int"
    return create_local_df(
        facts.sparkSession, _estimate_tasks_per_hot_key(facts, key).items(), ddl
    )


def _add_salt(
    df: DataFrame, key: str, hot_keys: DataFrame | None, salt: Column
) -> DataFrame:
    if hot_keys is None:
        df = df.withColumn("_salts", lit(_STREAMING_SALT_BUCKETS))
    else:
        is_hot = col(key).eqNullSafe(col("_hot_key"))
        df = df.join(broadcast(hot_keys), is_hot, "left").fillna({"_salts": 1})
    return df.withColumn("_salt", salt).drop("_hot_key", "_salts")
