"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from karmalens.session import overridden, get_shuffle_partitions
from karmalens.sources.scratch import materialize

ROW_KEY_TYPE = "struct<doc_id: bigint, variant: bigint>"
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_BITMAP_WORD_BITS = 21


def text_or_empty(docs: DataFrame) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(docs["text"], lit(""))


def text_bytes(docs: DataFrame) -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(docs).cast("binary").alias("text")


def row_key(docs: DataFrame) -> Column:
    """Build a non-null join key that distinguishes different texts with the same ID."""
    doc_id = docs["doc_id"].cast("bigint").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty(docs)).alias("variant"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back.

    The write runs with skew join optimization and small Arrow batches for Python workers. Shuffle
    files are cleaned up as soon as it completes, so a job's peak disk usage is that of its largest
    step.
    """
    with overridden(df.sparkSession, WRITE_SETTINGS):
        return materialize(df, name)


def add_group_aggregates(
    df: DataFrame,
    key: str,
    spread_by: str,
    **aggregations: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add per-group aggregates to each row, grouping by ``key``, which must not be null.

    Each aggregation is a pair such as ``(F.min, "doc_id")``, whose function must be able to merge
    its own partial results. Unlike a plain window, this never shuffles a whole group to one task:
    groups are salted by ``spread_by``, and only one partial aggregate per salt is merged.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), lit(num_salts)))
    partial_df = salted_df.groupBy(key, "salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    window = Window.partitionBy(key)
    final_aggs = {
        name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregations.items()
    }
    return salted_df.join(partial_df.withColumns(final_aggs), [key, "salt"]).drop(
        "salt"
    )


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches, without shuffling them.

    Broadcasts a bitmap of the key hashes in the single-column ``keys_df``. The bitmap size is
    bounded, so above about 100 million keys most rows pass the filter. Possible matches must
    still be confirmed with an exact join.
    """

    def get_word_index(value: Column) -> Column:
        return shiftrightunsigned(xxhash64(value), 64 - _BITMAP_WORD_BITS)

    def get_bit_mask(value: Column) -> Column:
        bit_index = pmod(xxhash64(value), 64).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_index)

    bitmap_df = keys_df.groupBy(get_word_index(keys_df[0]).alias("word")).agg(
        bit_or(get_bit_mask(keys_df[0])).alias("bits")
    )
    is_set = (get_word_index(key) == bitmap_df["word"]) & (
        bitmap_df["bits"].bitwiseAND(get_bit_mask(key)) != 0
    )
    return tuple(
        df.join(broadcast(bitmap_df), is_set, how) for how in ("left_semi", "left_anti")
    )


def select_kept_rows(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return one full row for each row ``key`` that ``decisions_df`` flags as ``kept``.

    Only rows that may be dropped or duplicated are shuffled. Among rows with the same key, the one
    with the lowest column hash is kept. Each task deduplicates before the shuffle, so a heavily
    repeated row does not become a hot key.
    """
    key_stats_df = decisions_df.groupBy("key").agg(
        count("*").alias("rows"), bool_or("kept").alias("kept")
    )
    affected_df = stored(key_stats_df.filter("rows > 1 OR NOT kept"), "affected")
    non_text_cols = [
        docs[f"`{name.replace('`', '``')}`"] for name in docs.columns if name != "text"
    ]
    row_hash = xxhash64(to_json(struct(*non_text_cols)), docs["text"]).alias("rank")
    keyed_df = docs.select(
        row_key(docs).alias("key"), row_hash, struct("*").alias("row")
    )
    candidates_df, unaffected_df = split_by_bloom_filter(
        keyed_df, col("key"), affected_df.select("key")
    )

    row_num = row_number().over(Window.partitionBy("key").orderBy("rank"))
    deduped_df = candidates_df.withColumn("place", row_num).filter(col("place") == 1)
    retained_df = deduped_df.join(affected_df.filter("NOT kept"), "key", "left_anti")
    return unaffected_df.select("row").union(retained_df.select("row")).select("row.*")
