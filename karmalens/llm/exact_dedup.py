"""Exact deduplication by chunk signatures, using only built-in Spark functions.

Each text is split with content-defined chunking. Every distinct chunk gets an ID that is verified
against the chunk's bytes, and each document is reduced to a signature (the ``recipe`` column): the
ordered list of its chunk IDs. Equal signatures therefore imply equal texts. Chunk text is shuffled
once, for that verification; all later stages shuffle about eight bytes per chunk.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    get,
    is_valid_utf8,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from karmalens.llm.frames import (
    select_kept_rows,
    row_key,
    stored,
    text_or_empty,
    add_group_aggregates,
)

# A phrase ends at a period or newline, or after 1,024 characters if there is none.
_PHRASE_PATTERN = r"(?s)(?=.)[^.\n]{0,1023}+.?"
_MEAN_PHRASES_PER_CHUNK = 16
_MAX_PHRASES_PER_CHUNK = 256


def find_exact_duplicates(
    docs: DataFrame, fingerprint: Callable[[Column], Column] = xxhash64
) -> DataFrame:
    """Group documents with byte-identical text.

    Returns, for each row, ``doc_id``, ``keep_id`` (the largest ID in its group), ``group_size``
    (in rows), ``kept`` and the row ``key``. Null and empty texts form one group. A null ID sorts
    below all others. Repeated rows are each counted and get the same result. The output does not
    depend on ``fingerprint``, the chunk hash function, because hash collisions are resolved.
    """
    groups_df = add_group_aggregates(
        _build_chunk_signatures(docs, fingerprint).withColumn(
            "doc_id", col("key.doc_id")
        ),
        "recipe",
        spread_by="doc_id",
        keep_id=(F.max, "doc_id"),
        group_size=(F.sum, lit(1)),
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return groups_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "key"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row per distinct text: the one with the largest ID, even if it repeats."""
    return select_kept_rows(docs, find_exact_duplicates(docs))


def split_content_defined_chunks(docs: DataFrame) -> DataFrame:
    """Split each text into content-defined ``chunks`` and return them with the row ``key``.

    The chunks concatenate to the original text. A chunk ends after a phrase whose hash is
    divisible by 16, so an edit only shifts nearby boundaries. A forced boundary after every 256th
    phrase limits the chunk size for repetitive text.
    """
    text = text_or_empty(docs)
    # Skip the regex for invalid UTF-8: it would map all malformed bytes to the same character.
    phrases = when(
        is_valid_utf8(text), regexp_extract_all(text, lit(_PHRASE_PATTERN), 0)
    )
    phrases_df = docs.select(
        row_key(docs).alias("key"), phrases.otherwise(array(text)).alias("parts")
    )

    def get_boundary(phrase: Column, index: Column) -> Column:
        end = index + 1
        is_boundary = xxhash64(phrase) % _MEAN_PHRASES_PER_CHUNK == 0
        return when(
            is_boundary | (end % _MAX_PHRASES_PER_CHUNK == 0) | (end == size("parts")),
            end,
        )

    def build_chunk(end: Column, index: Column) -> Column:
        start = coalesce(get("cuts", index - 1), lit(0))
        return array_join(F.slice("parts", start + 1, end - start), "")

    boundaries = F.filter(
        transform("parts", get_boundary), lambda boundary: boundary.isNotNull()
    )
    chunks = transform("cuts", build_chunk)
    return phrases_df.withColumn("cuts", boundaries).select(
        "key", chunks.alias("chunks")
    )


def _build_chunk_signatures(
    docs: DataFrame, fingerprint: Callable[[Column], Column]
) -> DataFrame:
    """Build each row's signature from its chunk hashes, plus ranks that resolve any collisions."""
    chunked_df = split_content_defined_chunks(docs)
    # An inner explode would add a size filter that inlines the entire chunking expression.
    chunks_df = chunked_df.select(
        "key", posexplode_outer("chunks").alias("place", "chunk")
    )
    chunks_df = chunks_df.withColumn("mark", fingerprint(col("chunk")))
    chunks_per_hash_df = (
        chunks_df.select("mark", "chunk").distinct().groupBy("mark").count()
    )
    collisions_df = stored(
        chunks_per_hash_df.filter(col("count") > 1).select("mark"), "ambiguous-chunks"
    )

    chunk_hashes = transform("chunks", lambda chunk: fingerprint(chunk))
    signatures_df = chunked_df.select("key", chunk_hashes.alias("recipe"))
    if not collisions_df.isEmpty():
        ranks_df = _rank_hash_collisions(
            stored(chunks_df.join(collisions_df, "mark"), "colliding-chunks")
        )
        signatures_df = signatures_df.join(ranks_df, "key", "left")
        signatures_df = signatures_df.select(
            "key", struct("recipe", "ranks").alias("recipe")
        )
    return stored(signatures_df, "recipes")


def _rank_hash_collisions(colliding_df: DataFrame) -> DataFrame:
    rank = row_number().over(Window.partitionBy("mark").orderBy("chunk"))
    ranked_df = stored(
        colliding_df.select("mark", "chunk").distinct().withColumn("rank", rank),
        "ranks",
    )
    ranks = sort_array(collect_set(struct("place", "rank")))
    return (
        colliding_df.join(ranked_df, ["mark", "chunk"])
        .groupBy("key")
        .agg(ranks.alias("ranks"))
    )
