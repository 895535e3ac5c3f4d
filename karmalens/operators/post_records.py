"""Parse full posts from dump records and deduplicate them by post id.

Among duplicates, the record with the greatest ``file_name`` is kept, with ties broken by the
greatest record text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, isnull, struct, xxhash64

from karmalens.functions.records import (
    attribute_number,
    attribute_text,
    extract_timestamp_attribute,
    decode_entities,
)
from karmalens.operators.dumps import DumpFormat, Field

POSTS_WITH_ID = DumpFormat("post_ids", (Field("Id", "post_id"),))

_NUMERIC_ATTRIBUTES = {
    "post_type": "PostTypeId",
    "parent_id": "ParentId",
    "owner_user_id": "OwnerUserId",
    "post_score": "Score",
    "comment_count": "CommentCount",
}
POST_METADATA_COLUMNS = (*_NUMERIC_ATTRIBUTES, "created_at")


def parse_post_metadata() -> list[Column]:
    """Extract the numeric fields and creation time from ``record``; null if missing or malformed."""
    numeric_columns = (
        attribute_number("record", name).alias(column)
        for column, name in _NUMERIC_ATTRIBUTES.items()
    )
    return [
        *numeric_columns,
        extract_timestamp_attribute("record", "CreationDate").alias("created_at"),
    ]


def parse_post_text() -> list[Column]:
    """Extract ``title`` and ``body`` from ``record``, decoding XML entities."""
    names = ("Title", "Body")
    return [
        decode_entities(attribute_text("record", name)).alias(name.lower())
        for name in names
    ]


def deduplicate_post_records(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per ``post_id``, keeping the greatest (``file_name``, ``record``) pair.

    ``extra_aggs`` are additional aggregates over all of a post's records, run in the same shuffle.
    """
    latest_record = F.max(struct("file_name", "record")).alias("winner")
    return (
        records.groupBy("post_id")
        .agg(latest_record, *extra_aggs)
        .select("*", "winner.*")
        .drop("winner")
    )


def deduplicate_post_metadata(metadata: DataFrame) -> DataFrame:
    """Return each post's metadata from its greatest ``file_name``, without using the record text.

    ``is_disputed`` flags the few posts with conflicting records in that file, which can only be
    resolved by comparing the record text.
    """
    # xxhash64 skips nulls, so each column's null flag is hashed as well.
    row_hash = xxhash64(*POST_METADATA_COLUMNS, *map(isnull, POST_METADATA_COLUMNS))
    max_hash, inverted_min_hash = (
        F.max(struct("file_name", value.alias("version")))["version"]
        for value in (row_hash, bitwise_not(row_hash))
    )
    posts = metadata.groupBy("post_id").agg(
        (max_hash != bitwise_not(inverted_min_hash)).alias("is_disputed"),
        F.max(struct("file_name", *POST_METADATA_COLUMNS)).alias("winner"),
    )
    return posts.select("post_id", "is_disputed", "winner.*").drop("file_name")
