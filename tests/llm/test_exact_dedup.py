"""Tests for exact deduplication, checked against grouping by the full text."""

import re

import pytest
from pyspark.sql.functions import length, unhex, xxhash64

from karmalens.llm.exact_dedup import (
    split_content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import documents, generate_text
from tests.support import assert_rows, get_physical_plan

LONG_TEXT = generate_text(1, 4000)
ROWS = [
    *enumerate(
        [
            LONG_TEXT,
            LONG_TEXT + " ",
            generate_text(2, 4000),
            LONG_TEXT,
            "a.b.",
            "b.a.",
            "A.b.",
            "a.b.",
            "",
            None,
        ]
    ),
    (10, "x" * 300_000),
    (11, "x" * 300_000),
    (12, "x" * 299_999),
    (13, "twice"),
    (13, "twice"),
    (13, "same id, other text"),
    (None, "a.b."),
    (None, "no id"),
]


@pytest.mark.parametrize("fingerprint", [xxhash64, lambda chunk: length(chunk) % 2])
def test_groups_identical_texts_despite_chunk_hash_collisions(spark, fingerprint):
    expected = []
    for doc_id, text in ROWS:
        group_ids = [
            other_id
            for other_id, other_text in ROWS
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        expected.append((doc_id, keep_id, len(group_ids), doc_id == keep_id))
    assert_rows(
        find_exact_duplicates(documents(spark, ROWS), fingerprint).drop("key"), expected
    )


def test_keeps_one_row_per_distinct_text(spark):
    deduplicated_df = drop_exact_duplicates(documents(spark, ROWS)).select("doc_id")
    assert_rows(
        deduplicated_df,
        [(doc_id,) for doc_id in (1, 2, 3, 5, 6, 7, 9, 11, 12, 13, 13, None)],
    )


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    texts = [LONG_TEXT, "A new start. " + LONG_TEXT, "😀" * 3000, "\r\n\n..", ""]
    chunked_df = split_content_defined_chunks(documents(spark, texts))
    chunks_by_id = {row.key.doc_id: row.chunks for row in chunked_df.collect()}
    assert ["".join(chunks_by_id[doc_id]) for doc_id in range(len(texts))] == texts
    assert len(chunks_by_id[0]) > 20
    assert len(set(chunks_by_id[1]) - set(chunks_by_id[0])) <= 3
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(chunked_df))


def test_distinct_invalid_utf8_texts_are_not_duplicates(spark):
    docs_df = documents(spark, ["61ff", "61fe"]).withColumn(
        "text", unhex("text").cast("string")
    )
    assert find_exact_duplicates(docs_df).where("kept").count() == 2
