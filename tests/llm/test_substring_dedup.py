"""Test substring deduplication against a reference that indexes every sliding window."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from karmalens.llm import substring_dedup
from karmalens.llm.blocks import HASH_BASE
from karmalens.llm.substring_dedup import remove_duplicate_substrings
from karmalens.llm.suffix_sort import Suffixes
from tests.llm.support import documents, generate_text, read_sample_rows
from tests.support import assert_rows


def reference_substring_dedup(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    for doc_id, text in texts:
        spans = []
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + length]] < doc_id
            ):
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + length))
        remaining = bytearray(text)
        for start, end in reversed(spans):
            del remaining[start:end]
        yield doc_id, len(text), spans, bytes(remaining)


# With base 1 the hash reduces to a sum, so any two anagrams collide.
@pytest.mark.parametrize("base", [HASH_BASE, 1])
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=70).map(bytes), st.integers(1, 12)
)
def test_suffixes_sort_lexicographically_despite_hash_collisions(
    base, text, max_length
):
    starts = np.arange(len(text))
    lengths = np.minimum(len(text) - starts, max_length)
    suffixes = Suffixes(np.frombuffer(text, np.uint8), starts, lengths, base)
    suffix_bytes = [text[start : start + max_length] for start in starts]
    if len(text) > 1:
        order, _ = suffixes.sorted_in_buckets(head=0)
        assert [suffix_bytes[start] for start in order] == sorted(suffix_bytes)
    is_duplicate = [
        suffix in suffix_bytes[:start] for start, suffix in enumerate(suffix_bytes)
    ]
    assert suffixes.with_earlier_twin(starts).tolist() == is_duplicate


def test_match_requires_fifty_bytes_from_a_single_document(spark):
    passage = "".join(map(chr, range(48, 148)))[:60]
    texts = [
        passage,
        "é" + passage[:49],
        "!" + passage[5:55] + "!",
        passage[:30],
        passage[30:],
    ]
    result = remove_duplicate_substrings(documents(spark, texts)).filter(
        "size(spans) > 0"
    )
    assert_rows(result, [(2, 52, [(1, 51)], b"!!")])


@pytest.mark.parametrize("length", [1, 12, 17, 50])
def test_edge_case_and_repetitive_rows_with_multiple_levels_and_skewed_anchors(
    spark, monkeypatch, length
):
    monkeypatch.setattr(substring_dedup, "_SAMPLE_ONE_IN", 1)
    rng = random.Random(length)
    shared_text = generate_text(0, 60)
    rows = [
        (
            rng.randrange(-50, 150),
            generate_text(n, 9) + shared_text[rng.randrange(99) : rng.randrange(300)],
        )
        for n in range(200)
    ]
    rows += [
        (300 + n, "".join(rng.choices("ab\0", [9, 1, 1], k=300))) for n in range(30)
    ]
    rows += [
        (None, shared_text),
        (-(2**63), None),
        (2**63 - 1, shared_text * 2),
        (7, ""),
        *rows[:5],
    ]
    result = remove_duplicate_substrings(
        documents(spark, rows), length, bucket_bytes=1000, fan_out=4
    )
    assert_rows(result, reference_substring_dedup(rows, length))


def test_very_long_texts(spark):
    text = generate_text(4, 60_000)
    rows = [
        *enumerate(
            [text, text[1000:200_000] + "|" + text[200_000:], "-" * 200_000, "-" * 50]
        )
    ]
    assert_rows(
        remove_duplicate_substrings(documents(spark, rows)),
        reference_substring_dedup(rows, 50),
    )


def test_removes_every_occurrence_in_periodic_text(spark):
    line = generate_text(8, 30) + "\n"
    rows = [(0, line[20:90]), (1, line * 3000), (1, "~" + line * 900), (2, "ab" * 9000)]
    rows += [(3, line * 400 + "ba" * 700)]
    assert_rows(
        remove_duplicate_substrings(documents(spark, rows)),
        reference_substring_dedup(rows, 50),
    )


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows(
        remove_duplicate_substrings(documents(spark, rows)),
        reference_substring_dedup(rows, 50),
    )
