"""Tests for benchmark decontamination, checked against the full edit distance matrix."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from karmalens.llm.decontamination import (
    PASSAGE_WORDS,
    find_closest_match,
    drop_contaminated,
    find_leaks,
    expand_with_passages,
)
from karmalens.session import create_local_df
from tests.llm.support import (
    documents,
    edit_distance_last_row,
    generate_words,
    generate_text,
)
from tests.support import assert_rows, get_physical_plan

SYMBOL_STRATEGY = st.integers(0, 3)


def create_items_df(spark, rows):
    return create_local_df(spark, rows, "item_id bigint, text string")


@given(
    st.lists(SYMBOL_STRATEGY, min_size=1, max_size=80),
    st.lists(SYMBOL_STRATEGY, max_size=80),
)
def test_bit_parallel_distance_matches_reference(pattern, text):
    distances = edit_distance_last_row(pattern, text, free_start=True)
    assert find_closest_match(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


@pytest.mark.parametrize("portion_bytes", [10**6, 400])
def test_finds_all_items_within_max_edit_distance(spark, portion_bytes):
    rng = random.Random(4)
    items = [
        generate_words(seed, size)
        for seed, size in enumerate([3, 5, 9, 10, 21, 40, 70])
    ]
    texts = []
    # Generate synthetic leaks with random edits.
    for seed in range(100, 250):
        words = list(rng.choice(items))
        for _ in range(rng.randint(0, len(words) // 2)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = ["the"] * rng.randint(0, 1)
        prefix, suffix = (
            generate_words(seed * multiplier, rng.choice([0, 1, 15]))
            for multiplier in (1, 7)
        )
        texts.append([*prefix, *words * rng.randint(1, 2), *suffix])
    expected = []
    for doc_id, text in enumerate(texts):
        distance_rows = [
            edit_distance_last_row(item, text, free_start=True) for item in items
        ]
        leaks = [
            (item_id, min(row), row.index(min(row)))
            for item_id, row in enumerate(distance_rows)
        ]
        expected.append(
            (doc_id, [leak for leak in leaks if leak[1] <= len(items[leak[0]]) // 5])
        )
    assert 50 < sum(bool(leaks) for _, leaks in expected) < 140
    docs_df = documents(spark, map(" ".join, texts))
    benchmark_df = create_items_df(spark, enumerate(map(" ".join, items)))
    assert_rows(
        find_leaks(docs_df, benchmark_df, portion_bytes=portion_bytes), expected
    )


def test_detects_partial_quote_at_any_item_offset(spark):
    item = generate_words(1, 101)
    benchmark_df = create_items_df(
        spark, [(None, ", ".join(item)), (1, None), (2, "too short to cut")]
    )
    # The quotes are synthetic. The one in the last document is too short to count as a leak.
    quotes = [
        item[offset : offset + PASSAGE_WORDS]
        for offset in range(len(item) - PASSAGE_WORDS + 1)
    ]
    texts = [
        f"{generate_text(2, 30)} {' '.join(words)} {generate_text(3, 30)}"
        for words in [*quotes, item[:12]]
    ]
    docs_df = documents(spark, texts)
    assert drop_contaminated(docs_df, benchmark_df).count() == len(texts)
    clean_df = drop_contaminated(docs_df, expand_with_passages(benchmark_df))
    assert_rows(clean_df.select("doc_id"), [(len(quotes),)])


def test_passage_allows_max_edit_distance_at_every_offset(spark):
    item = [f"w{n}" for n in range(59)]

    # Generate a synthetic quote at every offset, substituting the words at the given positions.
    def generate_quotes(num_words, edit_positions=()):
        return [
            " ".join(
                "other" if n in edit_positions else item[offset + n]
                for n in range(num_words)
            )
            for offset in range(len(item) - num_words + 1)
        ]

    contaminated_texts = (
        generate_quotes(20)
        + generate_quotes(24, (11, 12))
        + generate_quotes(24, (5, 11, 12, 18))
    )
    clean_texts = generate_quotes(19) + generate_quotes(24, (5, 9, 11, 12, 18))
    benchmark_df = expand_with_passages(create_items_df(spark, [(1, " ".join(item))]))
    clean_df = drop_contaminated(
        documents(spark, contaminated_texts + clean_texts), benchmark_df
    )
    assert_rows(clean_df.select("text"), [(text,) for text in clean_texts])


def test_matching_ignores_case_punctuation_and_blank_items(spark):
    question = "Wie groß ist die Fläche?"
    benchmark_df = create_items_df(
        spark, [(None, question), (None, question), (1, None), (2, "?!")]
    )
    contaminated_text = generate_text(1, 100_000) + " WIE GROSS\nist, die FLÄCHE"
    texts = [contaminated_text, None, "", "wie groß", "ist die Fläche"]
    clean_df = drop_contaminated(documents(spark, texts), benchmark_df)
    assert_rows(clean_df.select("doc_id"), [(1,), (2,), (3,), (4,)])
    assert "Exchange" not in get_physical_plan(clean_df)
    for items in ([], [(1, "?!")]):
        assert (
            drop_contaminated(
                documents(spark, texts), create_items_df(spark, items)
            ).count()
            == 5
        )
