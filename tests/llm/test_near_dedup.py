"""Test near-duplicate detection against brute-force pairwise alignment."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from karmalens.llm import shingles
from karmalens.llm.blocks import Ragged
from karmalens.llm.components import connected_components
from karmalens.llm.near_dedup import (
    DEFAULT_SIMILARITY,
    drop_near_duplicates,
    find_near_duplicates,
)
from karmalens.llm.shingles import NearDuplicateConfig, count_banded_matches
from karmalens.session import create_local_df
from tests.llm.support import (
    documents,
    generate_words,
    generate_text,
    connected_component_ids,
)
from tests.support import assert_rows

SEQUENCE_STRATEGY = st.lists(st.integers(0, 3), min_size=1, max_size=25)


def lcs_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for column, y in enumerate(b):
            row.append(
                prev_row[column] + 1 if x == y else max(prev_row[column + 1], row[-1])
            )
    return row[-1]


def are_near_duplicates(text_a, text_b):
    a, b = (
        [*zip(*(text.lower().split()[i:] for i in range(5)))]
        for text in (text_a, text_b)
    )
    min_matches = 4 * (len(a) + len(b)) / 9
    return (Counter(a) & Counter(b)).total() >= min_matches and lcs_length(
        a, b
    ) >= min_matches


def generate_near_duplicate_groups():
    """Generate edit chains near the similarity threshold, plus unrelated texts that share a passage."""
    rng, texts = random.Random(2), []
    for group in range(5):
        versions = [generate_words(group, 90)]
        for revision in range(24):
            words = list(rng.choice(versions))
            for _ in range(rng.randint(1, 3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 1)] = [f"new{revision}"] * rng.randint(
                    0, 1
                )
            versions.append(words)
        texts += map(" ".join, versions)
    texts += [
        f"{generate_text(99, 60)} {generate_text(100 + n, rng.randint(1, 25))}"
        for n in range(50)
    ]
    rng.shuffle(texts)
    return texts


@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY, st.data())
def test_banded_alignment_matches_lcs_when_threshold_is_met(a, b, data):
    min_matches = data.draw(st.integers(0, min(len(a), len(b))))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shingles, "_BAND_ROWS", 3)
        actual = count_banded_matches(a, b, min_matches)
    expected = lcs_length(a, b)
    assert actual == expected if expected >= min_matches else actual < min_matches


def test_similarity_threshold_is_exact_for_long_texts():
    base = np.arange(20_000)
    other = -np.arange(1, 6000)
    assert DEFAULT_SIMILARITY.aligns(base, np.append(other[:5000], base))
    assert not DEFAULT_SIMILARITY.aligns(base, np.append(other[:5001], base))
    assert not DEFAULT_SIMILARITY.aligns(base, np.roll(base, 5000))
    assert DEFAULT_SIMILARITY.aligns(np.zeros(300_000, int), np.zeros(300_007, int))


def test_sketches_depend_on_order_and_repetition_but_not_position_in_block():
    a = generate_text(1, 900)
    b = generate_text(2, 900)
    texts = [f"{a} {b}", f"{b} {a}", f"{a} {b} " * 4, "", f"{a} {b} and more"]
    block = Ragged.of_bytes([text.encode() for text in [*texts, texts[0]]])
    first, *others = DEFAULT_SIMILARITY.sketch(DEFAULT_SIMILARITY.shingles(block))
    swapped, repeated, empty, extended, identical = (
        (first == other).mean() for other in others
    )
    assert max(swapped, repeated) < 0.4
    assert (empty, identical) == (0, 1)
    assert extended > 0.9


@pytest.mark.parametrize("tile_bytes", [1 << 20, 6000])
def test_clusters_match_all_pairs_comparison(spark, tile_bytes):
    texts = generate_near_duplicate_groups()
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(texts), 2)
        if are_near_duplicates(a, b)
    ]
    expected = connected_component_ids(range(len(texts)), edges)
    assert 20 < len(set(expected.values())) < 120
    clusters = find_near_duplicates(documents(spark, texts), tile_bytes=tile_bytes)
    assert_rows(clusters.select("doc_id", "class_id"), expected.items())


def test_single_sketch_misses_no_edges_within_a_bucket(spark, no_broadcasts):
    texts = generate_near_duplicate_groups()
    config = NearDuplicateConfig(picks=1, sketches=1)
    buckets = config.sketch(config.shingles(Ragged.of_bytes([*map(str.encode, texts)])))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if buckets[i] == buckets[j] and are_near_duplicates(texts[i], texts[j])
    ]
    clusters = find_near_duplicates(documents(spark, texts), config, tile_bytes=6000)
    expected = connected_component_ids(range(len(texts)), edges)
    assert_rows(clusters.select("doc_id", "class_id"), expected.items())


def test_large_clusters_are_neither_split_nor_merged(spark, no_broadcasts):
    base_texts = [generate_text(group, 120) for group in range(3)]
    texts = [f"{base_texts[doc_id % 3]} copy{doc_id}" for doc_id in range(1200)]
    clusters = find_near_duplicates(documents(spark, texts)).select(
        "doc_id", "class_id", "class_size"
    )
    assert_rows(clusters, [(doc_id, doc_id % 3, 400) for doc_id in range(1200)])


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    long_text = generate_text(5, 30_000)
    short_text = generate_text(6, 80)
    rows = [
        (5, long_text),
        (4, "Preface. " + long_text),
        (3, None),
        (2, " "),
        (8, "Two words"),
        (8, "Other"),
    ]
    rows += [
        (None, short_text),
        *[(9, short_text + " end")] * 2,
        (None, "no id"),
        (7, "two  words"),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows)).select("doc_id")
    assert_rows(deduplicated, [(4,), (2,), (7,), (8,), (9,), (None,)])


def test_connected_components_on_long_path_and_star_graph(spark):
    path = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 800)),
        (900, 900),
    ]
    actual = connected_components(create_local_df(spark, edges, "a bigint, b bigint"))
    expected = connected_component_ids({node for edge in edges for node in edge}, edges)
    assert_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )
