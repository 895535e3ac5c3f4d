"""The array helpers that run inside tasks."""

import mmap
import platform
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from karmalens.llm.blocks import (
    ALPHANUMERIC,
    NON_SPACE,
    PrefixHashes,
    Ragged,
    releasing,
    iter_text_blocks,
    hash_words,
    find_word_spans,
)
from karmalens.llm.packets import pack_arrays, unpack

TEXTS_STRATEGY = st.lists(st.binary(max_size=20), max_size=8)


@given(TEXTS_STRATEGY, st.integers(1, 30))
def test_blocks_cover_a_sliced_array_once(texts, block_bytes):
    found = []
    for rows, block in iter_text_blocks(
        pa.array([b"skipped", *texts])[1:], block_bytes
    ):
        assert len(block) == 1 or len(block.values) <= block_bytes
        assert rows == slice(len(found), len(found) + len(block))
        found += [block[row].tobytes() for row in range(len(block))]
    assert found == texts


@given(TEXTS_STRATEGY)
def test_words_are_those_of_a_regular_expression_and_never_cross_texts(texts):
    block = Ragged.of_bytes(texts)
    for alphabet, word in (
        (NON_SPACE, rb"[^ \t-\r]+"),
        (ALPHANUMERIC, rb"[0-9A-Za-z\x80-\xff]+"),
    ):
        starts, ends = find_word_spans(block, alphabet)
        words = [
            block.values[start:end].tobytes() for start, end in zip(starts.values, ends)
        ]
        assert words == [found for text in texts for found in re.findall(word, text)]
        assert starts.sizes().tolist() == [
            len(re.findall(word, text)) for text in texts
        ]


def test_a_slice_hashes_alike_wherever_it_stands():
    values = np.tile(np.random.default_rng(1).integers(0, 256, 3001, np.uint8), 3)
    hashes = PrefixHashes(values)
    starts = np.arange(len(values) - 39)
    assert (hashes.rolling(40) == hashes.between(starts, starts + 40)).all()
    assert (hashes.rolling(40)[3001:] == hashes.rolling(40)[:-3001]).all()
    assert len(set(hashes.rolling(40))) == 3001


def test_packets_round_trip():
    arrays = [
        np.array([-(2**63), 7]),
        np.zeros(0, np.int16),
        np.ones(2, bool),
        np.arange(9)[::2],
    ]
    restored = unpack(pack_arrays(*arrays))
    assert [(a.dtype, a.tolist()) for a in restored] == [
        (a.dtype, a.tolist()) for a in arrays
    ]


def test_long_words_that_defeat_polynomial_hashes_are_told_apart():
    # Two complementary Thue-Morse words.
    word = bytes(b"ab"[place.bit_count() % 2] for place in range(2048))
    other = word.translate(bytes.maketrans(b"ab", b"ba"))
    first, second, third = hash_words(
        Ragged.of_bytes([word + b" " + other, word])
    ).values
    assert first == third != second


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc's heap is trimmed"
)
def test_a_finished_task_gives_its_memory_back():
    def resident():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    @releasing
    def step(batches):
        arrays = [np.ones(8000) for _ in range(1500)]
        # Survivors between the freed arrays keep the heap from shrinking by itself.
        yield resident(), arrays[::-50], [*batches]

    [(busy, survivors, passed)] = step(iter("ab"))
    assert resident() < busy - 60_000_000
    assert passed == ["a", "b"] and np.all(survivors)
