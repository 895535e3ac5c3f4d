"""Model the probability of an out-of-vocabulary word from its shape and its bytes given the shape."""

import string

import numpy as np
import pandas as pd

from karmalens.llm.blocks import Ragged, sizes_to_offsets, positions_within_runs
from karmalens.llm.gram_counts import HashLookup, build_packed_ngrams

_BYTE_CLASSES = (string.ascii_uppercase, string.digits, ".", ",", string.punctuation)
_LENGTH_BOUNDARIES = (2, 5, 9)
_SHAPE_DIMS = (len(_BYTE_CLASSES) + 1,) * 3 + (len(_LENGTH_BOUNDARIES) + 1,)
# Words never contain a space, so it can serve as both the start and the end marker.
_WORD_BOUNDARY = ord(" ")
# One mask per interpolation level: byte unigram, byte bigram, and bigram plus word shape.
_MASKS = (0xFF, 0xFFFF, -1)

NUM_SHAPES = int(np.prod(_SHAPE_DIMS))


def word_shapes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Encode each word's case, punctuation and length as a shape ID below ``NUM_SHAPES``."""
    byte_to_class = np.zeros(256, np.int64)
    for class_id, chars in reversed([*enumerate(_BYTE_CLASSES, 1)]):
        byte_to_class[[*chars.encode()]] = class_id
    positions = (starts, np.maximum(ends - 2, starts), ends - 1)
    features = [byte_to_class[data[position]] for position in positions]
    return np.ravel_multi_index(
        [*features, np.digitize(ends - starts, _LENGTH_BOUNDARIES)], _SHAPE_DIMS
    )


def spelling_ngrams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Pack each word's bytes and end marker as (shape, previous byte, byte) n-grams."""
    offsets = sizes_to_offsets(ends - starts)
    word_bytes = Ragged(
        data[np.repeat(starts, ends - starts) + positions_within_runs(offsets)], offsets
    )
    bigrams = build_packed_ngrams(
        word_bytes, size=2, bits=8, start=_WORD_BOUNDARY, end=_WORD_BOUNDARY
    )
    shapes = np.repeat(word_shapes(data, starts, ends) << 16, bigrams.sizes())
    return Ragged(shapes | bigrams.values, bigrams.bounds)


class SpellingModel:
    """A Witten-Bell model over ``spelling_ngrams`` counts, with word counts per shape."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray) -> None:
        is_word_end = ngrams & 0xFF == _WORD_BOUNDARY
        self.shape_counts = np.bincount(
            ngrams[is_word_end] >> 16, counts[is_word_end], NUM_SHAPES
        )
        self._levels = []
        for mask in _MASKS:
            ngram_counts = pd.Series(counts).groupby(ngrams & mask).sum()
            context_stats = ngram_counts.groupby(
                ngram_counts.index.to_numpy() >> 8
            ).agg(["sum", "size"])
            self._levels.append(
                [
                    HashLookup(table.index, table.to_numpy())
                    for table in (ngram_counts, context_stats)
                ]
            )

    def costs(self, word_ngrams: Ragged) -> np.ndarray:
        """Return the negative log10 probability of each word given its shape."""
        codes, ngrams = pd.factorize(word_ngrams.values)
        probability = np.full(len(ngrams), 1 / 256)
        for mask, (ngram_counts, context_stats) in zip(_MASKS, self._levels):
            total, n_distinct = context_stats[(ngrams & mask) >> 8].T
            interpolated = (
                ngram_counts[ngrams & mask] + n_distinct * probability
            ) / np.maximum(total + n_distinct, 1)
            probability = np.where(total > 0, interpolated, probability)
        return np.bincount(
            word_ngrams.owners(), -np.log10(probability)[codes], len(word_ngrams)
        )
