"""Prediction by partial matching (PPM): a byte-level model that scores documents by code length.

The model is a trie of contexts of up to ``order`` bytes, with counts of the symbols that followed
each one. A symbol is encoded in the longest context in which it was observed. Every longer context
first encodes an escape, whose count is the number of distinct symbols in that context (method C).
Symbols that a longer context could have encoded are excluded from shorter ones. After an escape
from the empty context, the model falls back to a uniform distribution over the remaining symbols.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from karmalens.llm.blocks import Ragged
from karmalens.llm.frames import stored
from karmalens.llm.gram_counts import (
    CountModel,
    HashLookup,
    Scorer,
    count_ngrams,
    build_packed_ngrams,
)

DEFAULT_ORDER = 4

# A symbol is a byte value plus one, BOS or EOS. No symbol is zero, so the length of a packed n-gram
# can be inferred from its value.
_SYMBOL_BITS = 9
_EOS_SYMBOL = 257
_BOS_SYMBOL = 258
_MAX_ORDER = 63 // _SYMBOL_BITS - 1
_TWO_SYMBOL_MASK = (1 << 2 * _SYMBOL_BITS) - 1


def train_ppm(docs: DataFrame, order: int = DEFAULT_ORDER) -> CountModel:
    """Train a PPM model on the UTF-8 bytes of all texts, each terminated by an EOS symbol.

    A null or empty text contributes only EOS, and duplicate rows are each counted. With no training
    data, the model is uniform over the 257 symbols.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {_MAX_ORDER}")
    extract_ngrams = partial(_extract_byte_ngrams, order=order)
    suffixes = (
        col("gram").bitwiseAND(_context_mask(depth)) for depth in range(order + 1)
    )
    suffix_counts = count_ngrams(docs, extract_ngrams).withColumn(
        "gram", explode(array(*suffixes))
    )
    trie = stored(
        suffix_counts.groupBy("gram").agg(F.sum("count").alias("count")), "ppm-trie"
    )

    # Every subtree needs the top two levels, which have at most 259 * 257 rows.
    in_top_levels = col("gram") <= _TWO_SYMBOL_MASK
    top_levels = [
        column.to_numpy() for column in trie.where(in_top_levels).toArrow().columns
    ]

    def build_scorer(grams: np.ndarray, counts: np.ndarray) -> Scorer:
        return _Trie(
            np.append(top_levels[0], grams), np.append(top_levels[1], counts), order
        ).score

    return CountModel(
        trie.where(~in_top_levels), extract_ngrams, _get_subtree_key, build_scorer
    )


def _extract_byte_ngrams(block: Ragged, order: int) -> Ragged:
    symbols = Ragged(block.values.astype(np.uint16) + 1, block.bounds)
    return build_packed_ngrams(
        symbols, order + 1, _SYMBOL_BITS, _BOS_SYMBOL, _EOS_SYMBOL
    )


def _get_subtree_key(grams: np.ndarray) -> np.ndarray:
    return (grams >> _SYMBOL_BITS) & _TWO_SYMBOL_MASK


def _context_mask(depth: int) -> int:
    """Return the bit mask covering a symbol and the ``depth`` symbols before it."""
    return (1 << _SYMBOL_BITS * (depth + 1)) - 1


class _Trie:
    """A set of complete subtrees of the PPM trie, with nodes keyed by packed context."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._order = order
        self._counts = HashLookup(grams, counts)
        masks = np.array([_context_mask(depth) for depth in range(-1, order + 1)])
        parent_counts = self._counts[grams & masks[np.searchsorted(masks, grams) - 1]]
        symbol_stats = pd.DataFrame(
            {"total": counts, "kinds": 1, "total_in_parent": parent_counts}
        )
        node_stats = symbol_stats.groupby(grams >> _SYMBOL_BITS, sort=False).sum()
        self._nodes = HashLookup(node_stats.index, node_stats.to_numpy())

    def score(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log10 probability of each n-gram's last symbol, and the n-gram's count."""
        log10_probs = np.zeros(len(grams))
        pending = np.arange(len(grams))
        # A node contains all of its children's symbols, so exclusion only needs the previous node.
        excluded_total = excluded_distinct = 0
        for depth in range(self._order, -1, -1):
            suffixes = grams[pending] & _context_mask(depth)
            count = self._counts[suffixes]
            total, num_distinct, total_in_parent = self._nodes[
                suffixes >> _SYMBOL_BITS
            ].T
            escape_count = num_distinct - excluded_distinct
            denominator = total - excluded_total + escape_count
            # A node with no symbols left after exclusion is skipped at no cost.
            numerator = np.maximum(np.where(count > 0, count, escape_count), 1)
            log10_probs[pending] += np.log10(numerator / np.maximum(denominator, 1))
            escaped = count == 0
            pending = pending[escaped]
            excluded_total = total_in_parent[escaped]
            excluded_distinct = num_distinct[escaped]
        log10_probs[pending] -= np.log10(_EOS_SYMBOL - excluded_distinct)
        return log10_probs, self._counts[grams]
