"""Detect benchmark contamination in documents using approximate string matching.

An item allowed ``k`` edits is split into ``k + 1`` pieces, so any match contains at least one piece
unchanged. Exact piece matches identify candidate windows, which are verified with Myers'
bit-parallel edit distance algorithm. Tokens are words: case-folded runs of letters and digits.
Items are broadcast in size-bounded chunks, so documents are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from karmalens.llm.blocks import (
    ALPHANUMERIC,
    PrefixHashes,
    Ragged,
    split_evenly,
    iter_text_blocks,
    hash_words,
)
from karmalens.llm.frames import text_bytes, text_or_empty
from karmalens.llm.portions import iter_hash_chunks, search_indexes_sequentially

ERROR_RATE = 0.2
PASSAGE_WORDS = 24
INDEX_CHUNK_BYTES = 8 << 20

_WORD_PATTERN = r"[0-9A-Za-z\P{ASCII}]+"
_LEAKS_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "edits": pa.int32(), "end_word": pa.int64()})
)


def find_leaks(
    docs_df: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    portion_bytes: int = INDEX_CHUNK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``, the items found in its text, by ``item_id``.

    An item of ``n`` words matches if some span of the text is within ``error_rate * n`` word
    insertions, deletions and substitutions. Each leak reports the minimum ``edits`` and
    ``end_word``, the exclusive end index of the first best match. Items without words and null or
    empty texts never match. Duplicate items count once, and ``item_id`` may be null.
    """
    return _add_leaks_column(
        docs_df.select("doc_id", "text"), items, error_rate, portion_bytes
    ).select("row.doc_id", sort_array("leaks").alias("leaks"))


def drop_contaminated(
    docs_df: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    portion_bytes: int = INDEX_CHUNK_BYTES,
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a match, and return the rest unchanged."""
    leaks_df = _add_leaks_column(docs_df, items, error_rate, portion_bytes)
    return leaks_df.where(F.size("leaks") == 0).select("row.*")


def expand_with_passages(
    items: DataFrame, passage_words: int = PASSAGE_WORDS
) -> DataFrame:
    """Return the items plus sliding-window passages of the long ones, under the same ``item_id``.

    Passages make partially quoted items detectable. A passage starts at every word, so the full
    edit budget applies wherever a quote begins. Missing words count as edits: with the defaults,
    a verbatim quote of 20 words is always detected, and a shorter one is not enough.
    """
    if passage_words < 3:
        raise ValueError("a passage needs at least three words")
    words = regexp_extract_all(text_or_empty(items), lit(_WORD_PATTERN), 0).alias(
        "words"
    )
    long_items_df = items.select("item_id", words).where(
        F.size("words") > passage_words
    )
    last_start = F.size("words") - passage_words + 1
    starts = sequence(lit(1), last_start)
    passages = transform(
        starts, lambda start: array_join(F.slice("words", start, passage_words), " ")
    )
    return items.select("item_id", "text").union(
        long_items_df.select("item_id", explode(passages))
    )


def find_closest_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the pattern's minimum edit distance to any text span, and the first such span's end.

    Uses Myers' algorithm, which stores one column of the dynamic programming matrix as two bit
    vectors: the positive and negative vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
        best = min(best, (distance, end))
    return best


def _add_leaks_column(
    docs_df: DataFrame, items: DataFrame, error_rate: float, portion_bytes: int
) -> DataFrame:
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    empty_leaks = array().cast(from_arrow_type(_LEAKS_TYPE))
    rows_df = docs_df.select(struct("*").alias("row"), empty_leaks.alias("leaks"))
    text = coalesce("row.text", lit("")).cast("binary")

    def append_leaks(df: DataFrame, chunk: Broadcast) -> DataFrame:
        return df.withColumn(
            "leaks", concat("leaks", _search_chunk(text, chunk, error_rate))
        )

    items = items.select(col("item_id").cast("bigint"), text_bytes(items))
    size = F.length("text")
    return search_indexes_sequentially(
        rows_df,
        iter_hash_chunks(items.where(size > 0), size, portion_bytes),
        append_leaks,
    )


def _search_chunk(text: Column, chunk: Broadcast, error_rate: float) -> Column:
    @arrow_udf(from_arrow_type(_LEAKS_TYPE))
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _PatternPieceIndex(chunk.value, error_rate)
        for texts in batches:
            rows = [
                row
                for _, block in iter_text_blocks(texts)
                for row in index.leaks(block)
            ]
            yield pa.array(rows, _LEAKS_TYPE)

    return search(text)


def _hash_casefolded_words(block: Ragged) -> Ragged:
    texts = (block[row].tobytes().decode(errors="replace") for row in range(len(block)))
    return hash_words(
        Ragged.of_bytes([text.casefold().encode() for text in texts]), ALPHANUMERIC
    )


class _PatternPieceIndex:
    """An index of benchmark item pieces, keyed by word count and hash."""

    def __init__(
        self, items: Sequence[tuple[int | None, bytes]], error_rate: float
    ) -> None:
        self._ids = [item_id for item_id, _ in items]
        self._items = _hash_casefolded_words(
            Ragged.of_bytes([text for _, text in items])
        )
        self._sizes = self._items.sizes().tolist()
        self._budgets = [
            math.floor(round(size * error_rate, 9)) for size in self._sizes
        ]
        piece_spans = [
            (item_idx, start, end)
            for item_idx, size in enumerate(self._sizes)
            if size
            for start, end in split_evenly(size, self._budgets[item_idx] + 1)
        ]
        item_idx, start, end = np.array(piece_spans, np.int64).reshape(-1, 3).T
        item_offsets = self._items.bounds[item_idx]
        hashes = PrefixHashes(self._items.values).between(
            item_offsets + start, item_offsets + end
        )
        pieces = pd.DataFrame({"hash": hashes, "item": item_idx, "offset": start})
        self._pieces = list(pieces.groupby(end - start))

    def leaks(self, block: Ragged) -> list[list[tuple[int | None, int, int]]]:
        """Return the ``(item_id, edits, end_word)`` matches for each text in the block."""
        words = _hash_casefolded_words(block)
        leaks_by_row = [[] for _ in range(len(block))]
        for (row, item_idx), starts in self._implied_starts(words).items():
            pattern = self._items[item_idx].tolist()
            matches = []
            for window_start, window_end in self._windows(item_idx, starts):
                edits, end = find_closest_match(
                    pattern, words[row][window_start:window_end].tolist()
                )
                matches.append((edits, window_start + end))
            if min(matches)[0] <= self._budgets[item_idx]:
                leaks_by_row[row].append((self._ids[item_idx], *min(matches)))
        return leaks_by_row

    def _implied_starts(self, words: Ragged) -> dict[tuple[int, int], set[int]]:
        """Return the candidate start offsets implied by exact piece matches, per text and item."""
        prefix_hashes = PrefixHashes(words.values)
        starts = defaultdict(set)
        for length, pieces in self._pieces:
            ngram_hashes = pd.Series(
                prefix_hashes.rolling(int(length)), name="hash"
            ).rename_axis("place")
            hits = (
                ngram_hashes[ngram_hashes.isin(pieces["hash"])]
                .reset_index()
                .merge(pieces, on="hash")
            )
            rows = words.bounds.searchsorted(hits["place"], "right") - 1
            candidate_starts = hits["place"] - hits["offset"] - words.bounds[rows]
            for row, item_idx, start in zip(
                rows.tolist(), hits["item"], candidate_starts
            ):
                starts[row, item_idx].add(start)
        return starts

    def _windows(self, item_idx: int, starts: set[int]) -> list[list[int]]:
        """Return merged word ranges that cover every possible match around the candidate starts."""
        max_edits, windows = self._budgets[item_idx], []
        for start in sorted(starts):
            window_start = max(start - max_edits, 0)
            window_end = start + self._sizes[item_idx] + max_edits
            if windows and window_start <= windows[-1][1]:
                windows[-1][1] = window_end
            else:
                windows.append([window_start, window_end])
        return windows
