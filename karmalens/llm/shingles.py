"""Task-local word shingling, Order MinHash sketches and banded alignment."""

from collections import Counter
from dataclasses import dataclass

import numpy as np

from karmalens.llm.blocks import (
    PrefixHashes,
    Ragged,
    sizes_to_offsets,
    lower_ascii,
    positions_within_runs,
    find_run_offsets,
    mix64,
    hash_words,
)

_BAND_ROWS = 1024
_NARROW_BAND = 256
# Only shingles below a rank cutoff are sorted. On average, the cutoff admits this many per pick.
_CANDIDATES_PER_PICK = 4


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and candidate search settings for near-duplicate detection.

    A text is represented as a sequence of shingles of ``shingle_words`` ASCII-lowercased words; a
    shorter text is one shingle. If the best alignment of two sequences matches ``m`` shingles,
    their similarity is ``m / (n1 + n2 - m)``. This is the Jaccard index, except that out-of-order
    shingles do not count. Each of the ``sketches`` sketches samples ``picks`` shingles. With the
    defaults, a pair exactly at the threshold shares no sketch with a probability of about 3e-6.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    picks: int = 4
    sketches: int = 24

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.picks, self.sketches) < 1
        ):
            raise ValueError(
                f"{self} needs a threshold above 0, up to 1, and positive counts"
            )

    def shingles(self, block: Ragged) -> Ragged:
        """Return the shingle hashes of each text, in order."""
        words = hash_words(lower_ascii(block))
        counts = np.maximum(words.sizes() - self.shingle_words + 1, 1)
        offsets = sizes_to_offsets(counts)
        starts = np.repeat(words.bounds[:-1], counts) + positions_within_runs(offsets)
        ends = starts + np.repeat(np.minimum(words.sizes(), self.shingle_words), counts)
        return Ragged(PrefixHashes(words.values).fingerprints(starts, ends), offsets)

    def sketch(self, shingles: Ragged) -> np.ndarray:
        """Compute one Order MinHash signature per text (Marcais et al., 2019).

        Each value hashes the occurrence-indexed shingles that rank lowest under one permutation,
        in text order. Two texts match only if they contain those shingles in the same order.
        """
        hashes = hash_with_occurrence_index(shingles).values
        doc_indices = shingles.owners()
        sample_rates = np.minimum(
            _CANDIDATES_PER_PICK * self.picks / shingles.sizes(), 1
        )
        cutoffs = (sample_rates * (2**32 - 1)).astype(np.uint32)[doc_indices]
        salts = mix64(np.arange(1, self.sketches + 1)) | np.uint64(1)
        signatures = np.empty((len(shingles), self.sketches), np.uint64)
        for i, salt in enumerate(salts):
            ranks = ((hashes * salt) >> np.uint64(32)).astype(np.uint32)
            selected = self._lowest(ranks, cutoffs, doc_indices, shingles)
            offsets = np.searchsorted(selected, shingles.bounds)
            positional_hashes = mix64(
                hashes[selected]
                + salt * positions_within_runs(offsets).astype(np.uint64)
            )
            signatures[:, i] = np.add.reduceat(positional_hashes, offsets[:-1]) + salt
        return signatures.view(np.int64)

    def matches_needed(self, total_shingles: int | np.ndarray) -> np.ndarray:
        """Return the minimum match count for two texts with ``total_shingles`` combined."""
        return np.ceil(
            total_shingles * self.threshold / (1 + self.threshold) - 1e-9
        ).astype(int)

    def aligns(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the similarity threshold."""
        min_matches = int(self.matches_needed(len(first) + len(second)))
        shorter_length = min(len(first), len(second))
        if min_matches > shorter_length:
            return False
        rows, columns = first.tolist(), second.tolist()
        if shorter_length - min_matches > _NARROW_BAND:
            # The full band is expensive for long texts, and cheaper checks usually decide the pair.
            if (
                count_banded_matches(rows, columns, shorter_length - _NARROW_BAND)
                >= min_matches
            ):
                return True
            if (Counter(rows) & Counter(columns)).total() < min_matches:
                return False
        return count_banded_matches(rows, columns, min_matches) >= min_matches

    def _lowest(
        self,
        ranks: np.ndarray,
        cutoffs: np.ndarray,
        doc_indices: np.ndarray,
        shingles: Ragged,
    ) -> np.ndarray:
        """Return the sorted indices of each text's ``picks`` lowest-ranked shingles."""
        is_candidate = ranks <= cutoffs
        candidates = np.flatnonzero(is_candidate)
        candidate_counts = np.diff(np.searchsorted(candidates, shingles.bounds))
        too_few = candidate_counts < np.minimum(self.picks, shingles.sizes())
        if too_few.any():
            candidates = np.flatnonzero(is_candidate | too_few[doc_indices])
        rank_order = np.argsort(
            doc_indices[candidates] << 32 | ranks[candidates], kind="stable"
        )
        rank_in_doc = positions_within_runs(
            np.searchsorted(candidates, shingles.bounds)
        )
        return np.sort(candidates[rank_order[rank_in_doc < self.picks]])


def hash_with_occurrence_index(shingles: Ragged) -> Ragged:
    """Hash each shingle together with its number of previous occurrences in the same text."""
    order = np.argsort(shingles.values, kind="stable")
    occurrence_index = np.empty(len(order), np.uint64)
    occurrence_index[order] = positions_within_runs(
        find_run_offsets(shingles.values[order], shingles.owners()[order])
    )
    return Ragged(mix64(shingles.values + occurrence_index), shingles.bounds)


def count_banded_matches(rows: list[int], columns: list[int], min_matches: int) -> int:
    """Return the longest common subsequence (LCS) length, or a lower bound below ``min_matches``.

    The result is exact if the LCS reaches ``min_matches``. Such an alignment skips few elements,
    so it stays in a band around the diagonal. Each row of the band is a bit vector stored as one
    integer, with a bit set in each column where the match count increases.
    """
    band_start = match_bits = matches_before_band = 0
    for row_start in range(0, len(rows), _BAND_ROWS):
        row_batch = rows[row_start : row_start + _BAND_ROWS]
        shift = max(row_start - (len(rows) - min_matches), 0) - band_start
        matches_before_band += (match_bits & ((1 << shift) - 1)).bit_count()
        band_start += shift
        band = columns[
            band_start : row_start + len(row_batch) + len(columns) - min_matches
        ]
        position_masks = dict.fromkeys(row_batch, 0)
        for position, element in enumerate(band):
            if element in position_masks:
                position_masks[element] |= 1 << position
        band_mask = (1 << len(band)) - 1
        unmatched_bits = band_mask ^ (match_bits >> shift)
        for element in row_batch:
            hits = unmatched_bits & position_masks[element]
            unmatched_bits = (
                (unmatched_bits + hits) | (unmatched_bits - hits)
            ) & band_mask
        match_bits = band_mask ^ unmatched_bits
    return matches_before_band + match_bits.bit_count()
