"""Suffix sorting with mergesort and prefix-hash comparisons.

Two suffixes are ordered by the byte after their longest common extension (LCE), which a binary
search over polynomial hashes finds in logarithmic time. Adjacent entries in the result are then
verified byte by byte, so a hash collision can slow the sort but never changes the result.
"""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from karmalens.llm.blocks import (
    HASH_BASE,
    PrefixHashes,
    sizes_to_offsets,
    positions_within_runs,
    find_run_offsets,
)

_HEAD_BYTES = 32
_VERIFY_BATCH_SIZE = 1 << 15

Extension = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Suffixes:
    """Selected suffixes of a byte array, each truncated to its own length."""

    def __init__(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int = HASH_BASE,
    ) -> None:
        self._starts, self._lengths = starts, lengths
        self._longest = int(lengths.max(initial=1))
        self._text = np.pad(text, (0, self._longest))
        self._hashes = PrefixHashes(text, base)

    @cached_property
    def labels(self) -> np.ndarray:
        """For each suffix, the index of the representative of its group of equal suffixes."""
        order, is_run_start = self.sorted_in_buckets(
            int(self._lengths.min(initial=_HEAD_BYTES))
        )
        labels = np.arange(len(self._starts))
        labels[order] = order[is_run_start][np.cumsum(is_run_start) - 1]
        return labels

    def with_earlier_twin(self, owner_ids: np.ndarray) -> np.ndarray:
        """Flag suffixes that duplicate a suffix with a smaller owner ID."""
        min_owner_ids = owner_ids.copy()
        np.minimum.at(min_owner_ids, self.labels, owner_ids)
        return owner_ids > min_owner_ids[self.labels]

    def sorted_in_buckets(self, head: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array, bucketed by the first ``head`` bytes, and a run-start mask.

        The mask marks the first entry of each run of equal suffixes. A suffix that is alone in
        its bucket has no duplicates and is omitted.
        """
        prefix_hashes = self._hashes.between(self._starts, self._starts + head)
        order = np.flatnonzero(pd.Index(prefix_hashes).duplicated(keep=False))
        order = order[np.argsort(prefix_hashes[order])]
        bucket_offsets = find_run_offsets(prefix_hashes[order])
        non_first = np.flatnonzero(positions_within_runs(bucket_offsets))
        for lce_fn in (self._hashed_extension, self._exact_extension):
            self._mergesort(order, bucket_offsets, lce_fn)
            comparisons = self._compare(
                order[non_first - 1], order[non_first], self._exact_extension
            )
            if (comparisons <= 0).all():
                break
        is_run_start = np.ones(len(order), bool)
        is_run_start[non_first] = comparisons < 0
        return order, is_run_start

    def _mergesort(
        self, order: np.ndarray, bucket_offsets: np.ndarray, lce_fn: Extension
    ) -> None:
        """Sort all buckets in place with a vectorized bottom-up mergesort."""
        starts = bucket_offsets[:-1]
        ends = bucket_offsets[1:]
        width = 1
        while (active := ends - starts > width).any():
            starts, ends = starts[active], ends[active]
            n_merges = (ends - starts + width - 1) // (2 * width)
            left_starts = (
                np.repeat(starts, n_merges)
                + positions_within_runs(sizes_to_offsets(n_merges)) * 2 * width
            )
            sizes = np.minimum(np.repeat(ends, n_merges) - left_starts, 2 * width)
            needs_merge = (
                self._compare(
                    order[left_starts + width - 1], order[left_starts + width], lce_fn
                )
                > 0
            )
            self._merge(
                order, left_starts[needs_merge], sizes[needs_merge], width, lce_fn
            )
            width *= 2

    def _merge(
        self,
        order: np.ndarray,
        left_starts: np.ndarray,
        sizes: np.ndarray,
        width: int,
        lce_fn: Extension,
    ) -> None:
        """Merge pairs of runs by binary-searching the left run for each entry of the right run."""
        offsets = positions_within_runs(sizes_to_offsets(sizes))
        run_starts = np.repeat(left_starts, sizes)
        indices = run_starts + offsets
        is_right = offsets >= width
        right_suffixes = order[indices[is_right]]
        low = run_starts[is_right]
        high = low + width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            sorts_after = (
                self._compare(order[middle], right_suffixes[active], lce_fn) <= 0
            )
            low[active[sorts_after]] = middle[sorts_after] + 1
            high[active[~sorts_after]] = middle[~sorts_after]
        sort_keys = 2 * indices + 1
        sort_keys[is_right] = 2 * low
        order[indices] = order[indices[np.argsort(sort_keys, kind="stable")]]

    def _compare(
        self, first: np.ndarray, second: np.ndarray, lce_fn: Extension
    ) -> np.ndarray:
        """Compare suffixes pairwise: negative if ``first`` is smaller, 0 if equal, else positive."""
        limits = np.minimum(self._lengths[first], self._lengths[second])
        lce = lce_fn(self._starts[first], self._starts[second], limits)

        def get_next_byte(suffixes: np.ndarray) -> np.ndarray:
            byte = self._text[self._starts[suffixes] + lce].astype(np.int16)
            return np.where(lce < self._lengths[suffixes], byte, -1)

        return get_next_byte(first) - get_next_byte(second)

    def _hashed_extension(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        low, high = np.zeros_like(limits), limits.copy()
        # Most pairs are equal, so probe the full length first.
        active, probe = np.arange(len(limits)), limits
        while len(active):
            left, right = a[active], b[active]
            hash_range = self._hashes.between
            is_match = hash_range(left, left + probe) == hash_range(
                right, right + probe
            )
            low[active[is_match]] = probe[is_match]
            high[active[~is_match]] = probe[~is_match] - 1
            active = active[low[active] < high[active]]
            probe = (low[active] + high[active] + 1) // 2
        return low

    def _exact_extension(
        self, a: np.ndarray, b: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        windows = sliding_window_view(self._text, self._longest)
        lce = np.empty_like(limits)
        for batch_start in range(0, len(limits), _VERIFY_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _VERIFY_BATCH_SIZE)
            mismatches = windows[a[batch]] != windows[b[batch]]
            lce[batch] = np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), self._longest
            )
        return np.minimum(lce, limits)
