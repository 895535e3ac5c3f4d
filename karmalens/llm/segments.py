"""Split texts into segments so that identical byte windows are routed to the same task.

A window's anchor is its minimizer: the short substring with the lowest hash. Identical windows
therefore have identical anchors. Adjacent windows usually share an anchor and are shuffled together
as one segment. This shuffles about 3.5x the text size, versus 50x for individual 50-byte windows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from karmalens.llm.blocks import (
    HASH_BASE,
    PrefixHashes,
    Ragged,
    sizes_to_offsets,
    group_indices_by_key,
    positions_within_runs,
    compute_powers,
    find_run_offsets,
    mix64,
)
from karmalens.llm.packets import pack_arrays, unpack
from karmalens.llm.suffix_sort import Suffixes

_ANCHOR_BYTES = 12
_WINDOW_BATCH_SIZE = 1 << 17
_SORT_BATCH_BYTES = 1 << 19
_MAX_COPIES_PER_DOC = 256
_NO_ANCHOR = np.iinfo(np.uint32).max


class Spans(NamedTuple):
    """Byte ranges of documents, one per row."""

    doc_id: np.ndarray
    variant: np.ndarray
    start: np.ndarray
    end: np.ndarray


class Segments(NamedTuple):
    """A columnar batch of document segments, one per row. ``text`` is padded to a fixed width.

    ``anchor`` is the anchor's offset within the segment. A ``spread`` segment is a single window
    that is partitioned by the hash of all its bytes, because its anchor is a hot key.
    """

    doc_id: np.ndarray
    variant: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    spread: np.ndarray
    text: np.ndarray

    @classmethod
    def joined(cls, batches: Iterable["Segments"]) -> "Segments":
        """Concatenate the rows of all batches."""
        return cls(*map(np.concatenate, zip(*batches)))

    def take(self, indices: np.ndarray) -> "Segments":
        """Return the rows at the given indices."""
        return Segments(*(column.take(indices, axis=0) for column in self))

    def digests(
        self, rows: np.ndarray, offsets: np.ndarray | int, length: int
    ) -> np.ndarray:
        """Hash ``length`` bytes of each given row, starting at ``offsets``."""
        if not len(rows):
            return np.zeros(0, np.uint64)
        substrings = sliding_window_view(self.text, length, axis=1)[rows, offsets]
        return mix64(substrings @ compute_powers(HASH_BASE, length))


@dataclass(frozen=True)
class WindowMatcher:
    """Segment operations for finding duplicate windows of ``length`` bytes."""

    length: int

    @property
    def anchor_length(self) -> int:
        """The anchor length in bytes."""
        return min(_ANCHOR_BYTES, self.length)

    @property
    def width(self) -> int:
        """The maximum segment size in bytes."""
        return 2 * self.length - self.anchor_length

    def cut(
        self,
        block: Ragged,
        doc_ids: np.ndarray,
        variants: np.ndarray,
        hot_routes: np.ndarray,
    ) -> Iterator[Segments]:
        """Yield segments covering each window of the block once. ``hot_routes`` must be sorted."""
        for offset in range(0, len(block.values) - self.length + 1, _WINDOW_BATCH_SIZE):
            text = block.values[offset : offset + _WINDOW_BATCH_SIZE + self.length - 1]
            anchors = self._anchors(text, block.bounds - offset)
            run_offsets = find_run_offsets(anchors)
            has_anchor = anchors[run_offsets[:-1]] != _NO_ANCHOR
            starts = run_offsets[:-1][has_anchor]
            sizes = np.diff(run_offsets)[has_anchor] + self.length - 1
            doc_indices = np.searchsorted(block.bounds, starts + offset, "right") - 1
            segments = Segments(
                doc_ids[doc_indices],
                variants[doc_indices],
                (starts + offset - block.bounds[doc_indices]).astype(np.int32),
                sizes.astype(np.int16),
                (anchors[starts] - starts).astype(np.int16),
                np.zeros(len(starts), bool),
                sliding_window_view(np.pad(text, (0, self.width)), self.width)[starts],
            )
            yield self._spreading(segments, hot_routes) if len(hot_routes) else segments

    def routes(self, segments: Segments) -> np.ndarray:
        """Return each segment's partition key. Segments that share a window get the same key."""
        all_rows = np.arange(len(segments.size))
        spread_rows = np.flatnonzero(segments.spread)
        partition_keys = segments.digests(all_rows, segments.anchor, self.anchor_length)
        partition_keys[spread_rows] = segments.digests(spread_rows, 0, self.length)
        return partition_keys

    def packed(self, segments: Segments) -> bytes:
        """Serialize the segments into one packet, omitting their padding."""
        doc_id, *columns, text = segments
        return pack_arrays(
            np.diff(doc_id, prepend=0), *columns, text[self._filled(segments.size)]
        )

    def unpacked(self, packet: bytes) -> Segments:
        """Deserialize a packet produced by ``packed``."""
        doc_id_deltas, variant, start, size, anchor, spread, content = unpack(packet)
        text = np.zeros((len(size), self.width), np.uint8)
        text[self._filled(size)] = content
        return Segments(
            np.cumsum(doc_id_deltas), variant, start, size, anchor, spread, text
        )

    def settle_copies(self, segments: Segments) -> tuple[Segments, Spans]:
        """Drop exact duplicates of an earlier document's segments; return the rest and the spans.

        The earlier segment represents its duplicates in later matching. A segment repeated very
        often within one document is also reduced to a single copy. An empty span then signals
        that the document's matches must be expanded with ``echoed``.
        """
        prefix_hashes = segments.digests(
            np.arange(len(segments.size)), 0, self.anchor_length
        )
        group_keys = mix64(prefix_hashes + segments.size.astype(np.uint64))
        is_duplicate = np.zeros(len(group_keys), bool)
        labels = np.arange(len(group_keys))
        for rows in self._in_parts(
            _is_candidate_key(group_keys, segments.doc_id), group_keys
        ):
            starts = np.arange(len(rows)) * self.width
            sizes = segments.size[rows].astype(np.int64)
            suffixes = Suffixes(segments.text[rows].ravel(), starts, sizes)
            is_duplicate[rows] = suffixes.with_earlier_twin(segments.doc_id[rows])
            labels[rows] = rows[suffixes.labels]
        is_frequent = ~is_duplicate & (
            np.bincount(labels, ~is_duplicate)[labels] > _MAX_COPIES_PER_DOC
        )
        is_redundant = is_frequent.copy()
        is_redundant[is_frequent] = pd.DataFrame({0: labels, 1: segments.variant})[
            is_frequent
        ].duplicated()

        span_rows = np.flatnonzero(is_duplicate | is_frequent & ~is_redundant)
        doc_id, variant, start, size, *_ = segments.take(span_rows)
        spans = Spans(doc_id, variant, start, start + size * is_duplicate[span_rows])
        return segments.take(np.flatnonzero(~(is_duplicate | is_redundant))), spans

    def echoed(self, text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the start offsets of all windows in a text that match one in the given spans."""
        n_windows = len(text) - self.length + 1
        start_counts = np.bincount(starts, minlength=n_windows + 1)
        end_counts = np.bincount(ends - self.length + 1, minlength=n_windows + 1)
        uncovered = np.cumsum(start_counts - end_counts)[:n_windows] == 0
        content = np.frombuffer(text, np.uint8)
        lengths = np.broadcast_to(self.length, n_windows)
        windows = Suffixes(content, np.arange(n_windows), lengths)
        return np.flatnonzero(
            ~uncovered | windows.with_earlier_twin(uncovered.view(np.int8))
        )

    def repeated(self, segments: Segments) -> Iterator[Spans]:
        """Yield spans of consecutive windows that also occur in an earlier document's segments."""
        for rows in self._in_parts(
            self._has_company(segments), mix64(self.routes(segments))
        ):
            yield self._repeated_windows(segments.take(rows))

    def _in_parts(self, mask: np.ndarray, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Partition the selected row indices by key into batches whose hashes fit in CPU cache."""
        rows = np.flatnonzero(mask)
        n_batches = len(rows) * self.width // _SORT_BATCH_BYTES + 1
        for _, indices in group_indices_by_key(keys[rows] % np.uint64(n_batches)):
            yield rows[indices]

    def _repeated_windows(self, segments: Segments) -> Spans:
        counts = segments.size.astype(np.int64) - self.length + 1
        rows = np.repeat(np.arange(len(counts)), counts)
        offsets = positions_within_runs(sizes_to_offsets(counts))
        starts = rows * self.width + offsets
        lengths = np.full(len(rows), self.length)
        suffixes = Suffixes(segments.text.ravel(), starts, lengths)
        is_duplicate = suffixes.with_earlier_twin(segments.doc_id[rows])
        runs = find_run_offsets(is_duplicate, rows)
        first_idx = runs[:-1][is_duplicate[runs[:-1]]]
        last_idx = runs[1:][is_duplicate[runs[:-1]]] - 1
        doc_id, variant, start, *_ = segments.take(rows[first_idx])
        return Spans(
            doc_id,
            variant,
            start + offsets[first_idx],
            start + offsets[last_idx] + self.length,
        )

    def _anchors(self, text: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
        """Return each window's anchor offset, or ``_NO_ANCHOR`` if it spans multiple documents."""
        ranks = PrefixHashes(text).rolling(self.anchor_length)
        ranks &= ~np.uint64(_NO_ANCHOR)
        ranks |= np.arange(len(ranks), dtype=np.uint64)
        n_covered = 1
        n_candidates = self.length - self.anchor_length + 1
        while step := min(n_covered, n_candidates - n_covered):
            ranks = np.minimum(ranks[:-step], ranks[step:])
            n_covered += step
        anchors = ranks.astype(np.uint32)
        boundaries = np.unique(
            doc_offsets[(doc_offsets > 0) & (doc_offsets < len(text))]
        )
        cross_doc_starts = (boundaries[:, None] - np.arange(1, self.length)).ravel()
        anchors[
            cross_doc_starts[
                (cross_doc_starts >= 0) & (cross_doc_starts < len(anchors))
            ]
        ] = _NO_ANCHOR
        return anchors

    def _spreading(self, segments: Segments, hot_routes: np.ndarray) -> Segments:
        """Split segments with a hot anchor into single windows to reduce partition skew."""
        partition_keys = self.routes(segments)
        is_hot = (
            hot_routes.take(np.searchsorted(hot_routes, partition_keys), mode="clip")
            == partition_keys
        )
        counts = segments.size[is_hot].astype(np.int64) - self.length + 1
        exploded = segments.take(np.repeat(np.flatnonzero(is_hot), counts))
        offsets = positions_within_runs(sizes_to_offsets(counts))
        windows = sliding_window_view(exploded.text, self.length, axis=1)
        exploded.text[:, : self.length] = windows[np.arange(len(offsets)), offsets]
        exploded.start[:] += offsets
        exploded.size[:], exploded.anchor[:], exploded.spread[:] = self.length, 0, True
        return Segments.joined([segments.take(np.flatnonzero(~is_hot)), exploded])

    def _filled(self, sizes: np.ndarray) -> np.ndarray:
        return np.arange(self.width, dtype=sizes.dtype) < sizes[:, None]

    def _has_company(self, segments: Segments) -> np.ndarray:
        """Flag segments that match another document for half a window on one side of the anchor.

        Every window extends that far on at least one side, so unflagged segments cannot contain
        a duplicate.
        """
        flank_length = (self.length - self.anchor_length + 1) // 2
        probe_length = self.anchor_length + flank_length
        is_candidate = np.zeros(len(segments.size), bool)
        for offsets in (segments.anchor - flank_length, segments.anchor):
            rows = np.flatnonzero(
                (offsets >= 0) & (offsets + probe_length <= segments.size)
            )
            probe_hashes = segments.digests(rows, offsets[rows], probe_length)
            is_candidate[rows] |= _is_candidate_key(probe_hashes, segments.doc_id[rows])
        return is_candidate


def _is_candidate_key(keys: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Flag keys that occur in multiple documents or more than ``_MAX_COPIES_PER_DOC`` times."""
    codes, unique_keys = pd.factorize(keys)
    any_doc_id = np.empty(len(unique_keys), doc_ids.dtype)
    any_doc_id[codes] = doc_ids
    is_candidate = np.bincount(codes) > _MAX_COPIES_PER_DOC
    is_candidate[codes[doc_ids != any_doc_id[codes]]] = True
    return is_candidate[codes]
