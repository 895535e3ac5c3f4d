"""NumPy views and hashing utilities for processing Arrow text batches on executors."""

import ctypes
import hashlib
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
HASH_BASE = 0x9E3779B97F4A7C15

# Translation tables that map word bytes to 1 and delimiters to 0.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_STRIDE_BITS = 11
_STRIDE = 1 << _STRIDE_BITS
_MODULUS = 1 << 64
# Simple patterns of 1,024 bytes collide under every polynomial hash modulo 2^64.
_LONGEST_POLYNOMIAL_WORD = 128

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Ragged:
    """A ragged array with one row per document. Row ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: Sequence[bytes]) -> "Ragged":
        """Build a ragged array from byte strings."""
        return cls(
            np.frombuffer(b"".join(texts), np.uint8),
            sizes_to_offsets([*map(len, texts)]),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def sizes(self) -> np.ndarray:
        """Return the length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes())


class PrefixHashes:
    """Polynomial prefix hashes modulo 2^64, for hashing any slice in constant time."""

    def __init__(self, values: np.ndarray, base: int = HASH_BASE) -> None:
        # Factor powers into fine and coarse tables so only the prefix sums need a full-size array.
        num_strides = len(values) // _STRIDE + 1
        self._size = len(values)
        self._sums = np.zeros(num_strides * _STRIDE + 1, np.uint64)
        self._sums[1 : len(values) + 1] = values
        terms = self._sums[1:].reshape(num_strides, _STRIDE)
        terms *= compute_powers(base, _STRIDE + 1)[1:]
        terms *= compute_powers(pow(base, _STRIDE, _MODULUS), num_strides)[:, None]
        np.cumsum(self._sums, out=self._sums)
        self._fine = compute_powers(pow(base, -1, _MODULUS), _STRIDE)
        self._coarse = compute_powers(pow(base, -_STRIDE, _MODULUS), num_strides)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each slice ``start:end``."""
        inverse_powers = (
            self._fine[starts & (_STRIDE - 1)] * self._coarse[starts >> _STRIDE_BITS]
        )
        return (self._sums[ends] - self._sums[starts]) * inverse_powers

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return well-mixed hashes that are comparable across slices of different lengths."""
        return mix64(self.between(starts, ends) + (ends - starts).astype(np.uint64))

    def rolling(self, length: int) -> np.ndarray:
        """Return the rolling hash of every window of ``length`` values, indexed by start offset."""
        num_windows = max(self._size - length + 1, 0)
        hashes = np.outer(self._coarse, self._fine).ravel()[:num_windows]
        hashes *= self._sums[length : length + num_windows] - self._sums[:num_windows]
        return hashes


def releasing(step: BatchTransform) -> BatchTransform:
    """Wrap a batch transform to release unused memory to the OS when the task finishes.

    Python workers are reused across tasks and would otherwise hold that memory while idle.
    """

    @wraps(step)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        pa.default_memory_pool().release_unused()
        # NumPy allocates through libc, and only glibc needs and provides malloc_trim.
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, Ragged]]:
    """Split a non-null binary array into blocks of whole texts, yielding ``(row slice, block)``.

    To bound task memory, a block exceeds ``block_bytes`` only if it holds a single text.
    """
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data or b"", np.uint8)
    start_row = 0
    while start_row < len(texts):
        row_limit = (
            int(np.searchsorted(offsets, offsets[start_row] + block_bytes, "right")) - 1
        )
        end_row = max(row_limit, start_row + 1)
        bounds = offsets[start_row : end_row + 1]
        yield slice(start_row, end_row), Ragged(
            data[bounds[0] : bounds[-1]], bounds - bounds[0]
        )
        start_row = end_row


def lower_ascii(block: Ragged) -> Ragged:
    """Lowercase the ASCII letters in a block."""
    return Ragged(np.frombuffer(block.values.tobytes().lower(), np.uint8), block.bounds)


def compute_word_mask(block: Ragged, alphabet: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to words."""
    return np.frombuffer(block.values.tobytes().translate(alphabet), bool)


def find_word_spans(block: Ragged, alphabet: bytes) -> tuple[Ragged, np.ndarray]:
    """Return the block-relative start offsets of words, grouped by text, and their end offsets."""
    word_mask = compute_word_mask(block, alphabet)
    is_continuation = np.zeros(len(word_mask) + 1, bool)
    is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
    is_continuation[block.bounds] = False
    starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
    ends = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
    return Ragged(starts, np.searchsorted(starts, block.bounds)), ends


def hash_words(block: Ragged, alphabet: bytes = NON_SPACE) -> Ragged:
    """Tokenize each text into a sequence of 64-bit word fingerprints."""
    starts, ends = find_word_spans(block, alphabet)
    return Ragged(hash_spans(block.values, starts.values, ends), starts.bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the fingerprint of the word in each byte span."""
    hashes = PrefixHashes(data).fingerprints(starts, ends)
    for word_idx in np.flatnonzero(ends - starts > _LONGEST_POLYNOMIAL_WORD):
        digest = hashlib.blake2b(
            data[starts[word_idx] : ends[word_idx]], digest_size=8
        ).digest()
        hashes[word_idx] = int.from_bytes(digest, "little")
    return hashes


def compute_powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base`` modulo 2^64, starting at exponent 0."""
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to boundary offsets."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs in which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def positions_within_runs(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def find_sorted_indices(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in ``keys`` (unique and ascending), or -1 if it is missing."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.searchsorted(keys, queries)
    return np.where(keys.take(indices, mode="clip") == queries, indices, -1)


def split_evenly(length: int, num_splits: int) -> list[tuple[int, int]]:
    """Split ``length`` into ``num_splits`` contiguous ``(start, end)`` ranges of similar size."""
    return [
        (length * i // num_splits, length * (i + 1) // num_splits)
        for i in range(num_splits)
    ]


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ascending order. Keys must be non-negative."""
    # Downcast because NumPy uses radix sort for keys of up to 16 bits.
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    for start, end in pairwise(find_run_offsets(keys[order]).tolist()):
        yield int(keys[order[start]]), order[start:end]
