"""An n-gram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Above the unigram level, all counts that an n-gram's probability depends on share the token just
before the predicted one. The count table is sharded by that token, so scoring an n-gram takes one
lookup. An n-gram is a row of tokens: its context, most recent first, then the predicted token.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from karmalens.llm.blocks import (
    Ragged,
    group_indices_by_key,
    find_sorted_indices,
    releasing,
    mix64,
    iter_text_blocks,
)
from karmalens.llm.frames import stored, text_bytes
from karmalens.llm.gram_counts import (
    NgramExtractor,
    Scorer,
    WideCountModel,
    factorize_ngrams,
    concat_ngram_counts,
    serialize_ngrams,
)
from karmalens.llm.packets import unpack
from karmalens.session import get_shuffle_partitions

BOS_TOKEN = 1
EOS_TOKEN = 2
FIRST_TOKEN = 3
DEFAULT_ORDER = 3

_TOKEN_BITS = 32
_TOKEN_MASK = (1 << _TOKEN_BITS) - 1
# Fallback discounts for counts 0, 1, 2 and 3+, used when there is too little data to estimate them.
_DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Sorting n-grams uses several times their memory, so shards are built in partitions of about this size.
_GRAMS_PER_PARTITION = 100_000


def train_kneser_ney(
    docs: DataFrame,
    tokenize: Callable[[Ragged], Ragged],
    vocab_size: int,
    order: int = DEFAULT_ORDER,
    base_probs: np.ndarray | None = None,
) -> WideCountModel:
    """Train a Kneser-Ney model, treating each text as one sequence terminated by an EOS token.

    ``tokenize`` converts a block of texts to token IDs in ``[FIRST_TOKEN, vocab_size)``. Unigrams
    back off to ``base_probs``, a probability per token, which is uniform by default.
    """
    if order < 2 or vocab_size > np.iinfo(np.int32).max:
        raise ValueError(
            "the order must be at least 2, and tokens must be 32-bit integers"
        )

    def extract_ngrams(block: Ragged) -> Ragged:
        return _build_ngram_rows(tokenize(block), order)

    counts_df = stored(
        _count_ngrams_by_context(docs, extract_ngrams, order), "ngram-counts"
    )
    count_of_counts = (
        counts_df.select(inline("spectrum"))
        .groupBy("size", "count")
        .sum("grams")
        .collect()
    )
    num_ngrams = sum(
        frequency for size, _, frequency in count_of_counts if size == order
    )
    unigram_counts = _collect_unigram_counts(counts_df, vocab_size)
    count_of_counts += _compute_count_of_counts(1, unigram_counts)
    discounts = np.array(
        [
            _estimate_discounts({c: n for s, c, n in count_of_counts if s == size})
            for size in range(order + 1)
        ]
    )
    base_probs = (
        np.full(vocab_size, 1 / (vocab_size - EOS_TOKEN))
        if base_probs is None
        else base_probs
    )
    sc = docs.sparkSession.sparkContext
    unigram_broadcast = sc.broadcast(
        _compute_unigram_probabilities(unigram_counts, discounts[1], base_probs)
    )

    def build_scorer(grams: np.ndarray, shard_counts: np.ndarray) -> Scorer:
        return _ShardScorer(
            grams.reshape(-1, order), shard_counts, discounts, unigram_broadcast.value
        ).score

    return WideCountModel(
        counts_df.select("packet"),
        num_ngrams,
        extract_ngrams,
        _get_previous_token,
        build_scorer,
    )


class _NgramLevel(NamedTuple):
    """Sorted context keys, sorted n-gram keys and n-gram counts for one n-gram order.

    A context key packs the index of the next shorter context with the oldest token. An n-gram key
    packs the index of its context with the predicted token.
    """

    contexts: np.ndarray
    grams: np.ndarray
    counts: np.ndarray


def _build_ngram_rows(tokens: Ragged, order: int) -> Ragged:
    columns = [np.insert(tokens.values.astype(np.int32), tokens.bounds[1:], EOS_TOKEN)]
    offsets = tokens.bounds + np.arange(len(tokens.bounds))
    for _ in range(1, order):
        columns.append(np.roll(columns[-1], 1))
        columns[-1][offsets[:-1]] = BOS_TOKEN
    return replace(
        tokens, values=np.column_stack([*columns[1:], columns[0]]), bounds=offsets
    )


def _count_ngrams_by_context(
    docs: DataFrame, extract_ngrams: NgramExtractor, order: int
) -> DataFrame:
    """Count n-grams, hash-bucketed by previous token.

    Returns one row per bucket with its serialized n-gram counts (``packet``), count-of-counts
    (``spectrum``) and partial unigram continuation counts (``unigrams``).
    """
    num_buckets = np.uint64(get_shuffle_partitions(docs.sparkSession))
    count_of_counts_type = pa.struct(
        {name: pa.int64() for name in ("size", "count", "grams")}
    )

    @releasing
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in iter_text_blocks(batch["text"]):
                codes, grams = factorize_ngrams(extract_ngrams(block).values)
                counts = np.bincount(codes)
                buckets = dict(
                    group_indices_by_key(
                        mix64(_get_previous_token(grams)) % num_buckets
                    )
                )
                packets = [
                    serialize_ngrams(grams[indices], counts[indices])
                    for indices in buckets.values()
                ]
                yield pa.record_batch({"group": [*buckets], "packet": packets})

    def merge_counts(bucket: pa.Table) -> pa.Table:
        grams, counts = concat_ngram_counts(
            [unpack(packet.as_py()) for packet in bucket["packet"]]
        )
        codes, grams = factorize_ngrams(grams)
        counts = np.bincount(codes, counts).astype(np.int64)
        levels = _levels(grams, counts)
        sizes = range(2, order + 1)
        count_of_counts = [
            row
            for size in sizes
            for row in _compute_count_of_counts(size, levels[size - 2].counts)
        ]
        unigrams = np.unique(levels[0].grams & _TOKEN_MASK, return_counts=True)
        return pa.table(
            {
                "packet": [serialize_ngrams(grams, counts)],
                "unigrams": [serialize_ngrams(*unigrams)],
                "spectrum": pa.array([count_of_counts], pa.list_(count_of_counts_type)),
            }
        )

    partial_df = docs.select(text_bytes(docs)).mapInArrow(
        count_partition, "group bigint, packet binary"
    )
    count_of_counts_ddl = "array<struct<size: bigint, count: bigint, grams: bigint>>"
    ddl = f"packet binary, unigrams binary, spectrum {count_of_counts_ddl}"
    return partial_df.groupBy("group").applyInArrow(merge_counts, ddl)


def _levels(grams: np.ndarray, counts: np.ndarray) -> list[_NgramLevel]:
    """Build one level per n-gram order, starting at 2.

    Lower orders use continuation counts: the number of distinct tokens that precede the n-gram.
    """
    levels = []
    context_ids = np.zeros(len(grams), np.int64)
    lower_gram_ids = None
    for tokens in grams.T[:-1]:
        contexts, context_ids = np.unique(
            context_ids << _TOKEN_BITS | tokens, return_inverse=True
        )
        keys, gram_ids = np.unique(
            context_ids << _TOKEN_BITS | grams[:, -1], return_inverse=True
        )
        if levels:
            lower_level = levels[-1]
            suffix_ids = np.empty(len(keys), np.int64)
            suffix_ids[gram_ids] = lower_gram_ids
            # No token can precede BOS, so n-grams that start with it keep their raw counts.
            is_non_bos = (
                lower_level.contexts[lower_level.grams >> _TOKEN_BITS] & _TOKEN_MASK
                != BOS_TOKEN
            )
            lower_level.counts[is_non_bos] = np.bincount(suffix_ids)[is_non_bos]
        levels.append(
            _NgramLevel(contexts, keys, np.bincount(gram_ids, counts).astype(np.int64))
        )
        lower_gram_ids = gram_ids
    return levels


def _compute_count_of_counts(
    size: int, counts: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return (size, count, number of n-grams with that count) tuples, with counts capped at 5."""
    return [
        (size, *pair) for pair in enumerate(np.bincount(np.minimum(counts, 5)).tolist())
    ]


def _collect_unigram_counts(counts_df: DataFrame, vocab_size: int) -> np.ndarray:
    def deserialize_unigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packet in batch["unigrams"]:
                yield pa.record_batch(
                    [*concat_ngram_counts([unpack(packet.as_py())])], ["token", "n"]
                )

    partial_df = counts_df.select("unigrams").mapInArrow(
        deserialize_unigrams, "token bigint, n bigint"
    )
    totals = stored(
        partial_df.groupBy("token").agg(F.sum("n").alias("n")), "unigrams"
    ).toArrow()
    unigram_counts = np.zeros(vocab_size, np.int64)
    unigram_counts[totals["token"].to_numpy()] = totals["n"].to_numpy()
    return unigram_counts


def _estimate_discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return _DEFAULT_DISCOUNTS
    scale = n[1] / (n[1] + 2 * n[2])
    estimates = [
        count - (count + 1) * scale * n[count + 1] / n[count] for count in (1, 2, 3)
    ]
    return (0.0, *estimates) if min(estimates) > 0 else _DEFAULT_DISCOUNTS


def _compute_unigram_probabilities(
    counts: np.ndarray, discounts: np.ndarray, base_probs: np.ndarray
) -> np.ndarray:
    if not counts.any():
        return base_probs
    discount_mass = discounts[np.minimum(counts, 3)]
    return (counts - discount_mass + discount_mass.sum() * base_probs) / counts.sum()


def _get_previous_token(grams: np.ndarray) -> np.ndarray:
    return grams[:, 0]


class _ShardScorer:
    """Scorer for one shard's n-grams, range-partitioned by previous token."""

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        discounts: np.ndarray,
        unigram_probs: np.ndarray,
    ) -> None:
        self._cuts = np.unique(
            np.sort(_get_previous_token(grams))[
                _GRAMS_PER_PARTITION::_GRAMS_PER_PARTITION
            ]
        )
        partition_ids = self._part_numbers(grams)
        partitions = (
            np.flatnonzero(partition_ids == partition_id)
            for partition_id in range(len(self._cuts) + 1)
        )
        self._parts = [
            _PartitionScorer(grams[indices], counts[indices], discounts, unigram_probs)
            for indices in partitions
        ]

    def score(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log10 probability of each n-gram's last token, and the n-gram's count."""
        log10_probs = np.empty(len(grams))
        counts = np.empty(len(grams), np.int64)
        for partition_id, indices in group_indices_by_key(self._part_numbers(grams)):
            log10_probs[indices], counts[indices] = self._parts[partition_id].score(
                grams.take(indices, axis=0)
            )
        return log10_probs, counts

    def _part_numbers(self, grams: np.ndarray) -> np.ndarray:
        partition_ids = np.searchsorted(self._cuts, _get_previous_token(grams), "right")
        return partition_ids.astype(np.min_scalar_type(len(self._cuts)))


class _PartitionScorer:
    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        discounts: np.ndarray,
        unigram_probs: np.ndarray,
    ) -> None:
        self._lowest = unigram_probs
        self._levels = []
        for level, level_discounts in zip(_levels(grams, counts), discounts[2:]):
            context_ids = level.grams >> _TOKEN_BITS
            discount_mass = level_discounts[np.minimum(level.counts, 3)]
            context_totals = np.bincount(context_ids, level.counts)
            # The last entry of each array is the default for unseen n-grams and contexts.
            discounted_probs = np.append(
                (level.counts - discount_mass) / context_totals[context_ids], 0
            )
            backoff_weights = np.append(
                np.bincount(context_ids, discount_mass) / context_totals, 1
            )
            self._levels.append(
                (level.contexts, level.grams, discounted_probs, backoff_weights)
            )
        counts = np.append(level.counts, 0)
        self._counts = counts.astype(np.min_scalar_type(counts.max()))

    def score(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the log10 probability of each n-gram's last token, and the n-gram's count."""
        *history, predicted = grams.T
        probs = self._lowest[predicted]
        context_ids = np.zeros(len(grams), np.int64)
        for tokens, (contexts, keys, discounted_probs, backoff_weights) in zip(
            history, self._levels
        ):
            context_ids = find_sorted_indices(
                contexts, context_ids << _TOKEN_BITS | tokens
            )
            gram_ids = find_sorted_indices(keys, context_ids << _TOKEN_BITS | predicted)
            probs = discounted_probs[gram_ids] + backoff_weights[context_ids] * probs
        return np.log10(probs), self._counts[gram_ids]
