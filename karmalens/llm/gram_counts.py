"""Count n-grams over a corpus and score documents against the resulting count table.

An n-gram is either a 64-bit integer (bit-packed symbols or a word hash) or a row of tokens.
Documents are matched to the count table with a sharded join. Scores for a bounded number of
frequent n-grams (the head) are broadcast, so only rare n-grams need to be shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, length, pmod, xxhash64

from karmalens.llm.blocks import (
    HASH_BASE,
    Ragged,
    sizes_to_offsets,
    group_indices_by_key,
    releasing,
    find_run_offsets,
    mix64,
    iter_text_blocks,
)
from karmalens.llm.frames import ROW_KEY_TYPE, row_key, stored, text_bytes
from karmalens.llm.packets import pack_arrays, unpack
from karmalens.session import get_shuffle_partitions, create_local_df

# Target number of n-grams in a worker's shard, and the maximum number to broadcast.
GRAMS_PER_SHARD = 1_000_000
MAX_HEAD_GRAMS = 1_000_000

_MIN_SHARD_GRAMS = 50_000
_MAX_PENDING_GRAMS = 2_000_000
# Log probabilities are summed as fixed-point integers, so results do not depend on summation order.
_FIXED_POINT_SCALE = 2**32
# Sentinel shard ID for the row with a block's keys and the sums that need no shard lookup.
_HEAD_SHARD_ID = -1
_SUM_COLUMNS = ("n_grams", "n_known", "units")
_RESPONSE_SCHEMA = f"block bigint, keys array<{ROW_KEY_TYPE}>, packet binary"
_REQUEST_SCHEMA = f"lane int, shard int, {_RESPONSE_SCHEMA}"
_TOTALS_SCHEMA = f"key {ROW_KEY_TYPE}, n_grams bigint, n_known bigint, units bigint"

NgramExtractor = Callable[[Ragged], Ragged]
Scorer = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class CountModel(NamedTuple):
    """A language model backed by a materialized table of ``gram`` and ``count``.

    ``grams_of`` extracts at least one n-gram from each text in a block. ``home_of`` returns a shard
    key that co-locates an n-gram with all rows its probability depends on. ``scorer_of`` takes all
    n-grams and counts for a set of shard keys, and returns a function that maps n-grams to their
    log10 probabilities and counts.
    """

    counts: DataFrame
    grams_of: NgramExtractor
    home_of: Callable[[np.ndarray], np.ndarray]
    scorer_of: Callable[[np.ndarray, np.ndarray], Scorer]


class WideCountModel(NamedTuple):
    """A ``CountModel`` variant for n-grams that are rows of 32-bit tokens, with no broadcast head.

    Each row of ``counts`` is a ``packet`` from ``serialize_ngrams`` that holds many n-grams and
    their counts. ``n_grams`` is the number of n-grams in the model.
    """

    counts: DataFrame
    n_grams: int
    grams_of: NgramExtractor
    home_of: Callable[[np.ndarray], np.ndarray]
    scorer_of: Callable[[np.ndarray, np.ndarray], Scorer]


@dataclass(frozen=True)
class PenalizedSequences(Ragged):
    """Token or n-gram sequences with an additional log10 penalty per text."""

    costs: np.ndarray


class HashLookup:
    """A hash table from distinct keys to values or rows of values. Missing keys return zeros."""

    def __init__(self, keys: np.ndarray | pd.Index, values: np.ndarray) -> None:
        self._index = pd.Index(keys)
        self._values = np.concatenate(
            [values, np.zeros((1, *values.shape[1:]), values.dtype)]
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._index.get_indexer(keys)]


class _ScoreCache:
    """A direct-mapped cache of n-gram scores. On a hash collision, the later n-gram is kept."""

    def __init__(self, ngrams: np.ndarray, units: np.ndarray) -> None:
        self._bits = len(ngrams).bit_length() + 1
        slot_to_index = np.zeros(1 << self._bits, np.int32)
        slot_to_index[self._slots(ngrams)] = np.arange(len(ngrams))
        self._grams = ngrams[slot_to_index]
        self._units = units[slot_to_index]

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's score (0 on a cache miss) and the indices of the misses."""
        slots = self._slots(ngrams)
        miss_indices = np.flatnonzero(self._grams.take(slots) != ngrams)
        scores = self._units.take(slots)
        scores[miss_indices] = 0
        return scores, miss_indices

    def _slots(self, ngrams: np.ndarray) -> np.ndarray:
        slots = ngrams.view(np.uint64) * np.uint64(HASH_BASE)
        slots >>= np.uint64(64 - self._bits)
        return slots.view(np.int64)


def build_packed_ngrams(
    symbols: Ragged, size: int, bits: int, start: int, end: int
) -> Ragged:
    """Bit-pack each symbol, and a trailing ``end``, with the ``size - 1`` preceding symbols.

    Contexts are padded with ``start``. The most recent symbol occupies the lowest bits.
    """
    shifted = np.insert(symbols.values, symbols.bounds[1:], end)
    offsets = symbols.bounds + np.arange(len(symbols.bounds))
    ngrams = shifted.astype(np.int64)
    for lag in range(1, size):
        shifted = np.roll(shifted, 1)
        shifted[offsets[:-1]] = start
        ngrams |= shifted.astype(np.int64) << (bits * lag)
    return Ragged(ngrams, offsets)


def factorize_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode n-grams, returning their codes and the sorted distinct n-grams."""
    if ngrams.ndim == 1:
        return pd.factorize(ngrams, sort=True)
    codes = ngrams[:, 0].astype(np.int64)
    for tokens in ngrams.T[1:]:
        keys, codes = np.unique(codes << 32 | tokens, return_inverse=True)
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[codes] = np.arange(len(codes))
    return codes, ngrams.take(unique_indices, axis=0)


def serialize_ngrams(ngrams: np.ndarray, *extra_arrays: np.ndarray) -> bytes:
    """Serialize sorted n-grams and extra arrays into a packet, delta-encoding the first column."""
    first, *rest = np.atleast_2d(ngrams.T)
    return pack_arrays(
        np.diff(first, prepend=0).astype(first.dtype), *rest, *extra_arrays
    )


def concat_ngram_counts(
    payloads: list[list[np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the n-grams and counts from deserialized packets."""
    if not payloads:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ngrams = [_decode_ngrams(*payload[:-1]) for payload in payloads]
    return np.concatenate(ngrams), np.concatenate([payload[-1] for payload in payloads])


def count_ngrams(docs: DataFrame, extract_ngrams: NgramExtractor) -> DataFrame:
    """Return the ``count`` of every ``gram`` in the texts, pre-aggregating before the shuffle."""

    def merge_counts(pending: list[pd.Series]) -> pa.RecordBatch:
        totals = pd.concat(pending).groupby(level=0, sort=False).sum()
        return pa.record_batch(
            {"gram": totals.index.to_numpy(), "count": totals.to_numpy()}
        )

    @releasing
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            for _, block in iter_text_blocks(batch["text"]):
                ngrams, counts = np.unique(
                    extract_ngrams(block).values, return_counts=True
                )
                pending.append(pd.Series(counts, ngrams))
                if sum(map(len, pending)) > _MAX_PENDING_GRAMS:
                    yield merge_counts(pending)
                    pending = []
        if pending:
            yield merge_counts(pending)

    partial_df = docs.select(text_bytes(docs)).mapInArrow(
        count_partition, "gram bigint, count bigint"
    )
    return partial_df.groupBy("gram").agg(F.sum("count").alias("count"))


def score(
    docs: DataFrame,
    model: CountModel | WideCountModel,
    shard_grams: int = GRAMS_PER_SHARD,
    head_grams: int = MAX_HEAD_GRAMS,
    turns: int = 1,
) -> DataFrame:
    """Compute ``n_grams``, ``n_known`` and ``log10_prob`` for each distinct row ``key``.

    Each block of texts sends one request packet to each shard it needs, and gets one response with
    at most one sum per n-gram. Responses are aggregated per block, so a text's key and row are
    never duplicated across shards. To avoid hot keys, each shard is replicated across salted
    partitions (the ``lane`` column) in proportion to its counts. Up to ``head_grams`` frequent
    n-grams are broadcast and scored map-side. ``turns`` sets the number of passes; each scores and
    materializes a subset of the texts, which reduces peak shuffle size. None of the sizing
    parameters affect the result.
    """
    spark = docs.sparkSession
    extract_ngrams = model.grams_of
    get_shard_keys = model.home_of
    build_scorer = model.scorer_of
    if isinstance(model, WideCountModel):
        num_ngrams, head_threshold = model.n_grams, None
    else:
        num_ngrams, head_threshold = _compute_head_threshold(model.counts, head_grams)
    # More shards mean more packets per document; fewer mean more replicas of each shard.
    balanced_shards = min(
        math.isqrt(get_shuffle_partitions(spark)), num_ngrams // _MIN_SHARD_GRAMS
    )
    num_shards = max(math.ceil(num_ngrams / shard_grams), balanced_shards, 1)

    def get_shard_ids(ngrams: np.ndarray) -> np.ndarray:
        return mix64(get_shard_keys(ngrams)) % np.uint64(num_shards)

    shards_df = stored(_build_shard_packets(model, get_shard_ids), "shards")
    salt_offsets = _compute_salt_offsets(
        shards_df, num_shards, get_shuffle_partitions(spark) / turns
    )
    head_broadcast = spark.sparkContext.broadcast(
        _compute_head_scores(shards_df, build_scorer, head_threshold)
    )

    @releasing
    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Derive salts from the input partition ID so a retried task targets the same partitions.
        partition_id = TaskContext.get().partitionId()
        salts = np.append(
            salt_offsets[:-1] + partition_id % np.diff(salt_offsets),
            partition_id % salt_offsets[-1],
        )
        head_cache = (
            _ScoreCache(*head_broadcast.value) if head_broadcast.value else None
        )
        for block_id, (keys, ngrams) in enumerate(
            _iter_keyed_ngrams(batches, extract_ngrams), partition_id << 32
        ):
            yield _build_request_batch(
                block_id,
                keys,
                _serialize_by_shard(ngrams, head_cache, get_shard_ids),
                salts,
            )

    @releasing
    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
        for shard_id, shard_rows in groupby(rows, lambda row: row["shard"][0].as_py()):
            shard_rows = (row.drop_columns(["lane", "shard"]) for row in shard_rows)
            yield from (
                shard_rows
                if shard_id == _HEAD_SHARD_ID
                else _serve_shard_requests(shard_rows, build_scorer)
            )

    shard_by_salt = np.repeat(np.arange(num_shards), np.diff(salt_offsets)).tolist()
    salts_df = create_local_df(spark, enumerate(shard_by_salt), "lane int, shard int")
    replicas_df = shards_df.join(broadcast(salts_df), "shard").drop("weight")

    def score_texts(texts_df: DataFrame) -> DataFrame:
        # Sort the texts so a retried task builds the same blocks regardless of input row order.
        colocated_df = (
            texts_df.sortWithinPartitions("key")
            .mapInArrow(build_requests, _REQUEST_SCHEMA)
            .unionByName(replicas_df, allowMissingColumns=True)
            .repartitionById(len(shard_by_salt), "lane")
            .sortWithinPartitions("shard", col("block").isNotNull())
        )
        return _aggregate_responses(
            colocated_df.mapInArrow(serve_requests, _RESPONSE_SCHEMA)
        )

    texts_df = _select_keyed_texts(docs)
    if turns == 1:
        return score_texts(texts_df)
    subsets = (
        texts_df.where(pmod(xxhash64("key"), turns) == pass_id)
        for pass_id in range(turns)
    )
    return reduce(
        DataFrame.union,
        (stored(score_texts(subset_df), "scores") for subset_df in subsets),
    )


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(docs).alias("key"), text_bytes(docs))


def _iter_keyed_ngrams(
    batches: Iterator[pa.RecordBatch], extract_ngrams: NgramExtractor
) -> Iterator[tuple[pa.Array, Ragged]]:
    for batch in batches:
        for rows, block in iter_text_blocks(batch["text"]):
            yield batch["key"][rows], extract_ngrams(block)


def _build_shard_packets(
    model: CountModel | WideCountModel,
    get_shard_ids: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    is_wide = isinstance(model, WideCountModel)

    def iter_count_tables(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            if is_wide:
                yield from (
                    concat_ngram_counts([unpack(packet.as_py())])
                    for packet in batch["packet"]
                )
            else:
                yield tuple(
                    column.to_numpy() for column in batch.sort_by("gram").columns
                )

    @releasing
    def partition_by_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"shard": pa.int32(), "weight": pa.int64(), "packet": pa.binary()}
        )
        for ngrams, counts in iter_count_tables(batches):
            rows = [
                (
                    shard_id,
                    counts[indices].sum(),
                    serialize_ngrams(ngrams[indices], counts[indices]),
                )
                for shard_id, indices in group_indices_by_key(get_shard_ids(ngrams))
            ]
            yield pa.record_batch([*map(list, zip(*rows))], schema)

    ddl = "shard int, weight bigint, packet binary"
    return model.counts.select(["packet"] if is_wide else ["gram", "count"]).mapInArrow(
        partition_by_shard, ddl
    )


def _compute_salt_offsets(
    shards_df: DataFrame, num_shards: int, num_salts: float
) -> np.ndarray:
    """Allocate salts by weight: shard ``i`` gets the range ``[offsets[i], offsets[i + 1])``."""
    weights = np.ones(num_shards)
    for shard_id, weight in shards_df.groupBy("shard").sum("weight").collect():
        weights[shard_id] += weight
    salts_per_shard = weights / weights.sum() * num_salts
    return sizes_to_offsets(np.ceil(salts_per_shard).astype(np.int64))


def _compute_head_threshold(
    counts_df: DataFrame, head_grams: int
) -> tuple[int, int | None]:
    """Return the number of n-grams and a power-of-two minimum count for the broadcast head.

    The threshold is the lowest that selects at most ``head_grams`` n-grams, or None for no head.
    """
    total, threshold = 0, None
    histogram = counts_df.groupBy(length(F.bin("count"))).agg(count("*")).collect()
    for bit_length, num_ngrams in sorted(histogram, reverse=True):
        total += num_ngrams
        if total <= head_grams:
            threshold = 1 << bit_length - 1
    return total, threshold


def _compute_head_scores(
    shards_df: DataFrame, build_scorer: Callable[..., Scorer], min_count: int | None
) -> list[np.ndarray]:
    """Return the n-grams seen at least ``min_count`` times and their scores, most frequent last.

    Returns an empty list if ``min_count`` is None.
    """

    def score_frequent_ngrams(shard: pa.Table) -> pa.Table:
        count_table = concat_ngram_counts([*map(unpack, shard["packet"].to_pylist())])
        ngrams, counts = (column[count_table[1] >= min_count] for column in count_table)
        log10_probs, _ = build_scorer(*count_table)(ngrams)
        return pa.table(
            {"gram": ngrams, "units": _to_fixed_point(log10_probs), "count": counts}
        )

    if min_count is None:
        return []
    ddl = "gram bigint, units bigint, count bigint"
    head_table = (
        shards_df.groupBy("shard")
        .applyInArrow(score_frequent_ngrams, ddl)
        .toArrow()
        .sort_by("count")
    )
    return [head_table["gram"].to_numpy(), head_table["units"].to_numpy()]


def _decode_ngrams(deltas: np.ndarray, *rest: np.ndarray) -> np.ndarray:
    first = np.cumsum(deltas, dtype=deltas.dtype)
    return np.column_stack([first, *rest]) if rest else first


def _serialize_by_shard(
    ngrams: Ragged,
    head_cache: _ScoreCache | None,
    get_shard_ids: Callable[[np.ndarray], np.ndarray],
) -> Iterator[tuple[int, bytes]]:
    """Yield each shard ID and a packet of its text indices and dictionary-encoded n-grams."""
    known_counts = np.zeros(len(ngrams), np.int64)
    score_sums = (
        -_to_fixed_point(ngrams.costs)
        if isinstance(ngrams, PenalizedSequences)
        else np.zeros_like(known_counts)
    )
    if head_cache:
        scores, miss_indices = head_cache.find(ngrams.values)
        uncached = Ragged(
            ngrams.values[miss_indices], np.searchsorted(miss_indices, ngrams.bounds)
        )
        known_counts = ngrams.sizes() - uncached.sizes()
        score_sums += np.add.reduceat(scores, ngrams.bounds[:-1])
        ngrams = uncached
    row_deltas = np.diff(np.arange(len(ngrams)), prepend=0)
    yield _HEAD_SHARD_ID, pack_arrays(
        row_deltas, known_counts, known_counts, score_sums
    )
    row_indices = ngrams.owners()
    for shard_id, indices in group_indices_by_key(get_shard_ids(ngrams.values)):
        codes, unique_ngrams = factorize_ngrams(ngrams.values.take(indices, axis=0))
        run_offsets = find_run_offsets(row_indices[indices])
        row_deltas = np.diff(row_indices[indices[run_offsets[:-1]]], prepend=0)
        yield shard_id, serialize_ngrams(
            unique_ngrams, codes.astype(np.int32), row_deltas, np.diff(run_offsets)
        )


def _build_request_batch(
    block_id: int,
    keys: pa.Array,
    shard_packets: Iterator[tuple[int, bytes]],
    lanes: np.ndarray,
) -> pa.RecordBatch:
    """Build one request row per packet. Only the first (head) row contains the block's keys."""
    shard_ids, packets = map(list, zip(*shard_packets))
    offsets = pa.array([0, *[len(keys)] * len(shard_ids)], pa.int32())
    return pa.record_batch(
        {
            "lane": pa.array(lanes[shard_ids], pa.int32()),
            "shard": pa.array(shard_ids, pa.int32()),
            "block": pa.array([block_id] * len(shard_ids), pa.int64()),
            "keys": pa.ListArray.from_arrays(offsets, keys),
            "packet": packets,
        }
    )


def _serve_shard_requests(
    rows: Iterator[pa.RecordBatch], build_scorer: Callable[..., Scorer]
) -> Iterator[pa.RecordBatch]:
    """Yield a response for each request to one shard. The shard's count rows must come first."""
    count_packets, scorer = [], None
    for row in rows:
        packet = row["packet"][0].as_py()
        if not row["block"][0].is_valid:
            count_packets.append(packet)
            continue
        scorer = scorer or build_scorer(
            *concat_ngram_counts([*map(unpack, count_packets)])
        )
        response = pack_arrays(*_score_request(scorer, unpack(packet)))
        yield pa.record_batch(
            {"block": row["block"], "keys": row["keys"], "packet": [response]}
        )


def _score_request(scorer: Scorer, request: list[np.ndarray]) -> list[np.ndarray]:
    """Score a request, returning delta-encoded text indices within the block and per-text sums."""
    *columns, codes, row_deltas, sizes = request
    log10_probs, counts = scorer(_decode_ngrams(*columns))
    starts = sizes_to_offsets(sizes)[:-1]
    known_counts = np.add.reduceat((counts > 0)[codes], starts, dtype=np.int64)
    return [
        row_deltas,
        sizes,
        known_counts,
        np.add.reduceat(_to_fixed_point(log10_probs)[codes], starts),
    ]


def _to_fixed_point(log10_probs: np.ndarray) -> np.ndarray:
    return np.rint(log10_probs * _FIXED_POINT_SCALE).astype(np.int64)


def _aggregate_responses(responses_df: DataFrame) -> DataFrame:
    def aggregate_block(block: pa.Table) -> pa.Table:
        keys = block["keys"].combine_chunks().flatten()
        totals = np.zeros((len(_SUM_COLUMNS), len(keys)), np.int64)
        for packet in block["packet"]:
            row_deltas, *sums = unpack(packet.as_py())
            totals[:, np.cumsum(row_deltas)] += sums
        return pa.table([keys, *totals], ["key", *_SUM_COLUMNS])

    # Duplicate input rows produce identical totals, so deduplicate them.
    totals_df = (
        responses_df.groupBy("block")
        .applyInArrow(aggregate_block, _TOTALS_SCHEMA)
        .distinct()
    )
    return totals_df.withColumn("log10_prob", col("units") / _FIXED_POINT_SCALE).drop(
        "units"
    )
