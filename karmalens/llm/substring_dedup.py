"""Exact substring deduplication across documents, using partitioned suffix arrays.

Texts are split into segments (``segments``), which are hash-partitioned into buckets of bounded
size so that identical windows are co-located. Each bucket sorts its suffixes (``suffix_sort``) and
emits the duplicate spans.

Segments are shuffled in compressed packets. To keep packets large regardless of the bucket count,
the shuffle runs in several levels of bounded fan-out. Exact duplicate segments are resolved and
dropped before each level, so even a passage shared by a third of all documents causes no skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    length,
    lit,
    octet_length,
    pmod,
    shiftleft,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from karmalens.llm.blocks import group_indices_by_key, iter_text_blocks
from karmalens.llm.frames import row_key, stored, text_bytes
from karmalens.llm.packets import pack_arrays, unpack
from karmalens.llm.segments import Segments, Spans, WindowMatcher
from karmalens.session import get_shuffle_partitions

MIN_BYTES = 50
BUCKET_BYTES = 2 << 20
FAN_OUT = 512

_MAX_WINDOW = 8192
_GROUP_BYTES = 12 << 20
_SAMPLE_ONE_IN = 128
_MAX_HOT_ANCHORS = 4_000_000

_PACKET_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "lane": pa.int32(), "packet": pa.binary()}
)
_SPAN_SCHEMA = pa.schema(dict.fromkeys(Spans._fields, pa.int64()))
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)

# A bucket ID and a batch of its segments. Negative IDs carry already resolved spans instead.
BucketPayload = tuple[int, Segments | Spans]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove all substrings of at least ``min_bytes`` that also occur under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes for each
    row. Removal may split a UTF-8 character. Substrings are matched against the original input and
    never cross document boundaries. Rows with the same ID are not deduplicated against each other,
    and rows with a null ID are excluded from matching. Null text is treated as empty.

    Each bucket holds the segments for ``bucket_bytes`` of text. Neither ``bucket_bytes`` nor
    ``fan_out`` affects the result.
    """
    if not 1 <= min_bytes <= _MAX_WINDOW or fan_out < 2:
        raise ValueError(
            f"min_bytes must be 1 to {_MAX_WINDOW}, and fan_out at least 2"
        )
    doc_stats = docs.groupBy("doc_id").agg(
        count("*").alias("rows"), F.sum(octet_length("text")).alias("bytes")
    )
    max_rows_per_id, total_bytes = doc_stats.agg(F.max("rows"), F.sum("bytes")).first()
    texts = docs.select(row_key(docs).alias("key"), text_bytes(docs)).select(
        "key.*", "text"
    )
    if max_rows_per_id == 1:
        # Unique IDs need no variant, and a constant compresses away in the packets.
        distinct_texts = texts = texts.withColumn("variant", lit(0).cast("bigint"))
    else:
        distinct_texts = texts.dropDuplicates(["doc_id", "variant"])

    windows = WindowMatcher(min_bytes)
    n_buckets = math.ceil((total_bytes or 0) / bucket_bytes)
    spans = _find_duplicate_spans(
        distinct_texts.dropna(), windows, n_buckets, bucket_bytes, fan_out
    )
    packed_span = shiftleft("start", 32) + col("end")
    spans_by_doc = spans.groupBy("doc_id", "variant").agg(
        collect_list(packed_span).alias("found")
    )
    joined = texts.join(stored(spans_by_doc, "spans"), ["doc_id", "variant"], "left")
    n_bytes = length("text").cast("bigint").alias("n_bytes")
    removal_result = _remove_spans(col("text"), col("found"), windows).alias("cut")
    return joined.select("doc_id", n_bytes, removal_result).select(
        "doc_id", "n_bytes", "cut.*"
    )


def _find_duplicate_spans(
    texts: DataFrame,
    windows: WindowMatcher,
    n_buckets: int,
    bucket_bytes: int,
    fan_out: int,
) -> DataFrame:
    spark = texts.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    hot_anchors = (
        _estimate_hot_anchors(texts, windows, bucket_bytes)
        if n_buckets > 1
        else np.zeros(0, np.uint64)
    )
    n_buckets = max(n_buckets, n_partitions, 2)
    n_levels = math.ceil(math.log(n_buckets, fan_out))
    level_fan_out = math.ceil(n_buckets ** (1 / n_levels))

    # The duplicates a task resolves depend on its input order, so sort for deterministic retries.
    sorted_df = texts.sortWithinPartitions("doc_id", "variant")
    read = partial(
        _segment_texts,
        windows=windows,
        hot_routes=spark.sparkContext.broadcast(hot_anchors),
    )
    for level in range(1, n_levels + 1):
        lanes = math.ceil(n_partitions / level_fan_out**level)
        partition_fn = partial(
            _partition_segments,
            read=read,
            windows=windows,
            n_buckets=level_fan_out**level,
            lanes=lanes,
        )
        packets = sorted_df.mapInArrow(partition_fn, from_arrow_schema(_PACKET_SCHEMA))
        partition_id = pmod(col("bucket") * lanes + col("lane"), n_partitions).cast(
            "int"
        )
        sorted_df = packets.repartitionById(n_partitions, partition_id)
        sorted_df = sorted_df.sortWithinPartitions("bucket", xxhash64("packet"))
        read = partial(_deserialize_packets, windows=windows)
    return sorted_df.mapInArrow(
        partial(_search_buckets, windows=windows), from_arrow_schema(_SPAN_SCHEMA)
    )


def _estimate_hot_anchors(
    texts: DataFrame, windows: WindowMatcher, bucket_bytes: int
) -> np.ndarray:
    """Estimate from a sample which anchors would each fill more than half a bucket.

    The estimate only affects how windows are partitioned, never whether they are compared.
    """
    empty_hot_routes = texts.sparkSession.sparkContext.broadcast(np.zeros(0, np.uint64))

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, segments in _segment_texts(batches, windows, empty_hot_routes):
            window_counts = segments.size.astype(np.int64) - windows.length + 1
            yield pa.record_batch(
                {"route": windows.routes(segments).view(np.int64), "n": window_counts}
            )

    sample = texts.where(xxhash64("doc_id", "variant") % _SAMPLE_ONE_IN == 0)
    anchor_loads = (
        sample.mapInArrow(count_windows, "route bigint, n bigint")
        .groupBy("route")
        .agg((F.sum("n") * _SAMPLE_ONE_IN).alias("load"))
    )
    hot_anchors = anchor_loads.where(col("load") > bucket_bytes // 2).orderBy(
        desc("load"), "route"
    )
    return np.sort(
        hot_anchors.limit(_MAX_HOT_ANCHORS)
        .toArrow()["route"]
        .to_numpy()
        .view(np.uint64)
    )


def _segment_texts(
    batches: Iterator[pa.RecordBatch], windows: WindowMatcher, hot_routes: Broadcast
) -> Iterator[BucketPayload]:
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        variants = batch["variant"].to_numpy()
        for rows, block in iter_text_blocks(batch["text"]):
            for segments in windows.cut(
                block, doc_ids[rows], variants[rows], hot_routes.value
            ):
                yield 0, segments


def _deserialize_packets(
    batches: Iterator[pa.RecordBatch], windows: WindowMatcher
) -> Iterator[BucketPayload]:
    for batch in batches:
        for bucket, packet in zip(batch["bucket"].to_pylist(), batch["packet"]):
            content = packet.as_py()
            yield bucket, (
                Spans(*unpack(content)) if bucket < 0 else windows.unpacked(content)
            )


def _partition_segments(
    batches: Iterator[pa.RecordBatch],
    read: Callable[[Iterator[pa.RecordBatch]], Iterator[BucketPayload]],
    windows: WindowMatcher,
    n_buckets: int,
    lanes: int,
) -> Iterator[pa.RecordBatch]:
    """Resolve exact duplicate segments and partition the rest into the next level's buckets."""
    partition_id = TaskContext.get().partitionId()

    def to_record_batch(packets: dict[int, bytes]) -> pa.RecordBatch:
        columns = [
            [*packets],
            [partition_id % lanes] * len(packets),
            [*packets.values()],
        ]
        return pa.record_batch(columns, _PACKET_SCHEMA)

    for bucket, group in groupby(read(batches), itemgetter(0)):
        payloads = map(itemgetter(1), group)
        if bucket < 0:
            yield from (
                to_record_batch({bucket: pack_arrays(*spans)}) for spans in payloads
            )
            continue
        for segments in _batch_segments(payloads):
            remaining, spans = windows.settle_copies(segments)
            rows_by_bucket = group_indices_by_key(
                windows.routes(remaining) % np.uint64(n_buckets)
            )
            packets = {
                target: windows.packed(remaining.take(rows))
                for target, rows in rows_by_bucket
            }
            yield to_record_batch({-1 - partition_id: pack_arrays(*spans), **packets})


def _search_buckets(
    batches: Iterator[pa.RecordBatch], windows: WindowMatcher
) -> Iterator[pa.RecordBatch]:
    for bucket, group in groupby(_deserialize_packets(batches, windows), itemgetter(0)):
        payloads = map(itemgetter(1), group)
        for spans in payloads if bucket < 0 else _search_bucket(payloads, windows):
            yield pa.record_batch(
                [column.astype(np.int64) for column in spans], _SPAN_SCHEMA
            )


def _search_bucket(
    bucket: Iterable[Segments], windows: WindowMatcher
) -> Iterator[Spans]:
    buffer = []
    for segments in _batch_segments(bucket):
        remaining, spans = windows.settle_copies(Segments.joined([*buffer, segments]))
        buffer = [remaining]
        yield spans
    for remaining in buffer:
        yield from windows.repeated(remaining)


def _batch_segments(chunks: Iterable[Segments]) -> Iterator[Segments]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.text.nbytes
        if buffered_bytes >= _GROUP_BYTES:
            yield Segments.joined(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield Segments.joined(buffer)


def _remove_spans(text: Column, packed_spans: Column, windows: WindowMatcher) -> Column:
    """Merge and remove a text's spans, each packed into one integer as ``(start << 32) + end``."""

    def remove_from_text(
        content: bytes, packed: pa.ListScalar
    ) -> tuple[list[tuple[int, int]], bytes]:
        if not packed.is_valid:
            return [], content
        starts, ends = np.divmod(np.sort(packed.values.to_numpy()), 1 << 32)
        if not (non_empty := ends > starts).any():
            return [], content
        if not non_empty.all():
            starts = windows.echoed(content, starts[non_empty], ends[non_empty])
            ends = starts + windows.length
        ends = np.maximum.accumulate(ends)
        gaps = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, gaps)].tolist(),
            ends[np.append(gaps, True)].tolist(),
        )
        retained = (
            content[prev_end:next_start]
            for prev_end, next_start in zip([0, *ends], [*starts, None])
        )
        return [*zip(starts, ends)], b"".join(retained)

    @arrow_udf(from_arrow_type(_REMOVAL_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [*map(remove_from_text, texts.to_pylist(), spans)], _REMOVAL_RESULT_TYPE
        )

    return remove_spans_udf(text, packed_spans)
