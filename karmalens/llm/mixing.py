"""Weighted source mixing using hash-based sampling thresholds.

Each document gets a deterministic sample hash (the ``draw`` column). A source is repeated for as
many full epochs as its target allows, and documents whose hash is below a threshold are included
once more. The threshold comes from a histogram of word counts by source and hash prefix: only the
bucket in which the budget is exhausted is refined. Documents are never sorted, and the mix for a
smaller budget is always a subset of the mix for a larger one.

Weights, targets and thresholds are DataFrames, so sources can be as granular as web domains. As
long as those tables are small enough to broadcast, documents are not shuffled.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    get,
    greatest,
    least,
    lit,
    posexplode,
    regexp_count,
    rint,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from karmalens.llm.frames import stored, text_or_empty
from karmalens.operators.joins import lookup_join, lookup_join_wide
from karmalens.operators.unions import union_by_name
from karmalens.session import create_local_df

Weights = Mapping[str | None, float] | DataFrame

MAX_EPOCHS = 3

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 12
# Sum weights as decimals so that targets do not depend on summation order.
_WEIGHT_TYPE = "decimal(38, 18)"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row in a mix of ``share`` times the total word count.

    ``weights`` is a mapping, or a DataFrame of ``source`` and ``weight`` that is summed per source.
    Null is treated as a regular source. Sources with a missing or null weight are not sampled.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target`` and
    ``copies``. Documents are never split, so a source misses its target by at most half a document
    plus half a word. Null and empty texts have size 0. Rows with the same id and text have the same
    sample hash and are sampled together.
    """
    doc_sizes = _compute_doc_sizes(docs, seed)
    with_quotas = lookup_join(
        doc_sizes,
        "origin",
        _compute_source_quotas(doc_sizes, weights, share, max_epochs),
    )
    return with_quotas.select(
        "doc_id", "source", "size", "source_size", "target", _num_copies()
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Replicate rows according to ``plan_mix``, adding or replacing a 1-based ``epoch`` column."""
    quotas = _compute_source_quotas(
        _compute_doc_sizes(docs, seed), weights, share, max_epochs
    )
    rows = docs.select(
        struct("*").alias("row"), _source_join_key(), _sample_hash(docs, seed)
    )
    with_quotas = lookup_join_wide(rows, "origin", quotas)
    copy_indices = posexplode(array_repeat(lit(0), _num_copies())).alias(
        "earlier", "unused"
    )
    row_with_epoch = col("row").withField("epoch", col("earlier") + 1).alias("row")
    return (
        with_quotas.select("row", copy_indices).select(row_with_epoch).select("row.*")
    )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``.

    Sources are ordered by code point, nulls last. They are numbered within range partitions, so
    only one count per partition is collected to the driver.
    """
    sort_order = asc_nulls_last("source")
    sources = docs.select("source").distinct().repartitionByRange(sort_order)
    sources = stored(sources.withColumn("range", spark_partition_id()), "sources")
    counts = dict(sorted(sources.groupBy("range").count().collect()))
    offset_rows = zip(counts, accumulate(counts.values(), initial=0))
    offsets = create_local_df(
        docs.sparkSession, offset_rows, "range int, earlier bigint"
    )
    rank = col("earlier") + row_number().over(
        Window.partitionBy("range").orderBy(sort_order)
    )
    weight = get(lit([*map(float, pattern)]), ((rank - 1) % len(pattern)).cast("int"))
    return sources.join(broadcast(offsets), "range").select(
        "source", weight.alias("weight")
    )


def compute_capped_targets(
    sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Compute ``source_size`` and ``target`` per ``source`` from rows of ``source`` and ``size``.

    A budget of ``share`` times the total word count is allocated by weight. Each target is capped
    at ``max_epochs`` times the source's size, and the excess is redistributed to the other sources.
    """
    if not isinstance(weights, DataFrame):
        weights = create_local_df(
            sizes.sparkSession, weights.items(), "source string, weight double"
        )
    decimal_weights = weights.select("source", col("weight").cast(_WEIGHT_TYPE))
    totals = (
        sizes.select("source", "size")
        .unionByName(decimal_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
    )
    sources = stored(totals.fillna(0), "source-sizes")
    cap = col("source_size") * max_epochs
    weight = col("weight")

    # Redistribute the remaining budget among uncapped sources until no more reach their cap.
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        min_weight, total_words, num_capped, capped_words, uncapped_weight = (
            sources.agg(
                F.min(weight),
                F.sum("source_size"),
                count_if(is_capped),
                F.sum(when(is_capped, cap).otherwise(0)),
                F.sum(when(~is_capped, weight)),
            ).first()
        )
        if min(min_weight or 0, share, max_epochs) < 0:
            raise ValueError("weights, share and max_epochs must not be negative")
        if num_capped == prev_num_capped or not uncapped_weight:
            target = least(cap, weight * words_per_weight).alias("target")
            return sources.select("source", "source_size", target)
        words_per_weight = max(
            words_per_weight,
            (share * total_words - capped_words) / float(uncapped_weight),
        )
        prev_num_capped = num_capped


def _source_join_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), "source"), lit("")).alias("origin")


def _sample_hash(docs: DataFrame, seed: int) -> Column:
    hashed = xxhash64(lit(seed), docs["doc_id"], text_or_empty(docs))
    return shiftrightunsigned(hashed, 64 - _SAMPLE_HASH_BITS).alias("draw")


def _num_copies() -> Column:
    return (col("epochs") + (col("draw") < col("threshold")).cast("int")).alias(
        "copies"
    )


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    size = (
        regexp_count(text_or_empty(docs), lit(_WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = stored(
        docs.select("doc_id", "source", size, _sample_hash(docs, seed)), "sizes"
    )
    return doc_sizes.select("*", _source_join_key())


def _compute_source_quotas(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target, full epoch count and partial-epoch sampling threshold."""
    target_words = rint("target").cast("bigint")
    epoch_words = greatest("source_size", lit(1))
    quotas = compute_capped_targets(doc_sizes, weights, share, max_epochs).select(
        _source_join_key(),
        "source_size",
        "target",
        call_function("div", target_words, epoch_words).cast("int").alias("epochs"),
        (target_words % epoch_words).alias("budget"),
    )
    thresholds = _compute_sampling_thresholds(
        doc_sizes, quotas.filter(col("budget") > 0).select("origin", "budget")
    )
    quotas = (
        quotas.drop("budget")
        .join(thresholds, "origin", "left")
        .fillna({"threshold": 0})
    )
    return stored(quotas, "quotas")


def _compute_sampling_thresholds(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's hash threshold whose sampled word count is closest to its budget."""
    has_single_hash = col("lowest") == col("highest")
    threshold = col("lowest") + (2 * col("left") >= col("words")).cast("int")
    unresolved = budgets.withColumn("open_bucket", lit(0))
    resolved = []
    for shift in reversed(range(0, _SAMPLE_HASH_BITS, _BUCKET_BITS)):
        boundaries = stored(
            _refine_boundary_buckets(doc_sizes, unresolved, shift), "boundaries"
        )
        resolved.append(
            boundaries.filter(has_single_hash).select(
                "origin", threshold.alias("threshold")
            )
        )
        unresolved = boundaries.filter(~has_single_hash).select(
            "origin", col("left").alias("budget"), col("bucket").alias("open_bucket")
        )
        if unresolved.isEmpty():
            break
    return union_by_name(*resolved)


def _refine_boundary_buckets(
    doc_sizes: DataFrame, unresolved: DataFrame, shift: int
) -> DataFrame:
    """Split each unresolved bucket and return the sub-bucket in which its budget is exhausted."""
    histogram = (
        lookup_join(doc_sizes, "origin", unresolved)
        .filter(shiftright("draw", shift + _BUCKET_BITS) == col("open_bucket"))
        .groupBy("origin", "budget", shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("origin").orderBy("bucket")
    ) - col("words")
    histogram = histogram.withColumn("left", col("budget") - preceding_words)
    return histogram.filter((col("left") >= 0) & (col("left") < col("words")))
