"""Perplexity-based document quality filtering.

A Kneser-Ney model is trained on trusted documents, and each document is scored by its perplexity.
Every word in the training data has its own token. An out-of-vocabulary (OOV) word backs off to its
word shape, with an additional penalty for its spelling given that shape. A plain model would give
repetitive text a low perplexity, so a word that repeats the previous word, or ends a frequently
repeated phrase, is also penalized by the cost of a uniform draw from the vocabulary.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    percentile,
    struct,
    when,
    xxhash64,
)

from karmalens.llm.blocks import (
    NON_SPACE,
    Ragged,
    find_sorted_indices,
    positions_within_runs,
    find_run_offsets,
    mix64,
    hash_spans,
    hash_words,
    find_word_spans,
)
from karmalens.llm.frames import row_key, split_by_bloom_filter, stored
from karmalens.llm.gram_counts import (
    GRAMS_PER_SHARD,
    PenalizedSequences,
    NgramExtractor,
    WideCountModel,
    count_ngrams,
    score,
)
from karmalens.llm.kneser_ney import (
    EOS_TOKEN,
    FIRST_TOKEN,
    DEFAULT_ORDER,
    train_kneser_ney,
)
from karmalens.llm.spelling import (
    NUM_SHAPES,
    SpellingModel,
    spelling_ngrams,
    word_shapes,
)

MAX_TRAINING_DOCS = 200_000
QUANTILE = 0.95
MARGIN = 3.0

_HOLDOUT_MODULUS = 5
_MIN_HOLDOUT_DOCS = 10
# Negative log10 probability of a word that occurs once in 10,000 words.
_COST_ALLOWANCE = 4
# Word trigrams are larger than their source text, so shuffle only a subset in each pass.
_SCORING_PASSES = 4

_PHRASE_WORDS = 4
_FIRST_SHAPE_TOKEN = FIRST_TOKEN
_FIRST_WORD_TOKEN = _FIRST_SHAPE_TOKEN + NUM_SHAPES


def select_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the distinct document IDs labelled as good quality and not labelled as toxic."""
    is_trusted = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    return labels.where(is_trusted).select("doc_id").dropna().distinct()


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = QUANTILE,
    margin: float = MARGIN,
    max_training_docs: int = MAX_TRAINING_DOCS,
    shard_grams: int = GRAMS_PER_SHARD,
) -> DataFrame:
    """Score each document by perplexity and flag whether it passes the quality threshold.

    One fifth of the texts whose ``doc_id`` is in ``trusted_ids`` is held out. The model is trained
    on the rest, restricted to a hash-based sample of at most ``max_training_docs`` IDs. Each
    language's threshold is ``margin`` times the ``quantile`` of the perplexities of all its holdout
    documents, so the rejection rate is not fixed. A null language is treated as its own group. The
    threshold check discounts the cost of one very unlikely word per document, to avoid rejecting
    documents that are too short to score reliably.

    A language with fewer than ten holdout documents falls back to the global threshold across all
    languages. If the holdout set is empty, the threshold is null and only documents without words
    are rejected; those are rejected regardless of the threshold. Rows with a null ID are scored but
    never treated as trusted.

    Returns one row per input row, with columns ``doc_id``, ``lang``, ``n_words``, ``perplexity``,
    ``threshold``, ``kept`` and ``key``.
    """
    sampled_ids = trusted_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_training_docs
    )
    sampled_docs = docs.join(
        broadcast(stored(sampled_ids, "training-ids")), "doc_id", "left_semi"
    )
    model = train_style_model(sampled_docs.where(~_is_held_out(row_key(docs))))
    scores = score(docs, model, shard_grams, turns=_SCORING_PASSES)
    scored_docs = docs.select("doc_id", "lang", row_key(docs).alias("key")).join(
        scores, "key"
    )
    scored_docs = stored(
        scored_docs.withColumn("cost", -col("log10_prob") / col("n_grams")),
        "perplexities",
    )

    holdout_docs = scored_docs.where(_is_held_out(col("key"))).join(
        trusted_ids, "doc_id", "left_semi"
    )
    # Rounding leaves a few thousand distinct values, which bounds the exact percentile's aggregation state.
    threshold_agg = margin * F.pow(10, percentile(F.round("cost", 3), quantile))
    global_threshold = holdout_docs.agg(threshold_agg).first()[0]
    lang_thresholds = holdout_docs.groupBy(col("lang").alias("limit_lang")).agg(
        when(count("*") >= _MIN_HOLDOUT_DOCS, threshold_agg).alias("limit")
    )
    with_thresholds = scored_docs.join(
        stored(lang_thresholds, "limits"), expr("lang <=> limit_lang"), "left"
    )
    threshold = coalesce("limit", lit(global_threshold))
    adjusted_perplexity = F.pow(10, col("cost") - _COST_ALLOWANCE / col("n_grams"))
    passes_filter = (col("n_grams") > 1) & coalesce(
        adjusted_perplexity <= threshold, lit(True)
    )
    return with_thresholds.select(
        "doc_id",
        "lang",
        (col("n_grams") - 1).alias("n_words"),
        F.pow(10, "cost").alias("perplexity"),
        threshold.alias("threshold"),
        passes_filter.alias("kept"),
        "key",
    )


def filter_by_quality(docs: DataFrame, quality_scores: DataFrame) -> DataFrame:
    """Drop the rows rejected by ``score_quality`` and return the rest unchanged."""
    rejected_keys = quality_scores.where(~col("kept")).select(
        struct("key", "lang").alias("which")
    )
    rejected_keys = stored(rejected_keys.distinct(), "rejected")
    join_key = struct(row_key(docs).alias("key"), docs["lang"].alias("lang"))
    keyed_docs = docs.select(join_key.alias("which"), struct("*").alias("row"))
    candidates, unmatched = split_by_bloom_filter(
        keyed_docs, col("which"), rejected_keys
    )
    return unmatched.union(candidates.join(rejected_keys, "which", "left_anti")).select(
        "row.*"
    )


def train_style_model(docs: DataFrame, order: int = DEFAULT_ORDER) -> WideCountModel:
    """Train a Kneser-Ney model on all words in ``docs``, with word shape and spelling backoff.

    The n-grams stay in a sharded table. The vocabulary's word hashes and ranks are broadcast.
    """
    sc = docs.sparkSession.sparkContext
    vocabulary = sc.broadcast(
        _Vocabulary(*_collect_ngram_counts(docs, _signed_word_hashes))
    )

    def extract_rare_spelling_ngrams(block: Ragged) -> Ragged:
        starts, ends = find_word_spans(block, NON_SPACE)
        ranks = vocabulary.value.ranks(hash_spans(block.values, starts.values, ends))
        is_rare = ranks >= vocabulary.value.first_rare
        return spelling_ngrams(block.values, starts.values[is_rare], ends[is_rare])

    spelling_model = sc.broadcast(
        SpellingModel(*_collect_ngram_counts(docs, extract_rare_spelling_ngrams))
    )

    def tokenize(block: Ragged) -> Ragged:
        return _tokenize_with_backoff(block, vocabulary.value, spelling_model.value)

    base_counts = np.zeros(_FIRST_WORD_TOKEN + vocabulary.value.size)
    base_counts[EOS_TOKEN:_FIRST_WORD_TOKEN] = 1
    base_counts[
        _FIRST_SHAPE_TOKEN:_FIRST_WORD_TOKEN
    ] += spelling_model.value.shape_counts
    return train_kneser_ney(
        docs, tokenize, len(base_counts), order, base_counts / base_counts.sum()
    )


class _Vocabulary:
    """Word hashes ranked by frequency. The less frequent half serves as a proxy for OOV words."""

    def __init__(self, words: np.ndarray, counts: np.ndarray) -> None:
        hash_order = np.argsort(words.view(np.uint64))
        self.size = len(words)
        self.first_rare = (
            np.count_nonzero(counts > np.median(counts)) if self.size else 0
        )
        self._hashes = words.view(np.uint64)[hash_order]
        self._ranks = np.empty(self.size, np.int32)
        self._ranks[np.argsort(-counts[hash_order], kind="stable")] = np.arange(
            self.size
        )
        self._ranks = np.append(self._ranks, np.int32(-1))

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's zero-based frequency rank, or -1 if it is out of vocabulary."""
        codes, unique_hashes = pd.factorize(hashes, sort=True)
        return self._ranks[find_sorted_indices(self._hashes, unique_hashes)][codes]


def _collect_ngram_counts(
    docs: DataFrame, extract_ngrams: NgramExtractor
) -> list[np.ndarray]:
    counts = stored(count_ngrams(docs, extract_ngrams), "counts").toArrow()
    return [column.to_numpy() for column in counts.columns]


def _is_held_out(key: Column) -> Column:
    """Check holdout membership by text content, so duplicates cannot leak into the training set."""
    return key["variant"] % _HOLDOUT_MODULUS == 0


def _signed_word_hashes(block: Ragged) -> Ragged:
    hashes = hash_words(block)
    return Ragged(hashes.values.view(np.int64), hashes.bounds)


def _tokenize_with_backoff(
    block: Ragged, vocabulary: _Vocabulary, spelling_model: SpellingModel
) -> PenalizedSequences:
    starts, ends = find_word_spans(block, NON_SPACE)
    hashes = hash_spans(block.values, starts.values, ends)
    doc_indices = starts.owners()
    ranks = vocabulary.ranks(hashes)
    oov_indices = np.flatnonzero(ranks < 0)
    oov_spans = block.values, starts.values[oov_indices], ends[oov_indices]

    tokens = _FIRST_WORD_TOKEN + ranks
    tokens[oov_indices] = _FIRST_SHAPE_TOKEN + word_shapes(*oov_spans)

    is_repeat = (
        positions_within_runs(find_run_offsets(hashes, doc_indices)) > 0
    ) | _ends_repeated_phrase(hashes, doc_indices)
    penalties = is_repeat * math.log10(_FIRST_WORD_TOKEN + vocabulary.size)
    penalties[oov_indices] += spelling_model.costs(spelling_ngrams(*oov_spans))
    return PenalizedSequences(
        tokens, starts.bounds, np.bincount(doc_indices, penalties, len(starts))
    )


def _ends_repeated_phrase(hashes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of words that end a phrase already seen at least twice in the same document."""
    phrase_ends = np.flatnonzero(
        positions_within_runs(find_run_offsets(doc_indices)) >= _PHRASE_WORDS - 1
    )
    phrase_hashes = doc_indices[phrase_ends].astype(np.uint64)
    for offset in range(_PHRASE_WORDS):
        phrase_hashes = mix64(phrase_hashes) + hashes[phrase_ends - offset]
    sorted_hashes = np.sort(phrase_hashes)
    is_frequent = (
        pd.Series(phrase_hashes)
        .isin(sorted_hashes[2:][sorted_hashes[2:] == sorted_hashes[:-2]])
        .to_numpy()
    )
    prior_occurrences = (
        pd.Series(phrase_ends[is_frequent])
        .groupby(phrase_hashes[is_frequent])
        .cumcount()
        .to_numpy()
    )
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[phrase_ends[is_frequent]] = prior_occurrences >= 2
    return is_repeat
