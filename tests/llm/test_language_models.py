"""Test the count-based language models against dictionary-based reference implementations."""

import math
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from karmalens.llm.blocks import Ragged
from karmalens.llm.gram_counts import score
from karmalens.llm.kneser_ney import EOS_TOKEN, FIRST_TOKEN, BOS_TOKEN, train_kneser_ney
from karmalens.llm.ppm import train_ppm
from karmalens.llm.unigram import train_unigram
from tests.llm.support import documents, generate_text

TRAINING_TEXTS = [
    *(generate_text(seed, 150) for seed in range(12)),
    "",
    None,
    "a\0b",
    generate_text(0, 150),
]
SCORING_ROWS = [
    *enumerate(
        [generate_text(1, 150), generate_text(50, 400), "Unseen ✓ QZ\0", "", None, "a"]
    )
]
SCORING_ROWS += [(None, "no id"), (1, "same id"), (1, "same id")]


def assert_scores(scores, log10_prob):
    actual = sorted((str(row.key.doc_id), row.log10_prob) for row in scores.collect())
    expected = sorted(
        (str(i), log10_prob((text or "").encode())) for i, text in set(SCORING_ROWS)
    )
    assert actual == [
        (doc_id, pytest.approx(value, abs=1e-6)) for doc_id, value in expected
    ]


def training_bytes():
    return [(text or "").encode() for text in TRAINING_TEXTS]


def padded_ngrams(symbols, n, bos, eos):
    padded = [*[bos] * (n - 1), *symbols, eos]
    return [*zip(*(padded[offset:] for offset in range(n)))]


@pytest.mark.parametrize(
    ("order", "shard_grams"), [(0, 10**6), (4, 10**6), (4, 500), (6, 2000)]
)
def test_ppm_matches_reference_when_broadcast_or_sharded(spark, order, shard_grams):
    trie = defaultdict(Counter)
    for text in training_bytes():
        for ngram in padded_ngrams(text, order + 1, "start", "end"):
            for offset in range(order + 1):
                trie[ngram[offset:-1]][ngram[-1]] += 1

    def probability(ngram):
        escape_prob, excluded = 1.0, set()
        for offset in range(order + 1):
            candidates = {
                s: n for s, n in trie[ngram[offset:-1]].items() if s not in excluded
            }
            denominator = sum(candidates.values()) + len(candidates)
            if ngram[-1] in candidates:
                return escape_prob * candidates[ngram[-1]] / denominator
            escape_prob *= len(candidates) / denominator if candidates else 1
            excluded |= candidates.keys()
        return escape_prob / (257 - len(excluded))

    context = tuple(b"of the")[6 - order :]
    assert sum(
        probability((*context, s)) for s in [*range(256), "end"]
    ) == pytest.approx(1)
    model = train_ppm(documents(spark, TRAINING_TEXTS), order)
    assert_scores(
        score(
            documents(spark, SCORING_ROWS), model, shard_grams, head_grams=shard_grams
        ),
        lambda text: sum(
            math.log10(probability(ngram))
            for ngram in padded_ngrams(text, order + 1, "start", "end")
        ),
    )


@pytest.mark.parametrize("shard_grams", [10**6, 50])
def test_unigram_matches_reference(spark, shard_grams):
    def tokenize(text):
        return [*text.lower().split(), None]

    counts = Counter(token for text in training_bytes() for token in tokenize(text))
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    model, total = train_unigram(documents(spark, TRAINING_TEXTS))
    assert total == counts.total()
    assert_scores(
        score(
            documents(spark, SCORING_ROWS), model, shard_grams, head_grams=shard_grams
        ),
        lambda text: sum(
            math.log10((counts[token] + 0.1) / denominator) for token in tokenize(text)
        ),
    )


@pytest.mark.parametrize("order", [2, 3, 5])
def test_kneser_ney_matches_published_recursion(spark, order):
    def tokenize(block):
        return Ragged(block.values.astype(np.int64) + FIRST_TOKEN, block.bounds)

    def extract_ngrams(text):
        return padded_ngrams(
            [byte + FIRST_TOKEN for byte in text], order, BOS_TOKEN, EOS_TOKEN
        )

    counts_by_order = {
        order: Counter(
            ngram for text in training_bytes() for ngram in extract_ngrams(text)
        )
    }
    for size in range(order - 1, 0, -1):
        counts_by_order[size] = Counter()
        for ngram, count in counts_by_order[size + 1].items():
            counts_by_order[size][ngram[1:]] += count if ngram[1] == BOS_TOKEN else 1
    discounts = {}
    counts_by_context = defaultdict(dict)
    for size, counts in counts_by_order.items():
        n, discounts[size] = Counter(counts.values()), [0, 0.5, 1, 1.5]
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            discounts[size] = [0, *estimates] if min(estimates) > 0 else discounts[size]
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    def probability(ngram):
        if not ngram:
            return 1 / 257
        if not (next_counts := counts_by_context[ngram[:-1]]):
            return probability(ngram[1:])
        count = next_counts.get(ngram[-1], 0)
        discount = discounts[len(ngram)]
        backoff_mass = sum(
            discount[min(next_count, 3)] for next_count in next_counts.values()
        )
        discounted_count = count - discount[min(count, 3)]
        return (discounted_count + backoff_mass * probability(ngram[1:])) / sum(
            next_counts.values()
        )

    context = extract_ngrams(b"of the")[-1][:-1]
    assert sum(
        probability((*context, token)) for token in range(EOS_TOKEN, 259)
    ) == pytest.approx(1)
    model = train_kneser_ney(
        documents(spark, TRAINING_TEXTS), tokenize, 256 + FIRST_TOKEN, order
    )
    assert_scores(
        score(documents(spark, SCORING_ROWS), model, shard_grams=200, head_grams=0),
        lambda text: sum(
            math.log10(probability(ngram)) for ngram in extract_ngrams(text)
        ),
    )


def test_kneser_ney_distinguishes_ngrams_too_wide_to_pack_into_64_bits(spark):
    def tokenize(block):
        return Ragged(
            (block.values.astype(np.int64) % 4 << 21) + FIRST_TOKEN, block.bounds
        )

    model = train_kneser_ney(
        documents(spark, ["012"]), tokenize, (2 << 21) + FIRST_TOKEN + 1
    )
    scores = score(documents(spark, ["012", "210", "010"]), model).orderBy("key")
    assert [row.n_known for row in scores.collect()] == [4, 0, 2]


def test_large_shard_scorer_has_bounded_memory_and_matches_small_shards(spark):
    def tokenize(block):
        return Ragged(block.values.astype(np.int64) + FIRST_TOKEN, block.bounds)

    model = train_kneser_ney(documents(spark, TRAINING_TEXTS), tokenize, 1000)
    rng = np.random.default_rng(1)
    samples = rng.integers(BOS_TOKEN, 1000, (1_000_000, 3), np.int32)
    samples[::7, 0] = BOS_TOKEN
    ngrams = rng.permutation(np.unique(samples[5000:], axis=0))
    counts = rng.geometric(0.02, len(ngrams))
    tracemalloc.start()
    try:
        scorer = model.scorer_of(ngrams, counts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 55 * len(ngrams)

    queries = samples[:10_000]
    actual = np.column_stack(scorer(queries))
    for shard in range(20):
        shard_mask = ngrams[:, 0] % 20 == shard
        query_mask = queries[:, 0] % 20 == shard
        expected = model.scorer_of(ngrams[shard_mask], counts[shard_mask])(
            queries[query_mask]
        )
        assert np.array_equal(actual[query_mask], np.column_stack(expected))


def test_sharding_does_not_increase_rows_per_document(spark, arrow_steps):
    model, _ = train_unigram(documents(spark, TRAINING_TEXTS))
    docs = documents(spark, [generate_text(seed, 40) for seed in range(1000)]).coalesce(
        4
    )
    sharded = score(docs, model, shard_grams=40, head_grams=0).orderBy("key").collect()
    assert max(step.count() for step in arrow_steps[-2:]) < len(sharded) == 1000
    assert sharded == score(docs, model).orderBy("key").collect()


def test_task_requests_are_independent_of_row_order(spark, arrow_steps):
    model, _ = train_unigram(documents(spark, TRAINING_TEXTS))
    requests = []
    for rows in (SCORING_ROWS, SCORING_ROWS[::-1]):
        score(documents(spark, rows).coalesce(1), model, shard_grams=200, head_grams=0)
        requests.append(arrow_steps[-2].collect())
    assert requests[0] == requests[1]


def test_untrained_ppm_model_is_uniform(spark):
    scores = score(documents(spark, SCORING_ROWS), train_ppm(documents(spark, [])))
    assert_scores(scores, lambda text: -(len(text) + 1) * math.log10(257))
