"""A smoothed unigram model, used as the baseline for evaluating other language models."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from karmalens.llm.blocks import Ragged, lower_ascii, hash_words
from karmalens.llm.frames import stored
from karmalens.llm.gram_counts import (
    CountModel,
    HashLookup,
    Scorer,
    count_ngrams,
    build_packed_ngrams,
)

SMOOTHING = 0.1

_END_TOKEN = 0


def train_unigram(
    docs: DataFrame, smoothing: float = SMOOTHING
) -> tuple[CountModel, int]:
    """Train a unigram model on all texts and return it with the total token count.

    Tokens are whitespace-separated, ASCII-lowercased words, plus one end token per text. Additive
    smoothing adds ``smoothing`` to the count of each distinct token and of a single
    out-of-vocabulary token. Words are identified by 64-bit fingerprints.
    """
    counts = stored(count_ngrams(docs, _tokenize), "word-counts")
    total_tokens, vocab_size = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    smoothed_total = total_tokens + smoothing * (vocab_size + 1)

    def build_scorer(vocab: np.ndarray, vocab_counts: np.ndarray) -> Scorer:
        lookup = HashLookup(vocab, vocab_counts)

        def score(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            token_counts = lookup[tokens]
            return np.log10((token_counts + smoothing) / smoothed_total), token_counts

        return score

    return CountModel(counts, _tokenize, np.asarray, build_scorer), total_tokens


def _tokenize(block: Ragged) -> Ragged:
    return build_packed_ngrams(
        hash_words(lower_ascii(block)),
        size=1,
        bits=64,
        start=_END_TOKEN,
        end=_END_TOKEN,
    )
