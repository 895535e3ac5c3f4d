"""Test the quality classifier on documents with held-out labels."""

import random
import string

from pyspark.sql.functions import avg, col

from karmalens.llm.corpus import CorpusReader
from karmalens.llm.gram_counts import score
from karmalens.llm.quality import (
    filter_by_quality,
    score_quality,
    train_style_model,
    select_trusted_ids,
)
from karmalens.session import create_local_df
from tests.llm.support import documents, generate_words, generate_text
from tests.support import assert_rows


def test_accuracy_on_held_out_labels(spark, sample_dir):
    corpus = CorpusReader(spark, sample_dir)
    is_train = col("doc_id") % 2 == 0
    predictions = score_quality(
        corpus.documents(), select_trusted_ids(corpus.labels().filter(is_train))
    )
    held_out = predictions.join(corpus.labels().filter(~is_train), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.97
    assert keep_rates[0] < 0.05


def test_rejects_lowercase_gibberish_and_phrase_spam(spark, sample_dir):
    rng = random.Random(1)
    # The gibberish and spam are synthetic test data.
    letters = (
        rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)) for _ in range(200)
    )
    junk_texts = [
        " ".join(map("".join, letters)),
        "buy cheap pills online now " * 40,
        "it is the " * 70,
    ]
    corpus = CorpusReader(spark, sample_dir)
    junk_docs = documents(spark, [(-1 - n, text) for n, text in enumerate(junk_texts)])
    docs = corpus.documents().select(junk_docs.columns).union(junk_docs)
    predictions = score_quality(docs, select_trusted_ids(corpus.labels())).filter(
        "doc_id < 0"
    )
    assert_rows(
        predictions.select("doc_id", "kept"), [(-1, False), (-2, False), (-3, False)]
    )


def test_style_model_distinguishes_every_training_word(spark):
    words = [f"w{n:05}x" for n in range(6000)]
    model = train_style_model(documents(spark, [" ".join(words)]))
    docs = documents(
        spark, [" ".join(words), " ".join(reversed(words)), "w77777x", "wqzjkvx"]
    )
    rows = score(docs, model, shard_grams=1000, turns=2).orderBy("key").collect()
    assert [row.n_known for row in rows] == [6001, 0, 0, 0]
    assert rows[2].log10_prob > rows[3].log10_prob + 5
    assert rows == score(docs, model).orderBy("key").collect()


def test_sharding_does_not_increase_rows_per_document(spark, arrow_steps):
    docs = documents(spark, [generate_text(seed, 40) for seed in range(2000)]).coalesce(
        2
    )
    trusted_ids = spark.range(50).toDF("doc_id")
    sharded = (
        score_quality(docs, trusted_ids, shard_grams=100).orderBy("doc_id").collect()
    )
    assert len(sharded) == 2000
    assert max(step.count() for step in arrow_steps) <= len(sharded)
    assert sharded == score_quality(docs, trusted_ids).orderBy("doc_id").collect()


def test_filters_low_quality_documents_with_per_language_thresholds(spark):
    words = generate_words(1, 200)
    # The low-quality texts are synthetic test data.
    junk_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        "the " * 200,
        None,
        " \n",
    ]
    rows = [
        (n, generate_text(n, 200 if n % 2 else 20), "long" if n % 2 else None)
        for n in range(300)
    ]
    rows += [
        (None, generate_text(400, 200), "rare"),
        (401, generate_text(401, 100_000), "long"),
        rows[0],
    ]
    rows += [(402, "It is that of.", "long")]
    docs = documents(
        spark, rows + [(500 + n, text, "long") for n, text in enumerate(junk_texts)]
    )
    trusted_ids = spark.range(280).toDF("doc_id")
    predictions = score_quality(
        docs, trusted_ids, max_training_docs=200, shard_grams=2000
    )
    assert predictions.select("threshold").distinct().count() == 3
    assert_rows(
        filter_by_quality(docs, predictions).select("doc_id"), [row[:1] for row in rows]
    )


def test_rejects_only_blank_documents_without_trusted_text(spark):
    labels = [(0, 0, 0), (1, 1, 1), (2, None, 0), (None, 1, 0), (9, 1, None)]
    trusted_ids = select_trusted_ids(
        create_local_df(spark, labels, "doc_id bigint, quality int, toxic int")
    )
    assert_rows(trusted_ids, [(9,)])
    predictions = score_quality(documents(spark, ["a b", "|||", None]), trusted_ids)
    expected = [(0, None, True), (1, None, True), (2, None, False)]
    assert_rows(predictions.select("doc_id", "threshold", "kept"), expected)
