"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and processes a full table."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from karmalens.llm.corpus import CorpusReader
from karmalens.llm.decontamination import find_leaks, expand_with_passages
from karmalens.llm.exact_dedup import find_exact_duplicates
from karmalens.llm.frames import row_key, stored, text_or_empty
from karmalens.llm.gram_counts import score
from karmalens.llm.licenses import scan_licenses
from karmalens.llm.mixing import assign_cyclic_weights, plan_mix
from karmalens.llm.near_dedup import find_near_duplicates
from karmalens.llm.ppm import train_ppm
from karmalens.llm.quality import score_quality, select_trusted_ids
from karmalens.llm.substring_dedup import remove_duplicate_substrings
from karmalens.llm.unigram import train_unigram
from karmalens.llm.url_filter import Rule, apply_url_rules

# License names whose exact matches are counted separately.
BASE_PHRASES = ("mit license", "apache license", "general public license")
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
SOURCE_WEIGHTS = (1, 2, 3)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each document, which of its exact duplicates is kept and its text's SHA-256."""
    docs = CorpusReader(spark, data_dir).documents()
    digest = sha2(text_or_empty(docs), 256).alias("text_sha256")
    digests = docs.select(row_key(docs).alias("key"), digest).distinct()
    return find_exact_duplicates(docs).join(digests, "key").drop("key")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license notices. ``score`` is the best match's edit similarity."""

    def is_exact_base_match(match: Column) -> Column:
        return (match["edits"] == 0) & match["phrase"].isin(*BASE_PHRASES)

    def edit_similarity(match: Column) -> Column:
        return 1 - match["edits"] / length(match["phrase"])

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(col(matches_col)["label"])), ",")

    scan_results = scan_licenses(CorpusReader(spark, data_dir).documents())
    return scan_results.withColumn(
        "base", F.filter("matches", is_exact_base_match)
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max(transform("matches", edit_similarity)), lit(0.0)).alias(
            "score"
        ),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed and which rule matched."""
    return apply_url_rules(CorpusReader(spark, data_dir).pages(), URL_RULES)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, and the SHA-256 of the rest."""
    span_lengths = transform("spans", lambda span: span["end"] - span["start"])
    return remove_duplicate_substrings(
        CorpusReader(spark, data_dir).documents()
    ).select(
        "doc_id",
        "n_bytes",
        aggregate(span_lengths, lit(0).cast("bigint"), lambda acc, x: acc + x).alias(
            "n_removed"
        ),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(CorpusReader(spark, data_dir).documents()).drop("key")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a byte-level PPM model and a unigram baseline.

    One tenth of the ids, selected by CRC32, is held out from both models, as are rows with null ids.
    """
    docs = CorpusReader(spark, data_dir).documents()
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 10 == 0, lit(True))
    training_docs = docs.filter(~is_held_out)
    baseline, train_tokens = train_unigram(training_docs)
    unigram_scores = stored(score(docs, baseline), "word-scores")
    ppm_scores = stored(score(docs, train_ppm(training_docs)), "byte-scores")
    keyed_docs = docs.select(
        "doc_id", is_held_out.alias("held_out"), row_key(docs).alias("key")
    )
    bits = -ppm_scores["log10_prob"] * math.log2(10)
    return (
        keyed_docs.join(unigram_scores, "key")
        .join(ppm_scores, "key")
        .select(
            "doc_id",
            "held_out",
            unigram_scores["n_grams"].alias("n_tokens"),
            unigram_scores["n_known"],
            lit(train_tokens).cast("bigint").alias("train_tokens"),
            unigram_scores["log10_prob"].alias("base_score"),
            ppm_scores["log10_prob"].alias("score"),
            (bits / ppm_scores["n_grams"]).alias("bits_per_symbol"),
        )
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with full or partial benchmark items, with the item count and closest match."""
    corpus = CorpusReader(spark, data_dir)
    edit_item_pairs = transform(
        "leaks", lambda leak: array(leak["edits"], leak["item_id"])
    )
    return find_leaks(
        corpus.documents(), expand_with_passages(corpus.benchmark())
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size(array_distinct("leaks.item_id")).cast("bigint").alias("n_items"),
        array_min(edit_item_pairs)[1].alias("closest_item"),
        array_min(edit_item_pairs)[0].alias("edits"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to a reweighted mix the size of the corpus."""
    docs = CorpusReader(spark, data_dir).documents()
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted texts, and whether it is kept."""
    corpus = CorpusReader(spark, data_dir)
    return score_quality(corpus.documents(), select_trusted_ids(corpus.labels())).drop(
        "key"
    )
