"""Test the predefined corpus queries on sample, edge-case and empty tables."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from karmalens.llm import queries, queries_sql
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text, read_sample_rows
from tests.support import assert_matches_sql, assert_rows, write_parquet

DOCUMENT_QUERIES = [
    queries.exact_dedup,
    queries.license_scan,
    queries.substring_dedup,
    queries.near_dedup,
    queries.language_model_scores,
    queries.decontamination,
    queries.source_mix,
    queries.quality_verdicts,
]
EDGE_CASE_DOCUMENTS = [
    *((n, generate_text(n % 7, 40), "en", f"s{n % 3}") for n in range(30)),
    *[(40, "MIT license; the\nApache-License, MIT LICENSE", None, None)] * 2,
    (40, "mit licence and a general public license2", "en", "s0"),
    (41, generate_text(41, 50_000), "en", "s1"),
    (42, "", "", ""),
    (-(2**40), None, None, None),
    (None, None, None, None),
    (None, generate_text(3, 40), "en", "s2"),
]


def write_corpus(data_dir, documents=(), labels=(), benchmark=(), pages=()):
    """Write the corpus tables, each with two extra columns that collide with internal column names."""
    for name, rows, ddl in (
        ("documents", documents, DOCUMENTS_SCHEMA),
        ("labels", labels, "doc_id bigint, quality int, toxic int"),
        ("benchmark", benchmark, "item_id bigint, text string"),
        ("pages", pages, "page_id bigint, url string, host string"),
    ):
        extended_rows = [(*row, "clash", 1) for row in rows]
        write_parquet(
            data_dir / f"{name}.parquet", extended_rows, f"{ddl}, key string, size int"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def awkward_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("awkward-corpus"),
        EDGE_CASE_DOCUMENTS,
        labels=[(None, 1, 0), (1, 0, None), *((n, 1, 0) for n in range(30))],
        benchmark=[(1, generate_text(2, 18)), (1, generate_text(2, 18)), (None, None)],
        pages=[(None, None, "x"), (1, "", "x"), *[(2, "ftp://A.com/de/\n?", "x")] * 2],
    )


@pytest.fixture(params=["sample_dir", "awkward_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


def lowered_texts(corpus_dir):
    rows = read_sample_rows(corpus_dir, "documents", "doc_id", "text")
    return [(doc_id, (text or "").encode().lower()) for doc_id, text in rows]


@pytest.mark.parametrize("query", DOCUMENT_QUERIES)
def test_query_returns_one_row_per_input_row(spark, awkward_corpus, tmp_path, query):
    actual = Counter(row.doc_id for row in query(spark, awkward_corpus).collect())
    assert actual == Counter(row[0] for row in EDGE_CASE_DOCUMENTS)
    assert query(spark, write_corpus(tmp_path)).collect() == []


def test_queries_match_reference_sql(spark, corpus_dir):
    duplicates = queries.exact_dedup(spark, corpus_dir)
    assert_matches_sql(duplicates, corpus_dir, queries_sql.EXACT_DUPLICATES)
    assert_matches_sql(
        queries.url_filter(spark, corpus_dir), corpus_dir, queries_sql.URL_VERDICTS
    )


def test_license_scan_finds_exact_license_names(spark, corpus_dir):
    labels_by_name = {
        b"mit license": "mit",
        b"apache license": "apache",
        b"general public license": "gpl",
    }
    expected = []
    for doc_id, text in lowered_texts(corpus_dir):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        matches = {
            start: label
            for name, label in labels_by_name.items()
            for start in range(len(words))
            if words[start : start + len(name.split())] == name.split()
        }
        position_range = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *position_range, labels))
    result = queries.license_scan(spark, corpus_dir)
    assert_rows(result.drop("labels", "score"), expected)
    for row in result.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0.8 < row.score <= 1 if row.labels else row.score == 0


def test_unigram_baseline_matches_reference(spark, corpus_dir):
    rows = [
        (
            doc_id,
            doc_id is None or zlib.crc32(b"%d" % doc_id) % 10 == 0,
            [*text.split(), None],
        )
        for doc_id, text in lowered_texts(corpus_dir)
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    total = counts.total()
    denominator = total + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, held_out, tokens in rows:
        n_known = sum(token in counts for token in tokens)
        baseline_score = sum(
            math.log10((counts[token] + 0.1) / denominator) for token in tokens
        )
        expected.append((doc_id, held_out, len(tokens), n_known, total, baseline_score))
    scores = queries.language_model_scores(spark, corpus_dir)
    assert_rows(scores.drop("score", "bits_per_symbol"), expected)
    held_out = scores.where("held_out AND n_tokens > 30").agg(
        {"bits_per_symbol": "avg"}
    )
    assert 0 < held_out.first()[0] < 3


def test_substring_dedup_reports_digest_of_remaining_text(spark, tmp_path):
    passage = generate_text(1, 20)
    texts = [passage, f"<{passage}|{passage}>"]
    data_dir = write_corpus(
        tmp_path, [(n, text, "en", "web") for n, text in enumerate(texts)]
    )
    size = len(passage.encode())
    expected = [
        (0, size, 0, 0, hashlib.sha256(passage.encode()).hexdigest()),
        (1, 2 * size + 3, 2 * size, 2, hashlib.sha256(b"<|>").hexdigest()),
    ]
    assert_rows(queries.substring_dedup(spark, data_dir), expected)


def test_decontamination_flags_all_verbatim_leaks_in_sample(spark, sample_dir):
    items = [text for (text,) in read_sample_rows(sample_dir, "benchmark", "text")]
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    verbatim_ids = {
        doc_id for doc_id, text in rows if any(item in text for item in items)
    }
    contaminated = (
        queries.decontamination(spark, sample_dir).where("contaminated").collect()
    )
    assert (
        set() < verbatim_ids <= {row.doc_id for row in contaminated if row.edits == 0}
    )
    assert len(contaminated) <= 1.2 * len(verbatim_ids)


def test_source_mix_is_within_half_a_document_of_targets(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir).toPandas()
    assert (mix["taken"] <= 3 * mix["size"]).all()
    by_source = mix.groupby("source")
    assert by_source["target"].first().sum() == pytest.approx(mix["size"].sum())
    deviations = (by_source["taken"].sum() - by_source["target"].first()).abs()
    assert (deviations <= (by_source["size"].max() + 1) / 2).all()
