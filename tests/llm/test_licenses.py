"""Test license notice matching against hand-computed cases and a brute-force scan of word spans."""

import random

import pytest

from karmalens.llm.licenses import LicenseNotice, scan_licenses
from tests.llm.support import documents, edit_distance_last_row


def run_license_scan(spark, texts, *notices):
    return [
        *scan_licenses(documents(spark, texts), *notices).orderBy("doc_id").collect()
    ]


def test_matches_report_word_index_byte_offsets_and_edit_distance(spark):
    # The misspellings are synthetic test data.
    text = "Él said: MIT\n  License! See the GNU Genral Public Licence; not the summit license."
    (row,) = run_license_scan(spark, [text])
    assert row.n_words == 14
    assert [
        (m.word, text.encode()[m.start : m.end], m.label, m.edits) for m in row.matches
    ] == [
        (2, b"MIT\n  License", "mit", 0),
        (7, b"Genral Public Licence", "gpl", 2),
    ]


def test_no_matches_across_documents_or_in_empty_documents(spark):
    rows = run_license_scan(
        spark, ["under the mit", "license", None, "", "...", "mit license " * 3000]
    )
    assert [(row.n_words, len(row.matches)) for row in rows] == [
        (3, 0),
        (1, 0),
        (0, 0),
        (0, 0),
        (0, 0),
        (6000, 3000),
    ]


def test_finds_word_span_with_minimum_edit_distance(spark):
    rng = random.Random(5)
    notice = LicenseNotice("x", "free for any use", 3)
    texts = []
    # Generate synthetic typos by applying random edits to the phrase.
    for _ in range(300):
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, 5)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(["", "e", " ", "z"])
        texts.append(
            rng.choice(["", "it is ", "a"]) + "".join(chars) + rng.choice(["", " now"])
        )
    for text, row in zip(texts, run_license_scan(spark, texts, [notice]), strict=True):
        words = text.split()
        spans = (" ".join(words[i:j]) for j in range(len(words) + 1) for i in range(j))
        min_edits = min(
            edit_distance_last_row(notice.phrase, span, free_start=False)[-1]
            for span in spans
        )
        assert min((m.edits for m in row.matches), default=4) == min(min_edits, 4), text


def test_rejects_notice_not_longer_than_max_edits(spark):
    with pytest.raises(ValueError, match="longer"):
        run_license_scan(spark, ["text"], [LicenseNotice("x", "ab", 2)])
