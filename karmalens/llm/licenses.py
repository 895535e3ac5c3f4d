"""Detect short license notices with fuzzy matching, tolerating typos and corrupted text.

A notice that allows ``k`` edits is split into ``k + 1`` seeds, so any match contains at least one
seed exactly. A single Aho-Corasick automaton finds all seeds, and fuzzy matching runs only at those
candidate positions. Texts and notices are normalized to their words, ASCII-lowercased and joined by
single spaces. The scan needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from karmalens.llm.blocks import (
    ALPHANUMERIC,
    Ragged,
    sizes_to_offsets,
    split_evenly,
    lower_ascii,
    iter_text_blocks,
    compute_word_mask,
    find_word_spans,
)
from karmalens.llm.frames import text_bytes


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, and the maximum edit distance of a match in bytes."""

    label: str
    phrase: str
    max_edits: int


# Common notices. Names that are one edit away from another license require an exact match.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("bsd", "bsd license", 0),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "creative commons attribution", 2),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
    LicenseNotice("cc-by-nd", "cc by nd", 0),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("cc0", "cc0 1 0", 0),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("proprietary", "all rights reserved", 2),
    LicenseNotice("public-domain", "released into the public domain", 2),
)

_MATCH_TYPE = pa.struct(
    {
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and license ``matches``, ordered by position.

    A match spans whole words. It contains the zero-based index of its first ``word``, its ``start``
    and ``end`` as UTF-8 byte offsets, the notice's ``label`` and ``phrase``, and its edit distance
    (``edits``). Every exact match is reported. Among overlapping fuzzy matches of one notice, only
    the closest is reported, with ties going to the earliest. Null and empty texts have no words
    and no matches.
    """
    matcher = _NoticeMatcher(notices)

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        rows = [
            row for _, block in iter_text_blocks(texts) for row in matcher.scan(block)
        ]
        return pa.array(rows, _SCAN_RESULT_TYPE)

    return docs.select("doc_id", scan(text_bytes(docs)).alias("scan")).select(
        "doc_id", "scan.*"
    )


class _NormalizedText:
    """A block's lowercased words as one string with one character per byte.

    Each word is followed by a space.
    """

    def __init__(self, block: Ragged) -> None:
        self.starts, self.ends = find_word_spans(block, ALPHANUMERIC)
        self.places = sizes_to_offsets(self.ends - self.starts.values + 1)
        is_word_byte = np.ones(self.places[-1], bool)
        is_word_byte[self.places[1:] - 1] = False
        buffer = np.full(self.places[-1], ord(" "), np.uint8)
        buffer[is_word_byte] = lower_ascii(block).values[
            compute_word_mask(block, ALPHANUMERIC)
        ]
        self.text = buffer.tobytes().decode("latin-1")

    def word_at(self, offset: int) -> int:
        """Return the index of the first word that starts at or after ``offset`` in the string."""
        return int(self.places[:-1].searchsorted(offset))

    def row_of(self, word_idx: int) -> int:
        """Return the index of the text that contains the given word."""
        return int(self.starts.bounds.searchsorted(word_idx, "right")) - 1


class _NoticeMatcher:
    def __init__(self, notices: Sequence[LicenseNotice]) -> None:
        if not notices:
            raise ValueError("give at least one notice")
        self._notices = notices
        self._patterns = []
        self._lengths = []
        self._seeds = ahocorasick.Automaton()
        for notice_idx, notice in enumerate(notices):
            phrase = _NormalizedText(Ragged.of_bytes([notice.phrase.encode()])).text[
                :-1
            ]
            if not 0 <= notice.max_edits < len(phrase):
                raise ValueError(f"{notice} must be longer than its number of edits")
            for start, end in split_evenly(len(phrase), notice.max_edits + 1):
                seed = phrase[start:end]
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice_idx, end)]
                )
            fuzzy_patterns = (
                f"(?:{regex.escape(phrase)}){{e<={e}}}"
                for e in range(notice.max_edits + 1)
            )
            self._patterns.append(
                [regex.compile(pattern) for pattern in fuzzy_patterns]
            )
            self._lengths.append(len(phrase))
        self._seeds.make_automaton()

    def scan(self, block: Ragged) -> Iterator[tuple[int, list[tuple]]]:
        """Yield the word count and the matches for each text."""
        words = _NormalizedText(block)
        matches = defaultdict(list)
        matched_words = set()
        for edits, first_word, last_word, notice_idx in sorted(self._verified(words)):
            span_words = {
                (notice_idx, word_idx) for word_idx in range(first_word, last_word + 1)
            }
            if edits and span_words & matched_words:
                continue
            matched_words |= span_words
            row = words.row_of(first_word)
            span = (
                np.array([words.starts.values[first_word], words.ends[last_word]])
                - block.bounds[row]
            )
            word_idx = first_word - int(words.starts.bounds[row])
            matches[row].append(
                (word_idx, *span.tolist(), *self._notices[notice_idx][:2], edits)
            )
        for row, word_count in enumerate(words.starts.sizes().tolist()):
            yield word_count, sorted(matches.get(row, ()))

    def _candidates(self, words: _NormalizedText) -> set[tuple[int, int]]:
        """Return candidate (notice index, start word index) pairs from exact seed matches."""
        candidates = set()
        for last_offset, seed_entries in self._seeds.iter(words.text):
            for notice_idx, seed_end in seed_entries:
                start = last_offset + 1 - seed_end
                max_edits = self._notices[notice_idx].max_edits
                start_words = range(
                    words.word_at(start - max_edits),
                    words.word_at(start + max_edits + 1),
                )
                candidates.update((notice_idx, word_idx) for word_idx in start_words)
        return candidates

    def _verified(self, words: _NormalizedText) -> Iterator[tuple[int, int, int, int]]:
        """Yield (edits, first word, last word, notice index) for spans within the edit limit."""
        for notice_idx, first_word in self._candidates(words):
            start = int(words.places[first_word])
            max_edits = self._notices[notice_idx].max_edits
            for last_word in range(
                first_word, words.starts.bounds[words.row_of(first_word) + 1]
            ):
                end = int(words.places[last_word + 1]) - 1
                if end - start > self._lengths[notice_idx] + max_edits:
                    break
                for edits in range(
                    abs(end - start - self._lengths[notice_idx]), max_edits + 1
                ):
                    if self._patterns[notice_idx][edits].fullmatch(
                        words.text[start:end]
                    ):
                        yield edits, first_word, last_word, notice_idx
                        break
