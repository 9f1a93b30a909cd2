"""Detect short license notices with fuzzy matching that tolerates misspellings.

If a phrase is split into ``k + 1`` seeds, at least one of them matches exactly after ``k`` edits. A single Aho-Corasick
pass finds all seed hits, and fuzzy regular expressions then verify only the few characters around each hit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from slatemill.llm.kernels import lengths_to_offsets, rebatch_by_text_size
from slatemill.llm.words import ALPHANUMERIC, WordBatch

MIN_SEED_CHARS = 4

_SPAN_FIELDS = {
    "label": pa.string(),
    "phrase": pa.string(),
    "edits": pa.int32(),
    "first_word": pa.int64(),
    "n_words": pa.int32(),
    "start": pa.int64(),
    "stop": pa.int64(),
}
_SCAN_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, spans ARRAY<STRUCT<label: STRING, phrase: STRING, edits: INT, "
    "first_word: BIGINT, n_words: INT, start: BIGINT, stop: BIGINT>>"
)


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a license, normalized to lowercase words separated by single spaces.

    ``mark`` is a regex that must be found in the matched text with no edits. It guards the part that distinguishes
    similar licenses: "version 1" is one edit away from "version 2", but is not a misspelling of it.
    """

    label: str
    phrase: str
    max_edits: int = 0
    mark: str = ""

    def __post_init__(self) -> None:
        if self.phrase.encode() != b" ".join(
            self.phrase.encode().translate(ALPHANUMERIC).split()
        ):
            raise ValueError(
                f"{self.phrase!r} is not lower-case words between single spaces"
            )
        if self.max_edits < 0 or len(self.phrase) < MIN_SEED_CHARS * (
            self.max_edits + 1
        ):
            raise ValueError(f"{self.phrase!r} is too short for {self.max_edits} edits")

    def seeds(self) -> list[tuple[int, str]]:
        """Split the phrase into (offset, seed) pairs so that the allowed edits leave at least one seed intact."""
        boundaries = [
            len(self.phrase) * i // (self.max_edits + 1)
            for i in range(self.max_edits + 2)
        ]
        return [
            (start, self.phrase[start:stop]) for start, stop in pairwise(boundaries)
        ]


# Standard short notices for common licenses.
LICENSE_NOTICES = (
    LicenseNotice("mit", "under the mit license", 2, "mit"),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mit", "spdx license identifier mit", 2, "mit$"),
    LicenseNotice("apache-2", "apache license version 2", 2, r"\D2$"),
    LicenseNotice("apache-2", "spdx license identifier apache 2", 2, r"\D2$"),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "creative commons attribution noncommercial", 3, "non"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "creative commons attribution sharealike", 3),
    LicenseNotice("gpl", "gnu general public license", 2),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("public-domain", "released into the public domain", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
)


def scan_licenses(
    documents: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and the ``spans`` of its license notices, in text order.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased, so punctuation and line breaks
    inside a notice do not count as edits. A span is a run of whole words within ``max_edits`` character insertions,
    deletions or substitutions of a phrase. When spans of the same phrase overlap, only those with the fewest edits
    are returned. ``first_word`` is zero-based, and ``text[start:stop]`` is the notice in the original text.

    Null or empty text has no words and no spans. Duplicate rows and null ids are scanned like any other row.
    Does not shuffle.
    """

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _NoticeMatcher(notices)
        for batch in rebatch_by_text_size(batches):
            words = WordBatch.of(batch["text"], ALPHANUMERIC)
            spans = [
                _find_notice_spans(
                    matcher, words, row, f" {text.decode(errors='replace')} "
                )
                for row, text in enumerate(words.joined().to_pylist())
            ]
            span_lists = pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS)))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts,
                    "spans": span_lists,
                }
            )

    if not notices:
        raise ValueError("there are no notices to look for")
    return documents.selectExpr("CAST(doc_id AS BIGINT)", "text").mapInArrow(
        scan_batches, _SCAN_SCHEMA
    )


class _NoticeMatch(NamedTuple):
    """A verified match. ``before`` and ``after`` are the indices of the spaces that delimit it."""

    before: int
    after: int
    edits: int
    notice: int


class _NoticeMatcher:
    """Matches notices using an Aho-Corasick automaton of all seeds and one fuzzy regex per notice and edit count."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self.notices = notices
        self._seeds = ahocorasick.Automaton()
        for notice_idx, notice in enumerate(notices):
            for start, seed in notice.seeds():
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice_idx, start + len(seed))]
                )
        self._seeds.make_automaton()
        self._patterns = [
            [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in notices
        ]

    def matches(self, text: str) -> list[_NoticeMatch]:
        """Find the notices in normalized text, where every word has a single space on each side."""
        candidates = {
            (idx, end - offset)
            for end, seeds in self._seeds.iter(text)
            for idx, offset in seeds
        }
        verified = {
            match
            for idx, before in candidates
            for match in self._verified(text, idx, before)
        }
        min_edits: dict[tuple[int, int], int] = {}
        best_matches = []
        for match in sorted(verified, key=lambda match: match.edits):
            covered = [
                (match.notice, pos) for pos in range(match.before + 1, match.after)
            ]
            if all(min_edits.get(key, match.edits) == match.edits for key in covered):
                min_edits.update(dict.fromkeys(covered, match.edits))
                best_matches.append(match)
        return sorted(best_matches)

    def _verified(
        self, text: str, notice_idx: int, expected_before: int
    ) -> Iterator[_NoticeMatch]:
        """Yield matches whose boundaries are within ``max_edits`` characters of those implied by a seed hit."""
        notice = self.notices[notice_idx]
        patterns = self._patterns[notice_idx]

        def find_nearby_spaces(pos: int) -> list[int]:
            nearby = range(
                max(pos - notice.max_edits, 0),
                min(pos + notice.max_edits + 1, len(text)),
            )
            return [i for i in nearby if text[i] == " "]

        for before in find_nearby_spaces(expected_before):
            for after in find_nearby_spaces(expected_before + len(notice.phrase) + 1):
                candidate = text[before + 1 : after]
                if patterns[-1].fullmatch(candidate) and regex.search(
                    notice.mark, candidate
                ):
                    edits = next(
                        edits
                        for edits, pattern in enumerate(patterns)
                        if pattern.fullmatch(candidate)
                    )
                    yield _NoticeMatch(before, after, edits, notice_idx)


def _find_notice_spans(
    matcher: _NoticeMatcher, words: WordBatch, row: int, normalized_text: str
) -> list[dict]:
    """Return the matches in one row, with their word positions and character offsets in the original text."""
    matches = matcher.matches(normalized_text)
    if not matches:
        return []
    space_indices = np.flatnonzero(
        np.frombuffer(normalized_text.encode("utf-32-le"), np.uint32) == ord(" ")
    )
    row_slice = slice(words.offsets[row], words.offsets[row + 1])
    starts = words.starts[row_slice] - words.text_starts[row]
    ends = words.ends[row_slice] - words.text_starts[row]
    is_char_start = words.data[words.text_starts[row] :][: ends[-1]] >> 6 != 0b10
    char_offsets = lengths_to_offsets(is_char_start)

    def build_span(match: _NoticeMatch) -> dict:
        notice, (start_word, end_word) = matcher.notices[match.notice], np.searchsorted(
            space_indices, match[:2]
        )
        pos = (
            start_word,
            end_word - start_word,
            char_offsets[starts[start_word]],
            char_offsets[ends[end_word - 1]],
        )
        return dict(zip(_SPAN_FIELDS, (notice.label, notice.phrase, match.edits, *pos)))

    return [build_span(match) for match in matches]
