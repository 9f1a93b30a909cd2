"""Test license scanning against a brute-force search of word spans. Notices are synthetic, with deliberate typos."""

import random
import re

import pytest

from slatemill.llm.licenses import LICENSE_NOTICES, LicenseNotice, scan_licenses
from slatemill.llm.queries import license_scan
from slatemill.llm.queries_sql import BASE_LICENSE_NOTICES
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_physical_plan


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def find_spans_brute_force(text, notice):
    words = text.split()
    candidates = [
        (start, stop, edits)
        for start in range(len(words))
        for stop in range(start + 1, len(words) + 1)
        if abs(len(span_text := " ".join(words[start:stop])) - len(notice.phrase))
        <= notice.max_edits
        if (edits := edit_distance(span_text, notice.phrase)) <= notice.max_edits
        and re.search(notice.mark, span_text)
    ]
    return {
        (notice.phrase, start, stop - start, edits)
        for start, stop, edits in candidates
        if not any(
            a < stop and start < b and other_edits < edits
            for a, b, other_edits in candidates
        )
    }


def test_finds_exactly_the_notices_within_max_edits(spark):
    rng = random.Random(0)
    notices = LICENSE_NOTICES[:6]
    texts = []
    for seed in range(150):
        chars = list(rng.choice(notices).phrase)
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(2)] = rng.choice(["", "x", " ", "é"])
        texts.append(
            f"{generate_text(seed, seed % 3)} {''.join(chars)} {generate_text(-seed, seed % 2)}"
        )
    results = scan_licenses(documents(spark, enumerate(texts)), notices).collect()
    assert {span.edits for row in results for span in row.spans} >= {0, 1, 2, 3}
    for row in results:
        expected = set().union(
            *(find_spans_brute_force(texts[row.doc_id], notice) for notice in notices)
        )
        assert {
            (span.phrase, span.first_word, span.n_words, span.edits)
            for span in row.spans
        } == expected


def test_spans_index_original_text_and_exclude_similar_licenses(spark):
    notice_texts = [
        "UNDER the MIT\nLicence",
        "CC-BY-NC",
        "cc by nc",
        "Apache Licénse, Version 2",
    ]
    non_matches = "under the MPL license; Apache License, Version 1.1; occ by nc"
    text = (
        f"{generate_text(1, 30_000)} 入門🙂 {' — '.join(notice_texts)}.0 {non_matches}"
    )
    (row,) = scan_licenses(documents(spark, [(1, text)])).collect()
    assert [text[span.start : span.stop] for span in row.spans] == notice_texts
    assert [span.edits for span in row.spans] == [1, 0, 0, 1] and row.spans[
        0
    ].first_word == 30_001


def test_scans_edge_case_and_duplicate_rows_without_shuffle(spark):
    scans_df = scan_licenses(
        documents(
            spark, [*make_edge_case_rows(0), (None, "cc by nc"), (None, "cc by nc")]
        )
    )
    counts = [(row.n_words, len(row.spans)) for row in scans_df.collect()]
    assert counts == [
        (0, 0),
        (0, 0),
        (0, 0),
        (1, 0),
        (2, 0),
        (4, 0),
        (1, 0),
        (3000, 0),
        (3, 1),
        (3, 1),
    ]
    assert (
        "Exchange" not in get_physical_plan(scans_df)
        and scan_licenses(documents(spark, [])).isEmpty()
    )


@pytest.mark.parametrize(
    "phrase, max_edits", [("Upper case", 0), ("two  spaces", 0), ("cc by nc", 2)]
)
def test_notice_rejects_unnormalized_or_too_short_phrase(phrase, max_edits):
    with pytest.raises(ValueError):
        LicenseNotice("label", phrase, max_edits)


def test_query_matches_reference_sql(spark, larger_dir):
    assert_matches_sql(
        license_scan(spark, larger_dir), BASE_LICENSE_NOTICES, larger_dir
    )
