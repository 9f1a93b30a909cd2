"""Test substring deduplication against a brute-force index of all sliding windows."""

import random
from collections import Counter
from itertools import groupby

import pytest

from slatemill.llm.queries import substring_dedup
from slatemill.llm.queries_sql import REPEATED_WINDOWS_REMOVED
from slatemill.llm.substrings import BLOCK_BYTES, remove_duplicate_substrings
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import override_limits


def deduplicate_brute_force(rows, window):
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    min_id_by_window = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_id_by_window.setdefault(words[start : start + window], doc_id)
    for doc_id, words in tokenized:
        removed = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and min_id_by_window[words[start : start + window]] < doc_id
            ):
                removed[start : start + window] = [True] * window
        runs = [
            list(indices)
            for is_removed, indices in groupby(range(len(words)), removed.__getitem__)
            if is_removed
        ]
        deduped_text = b" ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        ).decode()
        yield doc_id, len(words), sum(removed), tuple(
            (run[0], len(run)) for run in runs
        ), deduped_text


@pytest.mark.parametrize(
    "window, limits",
    [(13, {}), (13, {BLOCK_BYTES: 9000}), (4, {BLOCK_BYTES: 9000}), (1, {})],
)
def test_removes_exactly_the_words_in_duplicate_windows(spark, window, limits):
    rng = random.Random(window)
    source = generate_text(0, 20_000).split()
    rows = [
        (40, " ".join(source)),
        *make_edge_case_rows(200),
        *make_edge_case_rows(300),
        (None, generate_text(1, 20)),
        (2**62, generate_text(1, 20)),
    ]
    for doc_id in rng.sample(range(-60, 180), 150):
        passages = [
            source[(start := rng.randrange(400)) : start + window + rng.randint(-1, 3)]
            for _ in range(3)
        ]
        rows.append(
            (
                doc_id,
                "\n".join(
                    f"{generate_text(rng.random(), rng.randrange(9))} {' '.join(p)}"
                    for p in passages
                ),
            )
        )
    rows += [(doc_id, generate_text(2, 30)) for doc_id in range(500, 600)] + [
        (700, generate_text(3, 30))
    ] * 2
    with override_limits(spark, limits):
        result = remove_duplicate_substrings(documents(spark, rows), window).collect()
    actual = [(*row[:3], tuple(map(tuple, row.repeats)), row.text) for row in result]
    assert Counter(actual) == Counter(deduplicate_brute_force(rows, window))


def test_handles_empty_input_and_null_text(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()
    assert [
        tuple(row)
        for row in remove_duplicate_substrings(documents(spark, [(1, None)])).collect()
    ] == [(1, 0, 0, [], "")]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        substring_dedup(spark, sample_dir), REPEATED_WINDOWS_REMOVED, sample_dir
    )
