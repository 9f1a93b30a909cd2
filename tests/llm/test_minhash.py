"""Test MinHash near-duplicate clustering against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from slatemill.limits import BROADCAST_BYTES, ROWS_PER_TASK
from slatemill.llm.minhash import (
    CHUNK_SHINGLES,
    MinHashConfig,
    drop_near_duplicates,
    compute_half_band_keys,
    near_duplicates,
    shingle_sets,
)
from slatemill.llm.queries import minhash_dedup
from slatemill.llm.queries_sql import SHINGLE_COMPONENTS
from tests.llm.corpus import (
    assert_matches_sql,
    find_connected_components,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import override_limits, rows_of


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def cluster_brute_force(rows, shingle_size):
    words_by_id = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in rows
    }
    shingles = {
        doc_id: {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for doc_id, words in words_by_id.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]) > 0
    ]
    return sorted(
        (i, len(shingles[i]), root, i == root)
        for i, root in find_connected_components(shingles, edges).items()
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {CHUNK_SHINGLES: 6000, BROADCAST_BYTES: 0, ROWS_PER_TASK: 40}],
    ids=["whole circles", "tiles"],
)
def test_clusters_match_brute_force(spark, limits):
    texts = [
        replace_random_words(generate_text(1, 100), seed, seed % 4)
        for seed in range(70)
    ]
    texts += [replace_random_words(generate_text(2, 80), seed, 1) for seed in range(30)]
    texts += [
        f"{generate_text(3, 100)} {generate_text(seed, seed - 9)}"
        for seed in range(10, 50)
    ]
    texts += [make_numbered_words(start, start + 104) for start in range(0, 100, 10)]
    # One pair exactly at the Jaccard similarity threshold, and one just below it.
    texts += [
        make_numbered_words(1000, 1104),
        make_numbered_words(1000, 1084),
        make_numbered_words(2000, 2104),
    ]
    texts += [
        make_numbered_words(2000, 2083),
        "A b",
        "a\tB",
        "b a",
        "É",
        "é",
        generate_text(4, 20_000),
    ]
    rows = [
        *enumerate(texts, -20),
        (2**62, replace_random_words(texts[-1], 0, 300)),
        *make_edge_case_rows(500),
        *make_edge_case_rows(600),
    ]
    with override_limits(spark, limits):
        assert rows_of(near_duplicates(documents(spark, rows))) == cluster_brute_force(
            rows, 5
        )


def test_lsh_miss_rate_matches_theoretical_rate():
    config = MinHashConfig(shingle_words=1, n_halves=4)
    texts = [
        make_numbered_words(1000 * pair + shift, 1000 * pair + shift + 80)
        for pair in range(2000)
        for shift in (0, 20)
    ]
    keys = compute_half_band_keys(*shingle_sets(pa.array(texts), 1), config)
    is_candidate = (keys[::2] == keys[1::2]).reshape(-1, 2, 4).any(axis=2).all(axis=1)
    assert 1 - is_candidate.mean() == pytest.approx(config.miss_rate(0.6), abs=0.035)
    assert MinHashConfig().miss_rate(0.8) < 3e-5


def test_deduplication_keeps_one_copy_and_all_null_id_rows(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (3, "b"),
        (3, "c"),
        (4, "b"),
        (None, "a"),
        (None, "a"),
        (5, None),
        (6, None),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(tuple(row[:2]) for row in deduped_df.collect()) == Counter(
        [rows[0], *rows[4:]]
    )


def test_query_matches_reference_sql(spark, larger_dir):
    assert_matches_sql(minhash_dedup(spark, larger_dir), SHINGLE_COMPONENTS, larger_dir)
