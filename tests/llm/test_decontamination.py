"""Test leak detection on contaminated and clean text, and check the latent space and alignments against brute force."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from slatemill.llm.decontamination import (
    BENCHMARK_BLOCK_BYTES,
    BenchmarkIndex,
    DecontaminationConfig,
    longest_common_run_length,
    longest_common_subsequence_length,
    drop_contaminated,
    find_leaks,
    build_position_masks,
)
from slatemill.llm.latent_space import (
    N_TERMS,
    PASSAGE_WORDS,
    Passages,
    fit_latent_space,
)
from slatemill.llm.queries import benchmark_leaks
from slatemill.llm.words import ALPHANUMERIC, WordBatch
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    select,
    with_conflicting_columns,
)
from tests.support import frame, override_limits

BENCHMARK_ITEMS = [generate_text(1000 + n, 16 + 3 * n) for n in range(30)]


def surround_with_text(seed, passage, n_prefix_words=40):
    return f"{generate_text(seed, n_prefix_words + seed % 16)} {passage} {generate_text(-seed, 30)}"


def build_passages(texts, stride):
    words = WordBatch.of(pa.array(texts), ALPHANUMERIC)
    return Passages.of(words.offsets, words.hashes(), stride)


def to_dense_vectors(passages, idf):
    vectors = (
        np.array(
            [np.bincount(terms, minlength=N_TERMS) for terms in passages.terms],
            np.float32,
        )
        * idf
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_bit_parallel_alignments_match_dynamic_programming(pattern, words):
    lcs_lengths, run_lengths = np.zeros((2, len(pattern) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(pattern), len(words)):
        is_match = pattern[i] == words[j]
        lcs_lengths[i + 1, j + 1] = max(
            lcs_lengths[i, j] + is_match, lcs_lengths[i + 1, j], lcs_lengths[i, j + 1]
        )
        run_lengths[i + 1, j + 1] = is_match * (run_lengths[i, j] + 1)
    assert (
        longest_common_subsequence_length(build_position_masks(pattern), words)
        == lcs_lengths[-1, -1]
    )
    assert (
        longest_common_run_length(build_position_masks(pattern), words)
        == run_lengths.max()
    )


def test_latent_space_approximates_exact_decomposition(spark):
    texts = [replace_random_words(generate_text(n % 6, 64), n, 8) for n in range(90)]
    space = fit_latent_space(
        documents(spark, enumerate(texts)),
        documents(spark, []),
        12,
        n_iterations=2,
        seed=1,
    )
    passages = build_passages(texts, PASSAGE_WORDS)
    tfidf = to_dense_vectors(passages, space.idf)
    latent = space.coordinates(passages.terms, 1 / space.norms(passages.terms))
    eigenvalues = np.linalg.eigvalsh(tfidf @ tfidf.T)[::-1][:12]
    np.testing.assert_allclose(
        latent.T @ latent, np.diag(eigenvalues), atol=0.02 * eigenvalues[-1]
    )


def test_latent_search_has_high_recall_against_exact_cosine_search(spark):
    texts = [
        surround_with_text(
            n, replace_random_words(BENCHMARK_ITEMS[n % 30], n, 2 * (n // 30))
        )
        for n in range(120)
    ]
    config = DecontaminationConfig()
    items = pa.table(
        {
            "item_id": range(30),
            "text": BENCHMARK_ITEMS,
            "answer": pa.nulls(30, pa.string()),
        }
    )
    input_dfs = documents(spark, enumerate(texts)), documents(
        spark, enumerate(BENCHMARK_ITEMS)
    )
    index = BenchmarkIndex(
        items,
        fit_latent_space(*input_dfs, config.rank, config.n_iterations, config.seed),
        config,
    )
    passages = build_passages(texts, PASSAGE_WORDS // 2)

    def to_row_pairs(passage_indices, probe_indices):
        return set(
            zip(passages.rows[passage_indices], index.passages.rows[probe_indices])
        )

    cosines = (
        to_dense_vectors(passages, index.space.idf)
        @ to_dense_vectors(index.passages, index.space.idf).T
    )
    expected = to_row_pairs(*np.nonzero(cosines >= config.min_cosine - 1e-6))
    actual = set().union(
        *(
            to_row_pairs(passage_indices, probe_indices)
            for passage_indices, probe_indices, _ in index.hits(passages)
        )
    )
    assert actual <= expected and len(actual) >= 0.95 * len(expected)


def test_detects_copies_paraphrases_and_excerpts_across_benchmark_blocks(spark):
    injected_leaks = {
        n: BENCHMARK_ITEMS[n].upper().replace(" ", ", ") for n in range(10)
    }
    injected_leaks |= {
        n: replace_random_words(BENCHMARK_ITEMS[n], n, (16 + 3 * n) // 4)
        for n in range(10, 20)
    }
    injected_leaks |= {
        n: " ".join(BENCHMARK_ITEMS[n].split()[20:40]) for n in range(20, 30)
    }
    rows = [
        (n, surround_with_text(n, passage, 20_000 if n == 5 else 40))
        for n, passage in injected_leaks.items()
    ]
    rows += (
        [(n, generate_text(n, 300)) for n in range(100, 200)]
        + make_edge_case_rows(300)
        + [(None, BENCHMARK_ITEMS[3])] * 2
    )
    rows += [
        (400, " ".join(reversed(BENCHMARK_ITEMS[9].split()))),
        (401, surround_with_text(401, " ".join(BENCHMARK_ITEMS[9].split()[:7]))),
    ]
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (0, BENCHMARK_ITEMS[0]),
        (50, None),
        (51, ""),
        (52, "ka lo"),
        (None, generate_text(77, 20)[::-1]),
    ]
    benchmark = with_conflicting_columns(
        frame(spark, "item_id BIGINT, text STRING", items)
    )
    with override_limits(spark, {BENCHMARK_BLOCK_BYTES: 10_000}):
        result = find_leaks(documents(spark, rows), benchmark).collect()
    assert len(result) == len(rows) and all(
        row.contaminated == bool(row.leaks) for row in result
    )
    detected_leaks = Counter(
        (row.doc_id, leak.item_id) for row in result for leak in row.leaks
    )
    assert detected_leaks == Counter([(n, n) for n in injected_leaks] + [(None, 3)] * 2)


def test_loose_paraphrase_is_dropped_only_when_answer_is_present(spark):
    question = generate_text(1, 36)
    answer = "velvet orbit nine"
    paraphrase = replace_random_words(question, 0, 15)
    df = documents(
        spark,
        [
            (1, surround_with_text(5, f"{paraphrase} {answer}")),
            (2, surround_with_text(6, paraphrase)),
            (3, None),
        ],
    )
    benchmark = frame(
        spark, "item_id BIGINT, text STRING, solution STRING", [(1, question, answer)]
    )
    result = drop_contaminated(
        df, benchmark, DecontaminationConfig(answer_column="solution")
    )
    assert result.columns == df.columns and {
        row.doc_id for row in result.collect()
    } == {2, 3}


def test_empty_benchmark_flags_no_documents(spark):
    result = find_leaks(
        documents(spark, make_edge_case_rows(0)),
        frame(spark, "item_id BIGINT, text STRING", []),
    ).collect()
    assert [row.contaminated for row in result] == [False] * len(make_edge_case_rows(0))


def test_query_flags_sample_documents_containing_benchmark_text(spark, larger_dir):
    normalize_template = (
        "trim(regexp_replace(lower({}.text), '[[:punct:][:space:]]+', ' ', 'g'))"
    )
    expected_sql = f"SELECT doc_id FROM documents d, benchmark b WHERE contains({normalize_template.format('d')}, {normalize_template.format('b')})"
    flagged = benchmark_leaks(spark, larger_dir).filter("contaminated").collect()
    assert (
        {row.doc_id for row in flagged}
        == set(select(expected_sql, larger_dir)["doc_id"].to_pylist())
        != set()
    )
