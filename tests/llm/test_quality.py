"""Test the language model against a modified Kneser-Ney reference, and the quality filter on held-out labels."""

import math
from collections import Counter, defaultdict

import pytest

from slatemill.limits import BROADCAST_BYTES
from slatemill.llm.language_model import (
    BLOCK_BYTES,
    FOLD_SQL,
    MAX_LOOP_PERIOD,
    LanguageModel,
)
from slatemill.llm.quality import drop_low_quality, score_quality, get_trusted_ids
from slatemill.llm.tables import read_corpus_table
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import frame, override_limits


def extract_ngrams(text, order):
    padded = b"\xfe" * (order - 1) + (text or "").encode() + b"\xff"
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def count_looping_ngrams(ngrams):
    def is_periodic_repeat(i):
        periods = range(1, min(MAX_LOOP_PERIOD, i // 2) + 1)
        return any(
            ngrams[i] == ngrams[i - period] == ngrams[i - 2 * period]
            for period in periods
        )

    return sum(map(is_periodic_repeat, range(len(ngrams))))


class ReferenceNgramModel:
    def __init__(self, texts, order):
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_freqs, self.discounts[n] = Counter(counts.values()), [0, 0.5, 1, 1.5]
            if count_freqs[1] and count_freqs[2] and count_freqs[3]:
                estimates = [
                    k
                    - (k + 1)
                    * count_freqs[1]
                    / (count_freqs[1] + 2 * count_freqs[2])
                    * count_freqs[k + 1]
                    / count_freqs[k]
                    for k in (1, 2, 3)
                ]
                if all(0 < estimate < k for k, estimate in enumerate(estimates, 1)):
                    self.discounts[n] = [0, *estimates]
            counts = Counter(ngram[1:] for ngram in counts)

    def chance(self, ngram):
        if not ngram:
            return 1 / 256
        if not (successors := self.followers.get(ngram[:-1])):
            return self.chance(ngram[1:])
        discounts = self.discounts[len(ngram)]
        count = successors.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in successors.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * self.chance(ngram[1:])
        ) / sum(successors.values())


@pytest.mark.parametrize(
    "order, limits", [(5, {}), (7, {BLOCK_BYTES: 2000, BROADCAST_BYTES: 0})]
)
def test_surprisal_matches_out_of_fold_reference_model(spark, order, limits):
    rows = (
        [(n, generate_text(n, 30), "en" if n % 4 else None) for n in range(60)]
        + make_edge_case_rows(100)
        + [(None, "kalo")] * 4
    )
    docs_df = documents(spark, rows)
    with override_limits(spark, limits):
        scores = (
            LanguageModel.train(docs_df.filter("doc_id < 40"), order)
            .surprise(docs_df)
            .collect()
        )

    folds = dict(docs_df.selectExpr("doc_id", FOLD_SQL).collect())
    texts = {row[0]: row[1] for row in rows}
    models = [
        ReferenceNgramModel([texts[n] for n in range(40) if folds[n] != fold], order)
        for fold in (0, 1)
    ]
    assert models[0].discounts[order] != [0, 0.5, 1, 1.5]
    assert sum(
        models[0].chance(b" ka" + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)
    assert len(scores) == len(rows)
    for (doc_id, _), _, _, bits, n_looped in scores:
        assert n_looped == count_looping_ngrams(extract_ngrams(texts[doc_id], order))
        probabilities = map(
            models[folds[doc_id]].chance, extract_ngrams(texts[doc_id], order)
        )
        assert bits == pytest.approx(-sum(map(math.log2, probabilities)), rel=1e-5)


def test_filter_separates_high_and_low_quality_held_out_documents(spark, larger_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, larger_dir, name) for name in ("documents", "labels")
    )
    scores_df = score_quality(
        docs_df, get_trusted_ids(labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = scores_df.join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    ).selectExpr("quality", "int(kept)")
    retention_rates = dict(held_out_df.groupBy("quality").avg("kept").collect())
    assert retention_rates[1] >= 0.98 and retention_rates[0] <= 0.1


def test_perplexity_threshold_is_per_language_and_robust_to_duplicates(spark):
    # Synthetic low-quality documents, and a language that is absent from the trusted set.
    low_quality = [
        (n, generate_text(n, 100).upper().replace(" ", "!! "), "en")
        for n in range(200, 210)
    ]
    unseen_language = [
        (n, generate_text(n, 100, "zy qu wx jh".split()), None) for n in range(300, 310)
    ]
    clean = [(n, generate_text(min(n, 99), 100), "en") for n in range(170)] + [
        (None, generate_text(999, 100), "en")
    ] * 2
    docs_df = documents(
        spark,
        [*clean, *low_quality, *unseen_language, (400, None, "en"), (401, "", "alone")],
    )
    filtered_df = drop_low_quality(
        docs_df,
        frame(spark, "doc_id BIGINT", [(n,) for n in [*range(60), 0, None, 400]]),
    )
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row[0] for row in clean + unseen_language
    )


def test_rejects_repetition_loops_but_keeps_repeated_passages(spark):
    # Synthetic low-quality documents that repeat the language's most probable words.
    loops = [
        (200, "ter " * 300, "en"),
        (201, "vel ter velter " * 80, "en"),
        (202, generate_text(1, 20) + " vel" * 300, "en"),
    ]
    valid_repeats = [
        (300, "\n".join([generate_text(300, 30)] * 5), "en"),
        (301, generate_text(301, 100) + " ter" * 4, "en"),
    ]
    docs_df = documents(
        spark,
        [(n, generate_text(n, 100), "en") for n in range(100)] + loops + valid_repeats,
    )
    scores_df = score_quality(
        docs_df, frame(spark, "doc_id BIGINT", [(n,) for n in range(60)])
    )
    rejected = scores_df.filter("NOT kept").collect()
    assert {row.doc_id for row in rejected} == {200, 201, 202}
    assert all(row.perplexity < row.ceiling for row in rejected)


def test_keeps_all_non_empty_texts_when_trusted_set_is_empty(spark):
    scores_df = score_quality(
        documents(spark, make_edge_case_rows(0)), frame(spark, "doc_id BIGINT", [])
    ).orderBy("doc_id")
    assert [(row.perplexity, row.kept) for row in scores_df.collect()] == [
        (None, False)
    ] * 2 + [(256, True)] * 6
