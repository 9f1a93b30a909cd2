"""Latent semantic analysis of TF-IDF passages via distributed randomized SVD (Halko, Martinsson and Tropp, 2011).

Feature hashing maps words to a fixed number of terms, so aggregates and broadcasts scale with the number of terms
times the rank, regardless of corpus size. Passages are never collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slatemill.functions.arrays import equal_length_blocks, row_indices_to_offsets
from slatemill.llm.kernels import (
    to_binary_column,
    from_binary_column,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)
from slatemill.llm.words import ALPHANUMERIC, WordBatch
from slatemill.models.distributed import ManagedBroadcast, sum_over_tasks, task_count
from slatemill.sources.scratch import materialize

# Term 0 is reserved for padding the last passage of a text and has zero weight.
N_TERMS = 1 << 15
PASSAGE_WORDS = 32
_OVERSAMPLING = 8
_PASSAGES_PER_CACHE_BLOCK = 256
_PASSAGES_PER_SUM = 1 << 15


class Passages(NamedTuple):
    """Fixed-size word windows, with their source ``rows``, word offsets (``starts``) and sorted ``terms``."""

    rows: np.ndarray
    starts: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray, hashes: np.ndarray, stride: int) -> Passages:
        """Extract a passage every ``stride`` words from each text, stopping once a passage reaches the end."""
        word_counts = np.diff(offsets)
        n_passages = (word_counts > 0) - np.minimum(
            PASSAGE_WORDS - word_counts, 0
        ) // stride
        padded_offsets = lengths_to_offsets(word_counts + PASSAGE_WORDS)
        padded = np.zeros(padded_offsets[-1] + PASSAGE_WORDS, np.uint16)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = np.maximum(
            hashes.astype(np.uint16) & (N_TERMS - 1), 1
        )
        rows = np.repeat(np.arange(len(word_counts)), n_passages)
        starts = stride * concat_ranges(0, n_passages)
        terms = np.lib.stride_tricks.sliding_window_view(padded, PASSAGE_WORDS)[
            padded_offsets[rows] + starts
        ]
        return cls(rows, starts, np.sort(terms.astype(np.int32), axis=1))


@dataclass(frozen=True)
class LatentSpace:
    """Per-term ``idf`` weights and a ``basis`` of the leading right singular vectors, with rows scaled by IDF."""

    idf: np.ndarray
    basis: np.ndarray

    def norms(self, terms: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector. A term's k-th repeat adds 2k + 1 to its squared count."""
        terms_by_pos = terms.T.copy()
        factors = np.ones(terms_by_pos.shape, np.uint8)
        for pos in range(1, PASSAGE_WORDS):
            factors[pos] += (terms_by_pos[pos] == terms_by_pos[pos - 1]) * (
                factors[pos - 1] + 1
            )
        return np.sqrt((np.square(self.idf).take(terms_by_pos) * factors).sum(axis=0))

    def coordinates(self, terms: np.ndarray, scales: np.ndarray) -> np.ndarray:
        """Project each passage's TF-IDF vector into the latent space and multiply it by its scale factor."""
        sums = np.empty((len(terms), self.basis.shape[1]), np.float32)
        ones = np.ones(PASSAGE_WORDS, np.float32)
        for start in range(0, len(terms), _PASSAGES_PER_CACHE_BLOCK):
            rows = slice(start, start + _PASSAGES_PER_CACHE_BLOCK)
            np.matmul(
                ones,
                self.basis.take(terms[rows].T, axis=0).reshape(PASSAGE_WORDS, -1),
                out=sums[rows].ravel(),
            )
        return sums * scales[:, None]


def fit_latent_space(
    corpus: DataFrame, queries: DataFrame, rank: int, n_iterations: int, seed: int
) -> LatentSpace:
    """Fit a truncated SVD to the L2-normalized TF-IDF vectors of all passages in both inputs' ``text`` columns.

    Queries are upweighted to match the total weight of the corpus, so the space captures query topics as well as
    common ones. Fitting takes one pass for document frequencies, one per power iteration, and one to rotate the basis.
    """
    spark = corpus.sparkSession
    texts = corpus.selectExpr("text", "false AS is_query").union(
        queries.selectExpr("text", "true")
    )
    passages = materialize(
        texts.mapInArrow(
            _split_into_passages, "is_query BOOLEAN, n_passages BIGINT, terms BINARY"
        )
    )
    counts = passages.selectExpr(
        "sum(n_passages)", "sum(n_passages) FILTER (WHERE is_query)"
    ).first()
    n_passages, n_query_passages = (count or 0 for count in counts)
    query_weight = max((n_passages - n_query_passages) / max(n_query_passages, 1), 1)

    def sum_passages(
        accumulate: Callable, space: LatentSpace | None, *shape: int
    ) -> np.ndarray:
        """Apply ``accumulate`` to the terms and weights of all passages and sum the results across tasks."""
        with ManagedBroadcast(spark, space) as broadcast_space:

            def compute_partial_sum(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
                total = np.zeros(shape)
                local_space = broadcast_space.load()
                for terms, is_query in _iter_stored_passages(batches):
                    accumulate(
                        total,
                        local_space,
                        terms,
                        np.where(is_query, query_weight, 1).astype(np.float32),
                    )
                return total

            size = math.prod(shape)
            n_tasks = task_count(spark, n_passages)
            total = sum_over_tasks(
                passages,
                compute_partial_sum,
                size,
                n_tasks,
                np.float32,
                always_shuffle=size > N_TERMS,
            )
        return total.reshape(shape)

    idf = np.log1p(
        n_passages / (1 + sum_passages(_accumulate_document_frequencies, None, N_TERMS))
    ).astype(np.float32)
    idf[0] = 0
    width = rank + _OVERSAMPLING
    space = LatentSpace(
        idf,
        np.random.default_rng(seed).standard_normal((N_TERMS, width), np.float32)
        * idf[:, None],
    )
    for _ in range(n_iterations):
        space = LatentSpace(
            idf,
            _orthonormalize(
                sum_passages(_accumulate_gram_product, space, N_TERMS, width)
            )
            * idf[:, None],
        )
    _, rotation = np.linalg.eigh(
        sum_passages(_accumulate_covariance, space, width, width)
    )
    return LatentSpace(
        idf, space.basis @ rotation[:, : -rank - 1 : -1].astype(np.float32)
    )


def _split_into_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each text into non-overlapping passages, emitting one row per text."""
    for batch in rebatch_by_text_size(batches):
        words = WordBatch.of(batch["text"], ALPHANUMERIC)
        passages = Passages.of(words.offsets, words.hashes(), PASSAGE_WORDS)
        offsets = row_indices_to_offsets(passages.rows, len(batch))
        terms = to_binary_column(
            offsets * PASSAGE_WORDS, passages.terms.astype(np.uint16).ravel()
        )
        yield pa.record_batch(
            {
                "is_query": batch["is_query"],
                "n_passages": np.diff(offsets),
                "terms": terms,
            }
        )


def _iter_stored_passages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        terms = from_binary_column(batch["terms"], np.uint16)[1].reshape(
            -1, PASSAGE_WORDS
        )
        is_query = np.repeat(
            batch["is_query"].to_numpy(zero_copy_only=False),
            batch["n_passages"].to_numpy(),
        )
        for start in range(0, len(terms), _PASSAGES_PER_SUM):
            yield terms[start : start + _PASSAGES_PER_SUM], is_query[
                start : start + _PASSAGES_PER_SUM
            ]


def _accumulate_document_frequencies(
    total: np.ndarray, _space: None, terms: np.ndarray, _weights: np.ndarray
) -> None:
    """Add the number of passages containing each term to ``total``."""
    total += np.bincount(
        terms[np.diff(terms, axis=1, prepend=np.uint16(0)) > 0], minlength=N_TERMS
    )


def _accumulate_gram_product(
    total: np.ndarray, space: LatentSpace, terms: np.ndarray, weights: np.ndarray
) -> None:
    """Accumulate this batch's contribution to A'AQ, where A is the passage matrix and Q is the basis."""
    coordinates = space.coordinates(terms, weights / np.square(space.norms(terms)))
    flat_terms = terms.ravel()
    passage_indices = np.argsort(flat_terms, kind="stable") // PASSAGE_WORDS
    for term_ids, positions in equal_length_blocks(
        row_indices_to_offsets(flat_terms, N_TERMS), 4 * total.shape[1]
    ):
        passage_coordinates = coordinates.take(
            passage_indices[positions.T], axis=0
        ).reshape(positions.shape[1], -1)
        sums = np.ones(positions.shape[1], np.float32) @ passage_coordinates
        total[term_ids] += sums.reshape(len(term_ids), -1) * space.idf[term_ids, None]


def _accumulate_covariance(
    total: np.ndarray, space: LatentSpace, terms: np.ndarray, weights: np.ndarray
) -> None:
    """Accumulate this batch's contribution to (AQ)'AQ."""
    coordinates = space.coordinates(terms, np.sqrt(weights) / space.norms(terms))
    total += coordinates.T @ coordinates


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space, padded with zero columns if the matrix is rank-deficient."""
    chunks = (chunk.astype(np.float64) for chunk in np.array_split(matrix, 32))
    eigenvalues, eigenvectors = np.linalg.eigh(sum(chunk.T @ chunk for chunk in chunks))
    is_nonzero = eigenvalues > 1e-10 * eigenvalues[-1]
    return matrix @ (
        eigenvectors * is_nonzero / np.sqrt(np.where(is_nonzero, eigenvalues, 1))
    ).astype(np.float32)
