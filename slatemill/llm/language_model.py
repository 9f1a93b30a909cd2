"""A byte-level interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), stored as a DataFrame.

Bytes need no vocabulary or word segmentation, so one model covers every language with no out-of-vocabulary tokens.
An n-gram is packed into an integer as a leading 1 followed by its bytes. Shifting out the last byte gives its
context, and the empty context is 1.

Texts are split into two folds by hash, and each text is scored with counts from the other fold. This prevents
leakage: a training text and its duplicates get the same perplexity as a comparable held-out text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.arrays import search_sorted_ids
from slatemill.limits import Limit
from slatemill.llm.blocks import (
    ROW_BYTES,
    block_id_sql,
    group_by_block,
    compress_texts,
    decompress_texts,
)
from slatemill.llm.kernels import (
    distinct,
    sliding_uint64_view,
    lengths_to_offsets,
    split_by_size,
    rebatch_by_text_size,
)
from slatemill.operators.joins import lookup_join
from slatemill.sources.scratch import materialize, materialize_with_metrics

# Maximum bytes of text per scoring block. A block's distinct n-grams are looked up in the model together.
BLOCK_BYTES = Limit("spark.slatemill.scoringBlockBytes", 32 << 20)
MAX_ORDER = 7
# The longest word or phrase, in bytes, whose repetition counts as a loop.
MAX_LOOP_PERIOD = 32
FOLD_SQL = "CAST(pmod(xxhash64(text), 2) AS INT)"
# Composite key that identifies a scored row even when ids are null or duplicated.
ROW_KEY_SQL = "struct(CAST(doc_id AS BIGINT) AS doc_id, xxhash64(text, lang) AS digest)"

# Start- and end-of-text sentinels. Neither byte occurs in valid UTF-8.
_START, _END = b"\xfe", b"\xff"
_SLICE_BYTES = 2 << 20
_MAX_PENDING_COUNTS = 1 << 20
_SCORES_SCHEMA = "identity STRUCT<doc_id: BIGINT, digest: BIGINT>, lang STRING, n_bytes BIGINT, bits DOUBLE, n_looped BIGINT"


@dataclass(frozen=True)
class LanguageModel:
    """An n-gram model with one row per ``fold`` and ``gram``, for all lengths up to ``order``.

    The probability of a byte is its n-gram's discounted probability (``share``) plus the context's ``backoff`` weight
    times the next lower-order probability. The recursion ends at a uniform distribution over all bytes.
    """

    table: DataFrame
    order: int

    @classmethod
    def train(cls, corpus: DataFrame, order: int = 5) -> LanguageModel:
        """Train on every non-null ``text``, without truncation or pruning. With no texts, the model is uniform."""
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
        top_order = _count_top_order_ngrams(
            corpus.filter("text IS NOT NULL").selectExpr(f"{FOLD_SQL} AS fold", "text"),
            order,
        )

        # Lower orders use continuation counts: the number of distinct bytes that precede the n-gram.
        with_suffixes = top_order.selectExpr(
            "*", f"explode(sequence(1, {order})) AS n"
        ).selectExpr(
            "fold",
            "n",
            f"{_ngram_suffix_sql(f'least(n + 1, {order})')} AS gram",
            f"if(n = {order}, count, 1) AS count",
        )
        counts = with_suffixes.distinct().groupBy(
            "fold", "n", expr(f"{_ngram_suffix_sql('n')} AS gram")
        )
        counts = materialize(counts.agg(expr("sum(count) AS count")))

        discounted = lookup_join(
            counts, materialize(_estimate_discounts(counts)), ["fold", "n"]
        ).selectExpr(
            "fold",
            "gram",
            "count",
            "shiftright(gram, 8) AS context",
            "discounts[int(least(count, 3)) - 1] AS discount",
        )
        # A context is followed by at most 256 distinct bytes, so the window partitions are small.
        context_window = "OVER (PARTITION BY fold, context)"
        weighted = discounted.selectExpr(
            "fold",
            "gram",
            "context",
            f"(count - discount) / sum(count) {context_window} AS share",
            f"sum(discount) {context_window} / sum(count) {context_window} AS backoff",
        )
        unpivot_sql = "stack(2, gram, share, NULL, context, NULL, backoff) AS (gram, share, backoff)"
        by_gram = weighted.selectExpr("fold", unpivot_sql).groupBy("fold", "gram")
        table = by_gram.agg(
            expr("float(coalesce(max(share), 0)) AS share"),
            expr("float(coalesce(max(backoff), 1)) AS backoff"),
        )
        return cls(materialize(table), order)

    def surprise(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``identity``, ``lang``, ``n_bytes``, surprisal in ``bits`` (including the end sentinel) and
        ``n_looped``, the number of n-grams in a repetition loop: those that also occur one and two short periods back.

        The model is never collected. Documents are split into blocks by language and fold, each block's distinct
        n-grams are joined to the model, and the matches are cogrouped with the block. Null texts are treated as empty.
        """
        order = self.order

        def build_lookup_keys(block: pa.Table) -> pa.Table:
            ngrams = np.zeros(0, np.int64)
            for texts in _iter_text_slices(block):
                ngrams = distinct(
                    np.append(
                        ngrams, pc.unique(_extract_ngrams(texts, order)).to_numpy()
                    )
                )
            suffixes = [_ngram_suffix(ngrams, n) for n in range(1, order + 1)]
            ngrams = distinct(
                np.concatenate(
                    [
                        distinct(keys)
                        for suffix in suffixes
                        for keys in (suffix, suffix >> 8)
                    ]
                )
            )
            block_columns = {
                name: pa.repeat(block[name][0], len(ngrams))
                for name in ("block", "fold")
            }
            return pa.table({**block_columns, "gram": ngrams})

        def score_block(block: pa.Table, model_rows: pa.Table) -> pa.Table:
            lookup = _NgramLookup(model_rows, order)
            metrics = map(
                np.concatenate, zip(*map(lookup.measures, _iter_text_slices(block)))
            )
            columns = dict(zip(("n_bytes", "bits", "n_looped"), metrics))
            return pa.table(
                {"identity": block["identity"], "lang": block["lang"], **columns}
            )

        blocks = compress_texts(_assign_blocks(documents))
        lookup_keys = group_by_block(blocks).applyInArrow(
            build_lookup_keys, "block BIGINT, fold INT, gram BIGINT"
        )
        model_rows = lookup_keys.join(self.table, ["fold", "gram"]).drop("fold")
        return (
            group_by_block(blocks)
            .cogroup(group_by_block(model_rows))
            .applyInArrow(score_block, _SCORES_SCHEMA)
        )


class _NgramLookup:
    """In-memory lookup table of the model rows needed to score one block."""

    def __init__(self, model_rows: pa.Table, order: int):
        model_rows = model_rows.sort_by("gram")
        self.order = order
        # Index 0 holds the defaults for unseen n-grams.
        self.grams = np.append(0, model_rows["gram"].to_numpy())
        self.shares = np.append(0.0, model_rows["share"].to_numpy())
        self.backoffs = np.append(1.0, model_rows["backoff"].to_numpy())

    def measures(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's byte length, surprisal in bits and looped n-gram count."""
        encoded = _extract_ngrams(texts, self.order).dictionary_encode()
        probs = np.full(len(encoded.dictionary), 1 / 256)
        for n in range(1, self.order + 1):
            suffixes, inverse = np.unique(
                _ngram_suffix(encoded.dictionary.to_numpy(), n), return_inverse=True
            )
            probs = (
                self.shares[self._rows(suffixes)][inverse]
                + self.backoffs[self._rows(suffixes >> 8)][inverse] * probs
            )
        indices = encoded.indices.to_numpy()
        n_bytes = np.array(list(map(len, texts)))
        starts = lengths_to_offsets(n_bytes + 1)[:-1]
        return (
            n_bytes,
            -np.add.reduceat(np.log2(probs).take(indices), starts),
            _count_looped_ngrams(indices, starts),
        )

    def _rows(self, ngrams: np.ndarray) -> np.ndarray:
        rows, found = search_sorted_ids(self.grams, ngrams)
        return rows * found


def _extract_ngrams(texts: Sequence[bytes], order: int) -> pa.Array:
    """Return the packed n-gram ending at each byte of each text, including its end sentinel."""
    padding = _START * MAX_ORDER
    data = b"".join(padding + text.replace(_START, _END) + _END for text in texts)
    ngrams = sliding_uint64_view(data, ">").astype(np.int64)[
        np.frombuffer(data, np.uint8)[MAX_ORDER:] != _START[0]
    ]
    return pa.array(_ngram_suffix(ngrams, order))


def _count_looped_ngrams(ngrams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Count the n-grams that continue a repetition loop within each text. ``starts`` holds each text's offset."""
    min_period = np.zeros(len(ngrams), np.uint8)
    for period in range(MAX_LOOP_PERIOD, 0, -1):
        is_repeat = ngrams[period:] == ngrams[:-period]
        min_period[
            np.flatnonzero(is_repeat[period:] & is_repeat[:-period]) + 2 * period
        ] = period
    positions = np.flatnonzero(min_period > 0)
    rows = np.searchsorted(starts, positions, "right") - 1
    return np.bincount(
        rows[positions - 2 * min_period[positions] >= starts[rows]],
        minlength=len(starts),
    )


def _ngram_suffix(ngrams: np.ndarray, n: int) -> np.ndarray:
    return ngrams & (1 << 8 * n) - 1 | 1 << 8 * n


def _ngram_suffix_sql(n: str) -> str:
    """Return the SQL equivalent of :func:`_ngram_suffix`."""
    return f"((gram & (shiftleft(1L, 8 * {n}) - 1)) | shiftleft(1L, 8 * {n}))"


def _iter_text_slices(block: pa.Table) -> Iterator[list[bytes]]:
    return (
        decompress_texts(block[rows])
        for rows in split_by_size(block["weight"].to_numpy(), _SLICE_BYTES)
    )


def _count_top_order_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count the highest-order n-grams per fold, with map-side aggregation before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by(["fold", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns({"count_sum": "count"})

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in rebatch_by_text_size(batches, 2 * _SLICE_BYTES):
            for fold in pc.unique(batch["fold"]):
                fold_texts = (
                    batch["text"]
                    .filter(pc.equal(batch["fold"], fold))
                    .cast(pa.binary())
                    .to_pylist()
                )
                ngrams, counts = pc.value_counts(
                    _extract_ngrams(fold_texts, order)
                ).flatten()
                pending.append(
                    pa.table(
                        {
                            "fold": pa.repeat(fold, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )
                )
            if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                yield from merge_counts(pending).to_batches()
                pending = []
        if pending:
            yield from merge_counts(pending).to_batches()

    partial_counts = texts.mapInArrow(
        count_ngrams, "fold INT, gram BIGINT, count BIGINT"
    )
    return partial_counts.groupBy("fold", "gram").agg(expr("sum(count) AS count"))


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the ``discounts`` for n-gram counts of 1, 2 and 3+, per fold and order.

    Falls back to 0.5, 1 and 1.5 when there are too few rare n-grams for a valid estimate, as with unigrams.
    """
    count_of_counts = counts.groupBy("fold", "n").agg(
        *(expr(f"count_if(count = {k}) AS seen_{k}") for k in (1, 2, 3, 4))
    )
    ratio = "try_divide(seen_1, seen_1 + 2 * seen_2)"
    estimates = ", ".join(
        f"{k} - {k + 1} * {ratio} * try_divide(seen_{k + 1}, seen_{k})"
        for k in (1, 2, 3)
    )
    is_valid = (
        "forall(sequence(1, 3), k -> estimates[k - 1] > 0 AND estimates[k - 1] < k)"
    )
    return count_of_counts.selectExpr(
        "fold", "n", f"array({estimates}) AS estimates"
    ).selectExpr(
        "fold", "n", f"if({is_valid}, estimates, array(0.5D, 1D, 1.5D)) AS discounts"
    )


def _assign_blocks(documents: DataFrame) -> DataFrame:
    """Assign each document a ``block`` and the opposite ``fold``, whose counts are used to score it."""
    rows = documents.selectExpr(
        "doc_id", "text", "lang", "xxhash64(lang) AS language", f"{ROW_BYTES} AS weight"
    )
    spark = documents.sparkSession
    sizes = rows.groupBy("language").agg(expr("sum(weight) AS language_bytes"))
    sizes, metrics = materialize_with_metrics(
        sizes, "coalesce(sum(language_bytes), 0) AS n_bytes"
    )
    target_block_bytes = max(
        metrics["n_bytes"] // (2 * spark.sparkContext.defaultParallelism), _SLICE_BYTES
    )
    blocks_per_fold_sql = f"ceil(language_bytes / {2 * min(target_block_bytes, BLOCK_BYTES.of(spark))}) AS n_blocks"
    rows = lookup_join(
        rows, sizes.selectExpr("language", blocks_per_fold_sql), ["language"]
    )
    block_sql = f"xxhash64(language, {FOLD_SQL}, {block_id_sql('n_blocks')}) AS block"
    return rows.selectExpr(
        block_sql,
        f"1 - {FOLD_SQL} AS fold",
        f"{ROW_KEY_SQL} AS identity",
        "lang",
        "weight",
        "text",
    )
