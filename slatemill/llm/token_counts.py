"""Exact SentencePiece BPE token counts for every prefix of a text, computed in a single pass.

Truncating a text changes the merges at its end, so prefix counts can't be derived from the full encoding.
However, a token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning
that it re-encodes to itself. Exactly one token ending at each character is therefore compatible with the last token
of the prefix before it, and adds to that prefix's count. This recurrence is vectorised over a whole batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from sentencepiece import SentencePieceProcessor

from slatemill.functions.arrays import from_ragged, search_sorted_ids
from slatemill.llm.kernels import (
    GOLDEN_RATIO_64,
    to_binary_column,
    from_binary_column,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
)

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_N_CODE_POINTS = 0x110000
_SLICE_BYTES = 2 << 20
_VERDICT_BITS = 21
_COUNTS_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, prefix_tokens ARRAY<INT>"


def prefix_token_counts(documents: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``prefix_tokens`` for each row, where ``prefix_tokens[i]`` is the token
    count of the first ``i`` characters, excluding BOS and EOS tokens.

    The result can be persisted and queried later: :func:`total_tokens`, :func:`tokens_in_prefix` and
    :func:`longest_prefix` need neither the text nor the tokenizer.

    Null text is treated as empty and yields [0]. Duplicate rows and null ids get no special handling.
    No shuffle is needed. The model file is read on the driver. It must use byte fallback and must not normalise
    the text, since normalisation would make a prefix depend on the characters after it.
    """
    counter_bc = documents.sparkSession.sparkContext.broadcast(
        PrefixTokenCounter(VocabularyTrie.load(model_path))
    )

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            texts = batch["text"].cast(pa.binary()).fill_null(b"").to_pylist()
            counts = counter_bc.value.counts(
                [text.decode(errors="replace") for text in texts]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": [*map(len, texts)],
                    "prefix_tokens": counts,
                }
            )

    return documents.selectExpr("CAST(doc_id AS BIGINT)", "text").mapInArrow(
        count_tokens, _COUNTS_SCHEMA
    )


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return expr("CAST(element_at(prefix_tokens, -1) AS BIGINT)")


def tokens_in_prefix(n_chars: int | str) -> Column:
    """Return the token count of the first ``n_chars`` characters. Accepts an integer or a SQL expression."""
    return expr(
        f"CAST(prefix_tokens[CAST(least(greatest({n_chars}, 0), size(prefix_tokens) - 1) AS INT)] AS BIGINT)"
    )


def longest_prefix(max_tokens: int | str) -> Column:
    """Return the character length of the longest prefix within ``max_tokens``, an integer or a SQL expression.

    Counts are not monotonic, as completing a word can reduce them, so the search continues past the first overflow.
    """
    length_sql = (
        f"array_max(transform(prefix_tokens, (n, at) -> if(n <= {max_tokens}, at, 0)))"
    )
    return expr(
        f"if(element_at(prefix_tokens, -1) <= {max_tokens}, size(prefix_tokens) - 1, {length_sql})"
    ).cast("bigint")


@dataclass(frozen=True)
class VocabularyTrie:
    """A trie of the model's vocabulary pieces. Its size depends on the model, not the corpus.

    Node 0 represents all out-of-vocabulary characters. The single-character nodes come next, and ``letters`` maps
    code points to their ids. Each edge is encoded as ``parent_id * n_letters + char_id``.
    """

    model: bytes
    letters: np.ndarray
    n_letters: int
    edges: np.ndarray
    children: np.ndarray
    # Token id of each node, or -1 if the node is not a complete piece.
    tokens: np.ndarray
    # Whether each pair of characters appears adjacently in any piece.
    joinable: np.ndarray

    @classmethod
    def load(cls, path: str) -> VocabularyTrie:
        model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            processor.id_to_piece(i): i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        }
        alphabet = sorted({char for piece in pieces for char in piece})
        probe = "  \N{LATIN SMALL LIGATURE FI}\tA\n "
        if (
            processor.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK)
            or not processor.is_byte(processor.encode("\n")[-1])
            or not pieces.keys() >= set(alphabet)
        ):
            raise ValueError(
                f"{path} is not a model with byte fallback that leaves text unnormalised"
            )

        nodes = {char: node_id for node_id, char in enumerate(["", *alphabet])}
        alphabet_size, edges = len(nodes), {}
        joinable = np.zeros((alphabet_size, alphabet_size), bool)
        for piece in pieces:
            for length, (left, right) in enumerate(pairwise(piece), 1):
                joinable[nodes[left], nodes[right]] = True
                child = nodes.setdefault(piece[: length + 1], len(nodes))
                edges[nodes[piece[:length]] * alphabet_size + nodes[right]] = child
        char_ids = np.zeros(_N_CODE_POINTS, np.min_scalar_type(alphabet_size))
        char_ids[[ord(char) for char in alphabet]] = np.arange(1, alphabet_size)
        char_ids[ord(" ")] = char_ids[ord(_SPACE_MARK)]
        sorted_edges, children = np.array(sorted(edges.items())).T.copy()
        tokens = np.array([pieces.get(prefix, -1) for prefix in nodes], np.int32)
        return cls(
            model,
            char_ids,
            alphabet_size,
            sorted_edges,
            children,
            tokens,
            joinable.ravel(),
        )


class PrefixTokenCounter:
    """Computes prefix token counts, keeping pair compatibility in a fixed-size cache shared by a worker's tasks."""

    def __init__(self, vocabulary: VocabularyTrie):
        self._vocabulary = vocabulary

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._vocabulary.model)

    @cached_property
    def _pieces(self) -> list[str]:
        return self._processor.id_to_piece(list(range(len(self._processor))))

    @cached_property
    def _verdicts(self) -> np.ndarray:
        """The token pair compatibility cache. Each entry is ``2 * pair_key + is_compatible``."""
        return np.full(1 << _VERDICT_BITS, -1, np.int64)

    def counts(self, texts: list[str]) -> pa.ListArray:
        """Return the token count of every prefix of each text, from the empty prefix to the full text."""
        vocabulary = self._vocabulary
        # The model prepends a space to every text. That position holds the empty prefix's count in the result.
        code_points = np.frombuffer(
            "".join(f" {text}" for text in texts).encode("utf-32-le"), np.int32
        )
        offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        char_ids = vocabulary.letters.take(code_points)

        # Split between characters that no token can span. The segments repeat often, so deduplicate them.
        is_joinable = np.zeros(len(char_ids) + 1, bool)
        is_joinable[1:-1] = vocabulary.joinable.take(
            char_ids[:-1].astype(np.int64) * vocabulary.n_letters + char_ids[1:]
        )
        is_joinable[offsets] = False
        segments = to_binary_column(
            np.flatnonzero(~is_joinable), char_ids
        ).dictionary_encode()
        distinct_offsets, distinct_char_ids = from_binary_column(
            segments.dictionary, char_ids.dtype
        )
        distinct_deltas = to_binary_column(
            distinct_offsets, self._steps(distinct_offsets, distinct_char_ids)
        )
        deltas = from_binary_column(distinct_deltas.take(segments.indices), np.int32)[
            1
        ].copy()

        fallback_indices = np.flatnonzero(char_ids == 0)
        deltas[fallback_indices] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points[fallback_indices], side="right"
        )
        deltas[offsets[1:-1]] -= np.add.reduceat(deltas, offsets[:-1], dtype=np.int32)[
            :-1
        ]
        counts = np.cumsum(deltas, dtype=np.int32)
        counts[offsets[:-1]] = 0
        return from_ragged(offsets, counts)

    def _steps(self, offsets: np.ndarray, char_ids: np.ndarray) -> np.ndarray:
        """Return the change in token count at each character of each segment."""
        positions = concat_ranges(0, np.diff(offsets))
        starts, ends, tokens = self._occurrences(char_ids, np.append(positions, 0))
        order = np.argsort(
            positions[ends].astype(np.min_scalar_type(positions.max())), kind="stable"
        )
        starts = starts[order]
        ends = ends[order]
        tokens = tokens[order]

        last_tokens = np.full(len(char_ids), -1, np.int64)
        counts = np.ones(len(char_ids), np.int32)
        for level in map(
            slice,
            *zip(
                *pairwise(lengths_to_offsets(np.bincount(positions[ends], minlength=1)))
            ),
        ):
            start = starts[level]
            end = ends[level]
            token = tokens[level]
            has_prefix = positions[start] > 0
            compatible = np.flatnonzero(
                self._fit(np.where(has_prefix, last_tokens[start - 1], -1), token)
            )
            last_tokens[end[compatible]] = token[compatible]
            counts[end[compatible]] = (
                1 + has_prefix[compatible] * counts[start[compatible] - 1]
            )
        if np.any((last_tokens < 0) & (char_ids != 0)):
            raise ValueError("the model does not merge like BPE")
        return np.where(positions > 0, counts - np.roll(counts, 1), counts)

    def _occurrences(
        self, char_ids: np.ndarray, positions: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start, inclusive end and token id of every vocabulary match within a segment."""
        vocabulary, matches = self._vocabulary, []
        starts = ends = np.flatnonzero(char_ids)
        nodes = char_ids[starts].astype(np.int64)
        while True:
            tokens = vocabulary.tokens[nodes]
            match_indices = np.flatnonzero(tokens >= 0)
            matches.append(
                (starts[match_indices], ends[match_indices], tokens[match_indices])
            )
            if not len(active := np.flatnonzero(positions[ends + 1])):
                return [np.concatenate(column) for column in zip(*matches)]
            edge_keys = pa.array(
                nodes[active] * vocabulary.n_letters + char_ids[ends[active] + 1]
            ).dictionary_encode()
            edge_indices, exists = search_sorted_ids(
                vocabulary.edges, edge_keys.dictionary.to_numpy()
            )
            nodes = np.where(exists, vocabulary.children[edge_indices], 0)[
                edge_keys.indices.to_numpy()
            ]
            active = active[nodes > 0]
            nodes = nodes[nodes > 0]
            starts, ends = starts[active], ends[active] + 1

    def _fit(self, left_tokens: np.ndarray, right_tokens: np.ndarray) -> np.ndarray:
        """Check whether each token pair re-encodes to itself. A left token of -1 means no preceding token."""
        pair_keys = (left_tokens + 1) << 30 | right_tokens
        slots = self._slots(pair_keys)
        entries = self._verdicts[slots]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            missing_keys, inverse = np.unique(
                pair_keys[cache_misses], return_inverse=True
            )
            new_entries = 2 * missing_keys + self._encode_to_themselves(missing_keys)
            self._verdicts[self._slots(missing_keys)] = new_entries
            entries[cache_misses] = new_entries[inverse]
        return entries & 1

    def _encode_to_themselves(self, pair_keys: np.ndarray) -> list[bool]:
        pairs = (divmod(pair_key, 1 << 30) for pair_key in pair_keys.tolist())
        sequences = [[left - 1, right] if left else [right] for left, right in pairs]
        # A newline is a byte token that never merges, so it keeps the pair from merging with the leading space.
        texts = [
            "\n" + "".join([self._pieces[token] for token in tokens])
            for tokens in sequences
        ]
        return [
            ids[2:] == tokens
            for ids, tokens in zip(
                self._processor.encode(texts, num_threads=1), sequences
            )
        ]

    @staticmethod
    def _slots(pair_keys: np.ndarray) -> np.ndarray:
        return (
            pair_keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - _VERDICT_BITS)
        ).view(np.int64)
