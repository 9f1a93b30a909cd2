"""Encode texts with a ``tokenizers`` file inside a task, caching token ids per word where the result is identical."""

from __future__ import annotations

import json
import os
import re
import string
from collections.abc import Callable
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from slatemill.llm.kernels import (
    to_binary_column,
    from_binary_column,
    lengths_to_offsets,
    split_by_size,
)
from slatemill.llm.words import VERBATIM, WordBatch

# The word cache is cleared once it exceeds either of these limits.
MAX_REMEMBERED_WORDS = 1_000_000
MAX_CACHE_BYTES = 64 << 20
# The tokenizers library allocates several objects per token, so keep the input to each call small.
_ENCODE_CALL_BYTES = 1 << 14

_IS_CAPITAL, _IS_SMALL, _IS_MARK = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (string.ascii_uppercase, string.ascii_lowercase, ".,;:!?")
)

# Preprocessing config of a tokenizer whose model sees only lowercased words, regardless of the whitespace between them.
_WORDWISE_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


class TextEncoder:
    """Produces the same token ids as ``tokenizers`` with no added special tokens, truncation or padding.

    Any tokenizer is supported. If it is known to encode words independently, it is only called on cache misses,
    which is several times faster. Broadcast the encoder to share the word cache across all tasks on a worker.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._word_by_word = all(
            config[name] == step for name, step in _WORDWISE_TOKENIZER_CONFIG.items()
        ) and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the flattened 32-bit token ids. Null texts produce no tokens."""
        if not self._word_by_word:
            return from_binary_column(
                _encode_column(texts.cast(pa.binary()).fill_null(b""), self._texts_ids),
                np.uint32,
            )
        if (
            len(self._words) > MAX_REMEMBERED_WORDS
            or self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES
        ):
            self._forget()
        words = _pretokenize(WordBatch.of(texts, VERBATIM))
        encoded = words.column().dictionary_encode()
        word_offsets, ids = from_binary_column(
            self._recalled(encoded.dictionary).take(encoded.indices), np.uint32
        )
        return word_offsets[words.offsets], ids

    def _recalled(self, distinct_words: pa.Array) -> pa.Array:
        """Look up each word's token ids, encoding and caching misses. The hash table is built on the smaller side."""
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays(
            [self._ids, _encode_column(new_words, self._words_ids)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _texts_ids(self, texts: list[bytes]) -> list[list[int]]:
        decoded = [text.decode(errors="replace") for text in texts]
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]

    def _words_ids(self, words: list[bytes]) -> list[list[int]]:
        """Encode words. Those containing only a-z go straight to the model, as preprocessing would not change them."""
        is_lower_alpha = [word.isalpha() and word.islower() for word in words]
        fallback_ids = iter(
            self._texts_ids(
                [
                    word
                    for word, fast_path in zip(words, is_lower_alpha)
                    if not fast_path
                ]
            )
        )
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                [token.id for token in tokenize(word.decode())]
                if fast_path
                else next(fallback_ids)
            )
            for word, fast_path in zip(words, is_lower_alpha)
        ]

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.binary())


def _pretokenize(words: WordBatch) -> WordBatch:
    """Reduce word cardinality without changing token ids: "Word." becomes "word" and ".", as in the tokenizer."""
    data = words.data.copy()
    starts = words.starts
    ends = words.ends
    upper_starts = starts[_IS_CAPITAL[data[starts]]]
    data[upper_starts[_IS_SMALL[data[upper_starts + 1]]]] += ord("a") - ord("A")

    punct_idx = np.flatnonzero(_IS_MARK[data[ends - 1]])
    punct_idx = punct_idx[_IS_SMALL[data[ends[punct_idx] - 2]]]
    splits = ends[punct_idx] - 1
    offsets = words.offsets + np.searchsorted(punct_idx, words.offsets)
    return WordBatch(
        data,
        words.text_starts,
        np.insert(starts, punct_idx + 1, splits),
        np.insert(ends, punct_idx, splits),
        offsets,
    )


def _encode_column(
    texts: pa.Array, encode: Callable[[list[bytes]], list[list[int]]]
) -> pa.Array:
    """Encode a binary column of texts into a binary column of packed token ids."""
    columns = [pa.array([], pa.binary())]
    for chunk in split_by_size(
        np.diff(from_binary_column(texts, np.uint8)[0]) + 1, _ENCODE_CALL_BYTES
    ):
        ids = encode(texts[chunk].to_pylist())
        flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
        columns.append(
            to_binary_column(
                lengths_to_offsets(np.fromiter(map(len, ids), np.int64)), flat_ids
            )
        )
    return pa.concat_arrays(columns)
