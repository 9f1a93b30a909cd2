"""Vectorised word splitting and hashing for text columns, without allocating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slatemill.functions.arrays import offsets_to_row_indices
from slatemill.llm.kernels import (
    GOLDEN_RATIO_64,
    to_binary_column,
    from_binary_column,
    sliding_uint64_view,
    concat_ranges,
    mix64,
)

_SPACE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]

# Byte translation tables for text normalisation. Each maps separators to spaces and affects only ASCII.
VERBATIM = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
LOWER_CASE = VERBATIM.lower()
ALPHANUMERIC = b"".join(
    byte if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
).lower()

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class WordBatch(NamedTuple):
    """The words of a batch of texts, indexed consecutively across the batch.

    ``data`` holds the normalised, space-padded texts. ``text_starts`` gives each text's byte offset in ``data``,
    ``starts`` and ``ends`` give each word's byte range, and ``offsets`` gives each text's range of word indices.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> WordBatch:
        """Split a string or binary column into words. Null text yields no words."""
        padded = pc.binary_join_element_wise(
            b"", texts.cast(pa.binary()).fill_null(b""), b" "
        )
        text_offsets, text_bytes = from_binary_column(padded, np.uint8)
        data = np.frombuffer(
            text_bytes.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = data != _SPACE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            data,
            text_offsets[:-1] + 1,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of the text containing each word."""
        return offsets_to_row_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its 8-byte chunks."""
        chunks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        sums = mix64(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)

        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, n_tail_chunks)
        byte_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_chunks = (
            chunks[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        np.add.at(
            sums, word_indices, mix64(mix64(tail_chunks) + byte_offsets.view(np.uint64))
        )
        return mix64(sums)

    def column(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``indices``, or all words by default, as a binary column."""
        bounds = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        return to_binary_column(bounds, self.data).take(
            2 * (np.arange(len(self.starts)) if indices is None else indices)
        )

    def joined(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return each text's words as space-joined bytes, optionally keeping only those at ascending ``indices``."""
        offsets = (
            self.offsets if indices is None else np.searchsorted(indices, self.offsets)
        )
        word_lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), self.column(indices)
        )
        return pc.binary_join(word_lists, pa.scalar(b" "))


def window_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
    multiplier: np.uint64 = GOLDEN_RATIO_64,
) -> np.ndarray:
    """Hash the window of ``width`` words at each of ``starts``. A different odd multiplier gives an unrelated hash."""
    sums = hashes[starts]
    for offset in range(1, width):
        sums *= multiplier
        sums += hashes[offset:][starts]
    return mix64(sums)
