"""Test prefix token counts and token files against the reference tokenizer libraries."""

import os
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slatemill.llm import encoding, queries
from slatemill.llm.token_counts import (
    PrefixTokenCounter,
    VocabularyTrie,
    longest_prefix,
    prefix_token_counts,
    tokens_in_prefix,
    total_tokens,
)
from slatemill.llm.token_files import (
    TokenFiles,
    pack_planes,
    unpack_planes,
    write_token_files,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, select
from tests.support import configured

PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \t\n\r.,;:!?'01aJΣİß̌́ \u0085▁\x00\x1c入🙂",
    *(
        "  ",
        "the",
        "The",
        "ing",
        "inter",
        "national",
        "'s",
        "'LL",
        "<s>",
        "<0x0A>",
        "<|endoftext|>",
        "<|EndOfText|>",
    ),
]
edge_case_texts = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    min_size=1,
)
hypothesis_settings = settings(deadline=None, database=None, max_examples=200)


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def library(name):
    if name == PIECES:
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def kernel(name):
    path = get_tokenizer_path(name)
    return (
        PrefixTokenCounter(VocabularyTrie.load(path))
        if name == PIECES
        else encoding.TextEncoder(Path(path).read_text())
    )


@hypothesis_settings
@given(edge_case_texts)
def test_prefix_counts_match_reference_tokenizer(texts):
    expected = [
        [len(library(PIECES)(text[:n])) for n in range(len(text) + 1)] for text in texts
    ]
    assert kernel(PIECES).counts(texts).to_pylist() == expected


@pytest.mark.parametrize("name", [WORDS, BYTES])
@hypothesis_settings
@given(texts=edge_case_texts)
def test_encoder_ids_match_reference_tokenizer(name, texts):
    offsets, ids = kernel(name).encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(library(name), texts)
    )


def test_encoder_is_correct_after_cache_reset(monkeypatch):
    monkeypatch.setattr(encoding, "MAX_REMEMBERED_WORDS", 50)
    for text in (generate_text(seed, 40) for seed in range(5)):
        assert kernel(WORDS).encode(pa.array([text]))[1].tolist() == library(WORDS)(
            text
        )


def test_prefix_counts_support_truncation_and_token_budget_queries(spark):
    encode = library(PIECES)
    rows = [
        *make_edge_case_rows(0),
        *[(None, "an international understanding")] * 2,
        (9, generate_text(1, 9000)),
    ]
    counts_df = prefix_token_counts(documents(spark, rows), get_tokenizer_path(PIECES))
    results = counts_df.select(
        "n_bytes", total_tokens(), tokens_in_prefix(12), longest_prefix(2)
    ).collect()
    for result, text in zip(results, (text or "" for _, text in rows), strict=True):
        max_prefix_len = max(
            n for n in range(min(len(text), 40) + 1) if len(encode(text[:n])) <= 2
        )
        assert tuple(result) == (
            len(text.encode()),
            len(encode(text)),
            len(encode(text[:12])),
            max_prefix_len,
        )
    assert prefix_token_counts(
        documents(spark, []), get_tokenizer_path(PIECES)
    ).isEmpty()


@hypothesis_settings
@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.integers(1, 9))
def test_plane_packing_round_trips_token_ids(ids, block_size):
    assert (
        unpack_planes(pack_planes(np.array(ids, np.uint32), block_size)).tolist() == ids
    )


def test_unpacking_corrupted_plane_raises():
    frames = pack_planes(np.arange(200, dtype=np.uint32), 200)
    # Deliberately corrupt one byte.
    frames[0] = frames[0][:50] + b"\xff" + frames[0][51:]
    with pytest.raises(zstandard.ZstdError):
        unpack_planes(frames)


def test_token_files_round_trip_in_order_and_support_range_reads(spark, tmp_path):
    rows = [
        (None, "no id"),
        *make_edge_case_rows(-20),
        *[(5, "twice")] * 2,
        *((n, generate_text(n, n)) for n in range(10, 90)),
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            documents(spark, reversed(rows)),
            str(tmp_path / "ids"),
            get_tokenizer_path(WORDS),
            70_000,
            block_ids=64,
        )
    files = TokenFiles(spark, str(tmp_path / "ids"))
    ids = [[*library(WORDS)(text or ""), 70_000] for _, text in rows]
    expected = list(
        zip((row[0] for row in rows), accumulate(map(len, ids), initial=0), ids)
    )

    def read_documents(*token_range):
        stored = files.documents(*token_range).orderBy("start").collect()
        return [
            (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist())
            for row in stored
        ]

    assert (
        read_documents() == expected
        and files.index().select("part").distinct().count() > 1
    )
    for start, stop in [
        (0, 1),
        (expected[40][1], expected[50][1]),
        (9000, 9001),
        (7, 7),
        (10**9, 10**10),
    ]:
        assert read_documents(start, stop) == [
            row
            for row in expected
            if max(row[1], start) < min(row[1] + len(row[2]), stop)
        ]
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path / "none"), get_tokenizer_path(WORDS), 2
        )
        .documents()
        .isEmpty()
    )


def test_queries_match_reference_tokenizers_on_sample_data(spark, sample_dir):
    texts = select("FROM documents ORDER BY doc_id", sample_dir)["text"].to_pylist()
    expected_counts = [len(library(PIECES)(text)) for text in texts]
    count_rows = sorted(queries.token_counts(spark, sample_dir).collect())
    assert [(row.n_tokens, row.over_limit) for row in count_rows] == [
        (n, n > 4096) for n in expected_counts
    ]

    ids = [np.array([*library(WORDS)(text), 2], "<u4") for text in texts]
    expected = zip(
        accumulate(map(len, ids), initial=0), map(len, ids), map(zlib.crc32, ids)
    )
    assert [
        tuple(row[1:])
        for row in sorted(queries.token_planes(spark, sample_dir).collect())
    ] == list(expected)
