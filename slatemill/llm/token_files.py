"""On-disk storage of token ids as compressed byte planes, with an index for range reads.

The high bytes of token ids vary far less than the low bytes, and the top bytes are constant. Each block of ids is
therefore transposed into four byte planes, each compressed as a separate Zstandard frame with its own statistics.

A token directory contains two Parquet tables, so that Spark can commit them safely on any file system:

- ``chunks``: one row per run of consecutive complete documents, with their ``doc_ids`` and ``lengths``. ``frames``
  holds the four planes, low byte first, of each block of ``block_ids`` tokens; only a chunk's last block can be
  shorter. Chunks are keyed by ``part`` (the partition in ``doc_id`` order) and their token ``offset`` within it.
- ``index``: each chunk's global ``start`` position, its ``n_tokens`` and its first and last document ids.
  The index is written last, so its presence means the directory is complete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from slatemill.llm.encoding import TextEncoder
from slatemill.llm.kernels import (
    to_binary_column,
    lengths_to_offsets,
    split_by_size,
    rebatch_by_text_size,
)
from slatemill.operators.joins import lookup_join
from slatemill.operators.running import running_totals

BLOCK_IDS = 1 << 16
BLOCKS_PER_CHUNK = 8
N_PLANES = 4

_SLICE_BYTES = 4 << 20
_CHUNKS_SCHEMA = (
    "part INT, offset BIGINT, n_tokens BIGINT, block_ids INT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, "
    "frames ARRAY<BINARY>"
)
_INDEX_SCHEMA = "part INT, offset BIGINT, start BIGINT, n_tokens BIGINT, first_doc_id BIGINT, last_doc_id BIGINT"
_DOCUMENTS_SCHEMA = "doc_id BIGINT, start BIGINT, ids BINARY"
# Rows are large and already compressed, so flush row groups early and disable Parquet compression.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}


def pack_planes(token_ids: np.ndarray, block_ids: int) -> list[bytes]:
    """Compress each block of ``token_ids`` into one frame per byte plane, with checksums to detect corruption."""
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    token_bytes = (
        token_ids.astype("<u4", copy=False).view(np.uint8).reshape(-1, N_PLANES)
    )
    blocks = (
        token_bytes[start : start + block_ids]
        for start in range(0, len(token_ids), block_ids)
    )
    return [compressor.compress(plane.copy()) for block in blocks for plane in block.T]


def unpack_planes(frames: Sequence[bytes]) -> np.ndarray:
    """Decompress the ``frames`` of consecutive complete blocks into token ids."""
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        b"".join(map(decompress, frames[plane::N_PLANES])) for plane in range(N_PLANES)
    ]
    return (
        np.stack([np.frombuffer(plane, np.uint8) for plane in planes], axis=1)
        .view("<u4")
        .ravel()
    )


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    block_ids: int = BLOCK_IDS,
) -> TokenFiles:
    """Tokenize each text, append ``eos_id`` and write the tokens in ``doc_id`` order to a new ``output_dir``.

    Null or empty text yields only the EOS token. Null document ids sort first, ties are broken by a hash of the
    text, and duplicate rows are kept. Empty input produces a directory with no chunks.
    The tokenizer's JSON file is read on the driver.
    """
    spark = documents.sparkSession
    encoder_bc = spark.sparkContext.broadcast(
        TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def encode_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            offsets, token_ids = encoder_bc.value.encode(batch["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_id)
            lengths = np.diff(offsets) + 1
            offsets = lengths_to_offsets(lengths)
            for rows in split_by_size(lengths, BLOCKS_PER_CHUNK * block_ids):
                chunk_tokens = token_ids[offsets[rows.start] : offsets[rows.stop]]
                yield pa.record_batch(
                    {
                        "part": pa.array([partition_id], pa.int32()),
                        "offset": [tokens_written],
                        "n_tokens": [len(chunk_tokens)],
                        "block_ids": pa.array([block_ids], pa.int32()),
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, rows.stop - rows.start], batch["doc_id"][rows]
                        ),
                        "lengths": [lengths[rows]],
                        "frames": [pack_planes(chunk_tokens, block_ids)],
                    }
                )
                tokens_written += len(chunk_tokens)

    files = TokenFiles(spark, output_dir)
    sorted_df = documents.selectExpr("CAST(doc_id AS BIGINT)", "text").orderBy(
        "doc_id", expr("xxhash64(text)")
    )
    sorted_df.mapInArrow(encode_chunks, _CHUNKS_SCHEMA).write.options(
        **_LARGE_ROW_WRITE_OPTIONS
    ).parquet(f"{output_dir}/chunks", mode="errorifexists")

    doc_id_bounds = (
        "doc_ids[0] AS first_doc_id",
        "element_at(doc_ids, -1) AS last_doc_id",
    )
    sizes_df = files.chunks().selectExpr(
        "part", "offset", "n_tokens", *doc_id_bounds, "n_tokens AS stop", "block_ids"
    )
    totals_df = running_totals(
        sizes_df, ["block_ids"], "part", ["offset"], {"stop": "sum"}
    )
    index_df = totals_df.selectExpr(
        "part",
        "offset",
        "stop - n_tokens AS start",
        "n_tokens",
        "first_doc_id",
        "last_doc_id",
    )
    index_df.write.parquet(f"{output_dir}/index", mode="errorifexists")
    return files


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a directory written by :func:`write_token_files`."""

    spark: SparkSession
    folder: str

    def chunks(self) -> DataFrame:
        return self.spark.read.schema(_CHUNKS_SCHEMA).parquet(f"{self.folder}/chunks")

    def index(self) -> DataFrame:
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def documents(
        self, start: int = 0, stop: int = np.iinfo(np.int64).max
    ) -> DataFrame:
        """Read the documents overlapping the token range ``[start, stop)``. Reads all documents by default.

        Each row has a ``doc_id``, its global ``start`` position and its token ``ids`` as little-endian uint32 values.
        Chunks are pruned using the index, and only blocks containing matching documents are decompressed.
        """

        def decode_chunks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in batch.to_struct_array():
                    yield _read_document_range(chunk, start, stop)

        index_df = self.index().filter(
            f"start < {stop} AND start + n_tokens > {start} AND {start} < {stop}"
        )
        min_part, max_part = index_df.selectExpr(
            "coalesce(min(part), 0)", "coalesce(max(part), -1)"
        ).first()
        candidates_df = self.chunks().filter(f"part BETWEEN {min_part} AND {max_part}")
        chunks_df = lookup_join(
            candidates_df,
            index_df.select("part", "offset", "start"),
            ["part", "offset"],
        )
        return chunks_df.mapInArrow(decode_chunks, _DOCUMENTS_SCHEMA)


def _read_document_range(
    chunk: pa.StructScalar, start: int, stop: int
) -> pa.RecordBatch:
    chunk_start = chunk["start"].as_py()
    block_size = chunk["block_ids"].as_py()
    offsets = lengths_to_offsets(chunk["lengths"].values.to_numpy())
    start_doc = np.searchsorted(offsets[1:], start - chunk_start, "right")
    stop_doc = np.searchsorted(offsets[:-1], stop - chunk_start)
    offsets = offsets[start_doc : stop_doc + 1]
    start_block = offsets[0] // block_size
    stop_block = -(-offsets[-1] // block_size)
    token_ids = unpack_planes(
        chunk["frames"]
        .values[N_PLANES * start_block : N_PLANES * stop_block]
        .to_pylist()
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_ids"].values[start_doc:stop_doc],
            "start": chunk_start + offsets[:-1],
            "ids": to_binary_column(offsets - start_block * block_size, token_ids),
        }
    )
