"""Hash partitioning of documents into evenly sized blocks for batched lookups against a sharded table.

Each block looks up each distinct n-gram once. This keeps frequent n-grams from skewing a shard and avoids
shuffling positions. Block assignment depends only on a row's values, so a retried task builds the
same block.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from slatemill.llm.kernels import rebatch_by_text_size

# Estimated row size: text bytes plus a fixed overhead, so empty texts also count towards the block size.
ROW_BYTES = "(coalesce(octet_length(text), 0) + 32L)"


def block_id_sql(n_blocks: int | str) -> str:
    """Return SQL that hashes rows evenly into ``n_blocks``. Duplicate texts are distributed like any other rows."""
    return f"pmod(xxhash64(doc_id, text), {n_blocks})"


def compress_texts(documents_df: DataFrame) -> DataFrame:
    """Compress ``text`` with Zstandard, reducing its shuffle size by a third. Null text is treated as empty."""

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in rebatch_by_text_size(batches):
            frames = [
                compressor.compress(text or b"") for text in batch["text"].to_pylist()
            ]
            yield batch.set_column(
                batch.schema.get_field_index("text"),
                "text",
                pa.array(frames, pa.binary()),
            )

    binary_df = documents_df.withColumn("text", documents_df["text"].cast("binary"))
    return binary_df.mapInArrow(compress_batches, binary_df.schema.toNullable())


def group_by_block(df: DataFrame) -> GroupedData:
    """Group by ``block``. ``toDF`` assigns new column IDs to avoid ambiguity when cogrouping with derived frames."""
    return df.toDF(*df.columns).groupBy("block")


def decompress_texts(block: pa.Table) -> list[bytes]:
    """Decompress the ``text`` column of a block of rows from :func:`compress_texts`."""
    return list(map(zstandard.ZstdDecompressor().decompress, block["text"].to_pylist()))
