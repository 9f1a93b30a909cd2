"""Corpus pipeline from raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the directory of the other input tables.
Its output is materialized before the next stage starts, so executor loss recomputes at most part of one stage.
Input columns outside the ``documents`` schema are dropped, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from slatemill.llm.decontamination import drop_contaminated
from slatemill.llm.minhash import drop_near_duplicates
from slatemill.llm.mixing import mix_sources
from slatemill.llm.quality import drop_low_quality, get_trusted_ids
from slatemill.llm.queries import CURRICULUM, N_SHARDS
from slatemill.llm.sharding import assign_shards
from slatemill.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from slatemill.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no text or are dissimilar to the trusted documents in ``labels``."""
    return drop_low_quality(
        docs.select(*DOCUMENT_COLUMNS),
        get_trusted_ids(read_corpus_table(spark, sf_dir, "labels")),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster and one row per ID. Rows with null IDs are all kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, verbatim or paraphrased. Null text counts as clean."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample and order documents according to the training curriculum. Null is treated as a separate source."""
    return mix_sources(docs.select(*DOCUMENT_COLUMNS), CURRICULUM).select(
        *DOCUMENT_COLUMNS
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``, preserving the mix order. Rows with the same ID, including null, share a shard."""
    return assign_shards(
        docs.select(*DOCUMENT_COLUMNS), N_SHARDS, ties=["text"], keep_order=True
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
