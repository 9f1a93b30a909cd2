"""Predefined corpus queries. Each takes a SparkSession and the input table directory, and processes the full table."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from slatemill.llm.decontamination import find_leaks
from slatemill.llm.embeddings import find_near_duplicate_vectors
from slatemill.llm.licenses import scan_licenses
from slatemill.llm.minhash import MinHashConfig, near_duplicates
from slatemill.llm.mixing import Curriculum, WeightSchedule, plan_mix
from slatemill.llm.quality import score_quality, get_trusted_ids
from slatemill.llm.sharding import assign_shards, shard_for_key
from slatemill.llm.substrings import remove_duplicate_substrings
from slatemill.llm.tables import read_corpus_table
from slatemill.llm.token_counts import longest_prefix, prefix_token_counts, total_tokens
from slatemill.llm.token_files import write_token_files
from slatemill.sources.scratch import new_scratch_path

N_SHARDS = 16
CONTEXT_TOKENS = 4096
END_ID = 2
# Notices whose exact matches are counted separately.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
# Average source weights cycle through 3, 1 and 2. The highest-weight sources dominate early; the others ramp up later.
CURRICULUM = Curriculum(
    rotation=(
        WeightSchedule.ramp(4.5, 1.5),
        WeightSchedule.ramp(0.5, 1.5),
        WeightSchedule.ramp(1, 3),
    ),
    budget=1.5,
    max_epochs=2,
)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license notices in each document, to support license compliance.

    The base columns describe exact matches of the base phrases. ``labels`` also includes other notices and fuzzy
    matches. ``score`` is the fraction of unedited characters in the best match, or 0 if there are no matches.
    """
    phrases = ", ".join(f"'{phrase}'" for phrase in BASE_PHRASES)
    scans = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scans.withColumn(
        "base", expr(f"filter(spans, s -> s.edits = 0 AND s.phrase IN ({phrases}))")
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS BIGINT) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(spans.label)), ',') AS labels",
        "coalesce(array_max(transform(spans, s -> 1 - s.edits / length(s.phrase))), 0D) AS score",
        "to_json(spans) AS spans",
    )


def jump_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position across 16 stable shards, and its shard if one more were added.

    ``size`` is the text's byte length plus one for a separator. Null text is treated as empty, so its checksum is 0.
    """
    digests = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(CAST(coalesce(text, '') AS BINARY)) AS text_crc32",
    )
    sharded = assign_shards(
        digests.withColumn("law", lit("key")), N_SHARDS, ties=["text_crc32"]
    )
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", N_SHARDS + 1))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, ordered by first appearance."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), CURRICULUM)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "source",
        "array_min(positions) AS first_position",
        "array_max(positions) AS last_position",
    ).orderBy(col("first_position").asc_nulls_last(), "doc_id")


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of the trusted documents, and whether it passes the filter."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(documents, get_trusted_ids(labels))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a verbatim or paraphrased benchmark item, with details of the most complete match."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    leaks = find_leaks(documents, benchmark).selectExpr(
        "*", "size(leaks) AS n_items", "get(leaks, 0) AS fullest"
    )
    return leaks.select("doc_id", "contaminated", "n_items", "fullest.*")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13 or more words seen in an earlier document; return counts and a hash of the remaining text."""
    cleaned = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), window=13
    )
    return cleaned.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        "sha2(text, 256) AS kept_sha256",
        "size(repeats) AS n_repeats",
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles, and flag the one to keep in each cluster."""
    return near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHashConfig(shingle_words=4)
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, whether it exceeds the context window, and how many characters fit."""
    model_path = _resolve_tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    return prefix_token_counts(
        read_corpus_table(spark, data_dir, "documents"), model_path
    ).select(
        "doc_id",
        "n_bytes",
        total_tokens().alias("n_tokens"),
        (total_tokens() > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def token_planes(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files, read them back, and return each document's offset, token count and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    stored = write_token_files(
        documents, new_scratch_path(spark, "tokens"), tokenizer_path, END_ID
    ).documents()
    return stored.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate links by cosine similarity, its cluster and whether it is kept."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
