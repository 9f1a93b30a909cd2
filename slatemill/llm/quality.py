"""Filter out documents with unusually high perplexity for their language, using a model trained on trusted text."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.llm.language_model import ROW_KEY_SQL, LanguageModel
from slatemill.llm.rows import without
from slatemill.operators.joins import lookup_join
from slatemill.sources.scratch import materialize

# Quantiles come from a log2 histogram with this resolution, so that no task collects all of a language's documents.
_BINS_PER_DOUBLING = 1024
# Perplexity of a uniform distribution over bytes.
_CHANCE = 256


@dataclass(frozen=True)
class QualityFilterConfig:
    """The model's n-gram ``order`` in bytes, and settings for the per-language perplexity threshold.

    The threshold is ``headroom`` times the higher of two quantiles: the ``corpus_quantile`` of all the language's
    documents and the ``trusted_quantile`` of its trusted ones. No fixed fraction is dropped, so a clean corpus is
    fully retained. Each document gets an allowance of ``spare_bits``, roughly the cost of one address or key, which
    would otherwise cause a short text to be rejected.

    An n-gram model does not penalize a common word for being repeated many times. Bytes that only continue a
    repetition loop therefore count toward the total bits but not the length, in every language whose threshold is
    below the perplexity of random guessing.
    """

    order: int = 5
    corpus_quantile: float = 0.5
    trusted_quantile: float = 0.9
    headroom: float = 1.25
    spare_bits: float = 256.0


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled as good quality and not labelled as toxic."""
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def score_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    config: QualityFilterConfig = QualityFilterConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``n_bytes``, ``n_looped`` (bytes that only continue a repetition loop),
    per-byte ``perplexity``, ``ceiling`` (its language's threshold) and ``kept`` flag.

    The model is trained on all documents whose ``doc_id`` is in ``trusted_ids``; a text's own n-gram counts are
    excluded when scoring it. Null or empty text has a null perplexity and is rejected. Null is treated as a separate
    language. With no trusted text, every perplexity is 256 and all non-empty documents are kept. Duplicate rows count
    once per occurrence, and rows with a null id are scored but never trusted. Empty input returns an empty result.
    """
    results = _verdicts(documents, trusted_ids, config)
    return results.select(
        "identity.doc_id",
        "lang",
        "n_bytes",
        "n_looped",
        "perplexity",
        "ceiling",
        "kept",
    )


def drop_low_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    config: QualityFilterConfig = QualityFilterConfig(),
) -> DataFrame:
    """Return the documents kept by :func:`score_quality`, preserving all columns."""
    rejected = _verdicts(documents, trusted_ids, config).filter("NOT kept")
    return without(documents, ROW_KEY_SQL, rejected.select("identity").distinct())


def _verdicts(
    documents: DataFrame, trusted_ids: DataFrame, config: QualityFilterConfig
) -> DataFrame:
    documents = documents.select("doc_id", "text", "lang")
    trusted_ids = materialize(
        trusted_ids.selectExpr("doc_id", "true AS is_trusted").distinct()
    )
    model = LanguageModel.train(
        lookup_join(documents, trusted_ids, ["doc_id"], "left_semi"), config.order
    )
    perplexity_sql = "if(n_bytes > 0, pow(2, bits / (n_bytes + 1)), NULL) AS perplexity"
    scores = materialize(model.surprise(documents))
    scores = scores.selectExpr(
        "*", "identity.doc_id", "struct(lang) AS language", perplexity_sql
    )

    thresholds = materialize(
        _compute_perplexity_thresholds(
            lookup_join(scores, trusted_ids, ["doc_id"], "left"), config
        )
    )
    length_sql = f"(n_bytes + 1 - if(ceiling < {_CHANCE}, n_looped, 0))"
    within_threshold_sql = f"n_bytes > 0 AND (bits - {config.spare_bits!r}D) / {length_sql} <= log2(ceiling)"
    return lookup_join(scores, thresholds, ["language"], "left").withColumn(
        "kept", expr(within_threshold_sql)
    )


def _compute_perplexity_thresholds(
    scores: DataFrame, config: QualityFilterConfig
) -> DataFrame:
    bin_sql = f"pow(2, round(log2(perplexity) * {_BINS_PER_DOUBLING}) / {_BINS_PER_DOUBLING}) AS level"
    bins = scores.filter("n_bytes > 0").groupBy("language", expr(bin_sql))
    bins = bins.agg(expr("count(*) AS n_all"), expr("count(is_trusted) AS n_trusted"))
    corpus_quantile_sql = f"percentile(level, {config.corpus_quantile}, n_all)"
    trusted_quantile_sql = f"percentile(level, {config.trusted_quantile}, n_trusted)"
    return bins.groupBy("language").agg(
        expr(
            f"{config.headroom!r}D * greatest({corpus_quantile_sql}, {trusted_quantile_sql}) AS ceiling"
        )
    )
