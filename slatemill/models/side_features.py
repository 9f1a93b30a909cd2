"""A factor model that uses side features to embed cold-start users and programs.

It follows attribute-to-factor mapping (Gantner et al., 2010): factorise the matrix, regress the user and item
factors on their features, and shrink each vector towards its prediction. The less history a user or program
has, the more weight the prediction gets; with no history, only the prediction is used.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.errors import InsufficientDataError
from slatemill.functions.numeric import double_literal, vector_sum
from slatemill.models.distributed import ItemTable
from slatemill.models.embeddings import EmbeddingModel
from slatemill.models.factorization import factorize, project
from slatemill.models.traits import (
    PROGRAM_ATTRIBUTES,
    USER_ATTRIBUTES,
    features_sql,
    with_profiles,
    with_feature_vector_sum,
)
from slatemill.operators.training_set import TrainingSet
from slatemill.session import run_concurrently
from slatemill.settings import Settings
from slatemill.sources.scratch import materialize
from slatemill.sources.zones import Zone

RIDGE_PENALTY = 5.0
BACKFITTING_SWEEPS = 2
# Prior weight of the feature-based prediction, expressed as an equivalent amount of interaction history.
PRIOR_EVIDENCE = 2.0


def fit_side_feature_model(
    training: TrainingSet, profiles: DataFrame, settings: Settings, zone: Zone
) -> EmbeddingModel:
    """Fit embeddings for all training or registered users and all programs, and save them to ``zone``."""
    try:
        item_factors = factorize(
            training, settings.n_factors, settings.seed
        ).item_factors
    except InsufficientDataError:
        # New users need slates before there is enough data to factorise, so use popularity as the only factor.
        popularity = training.items.selectExpr(
            "item_id", "array(popularity) AS factors"
        )
        item_factors = ItemTable(popularity, training.n_items, 1)
    rank = item_factors.width

    def embed_users() -> tuple[DataFrame, DataFrame]:
        # Normalise by history length so that factors can be averaged across users with different activity levels.
        normalized_expr = "transform(confidence, c -> c / n_history) AS confidence"
        rows = training.matrix_rows.selectExpr(
            "user_id", "seen", "n_history AS evidence", normalized_expr
        )
        features_df = with_profiles(
            project(rows, item_factors, ["user_id", "seen", "evidence"]), profiles
        )
        return _blend_factors(features_df, USER_ATTRIBUTES, rank)

    def embed_items() -> tuple[DataFrame, DataFrame]:
        factors = training.items.selectExpr(
            "item_id", "confidence_sum AS evidence"
        ).join(item_factors.frame, "item_id")
        features_df = training.programs.selectExpr(
            "item_id", features_sql(PROGRAM_ATTRIBUTES)
        )
        return _blend_factors(
            features_df.join(factors, "item_id", "left"), PROGRAM_ATTRIBUTES, rank
        )

    (users, user_feature_vectors), (items, item_feature_vectors), n_programs = (
        run_concurrently(
            training.spark, embed_users, embed_items, training.programs.count
        )
    )
    metadata = {
        "seed": settings.seed,
        "ridge_penalty": RIDGE_PENALTY,
        "prior_evidence": PRIOR_EVIDENCE,
    }
    model = EmbeddingModel(users, ItemTable(items, n_programs, rank), metadata)
    return model.save(
        zone, user_traits=user_feature_vectors, item_traits=item_feature_vectors
    )


def fit_feature_vectors(
    training_df: DataFrame, n_attributes: int, rank: int
) -> DataFrame:
    """Fit ``factors`` for every ``trait``, however rare, so their sum over a row's ``traits`` predicts its factors.

    Uses ridge regression by backfitting: each attribute in turn is set to the regularised mean, per value, of the
    residuals left by the other attributes.
    """
    agg_exprs = expr("count(*) AS n"), expr(f"{vector_sum('factors', rank)} AS total")
    group_totals = materialize(training_df.groupBy("traits").agg(*agg_exprs))
    vectors = {}
    for index in [*range(n_attributes)] * BACKFITTING_SWEEPS:
        other_vectors = {
            other_index: table
            for other_index, table in vectors.items()
            if other_index != index
        }
        residuals = with_feature_vector_sum(
            group_totals, other_vectors, rank
        ).selectExpr(
            f"traits[{index}] AS trait",
            "n",
            "zip_with(total, trait_sum, (own, guess) -> own - n * guess) AS rest",
        )
        mean = f"transform({vector_sum('rest', rank)}, total -> total / (sum(n) + {double_literal(RIDGE_PENALTY)}))"
        vectors[index] = materialize(
            residuals.groupBy("trait").agg(expr(f"{mean} AS factors"))
        )
    return materialize(reduce(DataFrame.union, vectors.values()))


def _blend_factors(
    features_df: DataFrame, attributes: Mapping[str, str], rank: int
) -> tuple[DataFrame, DataFrame]:
    """Blend fitted and predicted factors, weighted by ``evidence``; return the rows and the feature vectors."""
    features_df = materialize(features_df)
    prior = double_literal(PRIOR_EVIDENCE)
    vectors = fit_feature_vectors(
        features_df.filter("evidence > 0"), len(attributes), rank
    )
    mean = f"zip_with(factors, trait_sum, (own, guess) -> (evidence * own + {prior} * guess) / (evidence + {prior}))"
    predicted_df = with_feature_vector_sum(
        features_df, dict.fromkeys(range(len(attributes)), vectors), rank
    )
    blended_df = predicted_df.withColumn(
        "factors", expr(f"coalesce({mean}, trait_sum)")
    )
    return blended_df.drop("traits", "evidence", "trait_sum"), vectors
