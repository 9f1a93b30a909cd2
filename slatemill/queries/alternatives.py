"""Candidate replacements for the hybrid model, each saved and evaluated against a baseline."""

from pyspark.sql import DataFrame, SparkSession

from slatemill.models.als import AlsParameters, fit_als
from slatemill.models.reranker import build_click_examples
from slatemill.models.retrieval import explode_retrieved_slates
from slatemill.models.side_features import fit_side_feature_model
from slatemill.models.two_tower import TowerParameters, fit_two_towers
from slatemill.operators.training_set import TrainingSet
from slatemill.plans.training import evaluate_against_baseline, train_reranker
from slatemill.queries.inputs import Inputs
from slatemill.settings import DEFAULTS
from slatemill.sources.scratch import materialize
from slatemill.sources.zones import Lake


def implicit_als_slates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a slate for each user in the training set with confidence-weighted implicit ALS."""
    training = Inputs(spark, data_dir).training_set()
    lake = Lake.scratch(spark, "als")
    model = fit_als(training, AlsParameters()).save(lake.zone("models/als"))
    return _evaluate_and_explode_slates(
        "als", model.slates(DEFAULTS.top_n), training, lake
    ).drop("known_user")


def side_feature_slates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate full-catalog slates for all training or registered users from latent factors and side features."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "side-features")
    training = inputs.training_set()
    zone = lake.zone("models/side_features")
    model = fit_side_feature_model(
        training, inputs.table("user_profiles"), DEFAULTS, zone
    )
    return _evaluate_and_explode_slates(
        "side_features", model.slates(DEFAULTS.top_n), training, lake
    )


def two_tower_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve candidates for all training or registered users from an index of two-tower embeddings."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "two-tower")
    training = inputs.training_set()
    zone = lake.zone("models/two_tower")
    model = fit_two_towers(
        training, inputs.table("user_profiles"), TowerParameters(), zone
    )
    return _evaluate_and_explode_slates(
        "two_tower", model.slates_through_index(DEFAULTS.top_n), training, lake
    )


def learned_reranker(
    spark: SparkSession, data_dir: str, first_test_batch: str = "20251215"
) -> DataFrame:
    """Re-rank served batches from ``first_test_batch`` onward with a click model trained only on earlier ones."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "reranker")
    served = inputs.table("served_slates")
    feedback = inputs.table("slate_feedback")
    examples = materialize(
        build_click_examples(served, feedback, inputs.valid_rows(), inputs.programs)
    )
    is_test = examples.batch_id >= first_test_batch
    test_examples = examples.filter(is_test)
    return train_reranker(examples.filter(~is_test), test_examples, lake).rerank(
        test_examples
    )


def _evaluate_and_explode_slates(
    model_name: str, slates: DataFrame, training: TrainingSet, lake: Lake
) -> DataFrame:
    slates = materialize(slates)
    evaluate_against_baseline(model_name, slates, training, lake, DEFAULTS)
    return explode_retrieved_slates(slates, "known_user")
