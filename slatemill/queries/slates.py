"""Queries that build slates without latent factors and apply business rules to slates."""

from pyspark.sql import DataFrame, SparkSession

from slatemill.functions.clock import timestamp_literal
from slatemill.models import content
from slatemill.models.editorial import curated_slates
from slatemill.operators import rules
from slatemill.operators.audience import route_users
from slatemill.operators.popularity import (
    BLEND_SCORE_EXPR,
    build_slate_rows,
    with_blend_slate,
    with_popular_slate,
)
from slatemill.queries.inputs import Inputs
from slatemill.settings import DEFAULTS
from slatemill.sources.tables import read_table


def user_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring strategy and serving eligibility of each user who is registered or in the training set."""
    inputs = Inputs(spark, data_dir)
    return route_users(
        inputs.histories(),
        inputs.table("user_profiles"),
        inputs.table("suppressions"),
        DEFAULTS,
    )


def popularity_slates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build baseline slates of the most popular unseen programs for each user in the training set."""
    training = Inputs(spark, data_dir).training_set()
    slates = with_popular_slate(
        training.histories, training.items, DEFAULTS.top_n, training.longest_history
    )
    return build_slate_rows(slates, training.items, "popularity")


def cold_start_slates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend popularity with category preference for users with too little history for collaborative filtering."""
    training = Inputs(spark, data_dir).training_set()
    cold_start_users = training.histories.filter(
        f"n_history < {DEFAULTS.cold_start_min}"
    )
    slates = with_blend_slate(
        cold_start_users, training.items, DEFAULTS.top_n, DEFAULTS.cold_start_min
    )
    return build_slate_rows(slates, training.items, BLEND_SCORE_EXPR)


def stated_preference_slates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend popular programs to registered users without history, boosting matches to their sign-up interests."""
    inputs = Inputs(spark, data_dir)
    training = inputs.training_set()
    new_users = inputs.table("user_profiles").join(
        training.histories, "user_id", "left_anti"
    )
    return content.stated_interest_slates(new_users, training.items, DEFAULTS.top_n)


def curated_fallback_slates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend active editorial picks, then popular programs, to unsuppressed registered users without history."""
    inputs = Inputs(spark, data_dir)
    training = inputs.training_set()
    suppressed_users = rules.get_suppressed_users(
        inputs.table("suppressions"), timestamp_literal(DEFAULTS.run_time)
    )
    excluded_users = training.histories.select("user_id").union(suppressed_users)
    new_users = inputs.table("user_profiles").join(
        excluded_users, "user_id", "left_anti"
    )
    return curated_slates(
        new_users,
        inputs.table("editorial_picks"),
        training.items,
        inputs.programs,
        DEFAULTS,
    )


def new_program_slates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank programs with no interactions by how well their attributes match each user's history."""
    inputs = Inputs(spark, data_dir)
    new_programs = inputs.programs.join(
        inputs.valid_rows().select("item_id").distinct(), "item_id", "left_anti"
    )
    return content.attribute_match_slates(
        inputs.train_rows(), inputs.programs, new_programs, DEFAULTS.top_n
    )


def candidate_rerank_slates(
    spark: SparkSession, data_dir: str, n_candidates: int = 100
) -> DataFrame:
    """Re-rank each user's ``n_candidates`` most popular unseen programs by the user's category distribution."""
    return content.rerank_by_category_mix(
        Inputs(spark, data_dir).training_set(), n_candidates, DEFAULTS.top_n
    )


def interleaved_slates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each user's popularity and blend slates using team-draft interleaving for a fair comparison."""
    baseline_slates = Inputs(spark, data_dir).training_set().baseline_slates(DEFAULTS.k)
    return rules.team_draft_interleave(
        baseline_slates, ("popularity", "blend"), DEFAULTS.k, DEFAULTS.seed
    )


def suppress_opted_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove suppressed users' rows from the served slates."""
    inputs = Inputs(spark, data_dir)
    return rules.drop_suppressed_rows(
        inputs.table("served_slates"), inputs.table("suppressions")
    )


def drop_ineligible_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove programs from served slates if they were unknown, banned or unavailable on the generation date."""
    inputs = Inputs(spark, data_dir)
    return rules.drop_ineligible_items(inputs.table("served_slates"), inputs.programs)


def category_capped_slates(
    spark: SparkSession, data_dir: str, per_category: int = 3
) -> DataFrame:
    """Limit each served slate to at most ``per_category`` programs in each category."""
    return rules.cap_categories(
        read_table(spark, data_dir, "served_slates"), per_category
    )
