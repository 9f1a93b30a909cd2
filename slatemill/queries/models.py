"""Queries for training, evaluating, registering and serving the hybrid model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from slatemill.errors import InsufficientDataError
from slatemill.functions.clock import timestamp_literal
from slatemill.functions.numeric import round_half_up
from slatemill.models.approximate import approximate_slates
from slatemill.models.explanations import (
    explain_by_audience_overlap,
    explain_slates,
    build_review_report,
)
from slatemill.models.factorization import cumulative_variance_ratios, factorize
from slatemill.models.registry import ModelRegistry
from slatemill.models.retrieval import retrieve_top_items, explode_retrieved_slates
from slatemill.plans.gates import report_scored_batches
from slatemill.plans.serving import answer_requests
from slatemill.plans.training import evaluate_hybrid, fit_version, refit
from slatemill.queries.evaluation import review_personas
from slatemill.queries.inputs import LAST_WEEK, Inputs
from slatemill.session import run_concurrently
from slatemill.settings import DEFAULTS
from slatemill.sources.scratch import materialize
from slatemill.sources.tables import records_to_dataframe
from slatemill.sources.zones import Lake


def train_hybrid_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the hybrid model, returning item factors with popularity and user factors with history size."""
    model = Inputs(spark, data_dir).saved_model(Lake.scratch(spark, "training"))
    items = model.items.selectExpr(
        "'item' AS entity", "item_id AS entity_id", "factors", "popularity"
    )
    users = model.users.selectExpr(
        "'user' AS entity", "user_id AS entity_id", "factors", "n_history"
    )
    return items.unionByName(users, allowMissingColumns=True)


def svd_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each latent factor's singular value and cumulative explained variance ratio, for rank selection."""
    training_set = Inputs(spark, data_dir).training_set()
    factorization = factorize(training_set, DEFAULTS.n_factors, DEFAULTS.seed)
    ratios = cumulative_variance_ratios(factorization, training_set)
    components = [
        {
            "component": i + 1,
            "singular_value": value,
            "cumulative_variance_ratio": ratios and ratios[i],
        }
        for i, value in enumerate(factorization.singular_values)
    ]
    return records_to_dataframe(
        spark,
        components,
        "component INT, singular_value DOUBLE, cumulative_variance_ratio DOUBLE",
    )


def evaluate_hybrid_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved hybrid model on the temporal holdout and return all metrics, one row per cutoff k."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "evaluation")
    training_set = inputs.training_set()
    return records_to_dataframe(
        spark,
        evaluate_hybrid(
            inputs.saved_model(lake, training_set), training_set, lake, DEFAULTS
        )["by_k"],
        "k INT, n_eval_users BIGINT, precision DOUBLE, recall DOUBLE, map DOUBLE, ndcg DOUBLE, "
        "coverage DOUBLE, diversity DOUBLE, cold_threshold DOUBLE, n_cold_users BIGINT, "
        "cold_precision DOUBLE, cold_recall DOUBLE, cold_ndcg DOUBLE",
    )


def register_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a new model and return the registry entries, flagging whether the model reloads unchanged."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "registry")
    registry = ModelRegistry(lake)
    training_set, _ = run_concurrently(
        spark,
        inputs.training_set,
        lambda: registry.adopt(inputs.table("model_versions")),
    )
    fitted, saved = fit_version(training_set, registry, DEFAULTS)
    try:
        metrics = evaluate_hybrid(saved, training_set, lake, DEFAULTS)["metrics"]
    except InsufficientDataError:
        metrics = None
    registry.register(saved, metrics, DEFAULTS)

    reloaded = ModelRegistry(lake).load()
    entries = registry.entries()
    results = run_concurrently(
        spark,
        reloaded.users.count,
        reloaded.items.count,
        lambda: reloaded.equals(fitted),
    )
    n_users, n_items, reload_matches = results
    is_latest = entries.entry_no == entries.selectExpr("max(entry_no)").scalar()
    return entries.withColumn("is_latest", is_latest).selectExpr(
        "entry_no",
        "model_version",
        "data_fingerprint",
        "is_latest",
        f"IF(is_latest, {n_users}L, NULL) AS n_users",
        f"IF(is_latest, {n_items}L, NULL) AS n_items",
        f"IF(is_latest, {reload_matches}, NULL) AS reload_matches",
    )


def generate_slates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate, store and validate a slate of unseen programs for each user in the saved hybrid model."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "slates")
    model = inputs.saved_model(lake)
    slates = (
        lake.zone("scored").commit({"slates": model.recommend(DEFAULTS)}).read("slates")
    )
    report_scored_batches(
        slates,
        inputs.programs,
        model.facts["n_users"],
        lake,
        DEFAULTS,
        [DEFAULTS.batch_id],
    )
    return slates


def bulk_slate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each valid request from the registered model, falling back to popular programs for unknown users."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "lookup")
    registry = ModelRegistry(lake)
    registry.register(inputs.saved_model(lake), None, DEFAULTS)
    return answer_requests(
        inputs.table("slate_requests"), lake, DEFAULTS, registry.latest_version()
    )


def slate_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hybrid model recommendation with its reason and the most similar program in the user's history."""
    model = Inputs(spark, data_dir).saved_model(Lake.scratch(spark, "explanations"))
    return explain_slates(model, DEFAULTS.top_n)


def persona_slate_sheet(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return ``top_n`` explained recommendations per cold-start, power, niche and shifting user, for manual review."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "personas")
    model, personas = run_concurrently(
        spark,
        lambda: inputs.saved_model(lake),
        lambda: materialize(review_personas(spark, data_dir)),
    )
    return build_review_report(
        personas.select("persona", "user_id"), model, inputs.programs, top_n
    )


def co_engagement_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each served recommendation to the program in the user's prior history with the highest audience overlap."""
    inputs = Inputs(spark, data_dir)
    return explain_by_audience_overlap(
        inputs.table("served_slates"), inputs.training_set()
    )


def warm_start_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit item factors on today's data, warm-starting from last week's saved model, and save a new version."""
    inputs = Inputs(spark, data_dir)
    lake = Lake.scratch(spark, "refit")
    previous_model, training_set = run_concurrently(
        spark, lambda: inputs.as_of(LAST_WEEK).saved_model(lake), inputs.training_set
    )
    model = refit(previous_model.version, training_set, lake, DEFAULTS)
    known_items = previous_model.items.selectExpr("item_id", "true AS was_known")
    return model.items.join(known_items, "item_id", "left").selectExpr(
        "item_id",
        "was_known IS NULL AS is_new",
        "factors",
        f"{model.facts['n_refinements']} AS n_rounds",
    )


def fold_in_slates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in the users active since last week's model was trained and generate their slates without refitting."""
    inputs = Inputs(spark, data_dir)
    model = inputs.as_of(LAST_WEEK).saved_model(Lake.scratch(spark, "fold-in"))
    active_users = (
        inputs.valid_rows()
        .filter(f"landed_at >= {timestamp_literal(LAST_WEEK)}")
        .select("user_id")
        .distinct()
    )
    users = model.fold_in(inputs.pairs().join(active_users, "user_id"))
    slates = retrieve_top_items(
        users, model.item_factors, DEFAULTS.top_n, keep=("user_id", "n_history")
    )
    return explode_retrieved_slates(slates, "n_history").withColumn(
        "score", expr(round_half_up("score"))
    )


def approx_slate_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve slates for warm users with an approximate index that scores only part of the catalogue per user."""
    model = Inputs(spark, data_dir).saved_model(Lake.scratch(spark, "approximate"))
    slates = approximate_slates(
        model.warm_users, model.item_factors, DEFAULTS.top_n, DEFAULTS.seed
    )
    return explode_retrieved_slates(slates).withColumn(
        "score", expr(round_half_up("score"))
    )
