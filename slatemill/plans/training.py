"""Model evaluation, promotion and scheduled retraining."""

from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame

from slatemill.errors import InsufficientDataError
from slatemill.models.factorization import factorize
from slatemill.models.hybrid import HybridModel
from slatemill.models.registry import ModelRegistry
from slatemill.models.reranker import ClickModel, area_under_roc
from slatemill.operators.evaluation import compute_all_metrics
from slatemill.operators.lineage import replay_promotion_decisions, evaluate_promotion
from slatemill.operators.pairs import aggregate_to_pairs, filter_to_history_window
from slatemill.operators.popularity import with_popular_slate
from slatemill.operators.training_set import HOLDOUT_COLUMNS, TrainingSet
from slatemill.plans.gates import get_input_gate_summary, enforce_input_gate
from slatemill.session import run_concurrently
from slatemill.settings import ENVIRONMENTS, RANKING_METRICS, Settings
from slatemill.sources.files import Document
from slatemill.sources.zones import Lake


def evaluate_models(
    slates: DataFrame, training: TrainingSet, settings: Settings
) -> dict[str, Document]:
    """Return a report per ``model`` label in ``slates``, with headline ``metrics`` and all metrics ``by_k``.

    The result is empty if no user can be evaluated.
    """
    reports: dict[str, Document] = {}
    for row in sorted(
        compute_all_metrics(slates, training, settings).collect(), key=lambda row: row.k
    ):
        metrics = row.asDict()
        report = reports.setdefault(metrics.pop("model"), {"metrics": None, "by_k": []})
        report["by_k"].append(metrics)
        if row.k == settings.k:
            report["metrics"] = {
                **{
                    name: metrics[name]
                    for name in ("k", "n_eval_users", "coverage", "diversity")
                },
                **{f"{name}_at_k": metrics[name] for name in RANKING_METRICS},
            }
    return reports


def evaluate_hybrid(
    model: HybridModel,
    training: TrainingSet,
    lake: Lake,
    settings: Settings,
    slates: DataFrame | None = None,
) -> Document:
    """Evaluate a model on its training set's holdout, then write and return the report.

    Unless precomputed ``slates`` are provided, only users with holdout items are scored.
    """
    if slates is None:
        eval_model = replace(model, users=model.users.filter("size(held_out) > 0"))
        slates = eval_model.slates(max(settings.evaluated_ks), HOLDOUT_COLUMNS)
    reports = evaluate_models(
        slates.selectExpr("*", "'hybrid' AS model"), training, settings
    )
    if not reports:
        raise InsufficientDataError(
            "no user has a test item that occurs in the train rows"
        )
    report = {"model_version": model.version, **reports["hybrid"]}
    lake.report("evaluation").append(report)
    return report


def evaluate_against_baseline(
    model_name: str,
    slates: DataFrame,
    training: TrainingSet,
    lake: Lake,
    settings: Settings,
) -> dict[str, Document]:
    """Evaluate ``slates`` alongside the popularity baseline, then write and return the combined report."""
    max_k = max(settings.evaluated_ks)
    baseline = with_popular_slate(
        training.histories, training.items, max_k, training.longest_history
    )
    combined_slates = slates.selectExpr(
        f"'{model_name}' AS model", "user_id", "slate"
    ).union(baseline.selectExpr("'popularity'", "user_id", "slate"))
    reports = evaluate_models(combined_slates, training, settings)
    lake.report(f"evaluation_{model_name}").append(reports)
    return reports


def fit_version(
    training: TrainingSet, registry: ModelRegistry, settings: Settings
) -> tuple[HybridModel, HybridModel]:
    """Fit this run's model and save it with its ID maps. Return the fitted model and the saved model."""
    fitted = HybridModel.fit(training, settings)
    return fitted, registry.save(fitted, settings.batch_id, id_maps=training.id_maps())


def register_evaluated_model(
    model: HybridModel,
    report: Document,
    decision: Document,
    lake: Lake,
    settings: Settings,
    **extra_metadata: object,
) -> None:
    """Register a model with its evaluation ``report`` and ``decision``, and append to the promotion report."""
    eval_metadata = {"metrics_by_k": report["by_k"], "promotion_decision": decision}
    ModelRegistry(lake).register(
        model, report["metrics"], settings, **eval_metadata, **extra_metadata
    )
    lake.report("promotion").append(
        {"model_version": model.version, "env": settings.env, **decision}
    )


def find_incumbent(registry: ModelRegistry, settings: Settings) -> Document:
    """Return the current environment's serving version and its promotion metric, each None if missing.

    If no model has been promoted here yet, replay the imported registry entries and use the last one promoted.
    """
    if version := registry.serving_version(settings.env):
        metrics = registry.metadata(version)["metrics"] or {}
        return {
            "incumbent_version": version,
            "incumbent_value": metrics.get(f"{settings.promote_metric}_at_k"),
        }
    promotions = replay_promotion_decisions(registry.entries(), settings).filter(
        "decision = 'promoted'"
    )
    latest_promotion = promotions.filter(promotions.env == settings.env).selectExpr(
        "max_by(model_version, entry_no) AS incumbent_version",
        f"max_by({settings.promote_metric}, entry_no) AS incumbent_value",
    )
    return latest_promotion.first().asDict()


def request_promotion(
    version: str, is_approved: bool, lake: Lake, settings: Settings
) -> Document:
    """Promote a stored version in the current environment if eligible. Always record and return the decision.

    The version must be approved and pass the minimum threshold and incumbent checks. A version trained in another
    environment must also be serving in the preceding one. Other environments' serving versions are unchanged.
    """
    registry = ModelRegistry(lake)
    metadata = registry.metadata(version)
    incumbent = find_incumbent(registry, settings)
    outcome = evaluate_promotion(
        metadata["metrics"] or {}, settings, incumbent["incumbent_value"], is_approved
    )
    previous_env = dict(zip(ENVIRONMENTS[1:], ENVIRONMENTS)).get(settings.env)
    if (
        previous_env
        and metadata["env"] != settings.env
        and registry.serving_version(previous_env) != version
    ):
        outcome |= {
            "promote": False,
            "decision": "out_of_order",
            "reason": f"it is not serving in {previous_env}",
        }
    elif version in registry.withdrawals(settings.env):
        outcome |= {
            "promote": False,
            "decision": "withdrawn",
            "reason": f"it was withdrawn in {settings.env}",
        }

    decision = {"model_version": version, "env": settings.env, **incumbent, **outcome}
    lake.report("promotion").append(decision)
    if decision["promote"]:
        registry.set_approval(version, "approved", settings.env)
        registry.promote(version, settings.env, decision["reason"])
    return decision


def retrain(
    interactions: DataFrame, programs: DataFrame, lake: Lake, settings: Settings
) -> Document:
    """Validate the input, then fit, evaluate, register and conditionally promote a model.

    Promotion requires passing the minimum threshold and incumbent checks; a scheduled retrain counts as approved.
    The model is registered whether promoted or not, and the decision is recorded with its reason and returned.
    Raises GateBlocked on invalid input, before anything is registered.
    """
    registry = ModelRegistry(lake)
    valid_interactions = enforce_input_gate(interactions, programs, lake, settings)
    pairs = aggregate_to_pairs(filter_to_history_window(valid_interactions, settings))
    training, incumbent = run_concurrently(
        lake.spark,
        lambda: TrainingSet.from_pairs(pairs, programs, settings),
        lambda: find_incumbent(registry, settings),
    )
    _, model = fit_version(training, registry, settings)
    report = evaluate_hybrid(model, training, lake, settings)
    decision = {
        **incumbent,
        **evaluate_promotion(report["metrics"], settings, incumbent["incumbent_value"]),
    }
    register_evaluated_model(
        model,
        report,
        decision,
        lake,
        settings,
        approval="approved",
        **get_input_gate_summary(lake),
    )
    if decision["promote"]:
        registry.promote(model.version, settings.env, decision["reason"])
    return {
        "model_version": model.version,
        "n_users": training.n_users,
        "n_items": training.n_items,
        **decision,
    }


def refit(
    base_version: str, training: TrainingSet, lake: Lake, settings: Settings
) -> HybridModel:
    """Warm-start this run's model from the item factors of ``base_version`` and save it as a new version."""
    registry = ModelRegistry(lake)
    initial_factors = registry.load(base_version).item_factors.frame
    factorization = factorize(
        training, settings.n_factors, settings.seed, initial_factors
    )
    return registry.save(
        HybridModel.fit(training, settings, factorization), settings.batch_id
    )


def train_reranker(
    train_examples: DataFrame, test_examples: DataFrame, lake: Lake
) -> ClickModel:
    """Fit a click model on ``train_examples``, save it, and report ROC AUC on the more recent ``test_examples``."""
    model = ClickModel.fit(train_examples)
    lake.journal("models/reranker").append(asdict(model))
    score_columns = ("click_score", "served_score")
    aucs = run_concurrently(
        lake.spark,
        *[
            partial(area_under_roc, model.score(test_examples), c)
            for c in score_columns
        ],
    )
    lake.report("evaluation_reranker").append(
        {"area_under_roc": dict(zip(score_columns, aucs))}
    )
    return model
