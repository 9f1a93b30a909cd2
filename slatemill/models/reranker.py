"""Second-stage reranker: logistic regression on slate entry features, trained on clicks from earlier slates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.numeric import double_literal
from slatemill.operators.joins import lookup_join
from slatemill.operators.pairs import PAIR_KEYS
from slatemill.operators.point_in_time import KNOWN_AT_EXPR
from slatemill.operators.served import ENTRY_KEYS, deduplicate_served_entries

# Model features. ``past`` lists the programs the user was known to have engaged with when the entry was
# generated, which prevents look-ahead leakage.
FEATURES = {
    "log_rank": "ln(greatest(served_rank, 1))",
    "served_score": "asinh(greatest(least(nanvl(score, 0D), 1e6), -1e6))",
    "is_listed": "category IS NOT NULL",
    "is_free": "fee_cents <=> 0",
    "log_fee": "log1p(greatest(fee_cents, 0))",
    "log_history": "log1p(size(past))",
    "engaged_before": "array_contains(past.item_id, item_id)",
    "knows_category": "array_contains(past.category, category) IS TRUE",
    "category_share": "size(filter(past, p -> p.category = category)) / (size(past) + 1)",
    "venue_share": "size(filter(past, p -> p.venue = venue)) / (size(past) + 1)",
}


def build_click_examples(
    served: DataFrame, feedback: DataFrame, valid_df: DataFrame, programs: DataFrame
) -> DataFrame:
    """Return each served entry with its features and a ``label``: 1 if clicked, 0 if not, null with no impression."""
    item_attributes = programs.select("item_id", "category", "venue", "fee_cents")
    first_interactions = valid_df.groupBy(*PAIR_KEYS).agg(
        expr(f"min({KNOWN_AT_EXPR}) AS known_at")
    )
    served_user_interactions = first_interactions.join(
        served.select("user_id").distinct(), "user_id", "left_semi"
    )
    histories = (
        lookup_join(served_user_interactions, item_attributes, ["item_id"])
        .groupBy("user_id")
        .agg(
            expr("collect_list(struct(known_at, item_id, category, venue)) AS history")
        )
    )
    label_expr = "IF(bool_or(event_kind = 'impression'), double(bool_or(event_kind = 'click')), NULL) AS label"
    entries = (
        deduplicate_served_entries(served)
        .drop("category")
        .join(feedback.groupBy(*ENTRY_KEYS).agg(expr(label_expr)), ENTRY_KEYS, "left")
    )
    history_as_of_expr = "filter(coalesce(history, array()), h -> h.known_at < unix_micros(generated_at)) AS past"
    return (
        lookup_join(entries, item_attributes, ["item_id"], "left")
        .join(histories, "user_id", "left")
        .selectExpr("*", history_as_of_expr)
        .selectExpr(
            *ENTRY_KEYS,
            "label",
            *[f"double({sql}) AS {name}" for name, sql in FEATURES.items()],
        )
    )


@dataclass(frozen=True)
class ClickModel:
    """A linear model of the log odds of a click, with an intercept and one weight per feature."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> ClickModel:
        """Fit on the labelled ``examples``. If either class is missing, the model preserves the served order."""
        labelled_df = examples.filter("label IS NOT NULL")
        if not _has_both_labels(labelled_df):
            return cls(0.0, {"log_rank": -1.0})
        training_df = labelled_df.withColumn(
            "features", array_to_vector(expr(f"array({', '.join(FEATURES)})"))
        )
        model = LogisticRegression(maxIter=25, regParam=1e-3, tol=1e-5).fit(training_df)
        return cls(
            model.intercept, dict(zip(FEATURES, model.coefficients.toArray().tolist()))
        )

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``click_score``, the predicted click probability."""
        terms = [
            double_literal(self.intercept),
            *(f"{double_literal(w)} * {name}" for name, w in self.weights.items()),
        ]
        return examples.selectExpr(
            "*", f"1 / (1 + exp(-({' + '.join(terms)}))) AS click_score"
        )

    def rerank(self, examples: DataFrame) -> DataFrame:
        """Score the entries and assign ``slate_rank`` within each slate by descending ``click_score``."""
        rank_expr = "row_number() OVER (PARTITION BY batch_id, user_id ORDER BY click_score DESC, item_id)"
        return self.score(examples).selectExpr(
            *ENTRY_KEYS, "click_score", f"{rank_expr} AS slate_rank"
        )


def area_under_roc(examples: DataFrame, score: str) -> float | None:
    """Return the ROC AUC of the ``score`` column on labelled examples, or None if either class is missing."""
    labelled_df = examples.filter("label IS NOT NULL")
    if not _has_both_labels(labelled_df):
        return None
    return BinaryClassificationEvaluator(rawPredictionCol=score).evaluate(labelled_df)


def _has_both_labels(labelled_df: DataFrame) -> bool:
    return bool(labelled_df.selectExpr("min(label) < max(label)").first()[0])
