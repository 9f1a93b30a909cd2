"""Encode user and program attributes as ``name=value`` categorical features, and look up their vectors."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from slatemill.operators.joins import lookup_join
from slatemill.operators.popularity import EMPTY_ITEMS_EXPR

USER_ATTRIBUTES = {"district": "district", "age_band": "age_band"}
PROGRAM_ATTRIBUTES = {
    "category": "category",
    "venue": "venue",
    "age_band": "age_band",
    "season": "season",
    # Bucket fees on a log2 scale, so the price doubles from one band to the next.
    "fee_band": "IF(fee_cents < 1, 0, ceil(log2(fee_cents + 1D)))",
}


def features_sql(attributes: Mapping[str, str]) -> str:
    """Build the SQL expression for the ``traits`` column, encoding null attributes as 'unknown'."""
    feature_exprs = [
        f"concat('{name}=', coalesce(string({sql}), 'unknown'))"
        for name, sql in attributes.items()
    ]
    return f"array({', '.join(feature_exprs)}) AS traits"


def with_profiles(
    training_users: DataFrame,
    profiles: DataFrame,
    attributes: Mapping[str, str] = USER_ATTRIBUTES,
) -> DataFrame:
    """Full outer join training users with registered user profiles, adding ``known_user`` and ``traits``."""
    keep_columns = [name for name in training_users.columns if name != "seen"]
    return training_users.join(profiles, "user_id", "full").selectExpr(
        *keep_columns,
        "seen IS NOT NULL AS known_user",
        f"coalesce(seen, {EMPTY_ITEMS_EXPR}) AS seen",
        features_sql(attributes),
    )


def with_feature_vector_sum(
    df: DataFrame, vectors: Mapping[int, DataFrame], width: int
) -> DataFrame:
    """Add ``trait_sum``, the sum of the feature vectors for the ``traits`` indices given in ``vectors``.

    Features without a vector contribute zero.
    """
    joined_df = df
    sum_expr = f"array_repeat(0D, {width})"
    for index, table in vectors.items():
        joined_df = joined_df.withColumn("trait", joined_df["traits"][index])
        joined_df = lookup_join(
            joined_df,
            table.selectExpr("trait", f"factors AS vector_{index}"),
            ["trait"],
            "left",
        )
        sum_expr = f"zip_with({sum_expr}, coalesce(vector_{index}, array()), (total, term) -> total + coalesce(term, 0))"
    return joined_df.selectExpr(*df.columns, f"{sum_expr} AS trait_sum")
