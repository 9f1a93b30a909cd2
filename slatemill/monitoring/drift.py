"""Drift metrics that compare new data with a model's training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.clock import seconds_to_utc_day
from slatemill.functions.numeric import double_literal
from slatemill.operators.joins import lookup_join
from slatemill.operators.running import running_totals
from slatemill.sources.scratch import materialize
from slatemill.sources.tables import records_to_dataframe

# Shares are clipped to this minimum, which keeps the PSI finite for values seen in only one sample.
MIN_SHARE = 0.0001
DRIFT_THRESHOLD = 0.2


def compute_weekly_psi(
    df: DataFrame, features: Sequence[str], baseline_until_ts: int
) -> DataFrame:
    """Compute the PSI and a ``drifted`` flag for each UTC week from the end of the baseline onwards."""
    week_start = f"trunc({seconds_to_utc_day('event_ts')}, 'week')"
    with_week = df.selectExpr(
        "*", f"IF(event_ts < {baseline_until_ts}, NULL, {week_start}) AS week_start"
    )
    weekly_psi = compute_psi(with_week, features, "week_start")
    return weekly_psi.selectExpr(
        "*", f"psi >= {double_literal(DRIFT_THRESHOLD)} AS drifted"
    )


def compute_psi(df: DataFrame, features: Sequence[str], period_col: str) -> DataFrame:
    """Compute the population stability index ``psi`` of categorical features for each value of ``period_col``.

    Rows with a null period form the baseline. The result is empty if there are no baseline rows.
    """
    stack_args = ", ".join(f"'{name}', CAST({name} AS STRING)" for name in features)
    histograms = (
        df.selectExpr(
            period_col, f"stack({len(features)}, {stack_args}) AS (feature, value)"
        )
        .groupBy(period_col, "feature", "value")
        .agg(expr("count(*) AS n"))
        .groupBy(period_col, "feature")
        .agg(
            expr("sum(n) AS n_current"),
            expr("map_from_entries(collect_list(struct(value, n))) AS current"),
        )
    )
    window = f"OVER (PARTITION BY feature ORDER BY {period_col} NULLS FIRST)"
    with_baseline = histograms.selectExpr(
        "*",
        f"first({period_col} IS NULL) {window} AS has_baseline",
        f"first(n_current) {window} AS n_baseline",
        f"first(current) {window} AS baseline",
    ).filter(f"has_baseline AND {period_col} IS NOT NULL")

    expected = f"greatest(b / n_baseline, {double_literal(MIN_SHARE)})"
    actual = f"greatest(c / n_current, {double_literal(MIN_SHARE)})"
    terms = f"map_zip_with(baseline, current, (v, b, c) -> ({actual} - {expected}) * ln({actual} / {expected}))"
    psi = f"aggregate(sort_array(map_values({terms})), 0D, (total, term) -> total + term) AS psi"
    return with_baseline.selectExpr(
        period_col, "feature", "n_baseline", "n_current", psi
    )


def compute_ks_distance(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute both samples' sizes and means and their exact Kolmogorov-Smirnov distance per numeric feature."""
    stack_args = ", ".join(f"'{name}', CAST({name} AS DOUBLE)" for name in features)
    stack_sql = f"stack({len(features)}, {stack_args}) AS (feature, value)"
    histogram = materialize(
        baseline.selectExpr(stack_sql, "true AS is_baseline")
        .unionByName(current.selectExpr(stack_sql, "false AS is_baseline"))
        .groupBy("feature", "value")
        .agg(
            expr("count_if(is_baseline) AS before"),
            expr("count_if(NOT is_baseline) AS after"),
        )
    )
    sample_stats = histogram.groupBy("feature").agg(
        expr("sum(before) AS n_baseline"),
        expr("sum(after) AS n_current"),
        expr("try_divide(sum(value * before), sum(before)) AS baseline_mean"),
        expr("try_divide(sum(value * after), sum(after)) AS current_mean"),
    )
    aggregations = {"before": "sum", "after": "sum"}
    cumulative = running_totals(
        histogram, ["feature"], "floor(value)", ["value"], aggregations
    )
    distances = (
        lookup_join(cumulative, sample_stats, ["feature"])
        .groupBy(*sample_stats.columns)
        .agg(
            expr(
                "max(abs(try_divide(before, n_baseline) - try_divide(after, n_current))) AS ks_distance"
            )
        )
    )
    all_features = records_to_dataframe(
        baseline.sparkSession,
        [{"feature": name} for name in features],
        "feature STRING",
    )
    return all_features.join(distances, "feature", "left").fillna(
        0, ["n_baseline", "n_current"]
    )
