"""User engagement metrics for the days after a slate was served.

Both metrics check whether two timestamps are less than a horizon apart. Bucketing time into periods of that length
turns the range join into equi-joins: only a key's first and last timestamps in the same and adjacent periods matter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions import ranking
from slatemill.functions.clock import (
    MICROS_PER_DAY,
    SECONDS_PER_DAY,
    seconds_to_micros,
    period_number,
    seconds_to_utc_day,
)
from slatemill.functions.numeric import round_half_up
from slatemill.operators.joins import lookup_join
from slatemill.operators.pairs import PAIR_KEYS
from slatemill.operators.served import SLATE_KEYS, collect_served_slates
from slatemill.session import run_concurrently
from slatemill.sources.scratch import materialize

HORIZON_DAYS = 7


def compute_online_metrics(
    served: DataFrame, interactions: DataFrame, k: int, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute mean ranking metrics at ``k`` per batch, using interactions within the horizon as ground truth."""
    horizon_micros = horizon_days * MICROS_PER_DAY
    period = period_number("at", horizon_micros)
    interaction_bounds = (
        _filter_to_serving_window(interactions, served, horizon_days)
        .groupBy(*PAIR_KEYS, expr(f"{period} AS period"))
        .agg(expr("min(at) AS first_at"), expr("max(at) AS last_at"))
    )
    slates = collect_served_slates(served).selectExpr(
        *SLATE_KEYS, "at", f"slice(slate, 1, {k}) AS slate"
    )
    within_horizon = f"last_at >= at AND first_at < at + {horizon_micros}L"
    slate_hits = (
        slates.selectExpr("*", f"explode(array({period}, {period} + 1)) AS period")
        .join(interaction_bounds, ["user_id", "period"], "left")
        .groupBy(*SLATE_KEYS)
        .agg(
            expr("first(slate) AS slate"),
            expr(f"collect_set(IF({within_horizon}, item_id, NULL)) AS truth"),
        )
        .selectExpr(
            "batch_id",
            "size(truth) AS n_truth",
            f"{ranking.hit_ranks('slate', 'truth')} AS hit_ranks",
        )
    )
    means = {
        name: f"avg(IF(n_truth > 0, {sql}, NULL))"
        for name, sql in ranking.per_user_metrics(k).items()
    }
    return slate_hits.groupBy("batch_id").agg(
        expr("count(*) AS n_slates"),
        expr("count_if(n_truth > 0) AS n_eval_users"),
        *[expr(f"{round_half_up(mean)} AS {name}") for name, mean in means.items()],
    )


def prompted_share(
    served: DataFrame, interactions: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Count recently served users' interactions per UTC day and compute the share attributed to a recommendation."""
    horizon_micros = horizon_days * MICROS_PER_DAY
    events = _filter_to_serving_window(interactions, served, horizon_days)
    events = events.selectExpr(
        *PAIR_KEYS, "event_ts", "at", f"{period_number('at', horizon_micros)} AS period"
    )
    events, user_bounds, pair_bounds = run_concurrently(
        served.sparkSession,
        lambda: materialize(events),
        lambda: materialize(
            _get_serving_bounds_per_period(served, ["user_id"], horizon_micros)
        ),
        lambda: materialize(
            _get_serving_bounds_per_period(served, PAIR_KEYS, horizon_micros)
        ),
    )
    is_recent = f"(first_in_period <= at OR last_before_period > at - {horizon_micros}L) IS TRUE"
    for flag, bounds, keys in (
        ("is_exposed", user_bounds, ["user_id"]),
        ("is_prompted", pair_bounds, PAIR_KEYS),
    ):
        joined = lookup_join(events, bounds, [*keys, "period"], "left")
        events = joined.selectExpr(*events.columns, f"{is_recent} AS {flag}")
    per_day = events.groupBy(
        expr(f"{seconds_to_utc_day('event_ts')} AS event_day")
    ).agg(
        expr("count(*) AS n_interactions"),
        expr("count_if(is_exposed) AS n_exposed"),
        expr("count_if(is_prompted) AS n_prompted"),
    )
    return per_day.filter("n_exposed > 0").selectExpr(
        "*", "n_prompted / n_exposed AS prompted_share"
    )


def _filter_to_serving_window(
    interactions: DataFrame, served: DataFrame, horizon_days: int
) -> DataFrame:
    """Filter to the serving date range plus the horizon and add ``at``. The bounds are pushed down to the scan."""
    min_ts, max_ts = served.selectExpr(
        "unix_seconds(min(generated_at))", "unix_seconds(max(generated_at))"
    ).first()
    predicate = "false"
    if min_ts is not None:
        predicate = f"event_ts >= {min_ts - SECONDS_PER_DAY}"
        predicate += f" AND event_ts <= {max_ts + (horizon_days + 1) * SECONDS_PER_DAY}"
    return interactions.filter(predicate).selectExpr(
        "*", f"{seconds_to_micros('event_ts')} AS at"
    )


def _get_serving_bounds_per_period(
    served: DataFrame, keys: Sequence[str], horizon_micros: int
) -> DataFrame:
    """Return, per key and period, the first serving time in that period and the last one in the previous period."""
    exposures = served.selectExpr(
        *keys, "unix_micros(generated_at) AS at", "explode(array(0, 1)) AS ahead"
    )
    return exposures.groupBy(
        *keys, expr(f"{period_number('at', horizon_micros)} + ahead AS period")
    ).agg(
        expr("min(IF(ahead = 0, at, NULL)) AS first_in_period"),
        expr("max(IF(ahead = 1, at, NULL)) AS last_before_period"),
    )
