"""Audits of served slates: popularity bias, staleness, freshness, exposure, and prior engagement."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from slatemill.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    seconds_to_micros,
    utc_day,
)
from slatemill.operators.features import with_category
from slatemill.operators.joins import lookup_join
from slatemill.operators.pairs import PAIR_KEYS
from slatemill.operators.quality import EVENT_COLUMNS
from slatemill.operators.rules import is_available_expr, get_suppressed_rows
from slatemill.operators.running import totals_as_of
from slatemill.operators.served import (
    ENTRY_KEYS,
    SLATE_KEYS,
    deduplicate_served_entries,
    collect_served_slates,
)
from slatemill.sources.scratch import materialize


def compute_popularity_bias(
    served: DataFrame, items: DataFrame, head_size: int = 20
) -> DataFrame:
    """Measure how much of each batch consists of the ``head_size`` most popular programs."""
    head = (
        items.orderBy(desc("popularity"), "item_id")
        .limit(head_size)
        .selectExpr("item_id", "true AS in_head")
    )
    entries = lookup_join(
        deduplicate_served_entries(served),
        items.select("item_id", "popularity"),
        ["item_id"],
        "left",
    )
    per_user = (
        lookup_join(entries, head, ["item_id"], "left")
        .groupBy(*SLATE_KEYS)
        .agg(
            expr("count(*) AS n"),
            expr("count(in_head) AS n_head"),
            expr("sum(coalesce(popularity, 0D)) AS popularity"),
        )
    )
    return per_user.groupBy("batch_id").agg(
        expr("count(*) AS n_users"),
        expr("sum(n) AS n_entries"),
        expr("sum(n_head) / sum(n) AS head_share"),
        expr("sum(popularity) / sum(n) AS mean_popularity"),
        expr("count_if(2 * n_head > n) AS n_head_heavy_users"),
    )


def compute_staleness(served: DataFrame, stale_after_days: int = 14) -> DataFrame:
    """Compute each slate's overlap with the user's previous slate, and the batch in which it last changed."""
    user_window = "OVER (PARTITION BY user_id ORDER BY batch_id)"
    with_previous = collect_served_slates(served).selectExpr(
        "*",
        f"lag(batch_id) {user_window} AS previous_batch_id",
        f"lag(slate) {user_window} AS previous",
    )
    last_change_expr = f"max(IF(slate <=> previous, NULL, struct(batch_id, at))) {user_window} AS last_change"
    return with_previous.selectExpr("*", last_change_expr).selectExpr(
        *SLATE_KEYS,
        "size(slate) AS n_items",
        "previous_batch_id",
        "array_size(array_intersect(slate, previous)) AS n_repeated",
        "last_change.batch_id AS unchanged_since",
        f"at - last_change.at >= {stale_after_days * MICROS_PER_DAY}L AS stale",
    )


def compute_freshness(
    requests: DataFrame, served: DataFrame, target_hours: int = 24
) -> DataFrame:
    """Count the requests per UTC day whose slate was missing or older than ``target_hours``."""
    request_times = requests.selectExpr(
        "request_id", "user_id", "unix_micros(requested_at) AS at"
    ).distinct()
    slates = served.groupBy(*SLATE_KEYS).agg(
        expr("unix_micros(min(generated_at)) AS at")
    )
    joined = totals_as_of(
        request_times,
        slates.selectExpr("*", "at AS slate_at"),
        ["user_id"],
        {"slate_at": "max"},
    )
    return joined.groupBy(
        expr(f"{utc_day('timestamp_micros(at)')} AS request_day")
    ).agg(
        expr("count(*) AS n_requests"),
        expr("count_if(slate_at IS NULL) AS n_without_slate"),
        expr(f"count_if(at - slate_at > {target_hours * MICROS_PER_HOUR}L) AS n_stale"),
        expr(f"max(at - slate_at) / {MICROS_PER_HOUR}L AS max_age_hours"),
    )


def compute_exposure_by_category(served: DataFrame, programs: DataFrame) -> DataFrame:
    """Compute programs served, total exposure and its Gini coefficient over all programs, per batch and category.

    With exposures in descending order, the sum over all pairs of programs reduces to one weighted sum, to
    which unserved programs contribute zero.
    """
    exposures = served.groupBy("batch_id", "item_id").agg(
        expr("count(DISTINCT user_id) AS n")
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY batch_id, category ORDER BY n DESC) AS place"
    )
    ranked_exposures = with_category(exposures, programs).selectExpr(
        "batch_id", "category", "n", rank_expr
    )

    category_sizes = programs.groupBy("category").agg(expr("count(*) AS n_programs"))
    batches = served.select("batch_id").distinct()
    batch_categories = batches.withColumn(
        "sizes", category_sizes.selectExpr("collect_list(struct(*))").scalar()
    )
    gini_numerator = (
        "sum(n) * (max(n_programs) + 1D) - 2 * sum(CAST(n AS DOUBLE) * place)"
    )
    return (
        batch_categories.selectExpr("batch_id", "inline(sizes)")
        .unionByName(ranked_exposures, allowMissingColumns=True)
        .groupBy("batch_id", "category")
        .agg(
            expr("max(n_programs) AS n_programs"),
            expr("count(n) AS n_reached"),
            expr("coalesce(sum(n), 0) AS exposure"),
            expr(f"({gini_numerator}) / max(n_programs) / sum(n) AS gini"),
        )
    )


def already_engaged(served: DataFrame, valid_events: DataFrame) -> DataFrame:
    """Return served entries whose user had already engaged with the program. ``valid_events`` may have duplicates.

    ``was_known`` distinguishes a scoring error (an earlier event had landed in time) from late-arriving data.
    """
    # Subtract one microsecond so the inclusive as-of join matches only strictly earlier events.
    cutoff_expr = "unix_micros(generated_at) - 1 AS at"
    entries = materialize(
        deduplicate_served_entries(served).selectExpr(
            *ENTRY_KEYS, "served_rank AS slate_rank", cutoff_expr
        )
    )
    events = valid_events.groupBy(*EVENT_COLUMNS).agg(
        expr("unix_micros(min(landed_at)) AS first_landed")
    )
    events = lookup_join(
        events, entries.select(*PAIR_KEYS), PAIR_KEYS, "left_semi"
    ).selectExpr(
        *PAIR_KEYS,
        f"{seconds_to_micros('event_ts')} AS at",
        "1L AS n_earlier",
        "event_ts AS last_event_ts",
        "first_landed",
    )
    events = materialize(events)
    matched_entries = entries.join(
        events.select(*PAIR_KEYS).distinct(), PAIR_KEYS, "left_semi"
    )
    aggregations = {"n_earlier": "sum", "last_event_ts": "max", "first_landed": "min"}
    return (
        totals_as_of(matched_entries, events, PAIR_KEYS, aggregations)
        .filter("n_earlier > 0")
        .selectExpr(
            *ENTRY_KEYS,
            "slate_rank",
            "n_earlier",
            "last_event_ts",
            "first_landed <= at AS was_known",
        )
    )


def count_guardrail_violations(
    served: DataFrame,
    valid_events: DataFrame,
    programs: DataFrame,
    suppressions: DataFrame,
    max_per_category: int = 3,
) -> DataFrame:
    """Count the slates per batch that violate each guardrail, and those that pass all of them.

    As in the post-scoring gate, a slate is ``repeating`` if an item has multiple rows in it, even exact duplicates.
    """
    availability = programs.selectExpr(
        "item_id", "banned", "valid_from", "valid_to", "true AS is_listed"
    )
    is_eligible = f"is_listed AND {is_available_expr(utc_day('generated_at'))}"
    category_flags = (
        lookup_join(
            deduplicate_served_entries(served), availability, ["item_id"], "left"
        )
        .groupBy(*SLATE_KEYS, "category")
        .agg(
            expr("bool_or(n_rows > 1) AS repeating"),
            expr(f"bool_or(({is_eligible}) IS NOT TRUE) AS ineligible"),
            expr(f"count(*) > {max_per_category} AS one_sided"),
        )
    )
    suppressed = get_suppressed_rows(
        served.select(*SLATE_KEYS, "generated_at"), suppressions
    )
    flags = category_flags
    for rule_flags in (
        already_engaged(served, valid_events).selectExpr(
            *SLATE_KEYS, "was_known AS already_engaged"
        ),
        compute_staleness(served).select(*SLATE_KEYS, "stale"),
        suppressed.selectExpr(*SLATE_KEYS, "true AS suppressed"),
    ):
        flags = flags.unionByName(rule_flags, allowMissingColumns=True)

    rules = (
        "repeating",
        "ineligible",
        "one_sided",
        "already_engaged",
        "stale",
        "suppressed",
    )
    per_slate = flags.groupBy(*SLATE_KEYS).agg(
        *[expr(f"bool_or({rule}) IS TRUE AS {rule}") for rule in rules]
    )
    return per_slate.groupBy("batch_id").agg(
        expr("count(*) AS n_slates"),
        *[expr(f"count_if({rule}) AS n_{rule}") for rule in rules],
        expr(f"count_if(NOT ({' OR '.join(rules)})) AS n_acceptable"),
    )
