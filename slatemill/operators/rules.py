"""Business rules that determine which users may receive recommendations and which items a slate may contain."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.clock import MICROS_PER_DAY, utc_day
from slatemill.operators.joins import lookup_join
from slatemill.operators.running import totals_as_of
from slatemill.operators.served import SLATE_KEYS, deduplicate_served_entries

_OPEN_END_TS = 2**63 - 1
_RENUMBERED_RANK_EXPR = "row_number() OVER (PARTITION BY batch_id, user_id ORDER BY served_rank) AS slate_rank"


def is_active_expr(timestamp_expr: str) -> str:
    """Return a SQL predicate for ``starts_at <= timestamp_expr < ends_at``. A null ``ends_at`` is open-ended."""
    return f"starts_at <= {timestamp_expr} AND (ends_at IS NULL OR ends_at > {timestamp_expr})"


def get_suppressed_users(suppressions: DataFrame, timestamp_expr: str) -> DataFrame:
    """Return the distinct users with an active suppression at ``timestamp_expr``."""
    return (
        suppressions.filter(is_active_expr(timestamp_expr)).select("user_id").distinct()
    )


def drop_suppressed_rows(served: DataFrame, suppressions: DataFrame) -> DataFrame:
    """Return the distinct slate rows whose user was not suppressed when the row was generated."""
    return _join_suppressions(served, suppressions, "left_anti")


def get_suppressed_rows(served: DataFrame, suppressions: DataFrame) -> DataFrame:
    """Return the distinct slate rows that :func:`drop_suppressed_rows` removes."""
    return _join_suppressions(served, suppressions, "left_semi")


def _join_suppressions(
    served: DataFrame, suppressions: DataFrame, how: str
) -> DataFrame:
    """Semi- or anti-join distinct slate rows against the suppressions active when they were generated.

    A user is suppressed if the latest end time of the intervals started so far is after the row's timestamp.
    Using this running maximum instead of a range join keeps the cost linear however many intervals overlap.
    """
    intervals = suppressions.groupBy(
        "user_id", expr("unix_micros(starts_at) AS at")
    ).agg(expr(f"max(coalesce(unix_micros(ends_at), {_OPEN_END_TS}L)) AS until"))
    timestamped = served.selectExpr("*", "unix_micros(generated_at) AS at")
    probes = timestamped.select("user_id", "at").distinct()
    suppressed = totals_as_of(
        probes, intervals, ["user_id"], {"until": "max"}, MICROS_PER_DAY
    ).filter("until > at")
    return (
        timestamped.distinct()
        .join(suppressed, ["user_id", "at"], how)
        .select(served.columns)
    )


def is_available_expr(date_expr: str) -> str:
    """Return a SQL predicate for catalogue items that are valid on ``date_expr`` and not banned.

    A null ``valid_from`` or ``valid_to`` is open-ended.
    """
    return f"(banned OR {date_expr} < valid_from OR {date_expr} > valid_to) IS NOT TRUE"


def drop_ineligible_items(served: DataFrame, programs: DataFrame) -> DataFrame:
    """Drop unknown, banned, expired and not yet valid programs from slates, and renumber the ranks."""
    availability = programs.select("item_id", "banned", "valid_from", "valid_to")
    matched = lookup_join(deduplicate_served_entries(served), availability, ["item_id"])
    eligible = matched.filter(is_available_expr(utc_day("generated_at")))
    return eligible.selectExpr(
        *SLATE_KEYS, _RENUMBERED_RANK_EXPR, "item_id", "served_rank", "score"
    )


def cap_categories(served: DataFrame, max_per_category: int) -> DataFrame:
    """Keep each slate's top ``max_per_category`` entries per category, and renumber the ranks."""
    category_rank_expr = "row_number() OVER (PARTITION BY batch_id, user_id, category ORDER BY served_rank) AS place"
    entries = deduplicate_served_entries(served).repartition(*SLATE_KEYS)
    capped = entries.selectExpr("*", category_rank_expr).filter(
        f"place <= {max_per_category}"
    )
    return capped.selectExpr(
        *SLATE_KEYS,
        _RENUMBERED_RANK_EXPR,
        "item_id",
        "score",
        "category",
        "served_rank",
    )


def team_draft_interleave(
    rankings: DataFrame, teams: tuple[str, str], length: int, seed: int
) -> DataFrame:
    """Interleave the two slate columns named in ``teams`` into rows of user, rank, item and contributing ``team``.

    In each round of two picks, a coin flip decides which team goes first, and each team picks its top unselected item.
    The flip is a hash of the seed, user id and round number, so the result is deterministic for each user.
    """
    first_team_condition = f"pmod(xxhash64({seed}L, user_id, pick div 2), 2) = pick % 2"
    turns_expr = (
        f"transform(sequence(0, {length - 1}), pick -> {first_team_condition}) AS turns"
    )
    next_item_expr = (
        f"slice(array_except(IF(is_first, {teams[0]}, {teams[1]}), listed), 1, 1)"
    )
    draft_expr = f"aggregate(turns, CAST(array() AS ARRAY<BIGINT>), (listed, is_first) -> concat(listed, {next_item_expr}))"
    picks = rankings.selectExpr("*", turns_expr).selectExpr(
        "*", f"posexplode({draft_expr}) AS (pick, item_id)"
    )
    team_expr = f"IF(turns[pick], '{teams[0]}', '{teams[1]}') AS team"
    return picks.selectExpr("user_id", "pick + 1 AS slate_rank", "item_id", team_expr)
