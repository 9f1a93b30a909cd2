"""Row-level data quality checks for the interaction log, and check results based on their violation counts.

All checks run on the same input, so a row may violate several. A check's name is also the name of its
flag column and the reason recorded in the quarantine.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType, StringType

from slatemill.functions.clock import utc_day
from slatemill.functions.numeric import double_literal
from slatemill.operators.joins import lookup_join
from slatemill.operators.pairs import PAIR_KEYS
from slatemill.operators.sizing import repartition_by_keys
from slatemill.settings import Settings

BLOCK = "BLOCK"
WARN = "WARN"

# The deduplication key of an interaction: rows that match on all four columns are duplicates.
EVENT_COLUMN_TYPES = {
    "user_id": "BIGINT",
    "item_id": "BIGINT",
    "rating": "DOUBLE",
    "event_ts": "BIGINT",
}
EVENT_COLUMNS = list(EVENT_COLUMN_TYPES)

ROW_CHECKS = (
    "missing_identifiers",
    "invalid_interaction_values",
    "invalid_timestamps",
    "reference_integrity",
)
DUPLICATE_CHECK = "duplicate_records"
VIOLATION_COUNT_EXPRS = (
    "coalesce(sum(n_copies), 0) AS n_rows",
    "count_if(is_valid) AS n_clean",
    *(f"coalesce(sum(IF({check}, n_copies, 0)), 0) AS {check}" for check in ROW_CHECKS),
    f"coalesce(sum(n_copies - 1), 0) AS {DUPLICATE_CHECK}",
)


@dataclass(frozen=True)
class CheckResult:
    """The result of one check. A failed BLOCK check stops the run; a WARN check is only reported."""

    check_name: str
    severity: str
    passed: bool
    n_violations: int
    n_total: int
    action: str

    @property
    def violation_fraction(self) -> float:
        """Violations divided by the total, rounded half up to 6 decimals; 0 if the total is 0."""
        return (
            math.floor(self.n_violations * 1e6 / self.n_total + 0.5) / 1e6
            if self.n_total
            else 0.0
        )


def find_invalid_columns(raw_interactions: DataFrame) -> list[str]:
    """Return the required columns that are missing or have neither a numeric nor a string type."""
    column_types = {field.name: field.dataType for field in raw_interactions.schema}
    return [
        name
        for name in EVENT_COLUMNS
        if not isinstance(column_types.get(name), NumericType | StringType)
    ]


def cast_to_event_schema(raw_interactions: DataFrame) -> DataFrame:
    """Cast the four event columns to their declared types. Malformed values become null and fail validation later."""
    return raw_interactions.selectExpr(
        *[
            f"try_cast({name} AS {data_type}) AS {name}"
            for name, data_type in EVENT_COLUMN_TYPES.items()
        ]
    )


def valid_rows(
    interactions: DataFrame, programs: DataFrame, settings: Settings
) -> DataFrame:
    """Return rows that pass all row checks, including duplicates. Value filters are pushed down to the Parquet scan."""
    valid_condition = f"user_id IS NOT NULL AND {_valid_rating_expr(settings)} AND {_valid_timestamp_expr(settings)}"
    matched = lookup_join(
        interactions.filter(valid_condition),
        programs.select("item_id"),
        ["item_id"],
        "left_semi",
    )
    return matched.selectExpr(*interactions.columns)


def clean_rows(
    interactions: DataFrame, programs: DataFrame, settings: Settings
) -> DataFrame:
    """Return valid, deduplicated interactions with integer ratings.

    The result is partitioned by user-item pair, so grouping by pair needs no further shuffle.
    """
    valid = valid_rows(interactions, programs, settings).selectExpr(*EVENT_COLUMNS)
    return truncate_ratings(repartition_by_keys(valid, *PAIR_KEYS).distinct())


def clean_rows_with_arrival(
    interactions: DataFrame, programs: DataFrame, settings: Settings
) -> DataFrame:
    """Return clean rows, each with the earliest ``landed_at`` among its duplicates."""
    grouped = valid_rows(interactions, programs, settings).groupBy(*EVENT_COLUMNS)
    return truncate_ratings(grouped.agg(expr("min(landed_at) AS landed_at")))


def truncate_ratings(df: DataFrame) -> DataFrame:
    """Truncate ratings to integers. Applied after deduplication, so 4.2 and 4.7 remain separate rows."""
    return df.withColumn("rating", expr("CAST(rating AS BIGINT)"))


def with_validation_flags(
    df: DataFrame, programs: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``is_valid`` and one flag per row check, which is true if the row violates that check."""
    joined = lookup_join(
        df, programs.selectExpr("item_id", "true AS is_listed"), ["item_id"], "left"
    )
    flagged = joined.selectExpr(
        *df.columns,
        "user_id IS NULL OR item_id IS NULL AS missing_identifiers",
        f"({_valid_rating_expr(settings)}) IS NOT TRUE AS invalid_interaction_values",
        f"({_valid_timestamp_expr(settings)}) IS NOT TRUE AS invalid_timestamps",
        "is_listed IS NULL AS reference_integrity",
    )
    return flagged.selectExpr("*", f"NOT ({' OR '.join(ROW_CHECKS)}) AS is_valid")


def validate_interactions(
    interactions: DataFrame,
    programs: DataFrame,
    settings: Settings,
    within: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate interactions, adding validation flags and the occurrence count ``n_copies``.

    The report, the quarantine and the clean rows are all derived from this result, in which the rows of a user-item
    pair share a partition. Rows that differ in a ``within`` column are not considered duplicates.
    """
    # A corrupt extract can have null ids in every row, so salt those rows with the event time to avoid skew.
    salt_expr = "IF(user_id IS NULL OR item_id IS NULL, event_ts, 0) AS _lane"
    repartitioned = repartition_by_keys(
        interactions.selectExpr(*within, *EVENT_COLUMNS, salt_expr),
        *within,
        *PAIR_KEYS,
        "_lane",
    )
    deduplicated = (
        repartitioned.groupBy(*repartitioned.columns)
        .agg(expr("count(*) AS n_copies"))
        .drop("_lane")
    )
    return with_validation_flags(deduplicated, programs, settings)


def get_clean_rows(validated: DataFrame) -> DataFrame:
    """Return the clean rows from the output of :func:`validate_interactions`."""
    return truncate_ratings(validated.filter("is_valid").selectExpr(*EVENT_COLUMNS))


def get_dropped_rows(validated: DataFrame) -> DataFrame:
    """Return the invalid or duplicated interactions, with all their drop ``reasons`` and ``n_dropped``."""
    return validated.filter("NOT is_valid OR n_copies > 1").selectExpr(
        *EVENT_COLUMNS,
        f"{drop_reasons_expr('n_copies > 1')} AS reasons",
        "n_copies - IF(is_valid, 1, 0) AS n_dropped",
    )


def drop_reasons_expr(duplicate_condition: str) -> str:
    """Return SQL for the names of the checks that a validated row violates."""
    reason_exprs = [f"IF({check}, '{check}', NULL)" for check in ROW_CHECKS]
    return f"array_compact(array({', '.join(reason_exprs)}, IF({duplicate_condition}, '{DUPLICATE_CHECK}', NULL)))"


def count_violations(validated: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``n_clean`` and one violation count column named after each check."""
    return validated.groupBy(*within).agg(*map(expr, VIOLATION_COUNT_EXPRS))


def build_schema_check(invalid_columns: Sequence[str]) -> CheckResult:
    action = (
        f"stop; cannot use {', '.join(invalid_columns)}" if invalid_columns else "none"
    )
    return CheckResult(
        "schema_validation",
        BLOCK,
        not invalid_columns,
        len(invalid_columns),
        len(EVENT_COLUMNS),
        action,
    )


def build_content_checks(
    counts: Mapping[str, int], settings: Settings
) -> list[CheckResult]:
    """Build the volume, row and duplicate check results from one row of :func:`count_violations`."""
    n_rows = counts["n_rows"]
    shortfall = max(0, settings.min_rows - n_rows)
    volume_action = f"stop below {settings.min_rows} rows"
    checks = [
        CheckResult(
            "minimum_volume", BLOCK, shortfall == 0, shortfall, n_rows, volume_action
        )
    ]
    tolerances = _get_tolerances(settings)
    for name in (*ROW_CHECKS, DUPLICATE_CHECK):
        if name in tolerances:
            passed = counts[name] / max(n_rows, 1) <= tolerances[name]
            action = f"quarantine; stop above a share of {tolerances[name]}"
            checks.append(
                CheckResult(name, BLOCK, passed, counts[name], n_rows, action)
            )
        else:
            checks.append(
                CheckResult(name, WARN, True, counts[name], n_rows, "quarantine")
            )
    return checks


def with_delivery_day(interactions: DataFrame) -> DataFrame:
    """Add ``dt``, the UTC date of ``landed_at``. Together with ``source_system`` it identifies a row's delivery."""
    return interactions.selectExpr("*", f"{utc_day('landed_at')} AS dt")


def validate_deliveries(
    interactions: DataFrame, programs: DataFrame, settings: Settings
) -> DataFrame:
    """Count violations in each source's daily delivery and flag deliveries that exceed a blocking tolerance."""
    delivery_keys = ["source_system", "dt"]
    validated = validate_interactions(
        with_delivery_day(interactions), programs, settings, delivery_keys
    )
    breach_conditions = [
        f"{name} / n_rows > {double_literal(tolerance)}"
        for name, tolerance in _get_tolerances(settings).items()
    ]
    return count_violations(validated, delivery_keys).selectExpr(
        *delivery_keys,
        "n_rows",
        "missing_identifiers AS n_missing_ids",
        "invalid_interaction_values AS n_bad_ratings",
        "invalid_timestamps AS n_bad_timestamps",
        "reference_integrity AS n_orphans",
        f"{DUPLICATE_CHECK} AS n_duplicates",
        f"{' OR '.join(breach_conditions)} AS blocked",
    )


def _get_tolerances(settings: Settings) -> dict[str, float]:
    """Return the maximum fraction of rows allowed to violate each blocking row check."""
    return {
        "missing_identifiers": settings.max_missing_id_fraction,
        "invalid_interaction_values": settings.max_bad_rating_fraction,
        "reference_integrity": settings.max_orphan_fraction,
    }


def _valid_rating_expr(settings: Settings) -> str:
    return f"rating >= {settings.lowest_rating} AND rating <= {settings.highest_rating}"


def _valid_timestamp_expr(settings: Settings) -> str:
    return f"event_ts >= 1 AND event_ts <= {settings.latest_valid_ts}"
