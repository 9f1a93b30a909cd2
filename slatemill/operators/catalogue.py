"""Current and point-in-time views of the program catalogue, built from its change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.clock import seconds_to_micros
from slatemill.operators.joins import can_broadcast, lookup_join
from slatemill.operators.running import totals_as_of

ATTRIBUTES = (
    "item_name",
    "category",
    "venue",
    "age_band",
    "fee_cents",
    "season",
    "valid_from",
    "valid_to",
    "banned",
)
# Up to this many edits per program, a linear scan of the edits for each row is cheaper than sorting the rows.
MAX_EDITS_TO_SCAN = 256


def extract_to_change_records(programs: DataFrame) -> DataFrame:
    """Convert a catalogue extract to the change feed schema, as baseline records that any change supersedes."""
    return programs.selectExpr(
        "item_id",
        "CAST(NULL AS BIGINT) AS change_id",
        "CAST(NULL AS TIMESTAMP) AS changed_at",
        "false AS is_removal",
        *ATTRIBUTES,
    )


def apply_changes(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``records``, keeping each item's latest record by timestamp, then by change id.

    Removals are kept as tombstones, so that an older, late-arriving edit cannot restore a deleted item.
    """
    record_struct = (
        f"struct(change_id, changed_at, is_removal, {', '.join(ATTRIBUTES)})"
    )
    latest_record = expr(
        f"max_by({record_struct}, struct(changed_at, change_id)) AS record"
    )
    return (
        records.unionByName(changes)
        .groupBy("item_id")
        .agg(latest_record)
        .selectExpr("item_id", "record.*")
    )


def get_listed_programs(records: DataFrame) -> DataFrame:
    """Return the current catalogue from each item's latest record, excluding tombstones."""
    return records.filter("NOT is_removal").selectExpr(
        "item_id", *ATTRIBUTES, "change_id AS last_change_id"
    )


def with_attributes_as_of(
    df: DataFrame, programs: DataFrame, changes: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add the program's ``attributes`` as of each row's ``event_ts``.

    ``change_id`` identifies the edit in effect, or is null if the extract still applied. While a program was
    removed, ``listed`` is false and the attributes are null.
    """
    edit_struct = f"struct(unix_micros(changed_at) AS at, change_id, is_removal, {', '.join(attributes)})"
    edits = changes.groupBy("item_id", "changed_at").agg(
        expr(f"max({edit_struct}) AS edit")
    )
    timestamped = df.selectExpr("*", f"{seconds_to_micros('event_ts')} AS at")
    if can_broadcast(changes) and _get_max_edits_per_item(edits) <= MAX_EDITS_TO_SCAN:
        histories = edits.groupBy("item_id").agg(
            expr("sort_array(collect_list(edit), false) AS edits")
        )
        effective_edit_expr = "get(filter(edits, e -> e.at <= at), 0) AS edit"
        joined = lookup_join(timestamped, histories, ["item_id"], "left").selectExpr(
            *df.columns, effective_edit_expr
        )
    else:
        joined = totals_as_of(
            timestamped, edits.selectExpr("*", "edit.at"), ["item_id"], {"edit": "max"}
        )

    return lookup_join(
        joined, programs.select("item_id", *attributes), ["item_id"]
    ).selectExpr(
        *df.columns,
        "edit.change_id",
        "edit.is_removal IS NOT TRUE AS listed",
        *[
            f"CASE WHEN edit IS NULL THEN {a} WHEN NOT edit.is_removal THEN edit.{a} END AS {a}"
            for a in attributes
        ],
    )


def _get_max_edits_per_item(edits: DataFrame) -> int:
    return (
        edits.groupBy("item_id")
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )
