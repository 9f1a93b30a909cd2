"""Running aggregates and row indexing that avoid processing an entire key or table in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from slatemill.functions.clock import MICROS_PER_HOUR, period_number
from slatemill.sources.scratch import materialize

# Number of low bits in which monotonically_increasing_id() stores a row's position within its partition.
_POSITION_BITS = 33


def totals_as_of(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, str],
    period: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Add to each probe row the aggregates of its key's events at or before its timestamp, or null if there are none.

    Both inputs need the ``keys`` and a BIGINT timestamp ``at``. ``aggregations`` maps each measure column of ``events``
    to sum, min or max. Taking the max of a struct whose first field is the timestamp gives an as-of join.

    Probes and events are unioned and sorted rather than joined, so the cost is linear in the number of rows
    per key. Each key's timeline is bucketed by ``period``, which spreads a hot key across tasks.
    """
    tagged_probes = probes.selectExpr(
        *keys, "at", "struct(*) AS _probe", "true AS _is_probe"
    )
    tagged_events = events.selectExpr(*keys, "at", *aggregations, "false AS _is_probe")
    timeline = tagged_probes.unionByName(tagged_events, allowMissingColumns=True)
    cumulative = running_totals(
        timeline, keys, period_number("at", period), ["at", "_is_probe"], aggregations
    )
    return cumulative.filter("_is_probe").selectExpr("_probe.*", *aggregations)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket_expr: str,
    order_by: Sequence[str],
    aggregations: Mapping[str, str],
) -> DataFrame:
    """Replace each measure in ``aggregations`` with its running sum, min or max per key, in ascending order.

    ``bucket_expr`` must be non-decreasing in ``order_by``. Each bucket is a separate window partition,
    seeded with one carry-forward row that aggregates the key's earlier buckets.
    """
    df = df.selectExpr("*", f"{bucket_expr} AS _section", "false AS _is_carried")
    partition_by = ", ".join(keys)

    prior_buckets_window = f"PARTITION BY {partition_by} ORDER BY _section ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carry_forward_rows = (
        df.groupBy(*keys, "_section")
        .agg(
            *[
                expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in aggregations.items()
            ]
        )
        .selectExpr(
            *keys,
            "_section",
            "true AS _is_carried",
            *[
                f"{agg_func}({name}) OVER ({prior_buckets_window}) AS {name}"
                for name, agg_func in aggregations.items()
            ],
        )
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in aggregations))
    )

    running_window = (
        f"PARTITION BY {partition_by}, _section ORDER BY _is_carried DESC, {', '.join(order_by)} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    )
    cumulative = df.unionByName(
        carry_forward_rows, allowMissingColumns=True
    ).selectExpr(
        *[name for name in df.columns if name not in aggregations],
        *[
            f"{agg_func}({name}) OVER ({running_window}) AS {name}"
            for name, agg_func in aggregations.items()
        ],
    )
    return cumulative.filter("NOT _is_carried").drop("_section", "_is_carried")


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add column ``name`` with a 0-based row index following the total order ``order_by``.

    Rows are range partitioned, sorted and numbered per partition; only partition sizes are collected to the driver.
    """
    ordered = materialize(
        df.orderBy(*order_by).selectExpr("*", "monotonically_increasing_id() AS _id")
    )
    partition_id_expr = f"CAST(shiftright(_id, {_POSITION_BITS}) AS INT)"
    partition_sizes = dict(ordered.groupBy(expr(partition_id_expr)).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_expr}]"
    )
    return ordered.selectExpr(
        *df.columns, f"{offset_expr} + (_id & {(1 << _POSITION_BITS) - 1}L) AS {name}"
    )
