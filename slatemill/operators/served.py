"""Views of the served slate log, which may contain duplicate rows and duplicate items within a slate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

SLATE_KEYS = ["batch_id", "user_id"]
ENTRY_KEYS = [*SLATE_KEYS, "item_id"]


def deduplicate_served_entries(served: DataFrame) -> DataFrame:
    """Deduplicate by batch, user and item, keeping the minimum-rank entry and adding ``first_generated_at``.

    Partial aggregation merges duplicates before the shuffle, so later per-slate steps only process distinct items.
    """
    return served.groupBy(*ENTRY_KEYS).agg(
        expr("min(slate_rank) AS served_rank"),
        expr("count(*) AS n_rows"),
        expr("min_by(score, slate_rank) AS score"),
        expr("min_by(category, slate_rank) AS category"),
        expr("min_by(generated_at, slate_rank) AS generated_at"),
        expr("min(generated_at) AS first_generated_at"),
    )


def collect_served_slates(served: DataFrame) -> DataFrame:
    """Return one row per batch and user with ``slate`` (distinct items in rank order) and ``at`` (epoch microseconds)."""
    return (
        deduplicate_served_entries(served)
        .groupBy(*SLATE_KEYS)
        .agg(
            expr(
                "sort_array(collect_list(struct(served_rank, item_id))).item_id AS slate"
            ),
            expr("unix_micros(min(first_generated_at)) AS at"),
        )
    )
