"""Helpers for detecting already stored rows during incremental loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def get_time_range(df: DataFrame, time_col: str) -> tuple[int, int]:
    """Return the min and max of the BIGINT column ``time_col``, or the empty range (0, -1) if there are no rows."""
    return tuple(
        df.selectExpr(
            f"coalesce(min({time_col}), 0)", f"coalesce(max({time_col}), -1)"
        ).first()
    )


def find_existing_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return the rows of the much larger table ``existing`` whose ``keys`` occur in ``incoming``.

    ``keys`` must include ``time_col``. Only the time range of ``incoming`` is read, and a small increment is
    joined without shuffling the history.
    """
    start, end = get_time_range(incoming, time_col)
    return existing.filter(f"{time_col} >= {start}L AND {time_col} <= {end}L").join(
        incoming, list(keys), "left_semi"
    )
