"""Helpers for passing a kernel many small groups per batch, instead of one per call as ``applyInArrow`` does."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def colocate_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition and sort by ``keys``, adding their hash as ``group``. The caller must bound the group size."""
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("group", xxhash64(*keys))
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch :func:`colocate_groups` output on group boundaries, yielding each batch with one slice per group."""
    pending_group = None
    for batch in filter(len, batches):
        starts = [0, *(np.flatnonzero(np.diff(batch["group"].to_numpy())) + 1).tolist()]
        if pending_group is not None:
            if batch["group"][0] == pending_group["group"][0]:
                del starts[0]
                pending_group = pa.concat_batches(
                    [pending_group, batch[: starts[0]] if starts else batch]
                )
            if not starts:
                continue
            yield pending_group, [slice(0, len(pending_group))]
        if len(starts) > 1:
            yield batch[starts[0] : starts[-1]], [
                slice(a - starts[0], b - starts[0]) for a, b in pairwise(starts)
            ]
        pending_group = batch[starts[-1] :]
    if pending_group is not None:
        yield pending_group, [slice(0, len(pending_group))]
