"""Mix data sources to target weights that change during training, using only DataFrame functions.

Training time is normalized to [0, 1]. The integral of a source's weight schedule determines its share of the budget,
and the integral up to time t determines how much of that share has been consumed by t. Each document is scheduled at
the time when consumption reaches its offset in the source, which is found by inverting the integral.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, struct, when

from slatemill.operators.joins import lookup_join
from slatemill.operators.running import with_row_index, running_totals
from slatemill.sources.scratch import materialize

WORD_COUNT_SQL = (
    r"CAST(coalesce(regexp_count(text, r'[^\x20\x09-\x0D]+'), 0) AS BIGINT)"
)
# Running totals are computed in 2 ** 12 buckets per source, so that no single task processes a whole source.
_SECTION_BITS = 12


@dataclass(frozen=True)
class WeightSchedule:
    """A piecewise linear weight schedule defined by (time, weight) ``knots``, from time 0 to time 1.

    Two knots with the same time define a step change.
    """

    knots: tuple[tuple[float, float], ...]

    def __post_init__(self) -> None:
        times, weights = zip(*self.knots)
        if (
            (times[0], times[-1]) != (0, 1)
            or list(times) != sorted(times)
            or min(weights) < 0
        ):
            raise ValueError(
                "knots must run from time 0 to time 1, with no negative weight"
            )

    @classmethod
    def ramp(cls, start_weight: float, end_weight: float) -> WeightSchedule:
        return cls(((0, start_weight), (1, end_weight)))

    def integral(self) -> Column:
        """Return a struct of the total area (``weight``) and the nonzero ``phases``, each with its preceding area."""
        phases, area = [], 0.0
        for (start, start_weight), (end, end_weight) in pairwise(self.knots):
            if end > start and start_weight + end_weight > 0:
                phases.append(
                    (
                        area,
                        start,
                        start_weight,
                        (end_weight - start_weight) / (end - start),
                    )
                )
                area += (end - start) * (start_weight + end_weight) / 2

        def to_struct(values: Sequence[float]) -> Column:
            names = ("area_before", "start", "weight", "slope")
            return struct(
                *(lit(float(value)).alias(name) for name, value in zip(names, values))
            )

        return struct(
            lit(area).alias("weight"),
            array(*map(to_struct, phases or [(0, 0, 0, 0)])).alias("phases"),
        )


@dataclass(frozen=True)
class Curriculum:
    """Configures how much of each source to train on, and when.

    A source uses its schedule in ``named`` if it has one. Otherwise it is assigned one from ``rotation``, round-robin
    by its index among all sources (code point order, nulls last). The sources share a total of ``budget`` times the
    corpus size, and each is capped at ``max_epochs`` epochs. ``size`` is the SQL expression for a document's size.
    """

    rotation: Sequence[WeightSchedule] = (WeightSchedule.ramp(1, 1),)
    named: Mapping[str | None, WeightSchedule] | None = None
    budget: float = 1.0
    max_epochs: int = 1
    size: str = WORD_COUNT_SQL
    seed: int = 42

    def __post_init__(self) -> None:
        if not self.rotation or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a curriculum needs a schedule, a budget that is not negative and at least one epoch"
            )


def plan_mix(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and ``size``, its source's ``source_size`` and ``target``, and its
    ``positions`` in training time, one for each epoch in which the document is sampled.

    Whole documents are sampled in a seeded order that is the same in every epoch, as long as their midpoint falls
    within the target. Each source therefore deviates from its target by at most half a document.

    Null is treated as a separate source and as a valid id. Null or empty text has size 0 and is sampled if the
    adjacent documents are. Duplicate rows are sampled together. Empty input returns an empty result.
    """
    plan = _build_mix_plan(documents, curriculum).withColumn(
        "copy", expr("explode(sequence(1, n_rows))")
    )
    return plan.select(
        "identity.doc_id", "source", "size", "source_size", "target", "positions"
    )


def mix_sources(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Build the :func:`plan_mix` training sequence: one row per document and ``epoch``, range-sorted by ``position``.

    All columns are preserved, but existing ``epoch`` or ``position`` columns are overwritten. Ties are broken by id.
    """
    sampled = materialize(
        _build_mix_plan(documents, curriculum)
        .filter("size(positions) > 0")
        .select("identity", "positions")
    )
    rows = documents.drop("epoch", "position").select(
        struct("*").alias("row"), "doc_id", _row_key(curriculum)
    )
    sequence = lookup_join(rows, sampled, ["identity"]).selectExpr(
        "*", "posexplode(positions) AS (epoch, position)"
    )
    return sequence.orderBy("position", "identity", "epoch").select(
        "row.*", "epoch", "position"
    )


def compute_source_targets(
    source_sizes: DataFrame, curriculum: Curriculum
) -> DataFrame:
    """Add the integrated ``weight``, ``phases`` and ``target`` to each (``source``, ``source_size``) row.

    Targets are proportional to the weights and capped at each source's epoch limit. The excess is redistributed among
    the other sources until none exceeds its cap. If all sources are capped, the remaining budget is left unused.
    """
    rotation = array(*(schedule.integral() for schedule in curriculum.rotation))
    schedule = rotation[(col("place") % len(curriculum.rotation)).cast("int")]
    for name, named_schedule in (curriculum.named or {}).items():
        schedule = when(
            col("source").eqNullSafe(name), named_schedule.integral()
        ).otherwise(schedule)
    indexed = with_row_index(
        source_sizes, [col("source").asc_nulls_last()], "place"
    ).withColumn("schedule", schedule)
    sources = indexed.selectExpr(
        "source",
        "source_size",
        "schedule.*",
        f"source_size * {curriculum.max_epochs} AS most",
    )

    # Water-filling: each pass caps the sources over their limit and raises the scale for the rest, so it terminates.
    scale, n_capped = 0.0, None
    while True:
        is_capped_sql = f"weight > 0 AND most <= weight * {scale!r}D"
        totals = sources.selectExpr(
            f"count_if({is_capped_sql}) AS n_capped",
            f"{curriculum.budget!r}D * sum(source_size) - sum(if({is_capped_sql}, most, 0)) AS unspent",
            f"sum(if({is_capped_sql}, 0, weight)) AS open_weight",
        ).first()
        if totals.n_capped == n_capped or not totals.open_weight:
            return sources.withColumn(
                "target", expr(f"least(weight * {scale!r}D, most)")
            ).drop("most")
        scale = max(scale, totals.unspent / totals.open_weight)
        n_capped = totals.n_capped


def _row_key(curriculum: Curriculum) -> Column:
    """Build a join key that distinguishes rows with null or duplicate ids. Its ``draw`` is the seeded sort key."""
    return expr(
        f"struct(doc_id, xxhash64({curriculum.seed}, doc_id, source, text) AS draw) AS identity"
    )


def _build_mix_plan(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Build the plan with one row per ``identity``, each representing ``n_rows`` identical input rows."""
    doc_sizes = documents.select(
        _row_key(curriculum), "source", expr(f"coalesce({curriculum.size}, 0) AS size")
    )
    deduped = materialize(
        doc_sizes.groupBy("identity", "source", "size").agg(expr("count(*) AS n_rows"))
    )
    targets = compute_source_targets(
        deduped.groupBy("source").agg(expr("sum(size * n_rows) AS source_size")),
        curriculum,
    )

    total_sizes = deduped.selectExpr("*", "identity.draw", "size * n_rows AS so_far")
    bucket_sql = f"shiftright(draw, {64 - _SECTION_BITS})"
    plan = running_totals(
        total_sizes,
        ["source"],
        bucket_sql,
        ["draw", "identity", "size"],
        {"so_far": "sum"},
    )
    null_safe_key = struct("source").alias("source_key")
    plan = lookup_join(
        plan.select("*", null_safe_key),
        targets.select("*", null_safe_key).drop("source"),
        ["source_key"],
    )

    epochs_sql = f"sequence(0, {curriculum.max_epochs - 1})"
    midpoints_sql = f"transform({epochs_sql}, epoch -> epoch * source_size + so_far - size * n_rows / 2)"
    areas_sql = f"transform(filter({midpoints_sql}, middle -> middle < target), middle -> weight * middle / target)"
    phase_sql = "area -> struct(area, element_at(filter(phases, phase -> phase.area_before <= area), -1) AS phase)"
    # Solve weight * t + slope * t^2 / 2 = remainder for t, in a form that is also valid when the slope is 0.
    remainder_sql = "(due.area - due.phase.area_before)"
    weight_at_t_sql = f"sqrt(greatest(pow(due.phase.weight, 2) + 2 * due.phase.slope * {remainder_sql}, 0))"
    time_sql = f"due -> due.phase.start + coalesce(try_divide(2 * {remainder_sql}, due.phase.weight + {weight_at_t_sql}), 0)"
    return plan.withColumn(
        "positions", expr(f"transform(transform({areas_sql}, {phase_sql}), {time_sql})")
    )
