"""Tests that batch runs limit output size and shuffle volume without losing data."""

import csv
import gzip
from pathlib import Path

import pyarrow.parquet as pq

from slatemill.limits import PLAIN_PREVIEW_BYTES, TASK_FILE_BYTES
from slatemill.models.hybrid import HybridModel
from slatemill.operators.sizing import get_input_bytes
from slatemill.plans.drills import run_restart_drill
from slatemill.plans.ingestion import Source
from slatemill.plans.publishing import PublishedSlates
from slatemill.plans.recovery import _count_mismatches
from slatemill.plans.serving import score_nightly
from slatemill.queries.inputs import Inputs
from slatemill.settings import DEFAULTS
from slatemill.sources.scratch import materialize
from tests.support import (
    configured,
    frame,
    override_limits,
    get_physical_plan,
    record_calls,
)


def make_slates(spark, n_users):
    return spark.range(20 * n_users).selectExpr(
        "id div 20 AS user_id",
        "int(id % 20 + 1) AS slate_rank",
        "id % 97 AS item_id",
        "id % 1000 / 1000 AS score",
        "'swim' AS category",
        "'models/20260101-000000' AS model_path",
        "'b1' AS batch_id",
        "timestamp_seconds(0) AS generated_at",
    )


def test_large_preview_is_gzipped_without_data_loss(spark, lake):
    published = PublishedSlates(lake)
    staging = published.stage(make_slates(spark, 200))
    uncompressed = [
        path.read_bytes()
        for path in sorted(Path(published.stage_previews(staging)).glob("*/*.csv"))
    ]
    with override_limits(spark, {PLAIN_PREVIEW_BYTES: 1000}):
        compressed = [
            path.read_bytes()
            for path in sorted(
                Path(published.stage_previews(staging)).glob("*/*.csv.gz")
            )
        ]
    assert list(map(gzip.decompress, compressed)) == uncompressed
    assert 0 < 5 * sum(map(len, compressed)) < sum(map(len, uncompressed))


def test_identical_slates_are_compared_without_row_level_join(spark, monkeypatch):
    slates_df = make_slates(spark, 10)
    join_calls = record_calls(monkeypatch, type(slates_df), "join")
    assert _count_mismatches(slates_df, make_slates(spark, 10)) == 0
    assert not any("slate_rank" in left_df.columns for left_df, *_ in join_calls)


def test_mismatch_count_includes_all_differing_rows_and_ignores_rounding(spark):
    schema = "user_id BIGINT, slate_rank INT, score DOUBLE"
    common = [(1, 1, 0.5), (2, 1, None), (3, 1, float("nan"))]
    published_df = frame(
        spark, schema, [*common, (4, 1, 0.5), (5, 1, 0.5), (5, 2, 0.4), (6, 1, 0.5)]
    )
    rebuilt_df = frame(
        spark,
        schema,
        [*common, (4, 1, 0.500001), (5, 1, 0.4), (5, 2, 0.5), (7, 1, 0.5)],
    )
    assert _count_mismatches(published_df, rebuilt_df) == 6


def test_zones_slates_and_scratch_tables_are_stored_with_zstd(spark, lake):
    slates_df = make_slates(spark, 10)
    published = PublishedSlates(lake)
    zone_df = lake.zone("any").commit({"slates": slates_df}).read("slates")
    for df in (
        zone_df,
        published.staged(published.stage(slates_df)),
        materialize(slates_df),
    ):
        assert {
            pq.read_metadata(file).row_group(0).column(0).compression
            for file in df.inputFiles()
        } == {"ZSTD"}


def test_resumed_batch_scores_users_once(lake, awkward_dir, monkeypatch):
    scoring_calls = record_calls(monkeypatch, HybridModel, "slates")
    run = run_restart_drill(Source(awkward_dir), lake, DEFAULTS)
    assert run.finished["publish_results"]["attempt"] == 2
    assert len(scoring_calls) == 1


def test_large_preview_is_globally_sorted_across_partitions(spark, lake):
    published = PublishedSlates(lake)
    staging = published.stage(make_slates(spark, 200).repartition(3))
    with override_limits(
        spark, {TASK_FILE_BYTES: get_input_bytes(published.staged(staging)) // 20}
    ):
        part_files = sorted(Path(published.stage_previews(staging)).glob("*/*.csv"))
    rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(part_files) >= 20
    assert [20 * int(row["user_id"]) + int(row["slate_rank"]) for row in rows] == list(
        range(1, 4001)
    )


def test_nightly_job_drops_suppressed_users_without_shuffling_factors(
    spark, lake, awkward_dir, monkeypatch
):
    inputs = Inputs(spark, awkward_dir)
    version = inputs.saved_model(lake).version
    scoring_calls = record_calls(monkeypatch, HybridModel, "slates")
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), override_limits(spark, {PLAIN_PREVIEW_BYTES: 0}):
        manifest = score_nightly(
            inputs.programs, inputs.table("suppressions"), lake, DEFAULTS, version
        )
        assert "hashpartitioning" not in get_physical_plan(scoring_calls[0][0].users)
    csv_texts = [
        gzip.decompress(path.read_bytes()).decode()
        for path in Path(manifest["previews"]).glob("*.csv.gz")
    ]
    assert (
        sum(len(list(csv.DictReader(text.splitlines()))) for text in csv_texts)
        == manifest["n_recommendation_rows"]
    )
