"""Tests for zones, journals, the landing area, exports, the model registry, feature stores and publishing."""

from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from slatemill.errors import (
    ArtifactExistsError,
    QualityGateError,
    ArtifactNotFoundError,
)
from slatemill.limits import ROWS_PER_TASK
from slatemill.models.hybrid import HybridModel
from slatemill.models.registry import ModelRegistry
from slatemill.operators.lineage import evaluate_promotion
from slatemill.plans.feature_stores import FeatureStores
from slatemill.plans.preparation import refresh_catalogue, store_catalogue
from slatemill.plans.publishing import (
    PublishedSlates,
    publish_passing_batches,
    roll_back,
)
from slatemill.queries.inputs import Inputs
from slatemill.settings import DEFAULTS
from slatemill.sources import zones
from slatemill.sources.exports import read_catalogue_file, read_interaction_files
from slatemill.sources.landing import land_extract, read_landed
from slatemill.sources.scratch import materialize, scratch_scope
from slatemill.sources.tables import SCHEMAS, records_to_dataframe
from slatemill.sources.zones import Append, ExternalFiles, Upsert
from tests.support import assert_same_rows, frame, override_limits, rows_of, utc


@pytest.fixture
def table(spark):
    return lambda *rows: frame(spark, "key INT, value STRING", rows)


def test_commit_overwrites_appends_and_upserts_while_preserving_snapshots(lake, table):
    zone = lake.zone("zone")
    first_df = table((1, "a"), (2, "b"))
    second_df = table((2, "c"))
    for i, df in enumerate((first_df, second_df)):
        zone.commit(
            {"whole": df, "log": Append(df), "keyed": Upsert(df, ["key"])},
            {f"fact{i}": i},
        )
    latest = lake.zone("zone").latest()
    assert rows_of(latest.read("whole")) == [(2, "c")]
    assert rows_of(latest.read("log")) == [(1, "a"), (2, "b"), (2, "c")]
    assert rows_of(latest.read("keyed")) == [(1, "a"), (2, "c")]
    assert rows_of(latest.read("keyed", matching=second_df.select("key"))) == [(2, "c")]
    assert latest.facts == {"fact0": 0, "fact1": 1}
    assert rows_of(zone.at(1).read("whole")) == rows_of(first_df)
    with pytest.raises(ArtifactNotFoundError):
        latest.read("other")


def test_failed_commit_leaves_tables_unchanged(lake, table):
    zone = lake.zone("zone")
    zone.commit({"a": table((1, "old")), "b": table((1, "old"))})
    failing_df = (
        zone.latest().read("b").selectExpr("key", "string(raise_error(value)) AS value")
    )
    with pytest.raises(PySparkException):
        zone.commit({"a": table((1, "new")), "b": failing_df})
    assert rows_of(zone.latest().read("a")) == [(1, "old")]


def test_incremental_writes_are_compacted_by_generation(lake, table, monkeypatch):
    monkeypatch.setattr(zones, "FOLDERS_PER_MERGE", 2)
    snapshots = []
    for i in range(6):
        df = table((i, "own"), (9, str(i)))
        snapshots.append(
            lake.zone("zone").commit(
                {"keyed": Upsert(df, ["key"]), "log": Append(df, "key")}
            )
        )
    for name in ("keyed", "log"):
        assert [len(snapshot.folders(name)) for snapshot in snapshots] == [
            1,
            1,
            2,
            1,
            2,
            2,
        ]
        assert snapshots[5].folders(name)[0] == snapshots[3].folders(name)[0]
    assert rows_of(snapshots[5].read("keyed")) == [
        *((i, "own") for i in range(6)),
        (9, "5"),
    ]
    assert (
        snapshots[5].read("log").distinct().count()
        == snapshots[5].read("log").count()
        == 12
    )


def test_key_lookup_reads_only_matching_buckets(lake, table):
    for value in ("old", "new"):
        snapshot = lake.zone("zone").commit(
            {"keyed": Upsert(table(*((key, value) for key in range(300))), ["key"])}
        )
    matched_df = snapshot.read(
        "keyed", matching=table((7,)).selectExpr("bigint(key) AS key")
    )
    assert rows_of(matched_df) == [(7, "new")]
    assert (len(matched_df.inputFiles()), len(snapshot.read("keyed").inputFiles())) == (
        2,
        32,
    )
    assert snapshot.read("keyed", matching=table().select("key")).isEmpty()


def test_external_table_ignores_new_files_and_detects_modified_files(
    spark, lake, table, tmp_path
):
    source_dir = tmp_path / "the log é%41"
    table((1, "a")).write.parquet(str(source_dir))
    snapshot = lake.zone("zone").commit(
        {"log": ExternalFiles(spark.read.parquet(str(source_dir)), str(source_dir))}
    )
    pinned_file = next(source_dir.glob("*.parquet"))
    table((2, "b")).write.parquet(str(source_dir), mode="append")
    assert rows_of(snapshot.read("log")) == [(1, "a")] and not list(
        Path(lake.root).rglob("*.parquet")
    )
    pinned_file.write_bytes(b"")
    with pytest.raises(ArtifactNotFoundError, match="changed"):
        snapshot.read("log")


def test_csv_round_trip_preserves_text(lake, table):
    df = table(
        *enumerate([" padded ", 'a "b", c', "two\nlines", "back\\", "#1", "入門", None])
    )
    assert_same_rows(
        lake.zone("zone").commit({"text": df}, file_format="csv").read("text"), df
    )


def test_scratch_scope_drops_only_tables_created_in_scope(spark, table):
    def files_exist(df):
        return {Path(urlparse(file).path).exists() for file in df.inputFiles()}

    outer = materialize(table((1, "a")))
    with scratch_scope(spark):
        inner = materialize(outer)
        assert rows_of(inner) == [(1, "a")]
    assert (
        files_exist(outer),
        files_exist(inner),
        files_exist(materialize(outer)),
    ) == ({True}, {False}, {True})


def test_journal_rejects_duplicate_entry_number(lake):
    journal = lake.journal("journal")
    assert journal.latest() is None and journal.append({"first": "é"}) == 1
    with pytest.raises(ArtifactExistsError):
        journal.write(1, {"second": True})
    assert (journal.size(), journal.latest()) == (1, {"first": "é"})


def test_landing_appends_only_missing_rows_without_rewriting_files(spark, tmp_path):
    def make_extract(*rows):
        return frame(spark, SCHEMAS["interactions"], rows)

    landing_dir = str(tmp_path / "landed")
    morning_row = (1, None, float("nan"), 5, "desk", utc("2025-12-01T06:00"))
    evening_row = (1, 2, 3.0, 5, "desk", utc("2025-12-01T23:00"))
    land_extract(make_extract(morning_row, morning_row), landing_dir)
    initial_files = set(Path(landing_dir).glob("source=desk/dt=2025-12-01/*.parquet"))
    with override_limits(spark, {ROWS_PER_TASK: 3}):
        for rows in (
            [evening_row],
            [morning_row] * 2,
            [morning_row] * 3,
            [morning_row] * 10,
        ):
            land_extract(make_extract(*rows), landing_dir)
    assert_same_rows(
        read_landed(spark, landing_dir).drop("dt"),
        make_extract(*[morning_row] * 10, evening_row),
    )
    assert set() < initial_files < set(Path(landing_dir).rglob("*.parquet"))


def test_export_readers_parse_records_and_quarantine_malformed_lines(spark, tmp_path):
    # Synthetic export files, including deliberately malformed lines.
    files = {
        "interactions/jan 2024+.tsv": "1\t2\t4.5\t9\r\n\n x\t3\n1\t2\t3\t4\tdéjà\n",
        "catalogue/items.txt": '1|old\n2|"Café | ""B"""||||0|0|1|1\nx|bad\n1|Le "Club"||||0|0\n',
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(text.encode("latin-1"))
    events = read_interaction_files(spark, str(tmp_path))
    catalogue = read_catalogue_file(spark, str(tmp_path))
    assert rows_of(events.records) == [
        ("jan 2024+.tsv", None, 3, None, None),
        ("jan 2024+.tsv", 1, 2, 4.5, 9),
    ]
    assert rows_of(events.rejected) == [("jan 2024+.tsv", "1\t2\t3\t4\tdéjà")]
    assert rows_of(catalogue.records) == [
        (1, 'Le "Club"', "unknown"),
        (2, 'Café | "B"', "Adventure"),
    ]
    assert rows_of(catalogue.rejected) == [("x|bad",)]


def test_catalogue_refresh_handles_out_of_order_and_replayed_changes(
    spark, lake, awkward_dir
):
    inputs = Inputs(spark, awkward_dir)
    full_zone = lake.zone("at_once")
    incremental_zone = lake.zone("piecemeal")
    changes_df = inputs.table("program_changes")
    for zone in (full_zone, incremental_zone):
        store_catalogue(inputs.programs, zone)
    refresh_catalogue(changes_df.filter("changed_at >= '2025-11-20'"), incremental_zone)
    incremental_df = refresh_catalogue(
        changes_df.filter("changed_at < '2025-12-05'"), incremental_zone
    )
    assert_same_rows(incremental_df, refresh_catalogue(changes_df, full_zone))


def test_model_versions_are_immutable_and_load_by_name_or_latest(
    spark, lake, awkward_dir
):
    registry = ModelRegistry(lake)
    training_set = Inputs(spark, awkward_dir).training_set()
    with pytest.raises(ArtifactNotFoundError, match="empty"):
        registry.load()
    small_model, large_model = (
        HybridModel.fit(training_set, replace(DEFAULTS, n_factors=rank))
        for rank in (2, 3)
    )
    for model, version in ((small_model, "b"), (large_model, "a"), (large_model, "a")):
        registry.register(registry.save(model, version), None, DEFAULTS)

    assert rows_of(registry.entries().select("entry_no", "model_version")) == [
        (1, "b"),
        (2, "a"),
    ]
    assert registry.load().equals(large_model) and registry.load("b").equals(
        small_model
    )
    assert not replace(
        small_model, users=small_model.users.filter("user_id <> 0")
    ).equals(small_model)
    assert registry.metadata("b")["rank"] == 2
    with pytest.raises(ArtifactExistsError):
        registry.save(large_model, "b")
    with pytest.raises(ArtifactNotFoundError):
        registry.load("c")


@pytest.mark.parametrize(
    "value, incumbent, promote",
    [
        (0.05, None, True),
        (0.049999, None, False),
        (None, None, False),
        (0.2, 0.2, True),
        (0.2, 0.21, False),
    ],
)
def test_promotion_requires_meeting_threshold_and_incumbent_score(
    value, incumbent, promote
):
    assert (
        evaluate_promotion({"ndcg_at_k": value}, DEFAULTS, incumbent)["promote"]
        is promote
    )


def test_feature_stores_retain_versions_propagate_deletes_and_detect_mismatches(
    spark, lake
):
    def make_features(*rows):
        schema = "user_id BIGINT, n_interactions BIGINT, avg_rating DOUBLE, last_ts BIGINT, category_breadth BIGINT"
        return frame(
            spark,
            f"{schema}, preferred_category STRING",
            [(user, n, 3.0, 9, 1, "swim") for user, n in rows],
        )

    stores = FeatureStores(lake)
    stores.refresh(make_features((1, 1), (2, 1), (3, 1)), "2025-12-30")
    for _ in range(2):
        stores.refresh(make_features((1, 1), (2, 5), (4, 1)), "2025-12-31")
        audit_days_df = stores.online().selectExpr(
            "user_id", "day(created_on)", "day(updated_on)"
        )
        assert rows_of(audit_days_df) == [(1, 30, 30), (2, 30, 31), (4, 31, 31)]
    assert stores.offline("2025-12-30").filter("user_id = 3").count() == 1
    with pytest.raises(QualityGateError):
        stores.verify("2025-12-30")


def test_publish_and_rollback_are_idempotent(spark, lake):
    def publish(*batches):
        rows = [
            (1, 1, item, 0.5, "swim", model, batch, utc("2025-12-01"))
            for batch, item, model in batches
        ]
        publish_passing_batches(
            frame(spark, SCHEMAS["served_slates"], rows), programs_df, 1, lake, DEFAULTS
        )

    programs_df = frame(spark, "item_id BIGINT", [(5,)])
    published = PublishedSlates(lake)
    approved_entry = {"entry_no": 1, "model_version": "ok", "approval": "approved"}
    registry_df = records_to_dataframe(
        spark, [approved_entry], SCHEMAS["model_versions"]
    )
    batches = (
        ("b1", 5, "ok"),
        ("b2", 5, "unregistered"),
        ("b3", 5, "ok"),
        ("b4", 404, "ok"),
    )
    publish(*batches)
    assert (published.live_batch_id(), published.all_batches().count()) == ("b3", 3)

    assert [
        roll_back(batch, registry_df, published) for batch in ("b3", "b3", "b1")
    ] == ["b1", None, None]
    publish(*batches)
    assert (published.live_batch_id(), published.all_batches().count()) == ("b1", 3)
    assert lake.journal("published/prod/latest").latest()["withdrawn_batch_id"] == "b3"
    publish(("b5", 5, "ok"))
    assert [row.batch_id for row in published.live().collect()] == ["b5"]


def test_publish_recovers_from_crash_between_preview_and_manifest(
    spark, lake, monkeypatch
):
    def crash(*_):
        raise OSError("planned crash")

    published = PublishedSlates(lake)
    staging = published.stage(
        frame(spark, SCHEMAS["served_slates"], [(1, 1, 5, 0.5, "swim", "m", "b1")])
    )
    manifests = [{"batch_id": "b1", "n_recommendation_rows": 1}]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="planned crash"):
        patch.setattr("slatemill.plans.publishing.write_document", crash)
        published.publish(staging, manifests, published.stage_previews(staging))
    assert published.live().isEmpty()
    published.publish(staging, manifests, published.stage_previews(staging))
    assert published.live().count() == 1
