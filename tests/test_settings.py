"""Tests for settings and for CLI commands that do not require a trained model."""

import json
import tomllib
from dataclasses import asdict
from pathlib import Path

import pytest

from slatemill.cli import EXIT_FAILED, main
from slatemill.settings import DEFAULTS
from slatemill.sources.landing import read_landed
from slatemill.sources.tables import read_table, table_path
from slatemill.sources.zones import Lake


def test_overrides_are_parsed_by_setting_type():
    settings = DEFAULTS.with_overrides(
        ["n_factors=128", "alpha = 4", "exclude_seen=false", "k_sweep=[3, 30]"]
    )
    settings = settings.with_overrides(
        ["git_sha=0012", "run_time=2026-03-01T01:00+01:00"]
    )
    assert (
        settings.n_factors,
        settings.alpha,
        settings.exclude_seen,
        settings.git_sha,
    ) == (128, 4.0, False, "0012")
    assert (settings.evaluated_ks, settings.batch_id) == (
        [3, 10, 30],
        "20260301-000000",
    )


@pytest.mark.parametrize(
    "assignment",
    [
        "k",
        "factors=3",
        "n_factors=1.5",
        "k=true",
        "k=0",
        "test_fraction=1",
        "split_strategy=x",
        "run_time=soon",
    ],
)
def test_invalid_overrides_are_rejected(assignment):
    with pytest.raises(ValueError):
        DEFAULTS.with_overrides([assignment])


def test_settings_json_round_trip():
    assert DEFAULTS.updated(json.loads(json.dumps(asdict(DEFAULTS)))) == DEFAULTS


def test_example_config_matches_defaults():
    example_config = tomllib.loads(
        (Path(__file__).parents[1] / "settings.example.toml").read_text()
    )
    assert set(asdict(DEFAULTS)) - set(example_config) == {"run_time"}
    assert DEFAULTS.updated(example_config) == DEFAULTS


def test_land_stream_and_query_commands(spark, lake, awkward_dir, capsys):
    def run_cli(*args):
        assert main([*args, "--lake", lake.root]) == 0
        return json.loads(capsys.readouterr().out)

    interactions = read_table(spark, awkward_dir, "interactions")
    land_result = run_cli("land", table_path(awkward_dir, "interactions"))
    assert read_landed(spark, land_result["landed_in"]).count() == interactions.count()

    interactions.write.parquet(lake.path("arrivals"))
    stream_result = run_cli(
        "stream",
        "popularity",
        "--input",
        awkward_dir,
        "--landing",
        lake.path("arrivals"),
    )
    assert stream_result["micro_batch"] == 0
    assert (
        spark.read.parquet(
            *run_cli("query", "ab_test_lift", "--input", awkward_dir)["result"]
        ).count()
        == 2
    )


def test_missing_input_fails_without_traceback(lake, tmp_path, caplog):
    assert (
        main(["run", "--input", str(tmp_path / "nowhere"), "--lake", lake.root])
        == EXIT_FAILED
    )
    assert "interactions.parquet does not exist" in caplog.text


def test_relative_lake_root_resolves_to_absolute_path(spark):
    assert (
        Lake(spark, "out/lake").path("models").endswith(f"{Path.cwd()}/out/lake/models")
    )
