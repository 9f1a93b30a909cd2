"""Command-line interface with one subcommand per job. Run with ``python -m slatemill`` or ``spark-submit``."""

import argparse
import json
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from slatemill.errors import QualityGateError, SlatemillError
from slatemill.functions.text import safe_folder_name
from slatemill.models.registry import ModelRegistry
from slatemill.monitoring.incidents import AlertConfig, record_alerts
from slatemill.operators.served import collect_served_slates
from slatemill.plans.batch import STAGES, BatchRun
from slatemill.plans.ingestion import Source
from slatemill.plans.publishing import PublishedSlates
from slatemill.plans.recovery import reproduce, withdraw_batch, withdraw_model
from slatemill.plans.serving import answer_requests, score_nightly
from slatemill.plans.training import request_promotion, retrain
from slatemill.queries.catalog import discover_queries
from slatemill.queries.inputs import Inputs
from slatemill.queries.monitoring import compute_alerts
from slatemill.session import build_session
from slatemill.settings import DEFAULTS, Settings
from slatemill.sources.files import Document
from slatemill.sources.landing import land_extract
from slatemill.sources.tables import SCHEMAS, read_with_schema_fallback, read_table
from slatemill.sources.zones import Lake
from slatemill.streaming import feedback, interactions, requests
from slatemill.streaming.runner import read_landing_stream

log = logging.getLogger("slatemill")

EXIT_FAILED = 1
EXIT_BLOCKED = 3

_INTERACTION_STREAMING_JOBS = {
    "validate": interactions.validate_landing,
    "popularity": interactions.track_popularity,
    "user-features": interactions.track_user_features,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its result as JSON and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = _load_settings(args)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    _configure_json_logging(args.log_level)
    try:
        result = args.command(args, Lake(build_session(), args.lake), settings)
    except SlatemillError as error:
        log.error("%s", error)
        return EXIT_BLOCKED if isinstance(error, QualityGateError) else EXIT_FAILED
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.error("%s does not exist", error.getMessageParameters()["path"])
        return EXIT_FAILED
    print(json.dumps(result, indent=2))
    return 0


def _run(args: argparse.Namespace, lake: Lake, settings: Settings) -> Document:
    """Run the seven-stage batch pipeline, or a single stage."""
    batch_run = BatchRun(Source(args.input, args.export), lake, settings)
    return batch_run.run_stage(args.stage) if args.stage else batch_run.run()


def _resume(args: argparse.Namespace, lake: Lake, _: Settings) -> Document:
    """Resume an interrupted batch with its original input and settings."""
    return BatchRun.resume(lake, args.batch).run()


def _retrain(args: argparse.Namespace, lake: Lake, settings: Settings) -> Document:
    """Train and register a model, and promote it if it passes the quality threshold and serving-model comparison."""
    interactions_df = read_with_schema_fallback(lake.spark, args.input, "interactions")
    return retrain(
        interactions_df, _read_input_table(args, lake, "programs"), lake, settings
    )


def _approve(args: argparse.Namespace, lake: Lake, settings: Settings) -> Document:
    """Approve a registered model for the environment, and promote it if it passes the promotion checks."""
    return request_promotion(args.model, True, lake, settings)


def _score(args: argparse.Namespace, lake: Lake, settings: Settings) -> Document:
    """Publish the nightly slates from the serving model."""
    programs_df = _read_input_table(args, lake, "programs")
    suppressions_df = _read_input_table(args, lake, "suppressions")
    return score_nightly(programs_df, suppressions_df, lake, settings, args.model)


def _lookup(args: argparse.Namespace, lake: Lake, settings: Settings) -> Document:
    """Generate responses for the slate requests table using the serving model."""
    responses_df = answer_requests(
        _read_input_table(args, lake, "slate_requests"), lake, settings, args.model
    )
    return {
        "answers": lake.zone("lookups")
        .commit({"answers": responses_df})
        .folders("answers")
    }


def _describe(args: argparse.Namespace, lake: Lake, _: Settings) -> Document:
    """Show the lineage, sizes and metrics of the latest model."""
    return ModelRegistry(lake).metadata(args.model)


def _rollback(args: argparse.Namespace, lake: Lake, settings: Settings) -> Document:
    """Withdraw the live batch and its model, and roll back to the last good batch from an approved model."""
    return withdraw_batch(args.batch, lake, settings.env)


def _withdraw(args: argparse.Namespace, lake: Lake, settings: Settings) -> Document:
    """Withdraw a model and all its batches, and roll back to the previous approved model."""
    return withdraw_model(args.model, lake, settings.env)


def _reproduce(args: argparse.Namespace, lake: Lake, _: Settings) -> Document:
    """Rebuild a published batch from its recorded input and settings, and compare it with the original."""
    return reproduce(args.batch, lake)


def _monitor(args: argparse.Namespace, lake: Lake, settings: Settings) -> Document:
    """Record the alerts for a date range in the incident log."""
    record_alerts(
        compute_alerts(
            Inputs(lake.spark, args.input, settings), AlertConfig(*args.days)
        ),
        lake,
    )
    return {"incident_log": lake.zone("incidents").latest().folders("alarms")}


def _ingest(args: argparse.Namespace, lake: Lake, _: Settings) -> Document:
    """Idempotently append an interactions extract to the landing zone."""
    land_extract(
        lake.spark.read.schema(SCHEMAS["interactions"]).parquet(args.extract),
        lake.path("raw/landed"),
    )
    return {"landed_in": lake.path("raw/landed")}


def _stream(args: argparse.Namespace, lake: Lake, settings: Settings) -> Document:
    """Run a streaming job until it has processed all available files in its landing directory."""
    zone = lake.zone(f"streams/{safe_folder_name(settings.env)}/{args.job}")

    def read_stream(table: str) -> DataFrame:
        return read_landing_stream(lake.spark, args.landing, table)

    if args.job in _INTERACTION_STREAMING_JOBS:
        _INTERACTION_STREAMING_JOBS[args.job](
            read_stream("interactions"),
            _read_input_table(args, lake, "programs"),
            zone,
            settings,
        )
    elif args.job == "lookup":
        slates = collect_served_slates(
            PublishedSlates(lake, settings.env).servable_batches()
        )
        items = ModelRegistry(lake).load_for(settings.env).items
        requests.answer_from_published(
            read_stream("slate_requests"), slates, items, zone, settings
        )
    elif args.job == "service-health":
        requests.track_service_health(read_stream("slate_requests"), zone, settings)
    else:
        feedback.attribute_clicks(read_stream("slate_feedback"), zone)
    return {"zone": zone.path, **zone.latest().facts}


def _query(args: argparse.Namespace, lake: Lake, _: Settings) -> Document:
    """Run a predefined query with the default settings and save the result."""
    result_df = discover_queries()[args.name](lake.spark, args.input)
    return {
        "result": lake.zone(f"results/{args.name}")
        .commit({"result": result_df})
        .folders("result")
    }


def _read_input_table(args: argparse.Namespace, lake: Lake, name: str) -> DataFrame:
    return read_table(lake.spark, args.input, name)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="slatemill", description="Audited recommendation slates on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[..., Document],
        reads_input: bool = False,
        has_settings: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, config=None, overrides=[])
        subparser.add_argument(
            "--lake",
            required=True,
            help="folder for zones, reports, models and published slates",
        )
        subparser.add_argument(
            "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
        )
        if reads_input:
            subparser.add_argument(
                "--input", required=True, help="folder of the input tables"
            )
        if has_settings:
            subparser.add_argument("--config", type=Path, help="TOML file of settings")
            subparser.add_argument(
                "--set",
                dest="overrides",
                action="append",
                metavar="NAME=VALUE",
                help="one setting",
            )
        return subparser

    run_parser = add_command("run", _run, reads_input=True, has_settings=True)
    run_parser.add_argument(
        "--export",
        action="store_true",
        help="the input is a folder of delimited export files",
    )
    run_parser.add_argument(
        "--stage",
        choices=STAGES,
        help="do only this stage of the batch that run_time names",
    )
    add_command("resume", _resume).add_argument(
        "--batch", help="batch id; the one started last by default"
    )
    add_command("retrain", _retrain, reads_input=True, has_settings=True)
    add_command("approve", _approve, has_settings=True).add_argument(
        "model", help="the model version"
    )
    for subparser in (
        add_command("score", _score, reads_input=True, has_settings=True),
        add_command("lookup", _lookup, reads_input=True, has_settings=True),
        add_command("describe", _describe),
    ):
        subparser.add_argument("--model", help="use this model version instead")
    add_command("rollback", _rollback, has_settings=True).add_argument(
        "batch", help="id of the batch to withdraw"
    )
    add_command("withdraw", _withdraw, has_settings=True).add_argument(
        "model", help="the model version to withdraw"
    )
    add_command("reproduce", _reproduce).add_argument(
        "batch", help="id of a published batch"
    )
    watch_parser = add_command("watch", _monitor, reads_input=True, has_settings=True)
    watch_parser.add_argument(
        "days",
        nargs=2,
        metavar="day",
        help="the first and the last UTC day, as YYYY-MM-DD",
    )
    add_command("land", _ingest).add_argument(
        "extract", help="Parquet file or folder of interactions"
    )
    stream_parser = add_command("stream", _stream, reads_input=True, has_settings=True)
    stream_parser.add_argument(
        "job",
        choices=[*_INTERACTION_STREAMING_JOBS, "lookup", "service-health", "clicks"],
    )
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="folder in which the stream's Parquet files arrive",
    )
    add_command("query", _query, reads_input=True).add_argument(
        "name", choices=sorted(discover_queries()), metavar="name"
    )
    return parser


def _load_settings(args: argparse.Namespace) -> Settings:
    """Load the defaults with ``run_time`` set to now, then apply the config file, then the CLI overrides."""
    settings = DEFAULTS.updated(
        {"run_time": datetime.now(UTC).isoformat(timespec="seconds")}
    )
    if args.config:
        settings = settings.updated(tomllib.loads(args.config.read_text()))
    return settings.with_overrides(args.overrides)


class _JsonLogFormatter(logging.Formatter):
    def format(self, record: logging.LogRecord) -> str:
        timestamp = datetime.fromtimestamp(record.created, UTC).isoformat(
            timespec="milliseconds"
        )
        return json.dumps(
            {
                "time": timestamp,
                "level": record.levelname,
                "in": record.name,
                "text": record.getMessage(),
            }
        )


def _configure_json_logging(level: str) -> None:
    handler = logging.StreamHandler()
    handler.setFormatter(_JsonLogFormatter())
    logging.basicConfig(handlers=[handler])
    log.setLevel(level)
