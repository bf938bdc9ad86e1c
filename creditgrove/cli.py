"""Prepare credit records, train a forest on them, and publish and score requests."""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, replace
from datetime import date
from inspect import getdoc
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from creditgrove.jobs.end_to_end import run_all_stages
from creditgrove.jobs.predictions import (
    compact_table,
    reconcile_table,
    rescore_days,
    show_table,
)
from creditgrove.jobs.prepare import prepare_training_file
from creditgrove.jobs.retrain import RetrainingPolicy, retrain_if_needed
from creditgrove.jobs.serve import (
    RETRY_DELAY_SECONDS,
    run_daily_scoring,
    publish_request_file,
    run_scoring_service,
)
from creditgrove.jobs.train import read_training_file, train_model
from creditgrove.models.features import filter_usable_rows
from creditgrove.models.fitted_forest import ForestSettings
from creditgrove.models.store import load_forest
from creditgrove.operators.cleaning import CleaningOptions
from creditgrove.operators.groups import latest_per_key
from creditgrove.operators.requests import decode_messages
from creditgrove.plans.catalogue import discover_queries
from creditgrove.session import DELTA_SETTINGS, build_session
from creditgrove.sources.csv_files import BACKSLASH_CSV, STANDARD_CSV, CsvReading
from creditgrove.sources.tables import read_table
from creditgrove.sources.topics import open_topic
from creditgrove.streaming import monitors
from creditgrove.streaming.progress import build_batch_report
from creditgrove.streaming.runner import await_all
from creditgrove.streaming.scoring import score_messages
from creditgrove.streaming.sinks import CONSOLE_INTERVAL

Settings = TypeVar("Settings")

_REQUEST_MONITORS = {
    "fault-rate": monitors.SLIDING_FAULT_RATE,
    "quartiles": monitors.DAILY_QUARTILES,
}
_SCORE_MONITORS = {
    "hourly-classes": monitors.HOURLY_CLASS_COUNTS,
    "latest": monitors.LATEST_PREDICTIONS,
}

_LOCATION_HELP = {
    "records": "headed CSV file or folder with the raw export",
    "prepared": "CSV folder with the prepared training rows",
    "requests": "headed CSV file or folder with requests",
    "model": "location of the saved model",
    "topic": "kafka://host:port/name, or a folder that stands in for a topic",
    "table": "location of the prediction table",
    "target": "location of the new table",
    "outcomes": "Parquet table with the reported true classes",
    "archive": "location that a replaced model is saved to",
    "checkpoint": "folder in which the job keeps its progress",
    "folder": "folder that receives the results of all stages",
    "data_dir": "folder with one <table>.parquet for each table",
}


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw export into the training file."""
    options = _settings_from_args(CleaningOptions, args)
    reading = _settings_from_args(CsvReading, args)
    prepare_training_file(
        spark,
        args.records,
        args.prepared,
        options,
        reading=reading,
        rules_path=args.rules,
    ).show()


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a forest on the training file and save it."""
    train_model(
        spark,
        args.prepared,
        args.model,
        _settings_from_args(ForestSettings, args),
        args.unusable,
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a request file as JSON messages."""
    publish_request_file(
        args.requests,
        open_topic(spark, args.topic),
        _settings_from_args(CsvReading, args),
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a topic into the console and the prediction table."""
    run_scoring_service(
        open_topic(spark, args.topic),
        args.model,
        args.table,
        args.checkpoint,
        None if args.catch_up else args.every,
        model_name=args.model_name,
        skip_backlog=args.skip_backlog,
        table_format=args.table_format,
    )
    if args.catch_up:
        lag(spark, args)


def lag(spark: SparkSession, args: Namespace) -> None:
    """Show the last batch of each sink of a scoring service, running or not, and how far it is behind the topic."""
    report = build_batch_report(open_topic(spark, args.topic), args.checkpoint)
    latest_per_key(
        report, ["sink"], ["batch_id"], F.sum("input_rows").alias("rows_so_far")
    ).show()


def inspect(spark: SparkSession, args: Namespace) -> None:
    """Show the newest rows of the prediction table."""
    show_table(spark, args.table, args.rows, args.table_format)


def daily(spark: SparkSession, args: Namespace) -> None:
    """Publish a request file, score what is new on the topic, and stop."""
    run_daily_scoring(
        args.requests,
        open_topic(spark, args.topic),
        load_forest(spark, args.model, args.model_name),
        args.table,
        args.checkpoint,
        args.launch_no,
        reading=_settings_from_args(CsvReading, args),
        table_format=args.table_format,
        retry_delay=args.retry_delay,
    )


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Prepare, train, publish and score in one go. The escape character only applies to the raw export."""
    reading = _settings_from_args(CsvReading, args)
    readings = {
        "record_reading": reading,
        "request_reading": replace(reading, escape=STANDARD_CSV.escape),
    }
    run_all_stages(spark, args.records, args.requests, args.folder, **readings).show()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a streamed Parquet prediction table into few files per day."""
    compact_table(spark, args.table, args.target)


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a Parquet prediction table with exactly one row per message, scoring those that were skipped."""
    forest = load_forest(spark, args.model, args.model_name)
    repaired = reconcile_table(
        open_topic(spark, args.topic).read(), forest, args.table, args.target
    )
    repaired.groupBy("rows_before").count().show()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Score a range of days in a compacted table again with another model."""
    forest = load_forest(spark, args.model, args.model_name)
    rescore_days(
        read_table(spark, args.table), args.table, forest, args.first_day, args.last_day
    )


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of figures about a topic current."""
    messages = open_topic(spark, args.topic).stream()
    if args.figures in _REQUEST_MONITORS:
        chosen = _REQUEST_MONITORS[args.figures]
        rows = decode_messages(messages)
    elif args.model:
        forest = load_forest(spark, args.model, args.model_name)
        chosen = _SCORE_MONITORS[args.figures]
        rows = score_messages(messages, forest)
    else:
        raise SystemExit(f"{args.figures} needs --model")
    await_all(
        chosen.start(
            rows, args.target, args.checkpoint, args.every, args.state_partitions
        )
    )
    chosen.read(spark, args.target).show()


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain if the topic has drifted or accuracy has fallen, and replace the model if the new one is better."""
    training = filter_usable_rows(read_training_file(spark, args.prepared))
    messages = open_topic(spark, args.topic).read()
    outcomes = read_table(spark, args.outcomes)
    policy = _settings_from_args(RetrainingPolicy, args)
    print(
        retrain_if_needed(
            training, messages, outcomes, args.model, args.archive, policy, args.as_of
        )
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made queries, and show or store its result."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def build_parser() -> ArgumentParser:
    """The parser, with one subcommand for each job."""
    parser = ArgumentParser(prog="creditgrove", description=__doc__)
    parser.set_defaults(table_format="parquet")
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        job: Callable,
        locations: Sequence[str],
        *settings: object,
        formats: bool = False,
    ) -> ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.formatter_class = RawDescriptionHelpFormatter
        command.set_defaults(job=job)
        for name in locations:
            command.add_argument(name, help=_LOCATION_HELP[name])
        for defaults in settings:
            _add_settings_arguments(command, defaults)
        if formats:
            command.add_argument(
                "--table-format", choices=("parquet", "delta"), default="parquet"
            )
        return command

    command = add(prepare, ["records", "prepared"], CleaningOptions(), BACKSLASH_CSV)
    command.add_argument(
        "--rules", help="JSON file to save the learned cleaning rules to"
    )

    command = add(train, ["prepared", "model"], ForestSettings())
    command.add_argument(
        "--unusable", help="table to write the rows to that cannot be fitted"
    )

    add(publish, ["requests", "topic"], STANDARD_CSV)

    scoring = add(score, ["topic", "model", "table", "checkpoint"], formats=True)
    scoring.add_argument(
        "--every",
        default=CONSOLE_INTERVAL,
        help="how often to print (default: %(default)s)",
    )
    scoring.add_argument(
        "--catch-up",
        action="store_true",
        help="stop once everything that has arrived is scored",
    )
    scoring.add_argument(
        "--skip-backlog",
        action="store_true",
        help="at the first start, begin at the latest offsets",
    )

    add(lag, ["topic", "checkpoint"])
    add(inspect, ["table"], formats=True).add_argument("--rows", type=int, default=20)

    launch = add(
        daily,
        ["requests", "topic", "model", "table", "checkpoint"],
        STANDARD_CSV,
        formats=True,
    )
    launch.add_argument(
        "launch_no",
        type=int,
        help="number that the rows of this launch are marked with",
    )
    launch.add_argument(
        "--retry-delay",
        type=float,
        default=RETRY_DELAY_SECONDS,
        help="seconds before the one retry",
    )

    add(run_all, ["records", "requests", "folder"], BACKSLASH_CSV)
    add(compact, ["table", "target"])
    repairing = add(reconcile, ["topic", "model", "table", "target"])

    rescoring = add(backfill, ["table", "model"])
    for day in ("first_day", "last_day"):
        rescoring.add_argument(
            day, type=date.fromisoformat, help="yyyy-mm-dd, inclusive"
        )

    watching = add(monitor, ["topic", "target", "checkpoint"])
    watching.add_argument("figures", choices=[*_REQUEST_MONITORS, *_SCORE_MONITORS])
    watching.add_argument(
        "--model", help=f"{_LOCATION_HELP['model']}, for figures about scores"
    )
    watching.add_argument(
        "--every",
        help="keep running at this interval instead of stopping when nothing is left",
    )
    watching.add_argument(
        "--state-partitions",
        type=int,
        help="number of state stores, fixed at the first start",
    )

    command = add(
        retrain,
        ["prepared", "topic", "outcomes", "model", "archive"],
        RetrainingPolicy(),
    )
    command.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="day to check (default: the last with real traffic)",
    )

    for command in (scoring, launch, repairing, rescoring, watching):
        command.add_argument(
            "--model-name",
            help="which forest to load from a node table that holds several",
        )

    command = add(query, ["data_dir"])
    command.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    command.add_argument("--output", help="new Parquet folder to write the result to")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    args.job(
        build_session(
            f"creditgrove {args.command}",
            DELTA_SETTINGS if args.table_format == "delta" else {},
        ),
        args,
    )


def _add_settings_arguments(command: ArgumentParser, defaults: object) -> None:
    """Offer every field of a settings class as an option, explained by the class's own documentation."""
    group = command.add_argument_group(type(defaults).__name__, getdoc(defaults))
    for name, default in asdict(defaults).items():
        option = f"--{name.replace('_', '-')}"
        if default is False:
            group.add_argument(option, action="store_true")
        else:
            group.add_argument(
                option, type=type(default), default=default, help="default: %(default)s"
            )


def _settings_from_args(kind: type[Settings], args: Namespace) -> Settings:
    return kind(**{field.name: getattr(args, field.name) for field in fields(kind)})
