"""Command-line interface. See ``python -m lateline --help``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace
from functools import partial
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from lateline.models.linear import get_latest_model
from lateline.models.online import IN_SERVICE
from lateline.models.tree.settings import TreeSettings
from lateline.plans import (
    archive,
    features,
    linear_fits,
    messages,
    punctuality,
    quality,
    saved_models,
    tree_fits,
    tuning,
)
from lateline.session import build_session
from lateline.sources.feeds import Feed, KafkaTopic, LiveFolder, StoredFeed
from lateline.sources.files import Location
from lateline.sources.tables import VersionedTable, read_linear_models
from lateline.streaming import (
    chain,
    learn,
    monitors,
    recovery,
    refine,
    repeats,
    scoring,
    trees,
)
from lateline.streaming.job import BATCH_INTERVAL, StreamJob

_JOB_MODULES = (
    *(
        archive,
        messages,
        punctuality,
        quality,
        features,
        linear_fits,
        tuning,
        tree_fits,
        saved_models,
    ),
    *(refine, learn, chain, trees, scoring, monitors, repeats, recovery),
)

_SOURCE_HELP = (
    "kafka://SERVERS/TOPIC; live:FOLDER or lines:FOLDER for new Parquet or text files, batched by their arrival; "
    "or the path of stored messages, batched by their batch_id"
)


def table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _parse_topic(address: str) -> KafkaTopic:
    try:
        return KafkaTopic.at(address)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error


def parse_source(address: str) -> Feed:
    scheme, _, path = address.partition(":")
    if scheme == "kafka":
        return _parse_topic(address)
    if scheme in ("live", "lines"):
        return LiveFolder(path, "text" if scheme == "lines" else "parquet")
    return StoredFeed(address)


def _add_options(parser: argparse.ArgumentParser, defaults: Mapping[str, Any]) -> None:
    """Add an option for each default value, expanding dataclasses into one option per field."""
    for name, default in defaults.items():
        if is_dataclass(default):
            _add_options(parser, asdict(default))
            continue
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if isinstance(default, bool)
            else {"type": type(default)}
        )
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help="default: %(default)s",
            **kwargs,
        )


def _settings_from_args(arguments: argparse.Namespace, settings: Any) -> Any:
    """Return a copy of ``settings`` with its fields set from the command-line arguments."""
    return replace(
        settings, **{name: getattr(arguments, name) for name in asdict(settings)}
    )


def _run_table_job(
    job: Callable[..., DataFrame], spark: SparkSession, arguments: argparse.Namespace
) -> int:
    options = {
        name: (
            _settings_from_args(arguments, default)
            if is_dataclass(default)
            else getattr(arguments, name)
        )
        for name, default in (job.__kwdefaults__ or {}).items()
    }
    if "output" in inspect.signature(job).parameters:
        result_df = job(spark, arguments.data, arguments.output, **options)
    else:
        result_df = job(spark, arguments.data, **options)
        if arguments.output:
            result_df = VersionedTable(Location(spark, arguments.output)).replace(
                result_df
            )
    result_df.show(arguments.show)
    return 0


def _run_stream(
    job: StreamJob | chain.RefineAndLearn,
    spark: SparkSession,
    arguments: argparse.Namespace,
) -> None:
    if arguments.until == "stopped":
        job.start(arguments.interval)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(final=arguments.until == "end")


def _get_stream_locations(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple[Location, Location]:
    return Location(spark, arguments.output), Location(spark, arguments.checkpoint)


def _refine(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Transform vehicle messages into refined records and training examples."""
    output, checkpoint = _get_stream_locations(spark, arguments)
    topics = {"refined": arguments.refined_topic, "examples": arguments.example_topic}
    outputs = replace(
        refine.RefineOutputs.under(output),
        **{name: topic for name, topic in topics.items() if topic},
    )
    settings = _settings_from_args(arguments, refine.RefineSettings())
    _run_stream(
        refine.refine_job(arguments.source, outputs, checkpoint, settings),
        spark,
        arguments,
    )
    return 0


def _learn(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Update, evaluate and publish a linear delay model with each batch of examples."""
    output, checkpoint = _get_stream_locations(spark, arguments)
    outputs = learn.LearnOutputs.under(output)
    initial_model = None
    if arguments.start_from:
        initial_model = get_latest_model(
            read_linear_models(spark, arguments.start_from)
        )
    settings = _settings_from_args(arguments, IN_SERVICE)
    _run_stream(
        learn.learn_job(arguments.source, outputs, checkpoint, settings, initial_model),
        spark,
        arguments,
    )
    return int(outputs.divergence.exists())


def _refine_and_learn(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run the refine job, and the learning job on the examples that it writes."""
    settings = _settings_from_args(
        arguments, refine.RefineSettings()
    ), _settings_from_args(arguments, IN_SERVICE)
    jobs = chain.RefineAndLearn(
        arguments.source, *_get_stream_locations(spark, arguments), *settings
    )
    _run_stream(jobs, spark, arguments)
    return int(jobs.learned.divergence.exists())


def _tree(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Refine vehicle messages, and fit or apply a regression tree to each batch."""
    output, checkpoint = _get_stream_locations(spark, arguments)
    outputs = trees.TreeOutputs.under(output)
    settings = _settings_from_args(arguments, TreeSettings())
    options = {
        name: getattr(arguments, name)
        for name in ("retrain", "preview_rows", "random_split")
    }
    _run_stream(
        trees.tree_job(arguments.source, outputs, checkpoint, settings, **options),
        spark,
        arguments,
    )
    return 0


def _add_command(
    subparsers: Any, name: str, doc_source: Callable, run: Callable
) -> argparse.ArgumentParser:
    docstring = inspect.getdoc(doc_source)
    command = subparsers.add_parser(
        name, help=docstring.splitlines()[0].replace("%", "%%"), description=docstring
    )
    command.set_defaults(run=run)
    return command


def _add_stream_command(
    subparsers: Any, name: str, run: Callable, **defaults: Any
) -> argparse.ArgumentParser:
    command = _add_command(subparsers, name, run, run)
    command.add_argument(
        "--source", required=True, type=parse_source, help=_SOURCE_HELP
    )
    command.add_argument(
        "--output", required=True, help="the folder for the job's outputs"
    )
    command.add_argument(
        "--checkpoint",
        required=True,
        help="the folder in which the job records its progress",
    )
    command.add_argument(
        "--until",
        choices=["stopped", "caught-up", "end"],
        default="stopped",
        help="run without end (default), process what is there but leave the newest batch open, or process all",
    )
    _add_options(command, {"interval": BATCH_INTERVAL, **defaults})
    return command


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lateline", description="Public-transport delay analytics and models."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    refine_parser = _add_stream_command(
        subparsers, "refine", _refine, settings=refine.RefineSettings()
    )
    for name in ("--refined-topic", "--example-topic"):
        refine_parser.add_argument(
            name,
            type=_parse_topic,
            help="write to kafka://SERVERS/TOPIC instead of a folder",
        )
    learn_parser = _add_stream_command(subparsers, "learn", _learn, settings=IN_SERVICE)
    learn_parser.add_argument(
        "--start-from", help="a table of linear models, whose newest is the first model"
    )
    combined_defaults = {"refining": refine.RefineSettings(), "learning": IN_SERVICE}
    _add_stream_command(
        subparsers, "refine-and-learn", _refine_and_learn, **combined_defaults
    )
    _add_stream_command(
        subparsers,
        "tree",
        _tree,
        settings=TreeSettings(),
        retrain=False,
        preview_rows=0,
        random_split=False,
    )

    run_parser = subparsers.add_parser(
        "run", help="Run a job or report over a folder of stored tables."
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in table_jobs().items():
        command = _add_command(job_subparsers, name, job, partial(_run_table_job, job))
        command.add_argument(
            "--data", required=True, help="the folder that holds the input tables"
        )
        command.add_argument("--output", help="the folder to write to")
        _add_options(command, {"show": 20, **(job.__kwdefaults__ or {})})
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if a stream has failed or diverged, and 2 for invalid input."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        return arguments.run(
            build_session(arguments.master, dict(arguments.conf)), arguments
        )
    except (FileNotFoundError, ValueError) as error:
        print(f"lateline: error: {error}", file=sys.stderr)
        return 2
    except StreamingQueryException as error:
        print(f"lateline: the stream has stopped: {error}", file=sys.stderr)
        return 1
