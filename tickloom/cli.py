"""Command-line interface: run a single job to completion, or run the live service or one of its stages."""

from __future__ import annotations

import argparse
import inspect
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from tickloom.defaults import LATENESS_SECONDS, STATS_SECONDS
from tickloom.functions.times import HOUR
from tickloom.ml.models import KernelModel, ModelStore, load_latest_model, read_catalog
from tickloom.plans import (
    bars,
    dashboard,
    examples,
    ingest,
    outcomes,
    scoring,
    stats,
    streams,
    training,
    watchlist,
)
from tickloom.session import build_session
from tickloom.sources.folders import Folder
from tickloom.sources.stored import save
from tickloom.sources.tables import Tables
from tickloom.sources.topics import FileTopic, KafkaTopic, TopicNames, subscribe
from tickloom.streaming.analytics import start_analytics
from tickloom.streaming.run import StreamRun
from tickloom.streaming.service import start_service
from tickloom.streaming.transport import start_producer, start_relay

_JOB_MODULES = (
    ingest,
    watchlist,
    stats,
    bars,
    examples,
    training,
    scoring,
    outcomes,
    streams,
    dashboard,
)

JOBS = {
    name: job
    for module in _JOB_MODULES
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.action(
        build_session(f"tickloom {arguments.name}", arguments.master), arguments
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.name]
    options = {
        name: value
        for name, value in vars(arguments).items()
        if name in inspect.signature(job).parameters
    }
    if "topics" in options:
        options["topics"] = TopicNames(*options["topics"])
    result = job(spark, **options)
    if arguments.out_dir and "out_dir" not in options:
        result = save(result, Folder(spark, arguments.out_dir) / arguments.name)
    result.show(arguments.show, truncate=False)


def _run_live(spark: SparkSession, arguments: argparse.Namespace) -> None:
    tables = Tables(spark, arguments.data_dir)
    output_folder = Folder(spark, arguments.out_dir)
    topic_names = TopicNames(
        arguments.tick_topic, arguments.stats_topic, arguments.signal_topic
    )
    if arguments.brokers:
        open_topic = partial(KafkaTopic, spark, arguments.brokers)
    else:
        open_topic = partial(FileTopic, output_folder / "topics")
    tick_topic, *result_topics = map(open_topic, topic_names)
    read_commands = partial(tables.read, "watch_commands")

    def load_model() -> KernelModel:
        if arguments.model_store:
            return ModelStore(Folder(spark, arguments.model_store)).load(
                arguments.model_name
            )
        return load_latest_model(read_catalog(tables))

    trigger_interval = None if arguments.once or arguments.finish else arguments.every
    run = StreamRun(
        output_folder / "checkpoints",
        arguments.lateness,
        arguments.memory,
        trigger_interval,
        arguments.finish,
    )
    with run:
        if arguments.name == "producer":
            start_producer(
                run,
                tables.stream("quote_responses"),
                read_commands,
                tick_topic,
                output_folder / "quote_quarantine",
            )
        elif arguments.name == "analytics":
            start_analytics(
                run,
                tick_topic.stream(),
                load_model(),
                *result_topics,
                output_folder,
                time.time if arguments.by_arrival else None,
            )
        elif arguments.name == "relay":
            start_relay(
                run,
                subscribe([tick_topic, *result_topics]),
                topic_names,
                output_folder / "feed",
            )
        else:
            start_service(
                run,
                tables.stream("quote_responses"),
                read_commands,
                load_model(),
                open_topic,
                output_folder,
                topic_names,
            )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command")
    run_parser = subparsers.add_parser("run", help="run one job over the landed tables")
    job_subparsers = run_parser.add_subparsers(
        required=True, dest="name", metavar="JOB"
    )
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        _add_job_options(
            job_subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    _add_live_options(
        subparsers.add_parser("live", help="run the service, or one stage of it")
    )
    return parser


def _add_shared_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--master", help="the Spark master; leave out under spark-submit"
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Expose the job's optional parameters as CLI options, skipping keyword-only ones."""
    _add_shared_options(parser)
    parser.add_argument(
        "--out-dir", help="where to keep the output; use one folder per job"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        default = parameter.default
        if (
            default is parameter.empty
            or parameter.kind is parameter.KEYWORD_ONLY
            or name == "out_dir"
        ):
            continue
        if isinstance(default, bool):
            argument_kwargs = {"action": argparse.BooleanOptionalAction}
        elif isinstance(default, TopicNames):
            argument_kwargs = {"nargs": 3, "metavar": ("TICKS", "STATS", "SIGNALS")}
        elif isinstance(default, tuple):
            argument_kwargs = {"nargs": "+"}
        else:
            argument_kwargs = {"type": str if default is None else type(default)}
        flag = f"--{name.replace('_', '-')}"
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **argument_kwargs
        )
    parser.set_defaults(action=_run_job)


def _add_live_options(parser: argparse.ArgumentParser) -> None:
    _add_shared_options(parser)
    add_argument = parser.add_argument
    add_argument("name", choices=["producer", "analytics", "relay", "service"])
    add_argument(
        "--out-dir", required=True, help="the folder for topics, tables and checkpoints"
    )
    add_argument(
        "--brokers", help="Kafka bootstrap servers; topics are file-backed without them"
    )
    add_argument("--tick-topic", default=TopicNames.ticks)
    add_argument("--stats-topic", default=TopicNames.stats)
    add_argument("--signal-topic", default=TopicNames.signals)
    add_argument(
        "--model-store",
        help="a trainer's models folder; by default the newest landed model is used",
    )
    add_argument("--model-name", default=training.MODEL_NAME)
    add_argument(
        "--by-arrival",
        action="store_true",
        help="analytics only: window ticks by when they arrive",
    )
    add_argument(
        "--lateness",
        type=int,
        default=LATENESS_SECONDS,
        help="seconds to wait for late ticks",
    )
    add_argument(
        "--memory",
        type=int,
        default=HOUR,
        help="seconds for which a repeated record is recognised",
    )
    add_trigger_argument = parser.add_mutually_exclusive_group().add_argument
    add_trigger_argument(
        "--every", default=f"{STATS_SECONDS} seconds", help="the micro-batch interval"
    )
    add_trigger_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    add_trigger_argument(
        "--finish",
        action="store_true",
        help="as --once, and publish the windows still open",
    )
    parser.set_defaults(action=_run_live)
