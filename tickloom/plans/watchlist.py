"""Jobs that process the log of watchlist add and remove commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import audits, watchlist
from tickloom.operators.ticks import clean_ticks, valid_ticks
from tickloom.session import resolve_output_folder
from tickloom.sources.tables import Tables
from tickloom.streaming.run import StreamRun
from tickloom.streaming.views import start_watchlist


def active_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently watched symbols and their subscription start times."""
    return watchlist.get_active_watchlist(
        Tables(spark, data_dir).read("watch_commands")
    )


def subscription_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist history as one interval per subscription."""
    return watchlist.build_subscriptions(Tables(spark, data_dir).read("watch_commands"))


def command_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each command's outcome and the resulting watchlist size."""
    return watchlist.compute_command_outcomes(
        Tables(spark, data_dir).read("watch_commands")
    )


def watchlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived ticks for symbols currently on the watchlist."""
    tables = Tables(spark, data_dir)
    ticks = valid_ticks(tables.read("tick_history"))
    return watchlist.filter_watched(ticks, tables.read("watch_commands")).distinct()


def subscription_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived ticks that occurred while their symbol was watched."""
    tables = Tables(spark, data_dir)
    ticks = clean_ticks(tables.read("tick_history"))
    return watchlist.filter_subscribed(ticks, tables.read("watch_commands")).drop(
        "started_at"
    )


def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subscription's archived tick count with the count expected from polling."""
    tables = Tables(spark, data_dir)
    return audits.compute_poll_coverage(
        clean_ticks(tables.read("tick_history")), tables.read("watch_commands")
    )


def watchlist_stream_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the watchlist table from the command stream and return it."""
    out = resolve_output_folder(spark, out_dir)
    with StreamRun(out / "checkpoints") as run:
        table = start_watchlist(
            run, Tables(spark, data_dir).stream("watch_commands"), out
        )
    return table.read()
