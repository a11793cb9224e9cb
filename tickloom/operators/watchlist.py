"""Watchlist state derived from the log of add and remove commands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tickloom.functions import times
from tickloom.functions.joins import lookup
from tickloom.functions.prices import has_symbol
from tickloom.operators.series import (
    INTERLEAVED_SERIES,
    BoundedColumn,
    Series,
    ahead,
    behind,
    interleave,
    running_sum,
)

ADD, REMOVE = "add", "remove"
COMMAND_SERIES = Series(["symbol"], ["ts", "command_id"])


def filter_valid_commands(commands: DataFrame) -> DataFrame:
    """Return commands with a symbol and an `op` of exactly "add" or "remove". Supports streaming input."""
    return commands.filter(_is_valid())


def rejected_commands(commands: DataFrame) -> DataFrame:
    """Return invalid commands with their rejection `reason`. Supports streaming input."""
    reason = when(has_symbol(), "unknown_op").otherwise("missing_symbol")
    return commands.filter(~_is_valid()).withColumn("reason", reason)


def get_latest_commands(commands: DataFrame) -> DataFrame:
    """Return each symbol's latest valid command and resulting `active` flag. Supports streaming input."""
    latest = F.max(struct("ts", "command_id", "op"))
    return (
        filter_valid_commands(commands)
        .groupBy("symbol")
        .agg(
            (latest["op"] == ADD).alias("active"),
            latest["command_id"].alias("last_command_id"),
            latest["ts"].alias("last_ts"),
        )
    )


def build_subscriptions(commands: DataFrame) -> DataFrame:
    """Build one row per subscription interval, from the opening add to the next remove, if any."""
    removed_at = when(col("op") == REMOVE, col("ts"))
    changes = _with_size_change(
        commands.withColumn("removed_at", removed_at),
        ended_at=ahead("removed_at", skip_nulls=True),
    )
    return changes.filter(col("change") > 0).select(
        "command_id", "symbol", col("ts").alias("started_at"), "ended_at"
    )


def get_active_watchlist(commands: DataFrame) -> DataFrame:
    """Return the currently watched symbols, each with the start time of its active subscription."""
    active_subscriptions = build_subscriptions(commands).filter(
        col("ended_at").isNull()
    )
    return active_subscriptions.select(
        "symbol", col("started_at").alias("watched_since")
    )


def compute_command_outcomes(commands: DataFrame) -> DataFrame:
    """Compute each command's outcome and the resulting watchlist size.

    The size is a running sum over the whole log. It is partitioned by hour, so the global window
    only has to sum one total per hour.
    """
    change = col("change")
    outcome = (
        when(change > 0, "added").when(change < 0, "removed").otherwise("unchanged")
    )
    rejected = rejected_commands(commands).withColumns(
        {"change": lit(0), "outcome": lit("rejected")}
    )
    command_log = (
        _with_size_change(commands)
        .withColumn("outcome", outcome)
        .unionByName(rejected.drop("reason"))
        .withColumn("hour", times.period_start("ts", times.HOUR))
    )
    preceding_hours = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opening_sizes = (
        command_log.groupBy("hour")
        .agg(F.sum(change).alias("change"))
        .select(
            "hour",
            coalesce(F.sum(change).over(preceding_hours), lit(0)).alias("opening"),
        )
    )
    size = (col("opening") + col("growth")).alias("watchlist_size")
    return (
        Series(["hour"], COMMAND_SERIES.order)
        .annotate(command_log, growth=running_sum(change))
        .join(opening_sizes, "hour")
        .select("command_id", "symbol", "ts", "outcome", size)
    )


def filter_watched(df: DataFrame, commands: DataFrame) -> DataFrame:
    """Return rows for currently watched symbols, regardless of event time."""
    watched = get_latest_commands(commands).filter("active")
    return lookup(df, watched, ["symbol"], "semi").select(df.columns)


def filter_subscribed(
    ticks: DataFrame, commands: DataFrame, **columns: BoundedColumn
) -> DataFrame:
    """Return ticks whose symbol was watched as of their event time. Commands apply first on equal `ts`.

    Each tick gets the `command_id` and `started_at` of its subscription. `columns` are computed in the
    same pass, over the interleaved commands and ticks.
    """
    add_command_id = when(col("change") > 0, col("command_id")).alias("command_id")
    state = when(
        col("change") != 0, struct(add_command_id, col("ts").alias("started_at"))
    )
    states = _with_size_change(commands).select(
        "symbol", "ts", "command_id", state.alias("state")
    )
    timeline = interleave(states, "command_id", ticks, "tick_id")
    return (
        INTERLEAVED_SERIES.annotate(
            timeline, in_force=behind("state", skip_nulls=True), **columns
        )
        .filter(col("tick_id").isNotNull() & col("in_force.command_id").isNotNull())
        .select(*ticks.columns, "in_force.*", *columns)
    )


def join_subscription_intervals(
    df: DataFrame, id_column: str, intervals: DataFrame
) -> DataFrame:
    """Inner-join rows to their symbol's subscription containing `ts`, adding its `command_id` and `ended_at`."""
    interval = struct("command_id", "ended_at").alias("interval")
    start_events = intervals.select(
        "symbol", col("started_at").alias("ts"), "command_id", interval
    )
    timeline = interleave(start_events, "command_id", df, id_column)
    is_active = coalesce(col("ts") < col("latest.ended_at"), col("latest").isNotNull())
    return (
        INTERLEAVED_SERIES.annotate(
            timeline, latest=behind("interval", skip_nulls=True)
        )
        .filter(col(id_column).isNotNull() & is_active)
        .select(*df.columns, "latest.*")
    )


def _is_valid() -> Column:
    return has_symbol() & col("op").isNotNull() & col("op").isin(ADD, REMOVE)


def _with_size_change(commands: DataFrame, **columns: BoundedColumn) -> DataFrame:
    """Return valid commands with their watchlist size delta (1, -1 or 0) in `change`."""
    watched_after = (col("op") == ADD).cast("int")
    watched_before = col("previous_op").eqNullSafe(ADD).cast("int")
    return (
        COMMAND_SERIES.annotate(
            filter_valid_commands(commands), previous_op=behind("op"), **columns
        )
        .withColumn("change", watched_after - watched_before)
        .drop("previous_op")
    )
