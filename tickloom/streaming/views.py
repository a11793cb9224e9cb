"""Materialized views maintained by streams. Late rows update them, so arrival order does not matter."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
    window,
)

from tickloom.defaults import CHART_POINTS, FRAME_ROWS, LATENESS_SECONDS, STATS_SECONDS
from tickloom.functions import times
from tickloom.functions.prices import mean_and_variance, trend_slope
from tickloom.operators import charts, watchlist
from tickloom.operators.series import Series
from tickloom.operators.stats import tumbling_stats
from tickloom.operators.ticks import TICK_COLUMNS, TICK_SERIES, valid_ticks
from tickloom.session import cached
from tickloom.sources.folders import Folder
from tickloom.sources.stored import AppendTable, KeyedTable
from tickloom.streaming.run import StreamRun


def start_watchlist(run: StreamRun, commands: DataFrame, folder: Folder) -> KeyedTable:
    """Upsert each symbol's latest command into `watchlist` and append invalid ones to `rejected_commands`."""
    rejected_commands = watchlist.rejected_commands(commands)
    quarantine_table = AppendTable(
        folder / "rejected_commands", rejected_commands.schema
    )
    run.start("rejected_commands", rejected_commands, quarantine_table.append)
    return _start_upserts(
        run, "watchlist", watchlist.get_latest_commands(commands), ["symbol"], folder
    )


def start_daily_stats(run: StreamRun, history: DataFrame, folder: Folder) -> KeyedTable:
    """Maintain the mean, variance and last price per symbol and day in `daily_stats`."""
    last_tick = F.max(struct(*TICK_SERIES.order, "price"))
    stats = (
        run.first_copies(valid_ticks(history), ["tick_id"])
        .groupBy("symbol", window("ts", "1 day"))
        .agg(
            *mean_and_variance(),
            last_tick["ts"].alias("last_ts"),
            last_tick["price"].alias("last_price"),
        )
    )
    daily_stats = stats.select(
        "symbol", times.utc_date("window.start").alias("trade_date"), *stats.columns[2:]
    )
    return _start_upserts(
        run, "daily_stats", daily_stats, ["symbol", "trade_date"], folder
    )


def start_on_time_stats(
    run: StreamRun,
    history: DataFrame,
    folder: Folder,
    grace_seconds: int = LATENESS_SECONDS,
) -> KeyedTable:
    """Maintain window stats for ticks received within `grace_seconds` of their window's end.

    Later ticks are counted as `dropped` and stored in `late_ticks`. Lateness is based on each tick's
    `received_at`, so a replay excludes exactly the same ticks as the live run.
    """
    ticks = valid_ticks(history, "received_at")
    deadline = times.add_seconds(times.period_end("ts", STATS_SECONDS), grace_seconds)
    is_late = col("received_at") >= deadline

    late_table = AppendTable(folder / "late_ticks", ticks.schema)
    run.start(
        "late_ticks",
        run.first_copies(ticks.filter(is_late), ["tick_id"]),
        late_table.append,
    )

    window_stats = (
        run.first_copies(ticks, ["tick_id"])
        .groupBy("symbol", window("ts", f"{STATS_SECONDS} seconds"))
        .agg(
            *mean_and_variance(when(~is_late, col("price"))),
            count_if(is_late).alias("dropped"),
        )
        .select(
            "symbol",
            col("window.end").alias("window_end"),
            "n",
            "dropped",
            "average",
            "variance",
        )
    )
    return _start_upserts(
        run, "punctual_stats", window_stats, ["symbol", "window_end"], folder
    )


def start_watched_stats(
    run: StreamRun, history: DataFrame, commands: DataFrame, folder: Folder
) -> KeyedTable:
    """Maintain window stats for ticks whose symbol was subscribed at the tick's event time.

    Commands are logged on arrival, and each batch of ticks is filtered against the current log, so a
    command must arrive no later than the ticks it applies to.
    """
    ticks = valid_ticks(history)
    command_log = AppendTable(folder / "command_log", commands.schema)
    watched_table = AppendTable(folder / "watched_ticks", ticks.schema)

    def process_batch(batch: DataFrame, commit: str) -> None:
        command_log.append(batch.filter(col("command_id").isNotNull()), commit)
        new_ticks = batch.filter(col("tick_id").isNotNull()).select(*TICK_COLUMNS)
        watched_table.append(
            watchlist.filter_subscribed(new_ticks.distinct(), command_log.read()),
            commit,
        )

    events = ticks.unionByName(
        watchlist.filter_valid_commands(commands), allowMissingColumns=True
    )
    run.start("gate", events, process_batch)
    run.settle()
    window_stats = tumbling_stats(run.first_copies(watched_table.stream(), ["tick_id"]))
    return _start_upserts(
        run, "watched_stats", window_stats, ["symbol", "window_end"], folder
    )


def start_tick_frames(
    run: StreamRun, history: DataFrame, folder: Folder, frame_size: int = FRAME_ROWS
) -> KeyedTable:
    """Maintain each symbol's last `frame_size` ticks, with their mean, variance and trend, in `tick_frames`.

    The table is the only state. A stateful function would receive all new ticks for a skewed symbol
    in one task, whereas this trims them before the shuffle by symbol.
    """

    def build_frames(df: DataFrame) -> DataFrame:
        _, average, variance = mean_and_variance()
        return (
            TICK_SERIES.last(df.distinct(), frame_size, number="position")
            .groupBy("symbol")
            .agg(
                F.max("position").alias("n"),
                min_by("tick_id", "position").alias("first_tick_id"),
                max_by("tick_id", "position").alias("last_tick_id"),
                average,
                variance,
                trend_slope().alias("trend"),
                collect_list(struct("tick_id", "ts", "price")).alias("ticks"),
            )
        )

    def upsert_batch(batch: DataFrame, commit: str) -> None:
        stored_frames = table.read().join(
            batch.select("symbol").distinct(), "symbol", "semi"
        )
        table.upsert(
            build_frames(
                batch.unionByName(stored_frames.select("symbol", inline("ticks")))
            ),
            commit,
        )

    ticks = valid_ticks(history)
    empty_ticks = folder.spark.createDataFrame([], ticks.schema)
    table = KeyedTable(
        folder / "tick_frames", build_frames(empty_ticks).schema, keys=["symbol"]
    )
    run.start("tick_frames", ticks, upsert_batch)
    return table


def start_chart_series(
    run: StreamRun,
    points: DataFrame,
    series: Series,
    folder: Folder,
    watched: Callable[[], DataFrame] | None = None,
    limit: int = CHART_POINTS,
) -> KeyedTable:
    """Maintain the last `limit` points of each series, numbered by `point_no`, in `chart_series`.

    If given, `watched` returns the current watchlist. Only points received during their symbol's
    current subscription are then kept, and each batch deletes the points of subscriptions that have ended.
    """
    numbered = points.withColumn("point_no", lit(0))
    table = KeyedTable(folder / "chart_series", numbered.schema, keys=series.keys)

    def upsert_batch(batch: DataFrame, commit: str) -> None:
        with cached(batch):
            stored, changed = table.read().drop("point_no"), batch.select(*series.keys)
            current = watched() if watched else None
            if watched:
                changed = changed.unionByName(
                    charts.exclude_current_subscription(stored, current).select(
                        *series.keys
                    )
                )
            merged = batch.unionByName(
                stored.join(changed.distinct(), list(series.keys), "semi")
            )
            if watched:
                merged = charts.filter_current_subscription(merged, current)
            table.upsert(
                series.last(merged, limit, number="point_no"),
                commit,
                delete=changed if watched else None,
            )

    run.start("chart_series", points, upsert_batch)
    return table


def _start_upserts(
    run: StreamRun,
    name: str,
    aggregate: DataFrame,
    key_columns: Sequence[str],
    folder: Folder,
) -> KeyedTable:
    table = KeyedTable(folder / name, aggregate.schema, keys=key_columns)
    run.start(name, aggregate, table.upsert, mode="update")
    return table
