"""Maintain the dashboard's chart series as users add and remove symbols while the stream is running."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    sort_array,
    struct,
    unix_micros,
)

from tickloom.defaults import CHART_POINTS
from tickloom.operators import watchlist
from tickloom.operators.series import Series
from tickloom.session import cached
from tickloom.sources.folders import Folder
from tickloom.sources.stored import AppendTable, KeyedTable
from tickloom.sources.tables import SCHEMAS
from tickloom.streaming.replay import make_chunked_writer
from tickloom.streaming.run import StreamRun

_POINT_COLUMNS = ("symbol", "metric", "ts", "envelope_id", "value")
_POINT_SCHEMA = "command_id bigint, symbol string, metric string, ts timestamp, envelope_id bigint, value double"
_DELETED_SCHEMA = f"{_POINT_SCHEMA}, deleted_at timestamp"

# Each series belongs to one subscription, identified by the ID of the add command that started it.
_SERIES = Series(["command_id", "metric"], ["ts", "envelope_id"])


class LiveCharts:
    """Retains the latest `count` points of each subscription's series, ordered by arrival time `ts`.

    Removing a symbol moves its series from `live_series` to `deleted_series`, and re-adding it starts
    empty series. Points read after their subscription has ended go directly to `deleted_series`, so late
    data never reactivates a series. A command must be read no later than the points it applies to.
    """

    def __init__(self, folder: Folder, count: int = CHART_POINTS):
        self._commands = AppendTable(folder / "command_log", SCHEMAS["watch_commands"])
        self._live = KeyedTable(folder / "live_series", _POINT_SCHEMA, keys=["symbol"])
        self._deleted = KeyedTable(
            folder / "deleted_series", _DELETED_SCHEMA, keys=_SERIES.keys
        )
        self._count = count

    def start(
        self,
        run: StreamRun,
        points: DataFrame,
        commands: DataFrame,
        deliveries: int = 1,
    ) -> None:
        """Start the query, processing each micro-batch in up to `deliveries` time-ordered chunks."""
        point_events = points.withColumnRenamed("received_at", "ts").select(
            *_POINT_COLUMNS
        )
        events = point_events.unionByName(
            watchlist.filter_valid_commands(commands), allowMissingColumns=True
        )
        write_batch = make_chunked_writer(
            self._update, run.checkpoints / "deliveries", unix_micros("ts"), deliveries
        )
        run.start("live_charts", events, write_batch)

    def read(self) -> DataFrame:
        """Return all live and deleted series, with their values in chronological order."""
        points = self._live.read().unionByName(
            self._deleted.read(), allowMissingColumns=True
        )
        sorted_points = sort_array(collect_list(struct(*_SERIES.order, "value")))
        return points.groupBy("command_id", "symbol", "metric", "deleted_at").agg(
            sorted_points["value"].alias("point_values"),
            element_at(sorted_points, -1)["envelope_id"].alias("last_envelope_id"),
        )

    def _update(self, events: DataFrame, commit: str) -> None:
        """Apply a batch of events, updating the live table last so a replay can still find the rows to move."""
        is_command = col("command_id").isNotNull()
        self._commands.append(events.filter(is_command), commit)
        with cached(events.select("symbol").distinct()) as symbols:
            intervals = watchlist.build_subscriptions(
                self._commands.read().join(symbols, "symbol", "semi")
            )
            live_points = self._live.read().join(symbols, "symbol", "semi")
            points = live_points.select(*_POINT_COLUMNS).unionByName(
                events.filter(~is_command).select(*_POINT_COLUMNS)
            )
            with cached(
                _SERIES.last(
                    watchlist.join_subscription_intervals(
                        points, "envelope_id", intervals
                    ),
                    self._count,
                )
            ) as latest_points:
                self._log_deleted(
                    latest_points.filter(col("ended_at").isNotNull()), commit
                )
                self._live.upsert(
                    latest_points.filter(col("ended_at").isNull()),
                    commit,
                    delete=symbols,
                )

    def _log_deleted(self, points: DataFrame, commit: str) -> None:
        if points.isEmpty():
            return
        deleted_points = points.withColumnRenamed("ended_at", "deleted_at")
        existing_points = self._deleted.read().join(
            deleted_points, list(_SERIES.keys), "semi"
        )
        self._deleted.upsert(
            _SERIES.last(deleted_points.unionByName(existing_points), self._count),
            commit,
        )
