"""Compute a live daily hit rate per symbol from the prediction and tick streams.

A late tick can change any outcome whose horizon spans it, so ticks and predictions are logged by date.
A table of hourly counts bounds how far back a batch can affect scores. Only that range of the log is
read and rescored, which for an on-time batch is the last hour or two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tickloom.defaults import HORIZON
from tickloom.functions import times
from tickloom.functions.joins import lookup
from tickloom.operators.messages import RECORD_ID
from tickloom.operators.outcomes import (
    with_horizon_ticks,
    price_rose_after,
    filter_valid_predictions,
)
from tickloom.operators.ticks import TICK_COLUMNS, valid_ticks
from tickloom.session import cached
from tickloom.sources.folders import Folder
from tickloom.sources.stored import AppendTable, KeyedTable
from tickloom.streaming.run import StreamRun

_COUNT_COLUMNS = ("scored", "pending", "hits")
_COUNT_FIELDS = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)


class Scoreboard:
    """Scores each prediction once the tick `horizon` positions after its anchor tick has arrived.

    Tick and prediction IDs have type `id_type` and break ties between equal timestamps.
    """

    def __init__(self, folder: Folder, horizon: int = HORIZON, id_type: str = "bigint"):
        self._horizon = horizon
        self._log = AppendTable(
            folder / "score_events",
            f"symbol string, ts timestamp, tick_id {id_type}, price double,"
            f" prediction_id {id_type}, prediction int, trade_date date",
            partition_by=["trade_date"],
        )
        self._hours = KeyedTable(
            folder / "hourly_scores",
            f"symbol string, hour timestamp, ticks bigint, {_COUNT_FIELDS}",
            keys=["symbol", "hour"],
        )
        self._days = KeyedTable(
            folder / "daily_scores",
            f"symbol string, trade_date date, {_COUNT_FIELDS}, hit_rate double",
            keys=["symbol", "trade_date"],
        )

    def start(
        self, run: StreamRun, prediction_log: DataFrame, history: DataFrame
    ) -> None:
        predictions = filter_valid_predictions(prediction_log).withColumnRenamed(
            "window_end", "ts"
        )
        events = valid_ticks(history).unionByName(predictions, allowMissingColumns=True)
        run.start("scoreboard", events, self.update)

    def read(self) -> DataFrame:
        return self._days.read()

    def hours(self) -> DataFrame:
        """Return counts of ticks and of scored, pending and hit predictions per symbol and hour."""
        return self._hours.read()

    def update(self, events: DataFrame, commit: str) -> None:
        """Log a batch in which each row is a tick or a prediction, and update the affected scores."""
        self._log.append(events.withColumn("trade_date", times.utc_date("ts")), commit)
        with cached(self._scope(events)) as rescore_bounds:
            start_date = rescore_bounds.agg(F.min(times.utc_date("read_from"))).first()[
                0
            ]
            if start_date is None:
                return
            recent_events = self._log.read().filter(col("trade_date") >= start_date)
            self._hours.upsert(
                self._count_hours(lookup(recent_events, rescore_bounds, ["symbol"])),
                commit,
            )
            self._days.upsert(self._sum_days(rescore_bounds), commit)

    def _scope(self, events: DataFrame) -> DataFrame:
        """Return the first hour to rescore and the first hour to read for each symbol with new events.

        An hour's predictions are settled if `horizon` ticks lie between it and the new events. The
        first unsettled predictions may have their anchor tick in the last earlier hour that has a tick.
        """
        hour = col("hour")
        changed_from = col("changed_from")
        changed_symbols = events.groupBy("symbol").agg(
            times.period_start(F.min("ts"), times.HOUR).alias("changed_from")
        )
        later_hours_window = (
            Window.partitionBy("symbol")
            .orderBy(hour.desc())
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        is_settled = (
            coalesce(F.sum("ticks").over(later_hours_window), lit(0)) >= self._horizon
        )
        lookback_bounds = (
            self._hours.read()
            .join(changed_symbols, "symbol")
            .filter(hour < changed_from)
            .withColumn("settled", is_settled)
            .groupBy("symbol")
            .agg(
                F.min(when(~col("settled"), hour)).alias("first_open"),
                F.max(when(col("settled") & (col("ticks") > 0), hour)).alias(
                    "last_anchor"
                ),
            )
        )
        return changed_symbols.join(lookback_bounds, "symbol", "left").select(
            "symbol",
            least(changed_from, "first_open").alias("rescore_from"),
            least(changed_from, "first_open", "last_anchor").alias("read_from"),
        )

    def _count_hours(self, events: DataFrame) -> DataFrame:
        is_tick = col("tick_id").isNotNull()
        is_rescored = col("ts") >= col("rescore_from")
        ticks = (
            events.filter(is_tick & (col("ts") >= col("read_from")))
            .select(*TICK_COLUMNS, is_rescored.alias("is_rescored"))
            .distinct()
        )
        predictions = (
            events.filter(~is_tick & is_rescored)
            .select(
                "prediction_id", "symbol", col("ts").alias("window_end"), "prediction"
            )
            .distinct()
        )
        outcomes = with_horizon_ticks(predictions, ticks, [self._horizon]).select(
            "symbol",
            col("window_end").alias("ts"),
            "prediction",
            price_rose_after(self._horizon).alias("rose"),
        )
        return (
            outcomes.unionByName(ticks.filter("is_rescored"), allowMissingColumns=True)
            .groupBy("symbol", times.period_start("ts", times.HOUR).alias("hour"))
            .agg(
                count("tick_id").alias("ticks"),
                count("rose").alias("scored"),
                (count("prediction") - count("rose")).alias("pending"),
                count_if((col("prediction") == 1) & col("rose")).alias("hits"),
            )
        )

    def _sum_days(self, rescore_bounds: DataFrame) -> DataFrame:
        return (
            self._hours.read()
            .join(rescore_bounds, "symbol")
            .withColumn("trade_date", times.utc_date("hour"))
            .filter(col("trade_date") >= times.utc_date("rescore_from"))
            .groupBy("symbol", "trade_date")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
            .filter(col("scored") + col("pending") > 0)
            .withColumn("hit_rate", try_divide("hits", "scored"))
        )


class FeedScores:
    """Maintains per-symbol message counts and overall scores in `scores` from the relay's feed."""

    def __init__(self, folder: Folder, horizon: int = HORIZON):
        self._board = Scoreboard(
            folder, horizon, id_type="struct<partition_no: bigint, msg_offset: bigint>"
        )
        schema = (
            f"symbol string, prices bigint, stats bigint, {_COUNT_FIELDS}, score double"
        )
        self._scores = KeyedTable(folder / "scores", schema, keys=["symbol"])

    def start(self, run: StreamRun, messages: DataFrame) -> None:
        """Start scoring `messages`, the feed's routed envelopes, which must already be deduplicated."""
        run.start("feed_scores", messages, self._update)

    def read(self) -> DataFrame:
        return self._scores.read().filter(col("prices") > 0)

    def _update(self, messages: DataFrame, commit: str) -> None:
        is_price = col("price").isNotNull()
        is_prediction = col("prediction").isin("0", "1")
        with cached(messages):
            events = messages.filter(is_price | is_prediction).withColumns(
                {
                    "tick_id": when(is_price, struct(*RECORD_ID)),
                    "prediction_id": when(is_prediction, struct(*RECORD_ID)),
                    "prediction": (col("prediction") == "1").cast("int"),
                }
            )
            self._board.update(events, commit)

            batch_counts = messages.groupBy("symbol").agg(
                count_if(col("topic") == "stats").alias("stats")
            )
            stored = self._board.hours().withColumnRenamed("ticks", "prices")
            stored = stored.unionByName(
                self._scores.read().select(batch_counts.columns),
                allowMissingColumns=True,
            )
            totals = (
                stored.join(batch_counts, "symbol", "semi")
                .unionByName(batch_counts, allowMissingColumns=True)
                .groupBy("symbol")
                .agg(
                    *(
                        coalesce(F.sum(name), lit(0)).alias(name)
                        for name in ("prices", "stats", *_COUNT_COLUMNS)
                    )
                )
            )
            self._scores.upsert(
                totals.withColumn("score", try_divide("hits", "scored")), commit
            )
