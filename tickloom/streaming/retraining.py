"""Retrain the classifier online from the tick stream while it serves predictions.

Each batch of closed windows is first scored with the current model, so every prediction is out of
sample. Windows stay pending until the tick that determines their label arrives. Labelled windows are
merged into a training summary of bounded size, and the model refitted on it scores the next batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, when

from tickloom.defaults import HORIZON
from tickloom.functions.prices import FEATURE_COLUMNS
from tickloom.ml import training
from tickloom.ml.models import ModelStore
from tickloom.ml.scoring import score
from tickloom.operators.examples import with_features
from tickloom.operators.messages import RECORD_ID
from tickloom.operators.series import Series, ahead
from tickloom.session import cached
from tickloom.sources.folders import Folder
from tickloom.sources.stored import AppendTable, KeyedTable
from tickloom.streaming.analytics import MODEL_SIGNAL_SCHEMA, start_windows
from tickloom.streaming.run import StreamRun
from tickloom.streaming.windows import ClosedWindows, TickLog

_FEATURE_FIELDS = ", ".join(f"{name} double" for name in FEATURE_COLUMNS)

# Shared ordering for window ends and ticks. A window end sorts before ticks with the same timestamp.
_TIMELINE = Series(["symbol"], ["ts", "is_tick", *RECORD_ID])


class OnlineTrainer:
    """Continuously retrains the model `name` in `store`, which must already contain an initial version."""

    def __init__(
        self,
        store: ModelStore,
        name: str,
        folder: Folder,
        horizon: int = HORIZON,
        detail: training.ApproximationConfig = training.ApproximationConfig(),
    ):
        self._store = store
        self._name = name
        self._folder = folder
        self._horizon = horizon
        self._detail = detail
        self._signals = AppendTable(folder / "signals", MODEL_SIGNAL_SCHEMA)
        self._labels = AppendTable(
            folder / "labels", "symbol string, window_end timestamp, label int"
        )
        self._summary = KeyedTable(
            folder / "training_summary",
            f"cell bigint, label int, n bigint, {_FEATURE_FIELDS}",
        )
        # State from the previous batch: pending and newly labelled windows, plus each symbol's latest ticks.
        self._recent = KeyedTable(
            folder / "recent_events",
            "symbol string, ts timestamp, is_tick boolean, partition_no bigint, msg_offset bigint,"
            f" price double, {_FEATURE_FIELDS}, label int",
        )

    def start(
        self, run: StreamRun, records: DataFrame, delivery: int | None = None
    ) -> TickLog:
        """Start the stream, or raise `NoModelError` if there is no initial model."""
        self._store.load(self._name)
        return start_windows(
            run, records, self._folder, [self._update], delivery=delivery
        )

    def read(self) -> DataFrame:
        """Return every signal with the ID of the model that produced it and its `label`, null until known."""
        return self._signals.read().join(
            self._labels.read(), ["symbol", "window_end"], "left"
        )

    def _update(self, closed_windows: ClosedWindows, commit: str) -> None:
        """Score, label and retrain. Intermediate results are persisted, so a replay can resume at any step."""
        last_price = max_by("price", "position").alias("price")
        with cached(
            with_features(closed_windows.sliding_stats(last_price))
        ) as windows, cached(closed_windows.new_ticks()) as ticks:
            self._predict(windows, commit)
            self._label(ticks, windows, commit)
        self._learn(commit)

    def _predict(self, windows: DataFrame, commit: str) -> None:
        model = self._store.load(self._name)
        self._signals.append(
            score(windows, model).withColumn("model_id", lit(model.model_id)), commit
        )

    def _label(self, ticks: DataFrame, windows: DataFrame, commit: str) -> None:
        """Union new windows and ticks with pending events, and label windows whose horizon tick has arrived."""
        pending_events = self._recent.read().filter(col("label").isNull()).drop("label")
        placeholder_record_id = dict.fromkeys(RECORD_ID, lit(0))
        window_events = windows.withColumns(
            {"ts": col("window_end"), "is_tick": lit(False), **placeholder_record_id}
        )
        events = (
            pending_events.unionByName(window_events, allowMissingColumns=True)
            .unionByName(
                ticks.withColumn("is_tick", lit(True)), allowMissingColumns=True
            )
            .select(
                *pending_events.columns,
                when(col("is_tick"), col("price")).alias("tick_price"),
            )
        )
        labelled_windows = (
            _TIMELINE.annotate(
                events, later=ahead("tick_price", self._horizon, skip_nulls=True)
            )
            .filter(~col("is_tick"))
            .withColumn("label", (col("later") > col("price")).cast("int"))
        )
        latest_ticks = _TIMELINE.last(events.filter("is_tick"), self._horizon)
        self._recent.replace(
            labelled_windows.unionByName(latest_ticks, allowMissingColumns=True), commit
        )

    def _learn(self, commit: str) -> None:
        examples = self._recent.read().filter(col("label").isNotNull())
        self._labels.append(examples.withColumnRenamed("ts", "window_end"), commit)
        summary_cells = self._summary.read().unionByName(
            training.summarise_examples(examples, detail=self._detail)
        )
        self._summary.replace(training.merge_summaries(summary_cells), commit)
        self._store.save(
            training.fit_model_from_summary(self._summary.read(), detail=self._detail),
            self._name,
            commit,
        )
