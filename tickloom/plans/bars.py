"""Jobs that load and maintain the history of minute bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.defaults import HISTORY_DAYS, HISTORY_END
from tickloom.operators import bars
from tickloom.operators.watchlist import filter_watched
from tickloom.session import cached, resolve_output_folder
from tickloom.sources.landed_bars import land_responses, read_responses
from tickloom.sources.stored import KeyedTable, save
from tickloom.sources.tables import Tables

# Previously loaded bars have a `bar_id` and `ts`; bars from daily responses have a `bar_index`.
HISTORY_SCHEMA = (
    "symbol string, trade_date date, bar_id bigint, ts timestamp, volume bigint,"
    " bar_index int, average double"
)


def concat_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse daily responses into one ordered history per symbol, and quarantine invalid responses."""
    output_path = resolve_output_folder(spark, out_dir)
    with cached(
        bars.validate_responses(Tables(spark, data_dir).read("bar_responses"))
    ) as validated:
        save(bars.rejected_responses(validated), output_path / "rejected_responses")
        return save(
            bars.number_bars(bars.extract_latest_bars(validated)),
            output_path / "bar_history",
        )


def bars_range_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end_date: str = HISTORY_END,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Land daily responses as date-partitioned JSON, then load watched symbols' bars for a date range."""
    tables = Tables(spark, data_dir)
    landing_path = resolve_output_folder(spark, out_dir) / "landed_responses"
    land_responses(tables.read("bar_responses"), landing_path)
    responses = read_responses(landing_path, bars.get_request_dates(end_date, days))
    return bars.extract_latest_bars(
        bars.validate_responses(
            filter_watched(responses, tables.read("watch_commands"))
        )
    )


def bar_history_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert fetched bars into the stored history, replacing whole symbol-days, and summarise each day."""
    tables = Tables(spark, data_dir)
    history_path = resolve_output_folder(spark, out_dir) / "merged_bars"
    history = KeyedTable(history_path, HISTORY_SCHEMA, keys=bars.SYMBOL_DAY_KEYS)
    existing_bars = bars.valid_bars(tables.read("minute_bars"))
    if not history.exists():
        history.replace(existing_bars.withColumn("bar_index", lit(None)))
    fetched_bars = bars.extract_latest_bars(
        bars.validate_responses(tables.read("bar_responses"))
    )
    history.upsert(
        fetched_bars.withColumns(dict.fromkeys(["bar_id", "ts", "volume"], lit(None)))
    )
    return bars.summarise_merge(history.read(), existing_bars)


def bar_days_to_refetch(
    spark: SparkSession,
    data_dir: str,
    end_date: str = HISTORY_END,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """List the symbol-days in the training range for which no valid response was landed."""
    responses = Tables(spark, data_dir).read("bar_responses")
    return bars.find_days_to_refetch(responses, bars.get_request_dates(end_date, days))
