"""Feed health checks: missed polls, vendor outages and broker offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tickloom.defaults import POLL_SECONDS
from tickloom.functions import times
from tickloom.functions.prices import has_symbol
from tickloom.operators.messages import validate_quotes
from tickloom.operators.series import Series, behind, preceding_max
from tickloom.operators.watchlist import filter_subscribed, build_subscriptions


def compute_poll_coverage(
    ticks: DataFrame, commands: DataFrame, poll_seconds: int = POLL_SECONDS
) -> DataFrame:
    """Compute the expected and received tick counts and the longest gap in seconds for each subscription.

    Subscriptions are clipped to the archive's time range, from its first tick up to but excluding its last.
    """
    archive_span = ticks.agg(
        struct(F.min("ts").alias("start"), F.max("ts").alias("end"))
    ).scalar()
    start = col("span.start")
    end = col("span.end")
    clipped_subscriptions = (
        build_subscriptions(commands)
        .withColumn("span", archive_span)
        .filter(start.isNotNull())
        .withColumns(
            {"from_ts": greatest("started_at", start), "to_ts": least("ended_at", end)}
        )
        .filter(col("from_ts") < col("to_ts"))
    )

    subscribed_ticks = filter_subscribed(
        ticks.select("tick_id", "symbol", "ts", col("ts").alias("tick_ts")),
        commands,
        previous_ts=behind("tick_ts", skip_nulls=True),
    )
    gap_micros = times.micros_between(
        greatest("previous_ts", "started_at", start), "ts"
    )
    tick_stats = (
        subscribed_ticks.withColumn("span", archive_span)
        .filter(col("ts") < end)
        .groupBy("command_id")
        .agg(
            count("*").alias("n"),
            F.max("ts").alias("last_ts"),
            F.max(gap_micros).alias("silence"),
        )
    )

    duration_micros = times.micros_between("from_ts", "to_ts")
    trailing_gap_micros = times.micros_between(coalesce("last_ts", "from_ts"), "to_ts")
    return clipped_subscriptions.join(tick_stats, "command_id", "left").select(
        "command_id",
        "symbol",
        "from_ts",
        "to_ts",
        floor(duration_micros / (poll_seconds * times.MICROS_PER_SECOND)).alias(
            "expected"
        ),
        coalesce("n", lit(0)).alias("received"),
        (greatest("silence", trailing_gap_micros) / times.MICROS_PER_SECOND).alias(
            "longest_silence"
        ),
    )


def find_quote_outages(responses: DataFrame) -> DataFrame:
    """Find each run of consecutive failed polls per symbol, along with its recovery time.

    Grouping by the previous successful poll puts a run of failures and its recovery poll in one group.
    """
    is_failed = col("success_id").isNull()
    polls = (
        validate_quotes(responses.filter(has_symbol()))
        .withColumn("success_id", when(col("reason").isNull(), col("fetch_id")))
        .select("fetch_id", "symbol", "ts", "success_id")
        .distinct()
        .withColumn("failed", is_failed)
    )
    first_failure = F.min(struct("ts", "fetch_id"))
    return (
        Series(["symbol"], ["ts", "fetch_id"])
        .annotate(
            polls, run=behind("success_id", skip_nulls=True), recovers=behind("failed")
        )
        .filter(is_failed | col("recovers"))
        .groupBy("symbol", "run")
        .agg(
            first_failure["fetch_id"].alias("first_fetch_id"),
            first_failure["ts"].alias("started_at"),
            F.max(when(is_failed, col("ts"))).alias("last_failed_at"),
            count_if(is_failed).alias("failures"),
            F.max(when(~is_failed, col("ts"))).alias("recovered_at"),
        )
        .select(
            "first_fetch_id",
            "symbol",
            "started_at",
            "last_failed_at",
            "failures",
            "recovered_at",
        )
    )


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report the next offset and the missing, duplicate and out-of-order record counts per topic and partition."""
    partition_series = Series(["topic", "partition_no"], ["msg_offset"])
    deduplicated = records.groupBy(*partition_series.keys, "msg_offset", "ts").agg(
        count("*").alias("copies")
    )
    record_count = count("*")
    first_offset = F.min("msg_offset")
    next_offset = F.max("msg_offset") + 1
    return (
        partition_series.annotate(deduplicated, latest_before=preceding_max("ts"))
        .groupBy(*partition_series.keys)
        .agg(
            record_count.alias("records"),
            (F.sum("copies") - record_count).alias("repeats"),
            first_offset.alias("first_offset"),
            next_offset.alias("next_offset"),
            (next_offset - first_offset - record_count).alias("lost"),
            count_if(col("ts") < col("latest_before")).alias("out_of_order"),
        )
    )
