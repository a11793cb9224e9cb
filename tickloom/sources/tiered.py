"""A tiered tick archive that saves space by rolling up old ticks into one summary per symbol and minute.

Both tiers are partitioned by commit and date, and a manifest lists the active partitions. Loads and
maintenance runs are atomic: they write new partitions first and then replace the manifest.
"""

from __future__ import annotations

import datetime
import uuid
from collections import Counter
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickloom.functions import times
from tickloom.functions.prices import mean_and_variance
from tickloom.operators.stats import merge_moments
from tickloom.sources.folders import Folder
from tickloom.sources.ledger import JsonStateStore
from tickloom.sources.stored import AppendTable

_SCHEMAS = {
    "ticks": "tick_id bigint, symbol string, ts timestamp, price double, trade_date date",
    "summaries": (
        "symbol string, minute_start timestamp, n bigint, average double, variance double,"
        " low_price double, high_price double, trade_date date"
    ),
}
_MINUTE_KEYS = ["symbol", "minute_start"]

# Partitions with an average file size below this threshold are candidates for compaction.
SMALL_FILE_BYTES = 4 * 2**20


class TieredArchive:
    """A single-writer archive of raw ticks and minute summaries under `folder`.

    Maintenance deletes superseded partitions only if this instance wrote them. Partitions from earlier
    runs are only removed from the manifest, and `superseded` lists them for external cleanup.
    """

    def __init__(self, folder: Folder):
        self._tiers = {
            tier: AppendTable(folder / tier, schema, ["trade_date"])
            for tier, schema in _SCHEMAS.items()
        }
        self._ledger = JsonStateStore(folder / "manifest")
        self._written: dict[tuple[str, str], Folder] = {}

    def add(self, ticks: DataFrame, commit: str) -> None:
        """Append raw ticks, unless a load with this commit name is already recorded."""
        manifest = self._manifest()
        if commit not in manifest["loads"]:
            manifest["ticks"] += self._write(
                "ticks", ticks.withColumn("trade_date", times.utc_date("ts"))
            )
            manifest["loads"].append(commit)
            self._ledger.write(manifest)

    def upkeep(self, cutoff: datetime.date) -> None:
        """Roll up ticks before the UTC date `cutoff` into summaries and compact the retained tick partitions."""
        manifest = self._manifest()
        expired_parts = [
            part
            for part in manifest["ticks"]
            if _parse_partition_date(part) < cutoff.timetuple()[:3]
        ]
        expired_dates = set(map(_parse_partition_date, expired_parts))
        stale_parts = [
            part
            for part in manifest["summaries"]
            if _parse_partition_date(part) in expired_dates
        ]
        fragmented_parts = self._scattered(
            [
                part
                for part in manifest["ticks"]
                if _parse_partition_date(part) not in expired_dates
            ]
        )
        if not expired_parts and not fragmented_parts:
            return

        if expired_parts:
            summaries = _merged(
                self._read("ticks", expired_parts), self._read("summaries", stale_parts)
            )
            manifest["summaries"] += self._write("summaries", summaries)
        if fragmented_parts:
            manifest["ticks"] += self._write(
                "ticks", self._read("ticks", fragmented_parts)
            )
        superseded = {
            *(("ticks", part) for part in expired_parts + fragmented_parts),
            *(("summaries", part) for part in stale_parts),
        }
        active_parts = {
            tier: [part for part in manifest[tier] if (tier, part) not in superseded]
            for tier in self._tiers
        }
        self._ledger.write(manifest | active_parts)
        for owned_part in superseded & self._written.keys():
            self._written.pop(owned_part).remove()

    def minutes(self) -> DataFrame:
        """Return tick statistics per symbol and minute, with the source `tier` and its `stored_rows` count."""
        manifest = self._manifest()
        tick_stats = _aggregate_by_minute(self._read("ticks", manifest["ticks"]))
        summaries = self._read("summaries", manifest["summaries"])

        def with_tier_metadata(
            df: DataFrame, tier: str, stored_rows: Column
        ) -> DataFrame:
            row_count = stored_rows.cast("bigint").alias("stored_rows")
            return df.select(
                *_MINUTE_KEYS,
                lit(tier).alias("tier"),
                row_count,
                *tick_stats.columns[len(_MINUTE_KEYS) :],
            )

        return with_tier_metadata(tick_stats, "ticks", col("n")).unionByName(
            with_tier_metadata(summaries, "summary", lit(1))
        )

    def superseded(self) -> list[Folder]:
        """Return the partition directories that still exist but are not in the manifest."""
        manifest = self._manifest()
        return [
            table.folder / part
            for tier, table in self._tiers.items()
            for commit in table.commits()
            for part in table.parts(commit)
            if part not in manifest[tier]
        ]

    def _manifest(self) -> dict[str, list[str]]:
        return self._ledger.read({"loads": [], "ticks": [], "summaries": []})

    def _read(self, tier: str, parts: Sequence[str]) -> DataFrame:
        return self._tiers[tier].read_parts(parts)

    def _write(self, tier: str, df: DataFrame) -> list[str]:
        table = self._tiers[tier]
        commit = uuid.uuid4().hex
        table.append(df, commit)
        parts = table.parts(commit)
        self._written |= {(tier, part): table.folder / part for part in parts}
        return parts

    def _scattered(self, parts: Sequence[str]) -> list[str]:
        """Return the small-file partitions to compact, skipping dates with only one such file."""
        usage_by_part = {
            part: (self._tiers["ticks"].folder / part).usage() for part in parts
        }
        small_file_parts = [
            part
            for part, usage in usage_by_part.items()
            if usage.size < usage.files * SMALL_FILE_BYTES
        ]
        files_per_date = Counter()
        for part in small_file_parts:
            files_per_date[_parse_partition_date(part)] += usage_by_part[part].files
        return [
            part
            for part in small_file_parts
            if files_per_date[_parse_partition_date(part)] > 1
        ]


def _parse_partition_date(part: str) -> tuple[int, ...]:
    """Parse a partition path into a (year, month, day) tuple, as Spark's year range exceeds Python's."""
    return tuple(map(int, unquote(part.rpartition("=")[2]).rsplit("-", 2)))


def _aggregate_by_minute(ticks: DataFrame) -> DataFrame:
    return ticks.groupBy(
        "symbol", times.period_start("ts", times.MINUTE).alias("minute_start")
    ).agg(
        *mean_and_variance(),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
    )


def _merged(ticks: DataFrame, summaries: DataFrame) -> DataFrame:
    min_max_aggs = F.min("low_price").alias("low_price"), F.max("high_price").alias(
        "high_price"
    )
    merged_df = merge_moments(
        _aggregate_by_minute(ticks).unionByName(summaries.drop("trade_date")),
        _MINUTE_KEYS,
        *min_max_aggs,
    )
    return merged_df.withColumn("trade_date", times.utc_date("minute_start"))
