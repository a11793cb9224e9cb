"""Read and write the vendor's daily responses as JSON files partitioned by request date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.sources.folders import Folder
from tickloom.sources.tables import SCHEMAS

# Spark's default JSON timestamp format truncates to milliseconds, which could reorder two fetches.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def land_responses(responses: DataFrame, folder: Folder) -> None:
    """Append responses to the folder. Duplicates are safe: each day's latest fetch is only counted once."""
    writer = responses.hint("rebalance", "request_date").write.options(**_JSON_OPTIONS)
    writer.mode("append").partitionBy("request_date").json(folder.path)


def read_responses(folder: Folder, dates: list[int]) -> DataFrame:
    """Read the landed responses for the given yyyyMMdd dates, without listing files in other partitions."""
    partition_names = {f"request_date={date}" for date in dates}
    paths = [
        (folder / name).path
        for name in folder.names("request_date=")
        if name in partition_names
    ]
    schema = SCHEMAS["bar_responses"]
    if not paths:
        return folder.spark.createDataFrame([], schema)
    reader = folder.spark.read.schema(schema).options(
        basePath=folder.path, **_JSON_OPTIONS
    )
    return reader.json(paths)
