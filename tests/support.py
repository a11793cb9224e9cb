"""Helpers that build small tables and compare results."""

from __future__ import annotations

import datetime
import io
import json
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.tables import SCHEMAS

START_TIME = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime.datetime:
    """Return `START_TIME` offset by the given number of seconds."""
    return START_TIME + datetime.timedelta(seconds=seconds)


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples using the schema of the input table `name`."""
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_input_tables(data_dir: Path, **tables: pa.Table | Iterable[Sequence]) -> str:
    """Append a Parquet file to each given input table. Other input tables are created empty if missing."""
    for name in SCHEMAS:
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            rows = tables.get(name, [])
            table_dir.mkdir(parents=True, exist_ok=True)
            table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
            pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def run_duckdb_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by the non-nested columns with floating-point sort keys last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns or table.column_names)
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: Sequence[tuple], expected: Sequence[tuple], absolute: float = 1e-8
) -> None:
    """Assert that rows match in order, with floats within a relative tolerance of 1e-6 or the `absolute` tolerance."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-6, abs_tol=absolute)
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same column names, column types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type.id) for f in actual.schema] == [
        (f.name, f.type.id) for f in expected.schema
    ]
    # Loosen the tolerance: near-zero trends suffer floating-point cancellation, and margins sum such features.
    noisy_columns = {"trend", "margin", "x_trend", "value", "total_profit"} & set(
        actual.column_names
    )
    assert_rows_equal(
        collect_sorted_rows(actual),
        collect_sorted_rows(expected),
        absolute=1e-7 if noisy_columns else 1e-8,
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def make_input_df(
    spark: SparkSession, name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from tuples using the schema of the input table `name`."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_tick_rows(*ticks: tuple[str, float, float], first_id: int = 0) -> list[tuple]:
    """Build tick archive rows with sequential IDs from (symbol, seconds, price) tuples."""
    return [
        (i, symbol, timestamp_at(s), price, timestamp_at(s))
        for i, (symbol, s, price) in enumerate(ticks, first_id)
    ]


def make_tick_records(
    *ticks: tuple[str, float, float], first_offset: int = 0
) -> list[tuple]:
    """Build tick records with consecutive offsets from (symbol, seconds, price) tuples."""
    return [
        (
            offset,
            0,
            timestamp_at(seconds),
            json.dumps([{"StockSymbol": symbol, "LastTradePrice": price}]),
        )
        for offset, (symbol, seconds, price) in enumerate(ticks, first_offset)
    ]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
