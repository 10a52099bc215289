"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteloom import schemas
from quoteloom.sources.tables import table_path

MARKET_OPEN = datetime(2024, 3, 5, 14, 30, tzinfo=UTC)


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after market open on an arbitrary trading day."""
    return MARKET_OPEN + timedelta(seconds=seconds)


def iso_timestamp_at(seconds: float) -> str:
    return timestamp_at(seconds).strftime("%Y-%m-%dT%H:%M:%SZ")


def quote(symbol: str, price: object, traded: float = 0) -> bytes:
    return json.dumps(
        [
            {
                "StockSymbol": symbol,
                "LastTradePrice": price,
                "LastTradeDateTime": iso_timestamp_at(traded),
            }
        ]
    ).encode()


def summary(symbol: str, average: float, sample_second: float) -> str:
    return json.dumps(
        {
            "symbol": symbol,
            "last_sample_time": iso_timestamp_at(sample_second),
            "average": average,
        }
    )


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


@contextmanager
def settings_of(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLE_SCHEMAS:
            if Path(path := table_path(data_dir, name)).exists():
                connection.read_parquet(path).create_view(name)
        return pa.table(connection.sql(statement))


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result as sorted tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(map(tuple, result), key=_sort_key)


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    if isinstance(actual, DataFrame | pa.Table) and isinstance(expected, pa.Table):
        assert actual.schema.names == expected.schema.names
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    null_safe_keys = [
        (value is None, str(value) if isinstance(value, list | dict) else value)
        for value in row
    ]
    float_keys = [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]
    return [
        (True, None) if isinstance(value, float) else (is_null, value)
        for is_null, value in null_safe_keys
    ], float_keys


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-12
        )
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected, strict=True)
        )
    return actual == expected
