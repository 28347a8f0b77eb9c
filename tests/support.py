"""Test data builders and helpers for comparing Spark results with DuckDB."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone
from importlib import import_module
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskline.operators.skew import SLICE_ROWS_SETTING
from riskline.plans import get_named_queries
from riskline.sources.datasets import INPUT_TABLES

START_TIME = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
NAN, INFINITY = float("nan"), float("inf")

# Force skew handling: no input is considered small, and any key with more than eight rows is hot.
FORCE_SPLIT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SLICE_ROWS_SETTING: "8",
}


def create_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a new session from `spark` with the given settings applied."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor, such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START_TIME`."""
    return START_TIME + timedelta(**offset)


def payment(transaction_id: str | None, **fields) -> dict:
    """Build a payment record with default values, overridden by `fields`."""
    return {
        "transaction_id": transaction_id,
        "event_time": START_TIME,
        "user_id": "u1",
        "device_id": "d1",
        "country": "VN",
        "merchant_id": "m1",
        "amount": 10.0,
        "currency": "USD",
        "payment_status": "success",
        "is_international": False,
    } | fields


def scored(transaction_id: str, **fields) -> dict:
    """Build a scored payment record with low-risk defaults, overridden by `fields`."""
    return (
        payment(transaction_id, risk_score=0, risk_band="low", risk_reasons="[]")
        | fields
    )


def make_payment_burst(prefix: str, size: int = 6, **fields) -> list[dict]:
    """Build large, failed foreign payments for one user. When six are scored together, all trigger alerts."""
    risky_fields = {
        "user_id": prefix,
        "amount": 2500.0,
        "country": "US",
        "payment_status": "failed",
    }
    return [payment(f"{prefix}{i}", **risky_fields | fields) for i in range(size)]


def landed(payments: Iterable[dict]) -> list[dict]:
    """Add ingestion IDs and timestamps to the payments in input order."""
    return [
        {"ingest_id": i, "ingested_at": at(seconds=i)} | row
        for i, row in enumerate(payments)
    ]


def message(message_id: int, payload: dict | bytes | None, **fields) -> dict:
    """Build a topic message whose payload is a JSON-encoded payment or raw bytes."""
    if isinstance(payload, dict):
        payload = json.dumps(payload, default=datetime.isoformat).encode()
    metadata = {
        "message_id": message_id,
        "topic_partition": 0,
        "log_offset": message_id,
        "received_at": START_TIME,
    }
    return metadata | {"payload": payload} | fields


def create_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str = "transaction_id") -> dict:
    """Collect rows into a dictionary indexed by the `key` column, which must be unique."""
    records = collect_records(df)
    records_by_key = {row[key]: row for row in records}
    assert len(records_by_key) == len(records), f"{key} repeats"
    return records_by_key


def collect_sorted_column(df: DataFrame, column: str = "transaction_id") -> list:
    """Collect the values of one column as a sorted list."""
    return sorted(row[column] for row in collect_records(df.select(column)))


def list_data_files(directory: Path | str) -> set[Path]:
    """List Parquet files recursively. File names are unique, so a rewritten file appears as a new path."""
    return set(Path(str(directory).removeprefix("file:")).rglob("*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_equivalent_sql() -> dict[str, str]:
    """Return the equivalent DuckDB SQL for each named query that defines it."""
    modules = {
        name: import_module(f"{query.__module__}_sql")
        for name, query in get_named_queries().items()
    }
    return {
        name: getattr(module, name.upper())
        for name, module in modules.items()
        if hasattr(module, name.upper())
    }


def run_sql(statement: str, directory: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in `directory`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{directory}/{name}.parquet')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order.

    Floats are compared with a tolerance because summation order can affect the result.
    """
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition(", tz")[0]) for field in table.schema
    ]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_keys + [
            f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
        ]

    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
