"""Shared test helpers for building small input tables and comparing results."""

import json
import math
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from yenbook.plans.definitions import definition
from yenbook.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(20,8)": pa.decimal128(20, 8),
    "decimal(20,4)": pa.decimal128(20, 4),
    "decimal(24,8)": pa.decimal128(24, 8),
}

# Default values for columns a test omits. If the first column is an ID, it auto-increments from 1.
_DEFAULTS = {
    "ledger": {
        "trade_date": "2025-07-01",
        "account_name": "A",
        "flow_type": "IN",
        "currency": "JPY",
        "memo": "",
        "source": "csv",
        "segment": "corporate",
    },
    "statement_files": {"source_file": "statement.csv", "uploaded_at": "2025-08-01"},
    "staged_rows": {
        "source_file": "statement.csv",
        "trade_date": "2025-07-01",
        "created": "2025-08-01",
    },
    "entry_requests": {
        "received_at": "2025-08-01",
        "trade_date": "2025-07-01",
        "account_name": "A",
        "flow_type": "IN",
        "amount": "2",
        "currency": "JPY",
    },
    "entry_patches": {"received_at": "2025-08-01", "entry_id": 1},
    "rate_payloads": {
        "fetched_at": "2025-08-01",
        "base": "JPY",
        "request_date": "2025-07-31",
        "http_status": 200,
    },
    "user_changes": {"received_at": "2025-08-01", "user_id": 1},
    "fx_monthly": {"month_start": "2025-07-01"},
    "crypto_monthly": {"month_start": "2025-07-01"},
}


def _cast_value(value, dtype: str):
    if value is None:
        return None
    if dtype.startswith("decimal"):
        return Decimal(str(value))
    if dtype == "date" and isinstance(value, str):
        return date.fromisoformat(value)
    if dtype == "timestamp" and isinstance(value, str):
        return datetime.fromisoformat(value).replace(tzinfo=timezone.utc)
    return value


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build the named input table from partial rows, filling omitted columns with defaults or nulls."""
    schema = TABLE_SCHEMAS[name]
    first_column = next(iter(schema))
    filled_rows = []
    for row_id, row in enumerate(rows, 1):
        assert row.keys() <= schema.keys(), row.keys() - schema.keys()
        row_id = row.get(first_column, row_id)
        generated = (
            {first_column: row_id, "row_num": row_id, "source_hash": f"hash {row_id}"}
            if first_column.endswith("id")
            else {}
        )
        filled_rows.append(generated | _DEFAULTS.get(name, {}) | row)
    return pa.table(
        {
            column: pa.array(
                [_cast_value(row.get(column), dtype) for row in filled_rows],
                _ARROW_TYPES[dtype],
            )
            for column, dtype in schema.items()
        }
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Return the result of ``arrow_table`` as a Spark DataFrame."""
    return spark.createDataFrame(arrow_table(name, rows))


def euro_snapshot(day: str, **quotes: float) -> dict:
    """Build a rate payload row with one day's EUR-based exchange rates."""
    return {
        "kind": "snapshot",
        "base": "EUR",
        "request_date": day,
        "body": json.dumps({"rates": quotes}),
    }


def chart(prices: dict[str, float], **overrides) -> dict:
    """Build a rate payload row from bitcoin prices keyed by UTC timestamp."""
    ticks = [
        [int(_cast_value(time, "timestamp").timestamp() * 1000), price]
        for time, price in prices.items()
    ]
    return {
        "kind": "chart",
        "symbol": "bitcoin",
        "body": json.dumps({"prices": ticks}),
        **overrides,
    }


def write_input_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_reference_sql(folder: str, name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in ``folder``."""
    return connect_duckdb(folder).sql(definition(name)).to_arrow_table()


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).toArrow().to_pylist()
    return sorted(
        (tuple(row.values()) for row in rows),
        key=lambda row: [(v is not None, v) for v in row],
    )


def _comparable_type(dtype: pa.DataType) -> str:
    if pa.types.is_timestamp(dtype):
        return "timestamp"
    if pa.types.is_list(dtype):
        return "list"
    return str(dtype)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def diff_results(actual: pa.Table, expected: pa.Table) -> str:
    """Describe the first schema or row mismatch, ignoring row order. Return ``''`` if the tables match."""
    schemas = [
        [(field.name, _comparable_type(field.type)) for field in result.schema]
        for result in (actual, expected)
    ]
    if schemas[0] != schemas[1]:
        return f"columns {schemas[0]} should be {schemas[1]}"

    def sort_key(row: dict) -> tuple:
        float_columns = [name for name, dtype in schemas[0] if dtype == "double"]
        return [
            f"{v is None}{v}" for name, v in row.items() if name not in float_columns
        ], [row[n] or 0 for n in float_columns]

    actual_rows, expected_rows = (
        sorted(result.to_pylist(), key=sort_key)
        for result in (actual, expected.cast(_nullable_schema(actual)))
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        if not all(map(_values_equal, row.values(), expected_row.values())):
            return f"of {len(actual_rows)} rows against {len(expected_rows)}, {row} should be {expected_row}"
    return (
        ""
        if len(actual_rows) == len(expected_rows)
        else f"{len(actual_rows)} rows should be {len(expected_rows)}"
    )


def _nullable_schema(result: pa.Table) -> pa.Schema:
    return pa.schema([field.with_nullable(True) for field in result.schema])
