"""Helpers for reading, writing and comparing tables represented as lists of dicts."""

import math
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from funnelhouse.schemas import MONEY_TYPE, NESTED_LEAD, TABLES, to_ddl

_CUSTOM_FIELD_TYPE = pa.struct(
    {
        "field_code": pa.string(),
        "field_name": pa.string(),
        "values": pa.list_(pa.struct({"value": pa.string()})),
    }
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY_TYPE: pa.decimal128(18, 2),
    NESTED_LEAD["custom_fields_values"]: pa.list_(_CUSTOM_FIELD_TYPE),
    NESTED_LEAD["_embedded"]: pa.struct(
        {"tags": pa.list_(pa.struct({"name": pa.string()}))}
    ),
}


def at(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_arrow_table(rows, schema):
    """Convert rows to an Arrow table, filling missing columns with null."""
    fields = {name: _ARROW_TYPES[data_type] for name, data_type in schema.items()}
    return pa.Table.from_pylist(rows, pa.schema(fields))


def create_dataframe(spark, rows, schema):
    """Create a DataFrame from rows, filling missing columns with null."""
    return spark.createDataFrame(to_arrow_table(rows, schema), to_ddl(schema))


def write_snapshot(folder, **tables):
    """Write a Parquet snapshot; omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


@cache
def read_snapshot(folder):
    """Read all snapshot tables, keyed by table name."""
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in TABLES
    }


def run_sql(folder, statement):
    """Run a DuckDB SQL statement against a snapshot and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_rows(df):
    """Collect a DataFrame's rows as dicts with timezone-aware UTC timestamps."""
    return [_convert_to_utc(row) for row in df.toArrow().to_pylist()]


def collect_column_by_key(df, key_column, value_column):
    """Collect a dict that maps `key_column` to `value_column`."""
    return {row[key_column]: row[value_column] for row in collect_rows(df)}


def group_rows(rows, *keys):
    """Group rows by the tuple of their key column values."""
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def assert_same_rows(df, expected):
    """Assert that rows match on the DataFrame's columns, in any order, within float tolerance."""
    columns = df.columns
    actual_rows = sorted(
        (tuple(row.values()) for row in collect_rows(df)), key=_sort_key
    )
    expected_rows = sorted(
        (tuple(row[c] for c in columns) for row in map(_convert_to_utc, expected)),
        key=_sort_key,
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            c: (a, b)
            for c, a, b in zip(columns, actual_row, expected_row)
            if not _values_match(a, b)
        }
        assert (
            not mismatches
        ), f"(actual, expected) differ in {mismatches}\nactual row: {actual_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _convert_to_utc(row):
    return {
        k: v.astimezone(UTC) if isinstance(v, datetime) else v for k, v in row.items()
    }


def _sort_key(row):
    exact_values = [
        (value is None, 0 if isinstance(value, float) else value) for value in row
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
