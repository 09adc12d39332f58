"""Test helpers for comparing DataFrames and building small inputs. All data built here is synthetic."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.functions.times import utc
from tallylake.queries import sql
from tallylake.sources.tables import SCHEMAS, create_local_df, table_path

_offsets = count(1)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first, so that floating-point error does not reorder rows."""
    column_keys = [
        (isinstance(value, float), value is not None, value) for value in row
    ]
    return [(False, True, 0) if key[0] else key for key in column_keys] + column_keys


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps converted to naive UTC."""
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only ``columns``."""
    return sorted(
        (
            tuple(row.values())
            for row in records(df.select(*columns) if columns else df)
        ),
        key=_sort_key,
    )


def connect_duckdb(data_dir: str | Path):
    """Open a DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(str(data_dir), name)}'"
        )
    return connection


def assert_same_rows(actual: list[tuple], expected: Iterable[tuple]) -> None:
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            a == b
            or (
                isinstance(a, float)
                and isinstance(b, float)
                and math.isclose(a, b, rel_tol=1e-9)
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


_DUCKDB_TO_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "BLOB": "binary"}


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str | Path) -> int:
    """Assert that the schema and rows of ``df`` match the named query's DuckDB result, and return the row count."""
    expected = connect_duckdb(data_dir).execute(sql.load_statement(query_name))
    columns = [(column[0], str(column[1])) for column in expected.description]
    assert df.dtypes == [
        (column, _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype.lower()))
        for column, dtype in columns
    ]
    actual = collect_tuples(df)
    assert_same_rows(actual, expected.fetchall())
    return len(actual)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return create_local_df(spark, rows, SCHEMAS[name])


def write_rows(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        ),
        path,
    )


def write_tables(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(
            Path(table_path(str(data_dir), name)), name, rows_by_table.get(name, [])
        )
    return str(data_dir)


def message(
    payload: Mapping | str | bytes | None, topic: str = "acme.erp.inventory", **other
) -> dict:
    """Build a message with a monotonically increasing offset."""
    serialized_payload = (
        json.dumps(payload) if isinstance(payload, Mapping) else payload
    )
    return {
        "topic": topic,
        "msg_partition": 0,
        "msg_offset": next(_offsets),
        "msg_time": utc(2026, 6, 1, 12),
        "msg_value": (
            serialized_payload.encode()
            if isinstance(serialized_payload, str)
            else serialized_payload
        ),
        **other,
    }


def stock_message(
    sku="A", warehouse="W1", quantity=10, at="2026-06-01", tenant: str = "acme", **other
) -> dict:
    fields = {"MATNR": sku, "LGORT": warehouse, "LABST": quantity, "_extracted_at": at}
    return message(
        {**fields, "_region": "north", "_country": "arden", **other},
        f"{tenant}.erp.inventory",
    )
