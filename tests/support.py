"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.plans import duckdb_sql


def utc_datetime(text: str) -> datetime:
    """Parse a timezone-naive ISO date or timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Create an Arrow table from dicts or tuples, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_data_dir(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write one Parquet file per table and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.BY_TABLE.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, ())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_dicts(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.BY_TABLE:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def query_sales_lines(data_dir: str) -> list[dict]:
    return to_dicts(
        query_duckdb(
            data_dir, duckdb_sql.with_shared_relations("SELECT * FROM sales_lines")
        )
    )


def to_dicts(result: DataFrame | pa.Table) -> list[dict]:
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    if isinstance(result, DataFrame | pa.Table):
        result = to_dicts(result)
    return [tuple(row.values() if isinstance(row, dict) else row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> list[str]:
    def format_value(value) -> str:
        if isinstance(value, float):
            return f"{value + 0.0:.6e}"
        if isinstance(value, Decimal | int):
            return f"{Decimal(value):.4f}"
        return str(value.astimezone(UTC) if isinstance(value, datetime) else value)

    return [format_value(value) for value in row]
