"""Helpers for building small test tables and comparing results."""

import csv
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscope.schemas import TABLE_SCHEMAS


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from named or positional rows; ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    assert all(name in arrow_schema.names for row in records for name in row)
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame from the same inputs as :func:`make_arrow_table`."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(directory: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table's rows, sorted by ID (the first column)."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def read_csv_files(directory: Path) -> list[dict]:
    """Read all CSV records in an export directory using the standard library parser."""
    texts = (path.read_bytes().decode() for path in sorted(directory.glob("*.csv")))
    return [
        row for text in texts for row in csv.DictReader(text.splitlines(keepends=True))
    ]


def read_json_files(directory: Path) -> list[dict]:
    """Read all JSON Lines records in an export directory."""
    return [
        json.loads(line)
        for path in sorted(directory.glob("*.json"))
        for line in path.read_bytes().splitlines()
    ]


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression over the ``value`` column and return the results in input order."""
    df = make_dataframe(spark, f"position int, value {data_type}", enumerate(values))
    results = df.repartition(1).select("position", expression.alias("result")).collect()
    return [row.result for row in sorted(results, key=lambda row: row.position)]


def run_sql(statement: str, data_dir: str, **table_overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query against the input tables, optionally overriding tables by name."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if name in table_overrides:
                connection.register(name, table_overrides[name])
            else:
                connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order; doubles use a tolerance because summation order can vary."""
    actual, expected = (
        sorted(to_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"\n   found {actual_row}\nexpected {expected_row}\n({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB result."""
    assert (
        actual.columns == expected.column_names
    ), f"{actual.columns} are not {expected.column_names}"
    assert_same_rows(actual, to_tuples(expected))


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each key to a column value, or to a tuple of values if several columns are given."""
    return {
        row[0]: row[1] if len(columns) == 1 else row[1:]
        for row in to_tuples(df.select(col(key), *columns))
    }
