"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dwellmark.reports import create_report_df
from dwellmark.sources.schemas import SCHEMAS


def connect_duckdb(landing_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each landing table."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(landing_dir) / f"{table_name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    column_names = StructType.fromDDL(schema).names
    return create_report_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def source(spark: SparkSession, table_name: str, rows: list[Mapping]) -> DataFrame:
    """Create a DataFrame with a landing table's schema. Omitted columns are null."""
    return create_report_df(spark, rows, SCHEMAS[table_name])


def append_landing_rows(
    landing_dir: Path, table_name: str, rows: list[Mapping] | pa.Table
) -> None:
    """Append rows to a landing table as a new Parquet part file."""
    table_dir = landing_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        )
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def make_listing(
    property_code: int, snapshot_date: str = "2020_03_14", **columns
) -> dict:
    """Build a raw listing row, deriving `folder` and `landed_at` from the snapshot date by default."""
    columns.setdefault("folder", f"{snapshot_date}_listings")
    columns.setdefault("landed_at", datetime.strptime(snapshot_date, "%Y_%m_%d"))
    return {"property_code": property_code, **columns}


def collect_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, nulls first."""
    arrow_table = data if isinstance(data, pa.Table) else data.toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows, rounding floats in the sort key so that floating-point noise does not affect the order."""

    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (
            (0, 0)
            if value is None
            else (1, str(value) if isinstance(value, dict | list) else value)
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], tolerance=1e-12
) -> None:
    """Assert that the rows match in any order, including duplicate counts.

    Floats are compared with a relative tolerance of 1e-9 and an absolute tolerance of `tolerance`.
    """

    def values_match(a, b) -> bool:
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, abs_tol=tolerance) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    actual_rows = collect_sorted_tuples(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    actual_df: DataFrame, statement: str, landing_dir: str | Path
) -> None:
    """Assert that the column names, types and rows match the result of a DuckDB statement."""
    expected_table = connect_duckdb(landing_dir).sql(statement).to_arrow_table()
    actual_table = actual_df.toArrow()
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert_rows_equal(actual_table, collect_sorted_tuples(expected_table))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
