"""Helpers for reading results and comparing them with DuckDB queries over the same tables."""

import csv
import io
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tandemhours import schemas


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    return connect_duckdb(data_dir).sql(sql).to_arrow_table()


def to_row_multiset(table: pa.Table) -> Counter:
    """Return the rows as a multiset, with floats rounded to 12 significant digits."""
    columns = [
        (
            [
                None if value is None else float(f"{value:.12g}")
                for value in column.to_pylist()
            ]
            if pa.types.is_floating(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return Counter(zip(*columns, strict=True))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows are equal, ignoring row order."""
    table_schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert table_schemas[0] == table_schemas[1], table_schemas
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    extra = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows, such as {list(extra)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the result of the DuckDB query."""
    assert_tables_equal(df.toArrow(), run_sql(sql, data_dir))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(x is not None, x) for x in row],
    )


def read_csv_records(
    folder: str | Path, subdir_glob: str = "**"
) -> list[list[list[str]]]:
    """Read the records of each matching CSV file directly from disk, with files sorted by path."""
    files = sorted(Path(folder).glob(f"{subdir_glob}/*.csv"))
    return [list(csv.reader(io.StringIO(file.read_bytes().decode()))) for file in files]


def read_csv_column(folder: str | Path, column: str) -> list[str]:
    """Return the sorted values of one column across all CSV files under ``folder``."""
    return sorted(
        record[header.index(column)]
        for header, *records in read_csv_records(folder)
        for record in records
    )


def stored_rows(folder: Path) -> int:
    """Count the rows in all Parquet part files under ``folder``, including superseded files."""
    return sum(
        pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    )


def read_file_contents(folder: Path) -> dict[Path, bytes]:
    """Return the contents of all files under ``folder``, keyed by relative path."""
    files = (file for file in folder.rglob("*") if file.is_file())
    return {file.relative_to(folder): file.read_bytes() for file in files}
