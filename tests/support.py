"""Test helpers for building small data directories and comparing results."""

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinoptic.sources.tables import SCHEMAS, table_path

BASE_TIMESTAMP = datetime.datetime(2025, 3, 1, tzinfo=datetime.UTC)
NAN, INF = math.nan, math.inf


def make_arrow_table(name, rows):
    """Build an Arrow table from tuples, using the declared schema of the input table ``name``."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder, **tables):
    """Write input tables, given as lists of tuples or Arrow tables, to Parquet and return the data directory."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows),
            table_path(str(folder), name),
        )
    return str(folder)


def write_file_tree(root, raw_files):
    """Write each row of ``raw_files`` as a file under ``root`` and return the root path."""
    for row in raw_files.to_pylist():
        (root / row["path"]).parent.mkdir(parents=True, exist_ok=True)
        (root / row["path"]).write_bytes(row["content"])
    return str(root)


def stored_table(data_dir, name):
    return pq.read_table(table_path(data_dir, name))


def run_sql(sql, data_dir):
    """Run a DuckDB SQL query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same schema and rows as the SQL result, ignoring row order, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _describe_schema(actual.schema) == _describe_schema(expected.schema)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected.cast(actual.schema)))
    return actual.num_rows


def assert_same_rows(actual, expected, tolerance=1e-9):
    actual, expected = (
        sorted(map(tuple, rows), key=_exact_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _describe_schema(schema):
    def format_type(data_type):
        if pa.types.is_list(data_type):
            return f"list<{format_type(data_type.value_type)}>"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in schema]


def _exact_sort_key(row):
    return [repr(value) for value in row if isinstance(value, int | str)]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
