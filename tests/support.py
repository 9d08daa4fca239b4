"""Helpers for building inputs and comparing results."""

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pulseloom import schemas
from pulseloom.plans import sql

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "array<double>": pa.list_(pa.float64()),
}


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_parquet(path: Path, schema: str, rows: Iterable[Sequence]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)
    return str(path)


def write_data_folder(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write one Parquet file per table to ``data_dir``. Omitted tables are written empty."""
    for name, rows in (dict.fromkeys(schemas.TABLES, ()) | tables).items():
        write_parquet(data_dir / f"{name}.parquet", schemas.TABLES[name], rows)
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def read_json_lines(directory: Path) -> list:
    """Parse the records of all JSON Lines files under ``directory``, recursively."""
    return [
        json.loads(line)
        for path in sorted(directory.rglob("*.json"))
        for line in path.read_bytes().splitlines()
    ]


def query_duckdb(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run SQL against the tables in ``data_dir`` and return the column names and sorted rows."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": "", "threads": 2}
    ) as connection:
        for name in schemas.TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return result.columns, sorted(result.fetchall(), key=_sort_key)


def query_reference_rows(data_dir: str, name: str) -> list[tuple]:
    return query_duckdb(data_dir, sql.statement(name))[1]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _is_close(found, wanted) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float | int):
        return math.isclose(found, wanted, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    """Sort by integer and string values first, so floating-point error cannot pair up the wrong rows."""
    exact_values = [
        (value is not None, value) if isinstance(value, int | str) else (False, 0)
        for value in row
    ]
    return exact_values, [
        f"{value:.5e}" if isinstance(value, float) else str(value is None)
        for value in row
    ]
