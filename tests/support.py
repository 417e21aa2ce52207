"""Shared test helpers."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

Rows = list[dict[str, Any]]


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the directory containing the sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def read_table_rows(folder: str, name: str) -> Rows:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def write_tables(folder: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write test rows to Parquet using the sample table schemas. Missing columns are filled with nulls."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = pq.read_schema(f"{get_sample_data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(list(rows), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, bytes]) -> None:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)


def read_files_recursively(folder: Path) -> dict[str, bytes]:
    return {
        str(file.relative_to(folder)): file.read_bytes()
        for file in folder.rglob("*")
        if file.is_file()
    }


def run_sql(sql: str, folder: str) -> Rows:
    """Run a DuckDB query against the Parquet tables in ``folder`` and return the rows."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            files = table / "*.parquet" if table.is_dir() else table
            connection.read_parquet(str(files)).create_view(table.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def count_row_tuples(df: DataFrame, *columns: str) -> Counter[tuple]:
    """Count rows by the values of the given SQL expressions, defaulting to all columns."""
    return Counter(
        tuple(row.values()) for row in collect_rows(df.selectExpr(*columns or ["*"]))
    )


def assert_same_rows(actual: DataFrame | Rows, expected: DataFrame | Rows) -> None:
    """Assert that columns and rows match, including duplicates, ignoring row order and small float differences."""
    actual, expected = (
        sorted(
            collect_rows(dataset) if isinstance(dataset, DataFrame) else dataset,
            key=_sort_key,
        )
        for dataset in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected):
        assert list(got) == list(
            wanted
        ), f"columns {list(got)} instead of {list(wanted)}"
        assert all(
            map(_is_close, got.values(), wanted.values())
        ), f"{got} instead of {wanted}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: dict[str, Any]) -> tuple[list[str], list[float]]:
    non_float_key = [
        "" if isinstance(value, float) else repr(value) for value in row.values()
    ]
    return non_float_key, [value for value in row.values() if isinstance(value, float)]


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted and isinstance(got, bool) == isinstance(wanted, bool)
