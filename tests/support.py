"""Helpers shared by the tests."""

import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillhouse import schemas

INPUT_TABLES = (
    *schemas.RAW_TABLES,
    schemas.STORED_HISTORY,
    schemas.API_REQUESTS,
    schemas.PAGE_DOWNLOADS,
    schemas.LOAD_REPORTS,
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_dataset_path(name: str) -> str:
    """Return the path of a supplied dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_inputs(
    data_dir: Path, rows_by_table: dict[schemas.InputTable, list[tuple]]
) -> str:
    """Write all input tables as Parquet; tables missing from ``rows_by_table`` are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        fields = [definition.split() for definition in table.schema.split(",")]
        schema = pa.schema(
            [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
        )
        records = [
            dict(zip(table.columns, row, strict=True))
            for row in rows_by_table.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{table.name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the input tables in ``data_dir`` and return (column names, rows)."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(data_dir) / f"{table.name}.parquet"
        files = path / "**" / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{files}')"
        )
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first and NaN last."""
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that two multisets of rows are equal, with a small tolerance for doubles only."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_same, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(df.collect(), rows)


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two strings."""
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def list_data_files(directory) -> set[Path]:
    """Recursively list the ``part-*`` data files under a directory."""
    return {path for path in Path(directory).rglob("part-*") if path.is_file()}


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (2,) if value != value else (1, value)


def _same(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12) or (
            got != got and wanted != wanted
        )
    return type(got) is type(wanted) and got == wanted
