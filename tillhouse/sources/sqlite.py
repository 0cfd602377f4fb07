"""Read a table from SQLite files in parallel, in chunks of bounded size.

The files must be on a file system mounted on every executor, and must not change while they are
being read. Reads are partitioned by SQLite rowid range, so the table needs no primary key.
"""

import math
import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import closing
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.runtime import materialize, create_small_dataframe

CHUNK_ROWS = 50_000
RANGE_BYTES = 4 << 20

# Above this many ranges, a task reads several of them sequentially.
_MAX_TASKS = 20_000


def read_sqlite(
    spark: SparkSession,
    paths: Sequence[str],
    table: str,
    schema: str | StructType,
    chunk_rows: int = CHUNK_ROWS,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read the ``schema`` columns of ``table`` from all ``paths``, leaving values unchanged.

    One task is created per ``range_bytes`` of a file, holding at most ``chunk_rows`` rows at a
    time. SQLite does not enforce column types; a value that does not fit its declared type fails
    the job.
    """
    if chunk_rows < 1:
        raise ValueError("chunk_rows must be at least 1")
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(schema)

    def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            if ranges := compute_rowid_ranges(path, table, range_bytes):
                starts, ends = zip(*ranges)
                yield pa.record_batch(
                    {"path": [path] * len(ranges), "first": starts, "last": ends}
                )

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            rowid_range = split["first"], split["last"]
            yield from read_chunks(
                split["path"], table, arrow_schema, rowid_range, chunk_rows
            )

    files = create_small_dataframe(
        spark, [(_file_uri(path),) for path in paths], "path string"
    )
    splits = materialize(
        files.mapInArrow(plan_splits, "path string, first bigint, last bigint")
    )
    return splits.repartition(min(splits.count(), _MAX_TASKS) or 1).mapInArrow(
        read_splits, schema
    )


def compute_rowid_ranges(
    path: str, table: str, range_bytes: int
) -> list[tuple[int, int]]:
    """Split a table into equal-width, inclusive ranges between its minimum and maximum rowid.

    File size determines the number of ranges, so sparse rowids cause skew but not extra ranges.
    """
    stats_query = f"""
        SELECT (SELECT min(_rowid_) FROM {_quote_identifier(table)}),
            (SELECT max(_rowid_) FROM {_quote_identifier(table)}),
            (SELECT * FROM pragma_page_count) * (SELECT * FROM pragma_page_size)
    """
    with _connect(path) as connection:
        min_rowid, max_rowid, file_bytes = connection.execute(stats_query).fetchone()
    if min_rowid is None:
        return []
    rowid_span = max_rowid - min_rowid + 1
    num_ranges = min(math.ceil(file_bytes / range_bytes), rowid_span)
    boundaries = (
        min_rowid + rowid_span * i // num_ranges for i in range(num_ranges + 1)
    )
    return [(start, stop - 1) for start, stop in pairwise(boundaries)]


def read_chunks(
    path: str,
    table: str,
    schema: pa.Schema,
    rowid_range: tuple[int, int],
    chunk_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in an inclusive rowid range, in batches of at most ``chunk_rows``."""
    columns = ", ".join(f"source.{_quote_identifier(name)}" for name in schema.names)
    query = f"SELECT {columns} FROM {_quote_identifier(table)} AS source WHERE _rowid_ BETWEEN ? AND ?"
    with _connect(path) as connection:
        cursor = connection.execute(query, rowid_range)
        while rows := cursor.fetchmany(chunk_rows):
            yield pa.record_batch(
                list(map(_to_arrow_array, zip(*rows), schema.types)), schema=schema
            )


def _to_arrow_array(values: tuple, kind: pa.DataType) -> pa.Array:
    # Given an explicit integer type, pa.array silently truncates 2.5. A cast raises instead.
    return (
        pa.array(values).cast(kind)
        if pa.types.is_integer(kind)
        else pa.array(values, kind)
    )


def _connect(path: str) -> closing[sqlite3.Connection]:
    return closing(sqlite3.connect(f"{_file_uri(path)}?mode=ro", uri=True))


def _file_uri(path: str) -> str:
    return str(path) if str(path).startswith("file:") else Path(path).resolve().as_uri()


def _quote_identifier(identifier: str) -> str:
    return '"' + identifier.replace('"', '""') + '"'
