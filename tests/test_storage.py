import sqlite3
from contextlib import closing
from datetime import date

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import list_data_files, sort_rows, collect_sorted_rows
from tillhouse.filesystem import Folder
from tillhouse.runtime import (
    run_concurrently,
    materialize,
    releasing_scratch,
    scratch_folder,
)
from tillhouse.schemas import InputTable
from tillhouse.sources.json_lines import read_inferred
from tillhouse.sources.loads import read_loads
from tillhouse.sources.sqlite import read_chunks, read_sqlite, compute_rowid_ranges
from tillhouse.sources.tables import CurrentTable, DatedTable, VersionedTable

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 3, day) for day in (2, 3, 4))
TABLE = InputTable("things", "id bigint, note string, dt date")
ROWS = [(1, "", MONDAY), (2, None, TUESDAY), (3, 'a\n"é', TUESDAY), (4, "x", WEDNESDAY)]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_replace_overwrites_only_given_partitions_even_when_empty(
    spark, frame, tmp_path, file_format
):
    table = DatedTable(Folder(spark, tmp_path), TABLE.schema, file_format)
    df = frame(ROWS, TABLE.schema)
    assert collect_sorted_rows(table.read()) == []
    table.replace(df, [MONDAY, TUESDAY, WEDNESDAY])
    assert collect_sorted_rows(table.read()) == ROWS
    monday_files = list_data_files(tmp_path / f"dt={MONDAY}")

    for _ in range(2):
        table.replace(df.filter("id <= 2"), [TUESDAY, WEDNESDAY])
        assert collect_sorted_rows(table.read()) == ROWS[:2]
    assert table.dates() == [MONDAY, TUESDAY]
    assert list_data_files(tmp_path / f"dt={MONDAY}") == monday_files


def test_failed_writes_leave_existing_rows_readable(spark, frame, tmp_path):
    df = frame(ROWS, TABLE.schema)
    failing_df = df.repartition(2).filter(F.assert_true(F.col("id") < 3).isNull())
    dated_table = DatedTable(Folder(spark, tmp_path / "dated"), TABLE.schema)
    versioned_table = VersionedTable(Folder(spark, tmp_path / "versioned"))
    dated_table.replace(df, [TUESDAY])
    versioned_table.write(df, MONDAY)
    with pytest.raises(PySparkException):
        dated_table.replace(failing_df, [TUESDAY])
    for version in (MONDAY, TUESDAY):
        with pytest.raises(PySparkException):
            versioned_table.write(failing_df, version)
    assert collect_sorted_rows(dated_table.read()) == ROWS[1:3]
    assert (
        versioned_table.versions(),
        collect_sorted_rows(versioned_table.read()),
    ) == ([MONDAY], ROWS)


def test_advance_builds_on_previous_version(spark, tmp_path):
    table = VersionedTable(Folder(spark, tmp_path), parse_version=int)

    def append_row(previous_df, version):
        new_df = spark.range(version, version + 1)
        return new_df if previous_df is None else previous_df.union(new_df)

    table.advance([10, 9], append_row)
    table.advance([10], append_row)
    assert collect_sorted_rows(table.read()) == [(9,), (10,)]
    assert collect_sorted_rows(table.read(as_of=9)) == [(9,)]
    with pytest.raises(FileNotFoundError):
        table.read(as_of=8)


def test_retention_limit_overwrites_oldest_versions(spark, tmp_path):
    table = VersionedTable(Folder(spark, tmp_path), parse_version=int, keep=2)

    def append_row(previous_df, version):
        return (
            spark.range(1) if previous_df is None else previous_df.union(spark.range(1))
        )

    for version in (1, 2, 3, 4, 4):
        table.advance([version], append_row)
    assert (table.versions(), table.read().count(), table.read(3).count()) == (
        [3, 4],
        4,
        3,
    )
    assert len(list(tmp_path.glob("version=*"))) == 2
    with pytest.raises(ValueError, match="keeps 2 versions"):
        table.advance([3, 4], append_row)


def test_current_table_handles_smaller_empty_and_failed_overwrites(
    spark, frame, tmp_path
):
    table = CurrentTable(Folder(spark, tmp_path), "things")
    df = frame(ROWS, TABLE.schema)
    for row_count in (4, 0, 2):
        table.replace(df.filter(F.col("id") <= row_count))
        assert (
            collect_sorted_rows(spark.read.parquet(table.folder.path))
            == ROWS[:row_count]
        )
    with pytest.raises(PySparkException):
        table.replace(df.repartition(2).filter(F.assert_true(F.col("id") < 3).isNull()))
    assert collect_sorted_rows(table.read()) == ROWS[:2]


def test_releasing_scratch_deletes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(1))
    with releasing_scratch():
        (inner_folder,) = run_concurrently(
            spark, [lambda: scratch_folder(spark, "test")]
        )
        inner_folder.mark("file")
    assert not inner_folder.holds("file") and collect_sorted_rows(outer_df) == [(0,)]


@pytest.mark.parametrize("partitions", [[], ["dt"]])
def test_selects_loads_by_date(spark, frame, tmp_path, partitions):
    df = frame([ROWS[0], ROWS[3]], TABLE.schema)
    df.write.parquet(str(tmp_path / "things.parquet"), partitionBy=partitions or None)
    (loads,) = read_loads(spark, str(tmp_path), TABLE)
    assert loads.dates == (MONDAY, WEDNESDAY)
    assert collect_sorted_rows(loads.newest()) == [(4, "x")]
    assert collect_sorted_rows(loads.as_of(TUESDAY)) == [(1, "")]
    assert (
        collect_sorted_rows(loads.on(TUESDAY))
        == collect_sorted_rows(loads.as_of(date(2020, 1, 1)))
        == []
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    scratch_path = scratch_folder(spark, "test").path
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_path.startswith(checkpoint_dir.rstrip("/") + "/")


def test_schema_inference_handles_sparse_and_empty_columns(spark, tmp_path):
    lines = {
        MONDAY: '{"id": 1, "price": 2, "when": "2026-01-01T10:00:00", "none": null, "blank": ""}',
        TUESDAY: '{"id": 2, "price": 2.5, "when": "12", "none": null, "rare": true}',
    }
    for day, line in lines.items():
        (tmp_path / f"dt={day}").mkdir()
        (tmp_path / f"dt={day}" / "orders.json").write_text(line)
    df = read_inferred(
        spark, str(tmp_path), "id int, none double, blank string, dt date"
    )
    assert df.schema.simpleString() == (
        "struct<id:bigint,none:double,blank:string,price:double,rare:boolean,when:string,dt:date>"
    )
    assert collect_sorted_rows(df) == [
        (1, None, "", 2.0, None, "2026-01-01T10:00:00", MONDAY),
        (2, None, None, 2.5, True, "12", TUESDAY),
    ]


def make_database(path, rows):
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(
            'CREATE TABLE "order lines" (id INTEGER, note TEXT, price REAL)'
        )
        connection.executemany(
            'INSERT INTO "order lines" (rowid, id, note, price) VALUES (?, ?, ?, ?)',
            rows,
        )
    return str(path)


def test_chunked_sqlite_read_returns_each_row_exactly_once(spark, tmp_path):
    values = [
        (None, None, None),
        (2**63 - 1, "", 0.1),
        (7, "a\n\0é ", -1.0),
        (7, "12", 3.0),
    ] * 6
    values.append((1, "last", float("inf")))
    rowids = [-(2**63), *(n**9 for n in range(23)), 2**63 - 1]
    populated_db = make_database(
        tmp_path / "shop #1.db", [(rowid, *row) for rowid, row in zip(rowids, values)]
    )
    empty_db = make_database(tmp_path / "empty.db", [])
    (rowid_range,) = compute_rowid_ranges(
        populated_db, "order lines", range_bytes=10**6
    )
    chunks = read_chunks(
        populated_db, "order lines", pa.schema({"id": pa.int64()}), rowid_range, 10
    )
    assert list(map(len, chunks)) == [10, 10, 5]
    schema = "id bigint, note string, price double"
    for chunk_rows in (1, 10, 1000):
        df = read_sqlite(
            spark,
            [populated_db, empty_db],
            "order lines",
            schema,
            chunk_rows,
            range_bytes=1024,
        )
        assert collect_sorted_rows(df) == sort_rows(values)


def test_compute_rowid_ranges_avoids_full_table_scan(tmp_path, monkeypatch):
    path = make_database(
        tmp_path / "shop.db", [(n, n, "x", 1.0) for n in range(1, 50_001)]
    )
    vm_steps, original_connect = [], sqlite3.connect

    def instrumented_connect(*args, **kwargs):
        connection = original_connect(*args, **kwargs)
        connection.set_progress_handler(lambda: vm_steps.append(1), 1)
        return connection

    monkeypatch.setattr(sqlite3, "connect", instrumented_connect)
    ranges = compute_rowid_ranges(path, "order lines", range_bytes=100_000)
    assert [n for low, high in ranges for n in range(low, high + 1)] == list(
        range(1, 50_001)
    )
    assert len(ranges) > 5 and len(vm_steps) < 500


@pytest.mark.parametrize("schema", ["id bigint", "absent string"])
def test_read_sqlite_raises_on_schema_mismatch(spark, tmp_path, schema):
    path = make_database(tmp_path / "shop.db", [(1, 2.5, None, None)])
    with pytest.raises(PySparkException):
        read_sqlite(spark, [path], "order lines", schema).collect()
