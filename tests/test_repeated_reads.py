"""Tests for table scan counts and the correctness of scan optimizations. All data is synthetic."""

import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_matches_sql,
    sort_rows,
    collect_sorted_rows,
    write_inputs,
)
from tillhouse.operators import sieve
from tillhouse.operators.merge import split_by_key_uniqueness, find_unstable_keys
from tillhouse.plans.jobs.daily import daily_run
from tillhouse.plans.jobs.drills import daily_run_resume
from tillhouse.plans.models import incremental
from tillhouse.schemas import API_ORDERS, CUSTOMERS, ORDER_LINES, PRODUCTS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sql_text import load_statement

DAYS = MONDAY, TUESDAY, WEDNESDAY = [date(2026, 3, day) for day in (2, 3, 4)]
SUNDAY = date(2026, 3, 1)
NOTES_SCHEMA = "id bigint, note string, dt date"
# One line in twenty has no matching customer or product, which is within the allowed orphan rate.
# Wednesday's load adds another orphan.
LINES = [
    (item, 1, 1 if item else None, 7 if item else 8, "", 1, 1.0) for item in range(20)
]
SHOP_TABLES = {
    CUSTOMERS: [
        (customer_id, "Ana", cpf, None, None, None, None, None, day)
        for customer_id, cpf in [
            (1, "111"),
            (1, "111"),
            (2, "111"),
            (None, ""),
            (3, None),
            (4, None),
        ]
        for day in (MONDAY, WEDNESDAY)
    ],
    PRODUCTS: [(7, "Pá", None, None, None, MONDAY)],
    API_ORDERS: [
        (key, 1, 7, "", None, None, 1, 1.0, 1, TUESDAY) for key in (1, 1, None)
    ],
    ORDER_LINES: [
        *((*line, day) for line in [*LINES, LINES[0]] for day in (MONDAY, WEDNESDAY)),
        (20, 1, 9, 7, "2026-03-01", None, None, WEDNESDAY),
        (None, 1, 9, 8, "2026-03-01", None, None, WEDNESDAY),
    ],
}


@pytest.fixture
def scans(spark, monkeypatch, setting):
    """Return a function listing the columns of each scan of a path planned by a write or collect."""
    setting("spark.sql.maxMetadataStringLength", 5000)
    plans = []

    def capture_plans(cls, method_name, get_df):
        action = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().sparkPlan().toString())
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(type(spark.range(0)), "collect", lambda df: df)
    for method_name in ("parquet", "save"):
        capture_plans(DataFrameWriter, method_name, lambda writer: writer._df)

    def get_scanned_columns(path_fragment):
        matches = re.findall(
            r"FileScan .*Location: (.*), PartitionF.*struct<(.*)>", "\n".join(plans)
        )
        return [
            re.findall(r"(\w+):", schema)
            for location, schema in matches
            if path_fragment in location
        ]

    return get_scanned_columns


@pytest.fixture
def notes(spark, frame, tmp_path):
    def write_notes(rows):
        path = str(tmp_path / "notes.parquet")
        frame(rows, NOTES_SCHEMA).write.parquet(path)
        return spark.read.parquet(path)

    return write_notes


@pytest.fixture(params=[incremental.merge_loads, incremental.catch_up])
def merge(request, warehouse):
    return lambda loads_df: request.param(
        warehouse, "notes", loads_df, "id", lambda df, *_: df, DAYS
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", -1])
def test_splits_out_null_and_duplicate_keys_in_one_scan(
    notes, scans, setting, broadcast_limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = [(None, "a", MONDAY), (1, None, MONDAY), (1, "", MONDAY), (2, None, MONDAY)]
    unique_df, remaining_df = split_by_key_uniqueness(notes(rows), "id", ["dt"])
    assert scans("notes.parquet") == [["id", "dt"], ["id", "note", "dt"]]
    assert (collect_sorted_rows(remaining_df), collect_sorted_rows(unique_df)) == (
        rows[:3],
        rows[3:],
    )


def test_merge_scans_source_and_target_keys_once(frame, notes, scans, warehouse, merge):
    warehouse.model("notes").write(
        frame([(1, "old")], "id bigint, note string"), SUNDAY
    )
    merge(notes([(2, "new", day) for day in DAYS]))
    for path in ("notes.parquet", "models/notes"):
        assert sum("note" not in columns for columns in scans(path)) == 1


def test_keys_in_every_load_since_first_seen_are_stable(frame):
    days_by_key = {
        1: DAYS,
        2: DAYS[1:],
        3: DAYS[1:],
        4: [MONDAY, MONDAY, WEDNESDAY],
        None: [MONDAY],
    }
    loads_df = frame(
        [(key, "", day) for key, days in days_by_key.items() for day in days],
        NOTES_SCHEMA,
    )
    unstable_df = find_unstable_keys(
        frame([(1,), (3,)], "id int"), loads_df, "id", DAYS
    )
    counts = {3: (0, 1, 1), 4: (2, 0, 1)}
    assert collect_sorted_rows(unstable_df) == [
        (key, *load) for key in counts for load in zip(DAYS, counts[key])
    ]


@pytest.mark.parametrize(
    ("broadcast_limit", "together"), [("10MB", 3), (-1, 3), ("10MB", 2)]
)
def test_merge_matches_reference_for_every_key_history(
    frame, warehouse, merge, setting, monkeypatch, broadcast_limit, together
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    monkeypatch.setattr(incremental, "MAX_LOADS_COUNTED_TOGETHER", together)
    # Shrink the Bloom filter to force many false positives.
    monkeypatch.setattr(sieve, "MAX_WORDS", 2)
    load_cases = [[], ["one"], ["twice", "twice"], ["", None]]
    histories = dict(
        enumerate(product([False, True], load_cases, load_cases, load_cases))
    )
    histories[None] = (False, ["one"], [], ["twice", "twice"])
    table = {key: "stored" for key, (is_stored, *_) in histories.items() if is_stored}
    warehouse.model("notes").write(frame(table.items(), "id int, note string"), SUNDAY)

    rows, expected_versions, expected_quarantine = [], {}, set()
    for index, day in enumerate(DAYS, 1):
        for key, history in histories.items():
            load = [(key, note and f"{note} {day}", day) for note in history[index]]
            rows += load
            if key is not None and len(set(load)) == 1:
                table[key] = load[0][1]
            else:
                expected_quarantine.update(load)
        expected_versions[day] = sort_rows(table.items())

    assert {
        day: collect_sorted_rows(df)
        for day, df in merge(frame(rows, NOTES_SCHEMA)).items()
    } == expected_versions
    assert collect_sorted_rows(
        warehouse.quarantine("notes").read(), "id", "note", "dt"
    ) == sort_rows(expected_quarantine)


def test_empty_load_preserves_existing_rows(frame, merge):
    versions = merge(frame([(1, "a", TUESDAY)], NOTES_SCHEMA))
    assert [collect_sorted_rows(versions[day]) for day in DAYS] == [
        [],
        [(1, "a")],
        [(1, "a")],
    ]


def test_merge_preserves_target_row_with_null_key(frame, warehouse):
    warehouse.model("notes").write(
        frame([(None, "old")], "id bigint, note string"), SUNDAY
    )
    loads_df = frame([(None, "new", day) for day in DAYS], NOTES_SCHEMA)
    versions = incremental.merge_loads(
        warehouse, "notes", loads_df, "id", lambda df, _: df, DAYS
    )
    assert collect_sorted_rows(versions[WEDNESDAY]) == [(None, "old")]


def test_resumed_run_checks_reuse_totals_and_customers(
    spark, warehouse, scans, tmp_path
):
    daily_run_resume(
        spark, write_inputs(tmp_path / "shop", SHOP_TABLES), warehouse.root.path
    )
    flag_scans = [
        columns
        for columns in scans("models/stg_order_lines")
        if "fk_cliente_valido" in columns
    ]
    assert flag_scans and all("valor_unitario" in columns for columns in flag_scans)
    assert scans("raw/raw_clientes").count(["cpf"]) == 2

    def get_failed_checks(model):
        failed_df = warehouse.audit("check_results", model).read().filter("NOT passed")
        return collect_sorted_rows(
            failed_df, "dt", "check_name", "failures", "row_count"
        )

    assert get_failed_checks("fct_order_lines") == [
        (WEDNESDAY, "check_orphan_rate", 1, 21)
    ]
    null_checks = product([MONDAY, WEDNESDAY], ["not_null_cliente_id", "not_null_cpf"])
    assert get_failed_checks("stg_customers") == [
        (day, name, 1, 3) for day, name in null_checks
    ]


def test_backfill_reads_table_versions_in_one_scan(spark, warehouse, scans, tmp_path):
    data_dir = write_inputs(tmp_path / "shop", SHOP_TABLES)
    assert_matches_sql(
        daily_run(spark, data_dir, warehouse.root.path),
        data_dir,
        load_statement("daily_run"),
    )
    assert scans("models/stg_order_lines").count(["item_id"]) == 1
    assert scans("models/dim_customer").count(["cpf"]) == 1
    checks_df = warehouse.audit("check_results", "fct_order_lines").read()
    assert collect_sorted_rows(
        checks_df.filter("check_name = 'unique_item_id'"), "dt", "row_count", "passed"
    ) == [
        (MONDAY, 20, True),
        (WEDNESDAY, 21, True),
    ]


@pytest.mark.parametrize("keep", [None, 4])
def test_read_all_returns_written_versions(spark, frame, tmp_path, keep):
    table = Warehouse(spark, str(tmp_path), keep).model("notes")
    rows = [
        (None, None, MONDAY),
        (1, "", WEDNESDAY),
        (1, "", WEDNESDAY),
        (2, "a", SUNDAY),
    ]
    versions = table.write_all(
        frame(rows, "id bigint, note string, version date"), [SUNDAY, *DAYS]
    )
    assert (
        collect_sorted_rows(table.read_all(DAYS, versions[MONDAY].schema)) == rows[:3]
    )
    assert table.read_all([TUESDAY], versions[MONDAY].schema).isEmpty()
