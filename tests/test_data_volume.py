"""Tests for full-row shuffle counts and storage compression. All test data is synthetic."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import list_data_files, collect_sorted_rows
from tillhouse.operators.lookup import flag_key_exists
from tillhouse.operators.merge import upsert, upsert_sequentially
from tillhouse.plans.jobs.daily import DailyRun
from tillhouse.plans.models.incremental import merge_order_lines
from tillhouse.plans.models.staging import people, deduplicate_large_customer_loads
from tillhouse.runtime import materialize
from tillhouse.schemas import API_ORDERS, CUSTOMERS, ORDER_LINES
from tillhouse.sources.loads import Loads
from tillhouse.sources.tables import VersionedTable

DAYS = MONDAY, TUESDAY, WEDNESDAY = [date(2026, 3, day) for day in (2, 3, 4)]
# Order lines per load, as (item_id, produto_id, quantidade). Product 9 exists only on Monday.
LINES_BY_DAY = {
    MONDAY: [(1, 9, 1), (2, 9, 1), (3, 7, 1), (3, 7, 1), (None, 7, 1)],
    TUESDAY: [(1, 9, 2), (3, 7, 2), (3, 7, 3)],
    WEDNESDAY: [(3, 7, 4), (4, None, 4)],
}
# Expected table contents after each load, as (item_id, quantidade, fk_produto_valido).
EXPECTED_MERGED_ROWS = {
    MONDAY: [(1, 1, True), (2, 1, True), (3, 1, True)],
    TUESDAY: [(1, 2, False), (2, 1, True), (3, 1, True)],
    WEDNESDAY: [(1, 2, False), (2, 1, True), (3, 4, True), (4, 4, False)],
}


def count_shuffles_after_scan(plan, table):
    """Count the shuffles downstream of the plan's only scan of ``table``."""
    nodes = re.findall(r"^([ :+-]*)(.*)", plan, re.MULTILINE)
    (scan_index,) = (index for index, (_, node) in enumerate(nodes) if table in node)
    depth, shuffles = len(nodes[scan_index][0]), 0
    for indent, node in reversed(nodes[:scan_index]):
        if len(indent) < depth:
            depth = len(indent)
            shuffles = shuffles + node.startswith("Exchange")
    return shuffles


@pytest.fixture
def written_plans(monkeypatch, capsys, setting):
    """Capture the physical plan of each model write, with master tables too large to broadcast."""
    setting("spark.sql.autoBroadcastJoinThreshold", "32k")
    setting("spark.sql.maxMetadataStringLength", 1000)
    plans, write_all = [], VersionedTable.write_all

    def explain_and_write(table, df, *args, **kwargs):
        df.explain()
        plans.append(capsys.readouterr().out)
        return write_all(table, df, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "write_all", explain_and_write)
    return plans


@pytest.fixture
def merge(spark, frame, warehouse):
    """Return a function that merges ``LINES_BY_DAY`` for the given dates.

    The function returns the table versions in the same format as ``EXPECTED_MERGED_ROWS``.
    """
    rows = [
        (item_id, 1, 1, product_id, "2026-03-01", quantity, 1.5, day)
        for day, lines in LINES_BY_DAY.items()
        for item_id, product_id, quantity in lines
    ]
    warehouse.raw(ORDER_LINES).replace(frame(rows, ORDER_LINES.schema), DAYS)
    ids = spark.range(20_000).withColumn("dt", F.explode(F.lit(DAYS)))
    customers = ids.selectExpr("id cliente_id", "string(id) cpf", "dt")
    products = ids.filter((ids.id != 9) | (ids.dt == MONDAY)).selectExpr(
        "id produto_id", "dt"
    )
    line_loads = Loads.of_table(warehouse.raw(ORDER_LINES))
    master_loads = [
        Loads.of_frame(master_df, DAYS) for master_df in (customers, products)
    ]

    def run_merge(dates, **options):
        versions = merge_order_lines(
            warehouse, line_loads, *master_loads, dates, **options
        )
        columns = "item_id", "quantidade", "fk_produto_valido"
        return {
            day: collect_sorted_rows(version, *columns)
            for day, version in versions.items()
        }

    return run_merge


def test_backfill_shuffles_full_rows_only_for_customer_join(merge, written_plans):
    assert merge(DAYS, at_once=True) == EXPECTED_MERGED_ROWS
    assert merge(DAYS[1:], at_once=True) == {
        day: EXPECTED_MERGED_ROWS[day] for day in DAYS[1:]
    }
    assert [
        count_shuffles_after_scan(plan, ORDER_LINES.name) for plan in written_plans
    ] == [1, 1]
    assert count_shuffles_after_scan(written_plans[1], "stg_order_lines") == 0


def test_incremental_merge_does_not_shuffle_existing_lines(merge, written_plans):
    merge(DAYS[:2], at_once=True)
    assert merge([WEDNESDAY], at_once=True) == {
        WEDNESDAY: EXPECTED_MERGED_ROWS[WEDNESDAY]
    }
    assert count_shuffles_after_scan(written_plans[1], "stg_order_lines") == 0


def test_sequential_merge_shuffles_each_line_once(merge, written_plans, warehouse):
    assert merge(DAYS) == EXPECTED_MERGED_ROWS
    assert [
        count_shuffles_after_scan(plan, ORDER_LINES.name) for plan in written_plans
    ] == [1, 1, 1]
    assert collect_sorted_rows(
        warehouse.quarantine("stg_order_lines").read(), "dt", "quantidade", "reason"
    ) == [
        (MONDAY, 1, "null_key"),
        (TUESDAY, 2, "conflicting_key"),
        (TUESDAY, 3, "conflicting_key"),
    ]


@pytest.mark.parametrize("at_once", [False, True])
def test_merge_result_is_unchanged_with_auto_broadcast_disabled(
    merge, setting, at_once
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert merge(DAYS, at_once=at_once) == EXPECTED_MERGED_ROWS


def test_merge_avoids_full_shuffle_when_exception_rows_exceed_broadcast_threshold(
    merge, written_plans, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert merge(DAYS) == EXPECTED_MERGED_ROWS
    assert [
        count_shuffles_after_scan(plan, ORDER_LINES.name) for plan in written_plans
    ] == [1, 1, 1]
    for plan in written_plans[1:]:
        below_first_shuffle = plan.partition("stg_order_lines")[0].rpartition(
            "Exchange"
        )[2]
        assert re.search("BroadcastHashJoin .* LeftSemi", below_first_shuffle)


def test_upsert_avoids_full_shuffle_when_retained_rows_exceed_broadcast_threshold(
    spark, setting, capsys
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(100).withColumn("dt", F.explode(F.lit(DAYS)))
    loads = materialize(df.filter((df.id != 9) | (df.dt == MONDAY)))
    versions = upsert_sequentially(None, loads, ["id"], DAYS)
    versions.explain()
    *above_scans, _ = capsys.readouterr().out.split("FileScan parquet [id#")
    operators = [
        re.findall("LeftAnti|LeftSemi|hashpartitioning", part) for part in above_scans
    ]
    assert operators == [["LeftAnti"], ["hashpartitioning", "LeftSemi"]]
    assert collect_sorted_rows(versions) == collect_sorted_rows(df)


def test_upsert_with_source_keys_preserves_unmatched_rows_and_target_types(frame):
    target_df = frame([(1.5, 1), (2.5, 2), (0.5, None)], "price double, id bigint")
    source_df = frame([(2, None), (3, 3)], "id int, price int")
    merged_df = upsert(target_df, source_df, ["id"], source_keys=source_df)
    assert merged_df.dtypes == target_df.dtypes
    assert collect_sorted_rows(merged_df) == [
        (None, 2),
        (0.5, None),
        (1.5, 1),
        (3.0, 3),
    ]


@pytest.mark.parametrize("within", [[], ["shop"]])
def test_flag_key_exists_matches_with_and_without_fact_keys(frame, within):
    schema = "id int, shop string"
    fact_df = frame(
        [(1, "a"), (1, "a"), (1, "b"), (1, None), (2, "a"), (None, "a")], schema
    )
    master_df = frame([(1, "a"), (1, "a"), (1, None), (3, "b"), (None, "a")], schema)
    args = fact_df, master_df, "id", "known", within
    assert collect_sorted_rows(
        flag_key_exists(*args, fact_keys=fact_df)
    ) == collect_sorted_rows(flag_key_exists(*args))


def test_large_load_deduplication_matches_standard_deduplication(frame):
    registrations = [
        ("1", MONDAY),
        ("1", MONDAY),
        ("1", TUESDAY),
        ("2", MONDAY),
        ("2", TUESDAY),
    ]
    rows = [
        (
            customer_id,
            "Ana",
            cpf,
            None,
            None,
            None,
            f"2025-01-0{customer_id}",
            None,
            day,
        )
        for customer_id, (cpf, day) in enumerate(
            [*registrations, (None, MONDAY), (None, MONDAY)], 1
        )
    ]
    customers = frame(rows, CUSTOMERS.schema)
    assert collect_sorted_rows(
        deduplicate_large_customer_loads(customers, ["dt"])
    ) == collect_sorted_rows(people(customers, ["dt"]))


def test_daily_job_compresses_landing_and_raw_files(frame, warehouse):
    rows = [(1, 2, 7, "1/3/2026", None, "pago", 3, 0.1, 1, day) for day in DAYS]
    orders = frame(rows, API_ORDERS.schema)
    landing = warehouse.landing(API_ORDERS)
    landing.replace(orders, DAYS)
    DailyRun(warehouse, {API_ORDERS: Loads.of_frame(orders, DAYS)}, [TUESDAY]).load(
        API_ORDERS
    )
    assert {
        path.suffix for path in list_data_files(f"{landing.folder.path}/dt={TUESDAY}")
    } == {".gz"}
    assert collect_sorted_rows(landing.read()) == rows
    (raw_file,) = list_data_files(warehouse.raw(API_ORDERS).folder.path)
    assert pq.read_metadata(raw_file).row_group(0).column(0).compression == "ZSTD"
