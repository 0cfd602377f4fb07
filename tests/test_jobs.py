"""End-to-end job tests on three days of clean, synthetic data for a small shop."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.fake_web import make_api_response
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    collect_sorted_rows,
    write_inputs,
)
from tillhouse.filesystem import Folder
from tillhouse.plans.ingestion.api_orders import ingest_api_orders
from tillhouse.plans.ingestion.database import ingest_order_lines
from tillhouse.plans.ingestion.raw_layer import land_and_load, rebuild_raw
from tillhouse.plans.jobs.current_marts import publish_current_marts
from tillhouse.plans.jobs.daily import (
    SOURCE_DEPENDENCIES,
    DailyRun,
    daily_run,
    load_metrics,
    open_sources,
)
from tillhouse.plans.jobs.drills import rerun_idempotency_proof
from tillhouse.plans.jobs.gated import gated_model_build
from tillhouse.plans.models import marts
from tillhouse.plans.models.declared_checks import PUBLISHED_CHECKS
from tillhouse.plans.models.incremental import merge_loads
from tillhouse.runtime import scratch_folder
from tillhouse.schemas import (
    API_ORDERS,
    API_REQUESTS,
    CUSTOMERS,
    ORDER_LINES,
    PRODUCTS,
    SALES_TABLES,
)
from tillhouse.sources.loads import Loads, read_loads
from tillhouse.sources.tables import DatedTable
from tillhouse.sources.warehouse import Warehouse
from tillhouse.sql_text import expand_placeholders, load_statement

DAYS = MONDAY, TUESDAY, WEDNESDAY = [date(2026, 3, day) for day in (2, 3, 4)]
SHOP_TABLES = {
    CUSTOMERS: [
        (1, "Ana", "111", None, "Vila A", None, "2025-01-01", "Revenda", MONDAY),
        (1, "Ana", "111", None, "Vila B", None, "2025-01-01", "Revenda", TUESDAY),
        (1, "Ana", "111", None, "Vila A", None, "2025-01-01", "Revenda", WEDNESDAY),
        (2, "Rui", "222", None, "Vila C", "SP", "2026-03-04", None, WEDNESDAY),
    ],
    PRODUCTS: [(7, "Pá", None, "R$ 10,50", "S", MONDAY)],
    ORDER_LINES: [
        (1, 1, 1, 7, "2026-03-01 10:00:00", 1, 10.0, MONDAY),
        (2, 1, 2, 7, "2026-03-01 11:00:00", 1, 0.1, MONDAY),
        (1, 1, 1, 7, "2026-03-01 10:00:00", 2, 10.0, WEDNESDAY),
        (3, 2, 2, 8, "2026-03-03 10:00:00", None, 5.0, WEDNESDAY),
    ],
    API_ORDERS: [
        (1, 2, 7, "1/3/2026", "2026-03-02T08:00:00", "pago", 3, 0.1, 1, MONDAY),
        (1, 2, 7, "1/3/2026", "2026-03-01T08:00:00", "pendente", 3, 0.1, 1, TUESDAY),
    ],
}
EXPECTED_MART_ROWS = [
    (
        date(2026, 3, 1),
        1,
        Decimal("0.3"),
        100.0,
        100.0,
        2,
        Decimal("20.1"),
        50.0,
        100.0,
    ),
    (date(2026, 3, 3), None, None, None, None, 1, Decimal("0"), 100.0, 0.0),
]


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("shop"), SHOP_TABLES)


@pytest.fixture(scope="module")
def sources(spark, shop_dir):
    return open_sources(spark, shop_dir, SALES_TABLES)


@pytest.fixture(scope="module")
def backfilled(spark, sources):
    warehouse = Warehouse(spark)
    DailyRun(warehouse, sources, DAYS, expected_order_lines=2).run()
    return warehouse


def contents(warehouse):
    tables = [warehouse.model(checks.model) for checks in SOURCE_DEPENDENCIES]
    versions = [
        {day: collect_sorted_rows(table.read(day)) for day in table.versions()}
        for table in tables
    ]
    return versions, read_published_tables(warehouse)


def read_published_tables(warehouse):
    """Return each published table's rows, read directly by path as an external consumer would."""
    read = warehouse.spark.read.parquet
    return {
        checks.model: collect_sorted_rows(
            read(warehouse.current(checks.model).folder.path)
        )
        for checks in PUBLISHED_CHECKS
    }


def test_backfill_stores_versions_and_audits_per_date(spark, backfilled):
    assert (
        collect_sorted_rows(backfilled.model("daily_revenue_mart").read())
        == EXPECTED_MART_ROWS
    )
    assert collect_sorted_rows(backfilled.model("stg_api_orders").read(), "status") == [
        ("pendente",)
    ]
    assert backfilled.model("customer_history").read().count() == 4
    assert backfilled.model("stg_order_lines").versions() == [MONDAY, WEDNESDAY]
    assert read_published_tables(backfilled)["daily_revenue_mart"] == EXPECTED_MART_ROWS
    for model in ("stg_order_lines", "fct_order_lines"):
        assert backfilled.audit("check_results", model).dates() == [MONDAY, WEDNESDAY]
    metrics = backfilled.audit("load_metrics", ORDER_LINES.name).read()
    assert collect_sorted_rows(metrics, "dt", "loaded_rows") == [
        (MONDAY, 2),
        (TUESDAY, 0),
        (WEDNESDAY, 2),
    ]
    failed_checks = (
        backfilled.audit("check_results", ORDER_LINES.name).read().filter("NOT passed")
    )
    assert collect_sorted_rows(failed_checks, "dt", "check_name") == [
        (TUESDAY, "check_row_count")
    ]
    assert backfilled.audit("check_results", "daily_revenue_mart").dates() == DAYS
    assert backfilled.audit("headline", "daily_revenue_mart").dates() == DAYS
    assert (
        marts.mart_headline(spark, backfilled.raw_dir)
        .first()
        .receita_itens_pedido_total
        == 20
    )


def test_daily_runs_resume_after_crash_and_are_idempotent(
    sources, backfilled, warehouse, monkeypatch
):
    DailyRun(warehouse, sources, [MONDAY]).run()
    tuesday_mart = collect_sorted_rows(DailyRun(warehouse, sources, [TUESDAY]).run())
    published_before_crash = read_published_tables(warehouse)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(marts, "mart_from_totals", lambda *inputs: 1 / 0)
        DailyRun(warehouse, sources, [WEDNESDAY]).run()
    assert read_published_tables(warehouse) == published_before_crash
    assert (
        collect_sorted_rows(warehouse.model("daily_revenue_mart").read())
        == tuesday_mart
        != EXPECTED_MART_ROWS
    )

    staging_path = warehouse.model("stg_order_lines").folder.path
    files_at_crash = list_data_files(staging_path)
    DailyRun(warehouse, sources, [WEDNESDAY]).run()
    assert list_data_files(staging_path) == files_at_crash
    assert contents(warehouse) == contents(backfilled)

    DailyRun(warehouse, sources, [WEDNESDAY]).run()
    assert list_data_files(staging_path) != files_at_crash
    assert contents(warehouse) == contents(backfilled)


def test_reloading_past_date_rebuilds_downstream_models(
    spark, sources, warehouse, tmp_path
):
    DailyRun(warehouse, sources, DAYS).run()
    corrected_dir = write_inputs(
        tmp_path / "corrected",
        SHOP_TABLES | {ORDER_LINES: SHOP_TABLES[ORDER_LINES][2:]},
    )
    DailyRun(
        warehouse, open_sources(spark, corrected_dir, SALES_TABLES), [MONDAY]
    ).run()
    assert collect_sorted_rows(
        warehouse.current("fct_order_lines").read(), "item_id"
    ) == [(1,), (3,)]
    assert warehouse.model("stg_order_lines").read(MONDAY).isEmpty()


def test_daily_run_does_not_reuse_loads_from_other_jobs(spark, warehouse, tmp_path):
    response = make_api_response(1, {"pedido_id": 1, "data_pedido": "1/3/2026"})
    timestamp = datetime(2026, 3, 2, 9)
    request = 1, 1, MONDAY, 1, timestamp, timestamp, *response
    data_dir = write_inputs(
        tmp_path / "in",
        {ORDER_LINES: SHOP_TABLES[ORDER_LINES][:2], API_REQUESTS: [request]},
    )
    load_metrics(spark, data_dir, warehouse.root.path)
    scratch_root = Folder(spark, scratch_folder(spark, "probe").path.rpartition("/")[0])
    entries_before = set(scratch_root.names())
    mart = daily_run(spark, data_dir, warehouse.root.path)
    assert collect_sorted_rows(mart, "pedidos_api_count", "itens_pedido_count") == [
        (1, 2)
    ]
    assert set(scratch_root.names()) == entries_before


def test_full_refresh_applies_after_interrupted_run(spark, sources, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), keep_versions=2)
    DailyRun(warehouse, sources, [MONDAY]).run()
    interrupted_run = DailyRun(warehouse, sources, [WEDNESDAY])
    interrupted_run.load(*SALES_TABLES)
    interrupted_run.merge_order_lines()
    DailyRun(warehouse, sources, [WEDNESDAY], full_refresh=True).run()
    assert collect_sorted_rows(
        warehouse.current("fct_order_lines").read(), "item_id"
    ) == [(1,), (3,)]


def test_run_skips_unchanged_order_lines_and_isolates_source_failure(
    sources, warehouse
):
    DailyRun(warehouse, sources, [MONDAY]).run()
    for table in (
        warehouse.model("stg_order_lines"),
        warehouse.current("fct_order_lines"),
    ):
        for path in list_data_files(table.folder.path):
            path.write_bytes(b"deliberately corrupted, so that any scan fails")
    failing_sources = {CUSTOMERS: Loads((TUESDAY,), lambda dates: 1 / 0)}
    with pytest.raises(ZeroDivisionError):
        DailyRun(warehouse, sources | failing_sources, [TUESDAY]).run()
    assert collect_sorted_rows(
        warehouse.current("fct_api_orders").read(), "status"
    ) == [("pendente",)]
    assert warehouse.model("daily_revenue_mart").versions() == [MONDAY, TUESDAY]
    assert (
        warehouse.current("daily_revenue_mart").read().first().itens_pedido_count == 2
    )
    failed_checks = warehouse.audit("check_results", CUSTOMERS.name).read([TUESDAY])
    assert collect_sorted_rows(failed_checks, "check_name", "passed") == [
        ("check_extracted", False)
    ]


def test_publishes_only_complete_builds_and_prunes_old_versions(
    spark, shop_dir, warehouse, monkeypatch
):
    def publish(day):
        publish_current_marts(spark, shop_dir, warehouse.root.path, day, keep_builds=1)
        return read_published_tables(warehouse)

    assert not any(publish(date(2026, 3, 1)).values())
    monday_tables = publish(MONDAY)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(marts, "mart_from_facts", lambda *facts: 1 / 0)
        publish(WEDNESDAY)
    assert read_published_tables(warehouse) == monday_tables
    assert publish(WEDNESDAY) == publish(WEDNESDAY) != monday_tables
    fact_table = warehouse.model("fct_order_lines")
    assert fact_table.versions() == [MONDAY, WEDNESDAY]
    assert len(list(Path(fact_table.folder.path).glob("version=*"))) == 2


def test_reconciliation_fails_on_dropped_row_or_missing_report(
    frame, warehouse, monkeypatch
):
    def load_and_reconcile(**options):
        df = frame(SHOP_TABLES[ORDER_LINES], ORDER_LINES.schema)
        land_and_load(warehouse, ORDER_LINES, df, DAYS, **options)
        check_results = warehouse.audit("check_results", ORDER_LINES.name).read()
        return collect_sorted_rows(
            check_results.filter("check_name = 'check_load_reconciles'"),
            "dt",
            "failures",
        )

    report = frame([(MONDAY, 2)], "dt date, reported_rows bigint")
    assert load_and_reconcile(report=report) == [
        (MONDAY, 0),
        (TUESDAY, 1),
        (WEDNESDAY, 2),
    ]

    def lossy_replace(table, df, *args, original_replace=DatedTable.replace):
        original_replace(
            table, df.filter("item_id < 3") if "item_id" in df.columns else df, *args
        )

    monkeypatch.setattr(DatedTable, "replace", lossy_replace)
    assert load_and_reconcile() == [(MONDAY, 0), (TUESDAY, 0), (WEDNESDAY, 1)]


def test_merge_quarantines_invalid_keys_and_supports_full_refresh(frame, warehouse):
    rows = [(1, "old", MONDAY), (2, "old", MONDAY), (3, "new", TUESDAY)]
    rows += [(2, "this", TUESDAY), (2, "that", TUESDAY), (None, "new", TUESDAY)]
    loads = frame(rows, "id int, note string, dt date")

    def merge(day, full_refresh=False):
        load = loads.filter(loads.dt == day)
        versions = merge_loads(
            warehouse, "notes", load, "id", lambda df, _: df, [day], full_refresh
        )
        return collect_sorted_rows(versions[day])

    assert merge(MONDAY) == [(1, "old"), (2, "old")]
    assert merge(TUESDAY) == [(1, "old"), (2, "old"), (3, "new")]
    assert merge(TUESDAY, full_refresh=True) == [(3, "new")]
    quarantined = collect_sorted_rows(
        warehouse.quarantine("notes").read(), "id", "reason"
    )
    assert quarantined == [
        (None, "null_key"),
        (2, "conflicting_key"),
        (2, "conflicting_key"),
    ]


def test_gated_build_skips_models_downstream_of_failed_check(
    spark, warehouse, tmp_path
):
    lines_with_duplicate = SHOP_TABLES[ORDER_LINES] + SHOP_TABLES[ORDER_LINES][-1:]
    data_dir = write_inputs(
        tmp_path / "shop", SHOP_TABLES | {ORDER_LINES: lines_with_duplicate}
    )
    outcomes = gated_model_build(spark, data_dir, warehouse.root.path)
    assert_matches_sql(outcomes, data_dir, load_statement("gated_model_build"))
    assert collect_sorted_rows(outcomes.filter("outcome != 'ok'")) == [
        (WEDNESDAY, "daily_revenue_mart", "skipped", None),
        (WEDNESDAY, "fct_order_lines", "skipped", None),
        (WEDNESDAY, "stg_order_lines", "failed", 3),
    ]
    assert warehouse.model("daily_revenue_mart").versions() == [MONDAY]
    assert warehouse.current("dim_customer").read().count() == 2
    assert not list_data_files(warehouse.current("fct_order_lines").folder.path)
    failed_checks = (
        warehouse.audit("check_results", "fct_order_lines").read().filter("NOT passed")
    )
    assert collect_sorted_rows(failed_checks, "dt", "severity") == [(MONDAY, "warn")]
    assert spark.table("stg_customers_20260304").count() == 2


def test_chunk_size_limits_rows_per_file_and_leaves_no_stale_files(
    spark, odd_dir, warehouse
):
    for chunk_rows in (10, 50):
        lines = ingest_order_lines(
            spark, odd_dir, warehouse.root.path, chunk_rows=chunk_rows
        )
        files = list_data_files(warehouse.landing(ORDER_LINES).folder.path)
        row_counts = [pq.read_metadata(path).num_rows for path in files]
        assert max(row_counts) == chunk_rows and sum(row_counts) == lines.count()
        metrics = warehouse.audit("load_metrics", ORDER_LINES.name).read()
        assert collect_sorted_rows(metrics, "landed_files", "loaded_rows") == [
            (len(files), sum(row_counts))
        ]


def test_api_ingestion_quarantines_aborted_pulls_and_failed_pages(
    spark, odd_dir, warehouse
):
    ingest_api_orders(spark, odd_dir, warehouse.root.path)
    aborted_pulls = warehouse.quarantine("aborted_pulls").read().select("dt", "pull_id")
    sql = "SELECT dt, pull_id FROM ${api_circuit_breaker} WHERE aborted"
    assert_matches_sql(aborted_pulls, odd_dir, expand_placeholders(sql))
    failed_pages = warehouse.quarantine("lost_pages").read().select("request_id")
    sql = """
        SELECT request_id FROM ${api_page_outcomes} JOIN ${api_circuit_breaker} USING (dt, pull_id)
        WHERE NOT ok AND NOT aborted
    """
    assert_matches_sql(failed_pages, odd_dir, expand_placeholders(sql))
    metrics = warehouse.audit("load_metrics", API_ORDERS.name).read()
    assert metrics.filter("loaded_rows != reported_rows").isEmpty()
    sql = "SELECT dt, sum(attempts)::BIGINT AS attempts FROM ${api_fetch_stats} GROUP BY dt"
    assert_matches_sql(
        metrics.select("dt", "attempts"), odd_dir, expand_placeholders(sql)
    )
    assert {
        path.suffix
        for path in list_data_files(warehouse.landing(API_ORDERS).folder.path)
    } == {".json"}


def test_rebuilds_raw_tables_from_landing_files(spark, odd_dir, warehouse):
    tables = [CUSTOMERS, API_ORDERS]
    for table, loads in zip(tables, read_loads(spark, odd_dir, *tables)):
        warehouse.landing(table).replace(loads.rows, loads.dates)
    summary = rebuild_raw(warehouse, [*tables, PRODUCTS])
    expected = generate_edge_case_tables()
    for table in tables:
        assert_same_rows(warehouse.raw(table).read().collect(), expected[table])
    totals = summary.groupBy("tabela").sum("row_count")
    assert collect_sorted_rows(totals) == [
        (table.name, len(expected[table])) for table in tables
    ]
