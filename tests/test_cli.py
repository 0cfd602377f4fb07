import sqlite3
from contextlib import closing
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from tests.fake_web import TOKEN, FakeTransport, make_api_response
from tests.odd_rows import PAGES
from tests.support import collect_sorted_rows, write_inputs
from tillhouse import cli
from tillhouse.plans.ingestion import live
from tillhouse.plans.ingestion.database import DATABASE_TABLES
from tillhouse.schemas import ORDER_LINES, PAGE_DOWNLOADS, SCRAPED_QUOTES
from tillhouse.sources.http import Response


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_daily_run_from_live_sources(warehouse, tmp_path, monkeypatch):
    with closing(sqlite3.connect(tmp_path / "shop.db")) as connection, connection:
        for table, name in DATABASE_TABLES.items():
            connection.execute(f"CREATE TABLE {name} ({', '.join(table.columns[:-1])})")
        connection.execute("INSERT INTO clientes (cliente_id, cpf) VALUES (1, '111')")
        connection.execute(
            "INSERT INTO itens_pedido VALUES (1, 1, 1, 7, '2026-03-01', 2, 10.5)"
        )
    order = {
        "pedido_id": 1,
        "data_pedido": "1/3/2026",
        "quantidade": 1,
        "valor_unitario": "4,50 BRL",
    }
    responses = {
        "https://shop.example/orders?page=1&page_size=500": [
            *[Response(503)] * 6,
            make_api_response(1, order),
        ],
        "https://rival.example/": [Response(200, None, PAGES[0])],
    }
    pull_pages = live.pull_pages
    download_pages = live.download_pages
    api_transport = FakeTransport(responses, token=TOKEN)
    web_transport = FakeTransport(responses)
    monkeypatch.setattr(
        live, "pull_pages", partial(pull_pages, transport=api_transport)
    )
    monkeypatch.setattr(
        live, "download_pages", lambda urls: download_pages(urls, web_transport)
    )
    monkeypatch.setenv(cli.TOKEN_ENV_VAR, TOKEN)

    source_args = [
        "--api",
        "https://shop.example/orders",
        "--page",
        "https://rival.example/",
    ]
    source_args += ["--database", str(tmp_path / "shop.db")]
    command = [
        "daily",
        "--warehouse",
        warehouse.root.path,
        "--date",
        "2026-03-02",
        *source_args,
    ]
    command += ["--attempts", "7", "--workers", "2", "--read-rows", "1"]
    cli.main(command)
    assert collect_sorted_rows(warehouse.model("daily_revenue_mart").read()) == [
        (date(2026, 3, 1), 1, Decimal("4.5"), 0.0, 0.0, 1, Decimal("21"), 100.0, 0.0)
    ]
    assert collect_sorted_rows(
        warehouse.raw(SCRAPED_QUOTES).read(), "parser_strategy"
    ) == [("A",), ("A",)]
    assert collect_sorted_rows(warehouse.raw(PAGE_DOWNLOADS).read(), "html") == [
        (PAGES[0],)
    ]
    metrics_df = warehouse.audit("load_metrics", ORDER_LINES.name).read()
    assert collect_sorted_rows(metrics_df, "reported_rows", "loaded_rows") == [(1, 1)]

    with closing(sqlite3.connect(tmp_path / "shop.db")) as connection, connection:
        connection.execute("UPDATE itens_pedido SET quantidade = 4")
    monkeypatch.setenv(cli.TOKEN_ENV_VAR, f"expired-{TOKEN}")
    with pytest.raises(SystemExit, match="1 of the sources failed"):
        cli.main(command)
    mart_df = warehouse.current("daily_revenue_mart").read()
    assert collect_sorted_rows(mart_df, "receita_api", "receita_itens_pedido") == [
        (Decimal("4.5"), 42)
    ]


def test_scrape_logs_failed_checks_and_raw_table_can_be_rebuilt(
    warehouse, monkeypatch, caplog, capsys
):
    web_transport = FakeTransport(
        {
            "new": [Response(200, None, "<p>R$ 5</p>")],
            "blank": [Response(200, None, "")],
        }
    )
    download_pages = live.download_pages
    monkeypatch.setattr(
        live, "download_pages", lambda urls: download_pages(urls, web_transport)
    )
    with pytest.raises(SystemExit, match="2 of the sources failed"):
        cli.main(
            [
                "scrape",
                "--warehouse",
                warehouse.root.path,
                "--page",
                "new",
                "blank",
                "gone",
            ]
        )
    log_entries = {
        (record.levelname, record.getMessage().split(": ")[1])
        for record in caplog.records
    }
    assert ("WARNING", "check_fallback_quotes found 1") in log_entries
    assert ("ERROR", "check_rejected_pages found 1") in log_entries
    assert ("ERROR", "check_failed_downloads found 1") in log_entries

    loaded_rows = collect_sorted_rows(warehouse.raw(SCRAPED_QUOTES).read())
    capsys.readouterr()
    cli.main(["rebuild-raw", "--warehouse", warehouse.root.path])
    assert SCRAPED_QUOTES.name in capsys.readouterr().out
    assert collect_sorted_rows(warehouse.raw(SCRAPED_QUOTES).read()) == loaded_rows


def test_stream_reads_date_partitioned_landing_directory(frame, warehouse):
    partition_date = date(2026, 3, 2)
    landing = warehouse.landing(ORDER_LINES)
    landing.replace(
        frame([(1, 1, 1, 1, "2026-03-01", 2, 1.5, partition_date)], ORDER_LINES.schema),
        [partition_date],
    )
    path_args = ["--inbox", landing.folder.path, "--warehouse", warehouse.root.path]
    cli.main(["stream", "daily_line_revenue", *path_args])
    totals_df = cli.STREAM_JOBS["daily_line_revenue"](warehouse).result()
    assert collect_sorted_rows(totals_df) == [(date(2026, 3, 1), 1, 3)]


def test_daily_run_requires_a_source(tmp_path):
    with pytest.raises(SystemExit, match="no source"):
        cli.main(["daily", "--warehouse", str(tmp_path), "--data", str(tmp_path)])


def test_query_writes_its_result(spark, odd_dir, tmp_path):
    cli.main(
        [
            "query",
            "check_row_count",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6
    with pytest.raises(SystemExit, match="takes no run_date"):
        cli.main(
            ["query", "check_row_count", "--data", odd_dir, "--date", "2026-03-02"]
        )


def test_list_prints_every_query_with_a_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.discover_queries().keys() and all(
        descriptions.values()
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("daily_revenue_mart", 0),
        ("check_row_count", 0),
        ("mart_headline", 1),
        ("order_id_collisions", 1),
        ("revenue_by_state_and_segment", 1),
        ("orphan_profile", 4),
        ("key_profile", 10),
    ],
)
def test_queries_handle_empty_inputs(spark, tmp_path, name, rows):
    assert (
        len(cli.discover_queries()[name](spark, write_inputs(tmp_path, {})).collect())
        == rows
    )
