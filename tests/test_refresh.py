"""Tests for refreshing an already loaded date when sources fail, using fake shops and responses."""

from datetime import date
from functools import partial

import pytest

from tests.fake_web import TOKEN, FakeTransport, make_api_response
from tests.support import list_data_files, collect_sorted_rows
from tillhouse.plans.ingestion import live
from tillhouse.plans.ingestion.refresh import (
    count_failed_fetches,
    refresh_api_orders,
    refresh_competitor_prices,
)
from tillhouse.schemas import API_ORDERS, API_REQUESTS, PAGE_DOWNLOADS, QUOTES
from tillhouse.sources import price_pages, sales_api
from tillhouse.sources.http import Response

DAY = date(2026, 3, 2)


def list_stored_files(warehouse, log_table, data_table):
    tables = (
        warehouse.raw(log_table),
        warehouse.landing(data_table),
        warehouse.raw(data_table),
    )
    return [list_data_files(table.folder.path) for table in tables]


@pytest.fixture
def pull(warehouse, monkeypatch):
    def run(**shop_responses):
        responses_by_url = {
            f"{shop}?page=1&page_size=500": [response]
            for shop, response in shop_responses.items()
        }
        client = partial(
            sales_api.pull_pages, transport=FakeTransport(responses_by_url)
        )
        monkeypatch.setattr(live, "pull_pages", client)
        refresh_api_orders(
            warehouse,
            live.fetch_api_pulls(warehouse, list(shop_responses), TOKEN, DAY).rows,
            [DAY],
        )
        return [
            order_id
            for (order_id,) in collect_sorted_rows(
                warehouse.raw(API_ORDERS).read(), "pedido_id"
            )
        ]

    return run


@pytest.fixture
def scrape(warehouse, monkeypatch):
    def run(**pages):
        responses_by_url = {
            url: [Response(200, None, html)]
            for url, html in pages.items()
            if html is not None
        }
        client = partial(
            price_pages.download_pages, transport=FakeTransport(responses_by_url)
        )
        monkeypatch.setattr(live, "download_pages", client)
        refresh_competitor_prices(
            warehouse, live.fetch_price_pages(warehouse, list(pages), DAY).rows, [DAY]
        )
        return [
            price
            for (price,) in collect_sorted_rows(warehouse.raw(QUOTES).read(), "preco")
        ]

    return run


def test_refresh_replaces_shop_orders_only_when_pull_succeeds(warehouse, pull, caplog):
    assert pull(
        north=make_api_response(1, {"pedido_id": 1}),
        south=make_api_response(1, {"pedido_id": 2}),
    ) == [1, 2]
    files_before = list_stored_files(warehouse, API_REQUESTS, API_ORDERS)
    assert pull(north=Response(401), south=Response(401)) == [1, 2]
    assert list_stored_files(warehouse, API_REQUESTS, API_ORDERS) == files_before
    assert count_failed_fetches(warehouse, API_ORDERS, [DAY]) == 2
    assert "aborted, as page 1 failed with status 401: 2" in caplog.text

    assert pull(south=make_api_response(1, {"pedido_id": 3})) == [1, 3]
    assert count_failed_fetches(warehouse, API_ORDERS, [DAY]) == 0


def test_refresh_replaces_quotes_for_url_only_when_page_parses(warehouse, scrape):
    assert scrape(a="<p>1</p>", b="<p>2</p>", c="<p>3</p>") == [1, 2, 3]
    files_before = list_stored_files(warehouse, PAGE_DOWNLOADS, QUOTES)
    assert scrape(a=None, b="") == [1, 2, 3]
    assert list_stored_files(warehouse, PAGE_DOWNLOADS, QUOTES) == files_before

    assert scrape(a=None, b="", c="<p>4</p><p>5</p>") == [1, 2, 4, 5]
    assert collect_sorted_rows(
        warehouse.audit("fetch_outcomes", QUOTES.name).read()
    ) == [
        ("a", "unreachable", "the last attempt failed with status 404", DAY),
        ("b", "unreadable", "no layout finds a quote", DAY),
        ("c", "loaded", None, DAY),
    ]
