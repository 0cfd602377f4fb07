import io
from datetime import date, datetime
from email import message_from_string
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest

from tests.fake_web import TOKEN, FakeTransport, make_api_response
from tests.support import collect_sorted_rows
from tillhouse.functions.json_limits import is_json_object
from tillhouse.schemas import API_REQUESTS, PAGE_DOWNLOADS
from tillhouse.sources import http, price_pages, sales_api
from tillhouse.sources.http import Response

DAY = date(2026, 3, 6)
NOON = datetime(2026, 3, 6, 12)


def page_url(shop, page):
    return f"https://shop{shop}.example/orders?page={page}&page_size=500"


@pytest.fixture
def pull(frame):
    def run_pull(shops, responses_by_url, default_response, **options):
        rows = [(DAY, shop, f"https://shop{shop}.example/orders") for shop in shops]
        endpoints = frame(rows, "dt date, pull_id bigint, endpoint string")
        transport = FakeTransport(responses_by_url, default_response, TOKEN)
        return sales_api.pull_pages(endpoints, TOKEN, transport, **options)

    return run_pull


def get_retry_delays(attempts):
    """Return the seconds between the end of each attempt and the start of the next."""
    times = collect_sorted_rows(attempts, "started_at", "finished_at")
    return [
        (later[0] - earlier[1]).total_seconds()
        for earlier, later in zip(times, times[1:])
    ]


def test_pull_retries_with_backoff_and_respects_retry_after(pull):
    responses_by_url = {
        page_url(1, 1): [
            Response(429, 59),
            Response(429, 0),
            make_api_response(5, {"pedido_id": 1}),
        ],
        page_url(1, 2): [Response(None), Response(503)],
        page_url(1, 3): [Response(404), make_api_response()],
        page_url(2, 1): [Response(400)],
    }
    log = pull([1, 2], responses_by_url, make_api_response(5, {"pedido_id": 2}))
    assert log.columns == API_REQUESTS.columns
    assert log.select("request_id").distinct().count() == log.count()
    outcomes = sales_api.page_outcomes(log)
    assert collect_sorted_rows(
        outcomes, "pull_id", "page", "ok", "attempts", "retryable_errors"
    ) == [
        (1, 1, True, 3, 2),
        (1, 2, False, 6, 5),
        (1, 3, False, 1, 0),
        (1, 4, True, 1, 0),
        (1, 5, True, 1, 0),
        (2, 1, False, 1, 0),
    ]
    assert get_retry_delays(log.filter("pull_id = 1 AND page = 1")) == [59, 10]
    assert [int(delay) for delay in get_retry_delays(log.filter("page = 2"))][:4] == [
        1,
        2,
        4,
        8,
    ]
    assert get_retry_delays(log.filter("page = 2"))[4] == pytest.approx(10, abs=1e-3)
    orders = sales_api.flatten_orders(log)
    assert collect_sorted_rows(orders, "source_page", "pedido_id") == [
        (1, 1),
        (4, 2),
        (5, 2),
    ]


@pytest.mark.parametrize(("dies_at", "total_pages"), [(2, 20), (65, 96)])
def test_circuit_breaker_aborts_pull_immediately_regardless_of_size(
    pull, dies_at, total_pages
):
    responses_by_url = {
        page_url(2, page): [Response(500)] for page in range(dies_at, total_pages + 1)
    }
    # Without delays, later pages are only guaranteed to be fetched in order with a single worker.
    workers = 4 if dies_at == 2 else 1
    log = pull(
        [1, 2], responses_by_url, make_api_response(total_pages), workers=workers
    )
    assert collect_sorted_rows(log.filter("pull_id = 1"), "page") == [
        (n + 1,) for n in range(total_pages)
    ]
    outcomes = sales_api.page_outcomes(log)
    assert 3 <= outcomes.filter("NOT ok").count() <= 3 + workers - 1
    assert collect_sorted_rows(
        sales_api.evaluate_circuit_breaker(outcomes), "pull_id", "aborted"
    ) == [(1, False), (2, True)]


def test_fetches_skipped_pages_after_false_circuit_breaker_trip(pull, monkeypatch):
    monkeypatch.setattr(sales_api, "_is_page", lambda response: False)
    log = pull([1], {}, make_api_response(6), workers=1)
    assert collect_sorted_rows(log, "page") == [(page,) for page in range(1, 7)]
    assert log.select("request_id").distinct().count() == 6


def test_success_resets_consecutive_failure_count(tmp_path):
    breaker = http.SharedCircuitBreaker(
        str(tmp_path), 3, lambda response: response.status == 200
    )
    for status in (200, 500, 500, 200, 200, 500, 404):
        breaker.record(1, Response(status))
        assert not breaker.has_tripped(1)
    breaker.record(1, Response(None))
    breaker.record(1, Response(200))
    assert breaker.has_tripped(1) and not breaker.has_tripped(2)


@pytest.mark.parametrize(
    ("header", "seconds"),
    [
        ("59.0", 59),
        (" 0.2 ", 1),
        ("0000000007", 7),
        ("1e30", 2**31 - 1),
        ("Thu, 01 Jan 1970 00:02:00 GMT", 20),
        ("nan", None),
        ("soon", None),
    ],
)
def test_parses_retry_after_as_seconds_or_http_date(monkeypatch, header, seconds):
    headers = message_from_string(f"Retry-After: {header}")
    response = addinfourl(io.BytesIO(), headers, "", 429)
    monkeypatch.setattr("urllib.request.urlopen", lambda request, timeout: response)
    monkeypatch.setattr(http.Transport, "now", lambda transport: 100.0)
    assert http.Transport().get("https://shop.example/", {}).retry_after == seconds


def test_cooldown_is_shared_across_tasks_for_same_server_only(frame, tmp_path):
    transport = FakeTransport({"limited": [Response(429, 600)]}, Response(200))
    no_retry_policy = http.RetryPolicy(attempts=1, first_wait=0, longest_wait=0)

    def fetch(*rows):
        requests = frame(rows, "url string, server bigint")
        return http.fetch(
            requests, no_retry_policy, transport, cooldown_folder=str(tmp_path)
        ).first()

    rate_limited = fetch(("limited", 1))
    same_server = fetch(("same", 1))
    other_server = fetch(("other", 2))
    assert (same_server.started_at - rate_limited.finished_at).total_seconds() == 600
    assert other_server.started_at == rate_limited.started_at


def test_download_pages_makes_three_attempts_two_seconds_apart(frame):
    responses_by_url = {
        "late": [Response(None), Response(404), Response(200, None, "<p>1</p>")]
    }
    urls = frame([(DAY, "late"), (DAY, "late"), (DAY, "never")], "dt date, url string")
    downloads = price_pages.download_pages(
        urls, FakeTransport(responses_by_url, Response(503))
    )
    assert downloads.columns == PAGE_DOWNLOADS.columns
    final_downloads = price_pages.select_final_downloads(downloads)
    assert collect_sorted_rows(final_downloads, "url", "attempts", "ok") == [
        ("late", 3, True),
        ("never", 3, False),
    ]
    first, second, third = (
        ts
        for (ts,) in collect_sorted_rows(downloads.filter("url = 'late'"), "fetched_at")
    )
    assert (second - first).seconds == (third - second).seconds == 2 + 1


def test_transport_returns_response_for_successes_and_errors(monkeypatch):
    def fake_urlopen(request, timeout):
        assert request.unredirected_hdrs == {"Authorization": TOKEN} and timeout == 30
        if request.full_url.endswith("down"):
            raise URLError("no route")
        if request.full_url.endswith("busy"):
            headers = message_from_string("Retry-After: 7")
            raise HTTPError(request.full_url, 429, "", headers, io.BytesIO(b"later"))
        headers = message_from_string("Content-Type: text/html; charset=latin-1")
        return addinfourl(
            io.BytesIO("pá".encode("latin-1")), headers, request.full_url, 200
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    responses = [
        http.Transport().get(f"https://shop.example/{path}", {"Authorization": TOKEN})
        for path in ("fine", "busy", "down")
    ]
    assert responses == [
        Response(200, None, "pá"),
        Response(429, 7, "later"),
        Response(None),
    ]
    for url in ("file:///orders.json", "no address"):
        assert http.Transport().get(url, {"Authorization": TOKEN}) == Response(None)


def test_page_is_valid_only_if_body_is_single_json_object(frame):
    valid = ["{}", ' \n{"a": 1, "a": 2}\t', '{"data": "]"}']
    # Synthetic, deliberately malformed response bodies.
    invalid = [None, "", "[]", "1", "{", "{'a': 1}", '{"a": NaN}']
    invalid += ["{} x", "{}{}", "{},0", "{}]", "{},0]"]
    rows = [
        (n, 1, DAY, n, NOON, NOON, 200, None, body)
        for n, body in enumerate(valid + invalid)
    ]
    outcomes = sales_api.page_outcomes(frame(rows, API_REQUESTS.schema))
    assert [ok for _, ok in collect_sorted_rows(outcomes, "page", "ok")] == [
        True
    ] * len(valid) + [False] * len(invalid)


def test_type_mismatches_become_null_and_duplicate_keys_use_last_value(frame):
    body = """{"data": [1], "data": [
        {"pedido_id": 1, "pedido_id": 2, "status": "p\\u00e1", "valor_unitario": 12345678.5}, null,
        {"pedido_id": "3", "status": 4, "quantidade": 2147483648, "valor_unitario": "1e5 BRL"},
        {"pedido_id": 4.5, "Status": "x", "quantidade": true, "valor_unitario": 1e30},
        {"valor_unitario": true},
        {"valor_unitario": 123456789012345678901234567890123456789012}]}"""
    requests = frame([(1, 1, DAY, 1, NOON, NOON, 200, None, body)], API_REQUESTS.schema)
    orders = sales_api.flatten_orders(requests)
    assert collect_sorted_rows(
        orders, "row_pos", "pedido_id", "status", "quantidade", "valor_unitario"
    ) == [
        (1, 2, "pá", None, 12345678.5),
        (3, None, None, None, 1.0),
        (4, None, None, None, 1e30),
        (5, None, None, None, None),
        (6, None, None, None, 1.2345678901234568e41),
    ]


def test_extracts_orders_from_pages_exceeding_json_parser_limits(frame):
    nested = "[" * 20_000 + '{"a": "]"}' + "]" * 20_000
    valid = {
        f'"valor_unitario": 1.5{"0" * 1100}': 1.5,
        f'"valor_unitario": -{"9" * 5000}': float("-inf"),
        f'"valor_unitario": "2 [", "extra": {nested}': 2.0,
        f'"valor_unitario": 3, "{"n" * 60_000}" : null': 3.0,
    }
    # Synthetic, deliberately malformed JSON fields.
    invalid = [
        f'"extra": {nested[:-1]}',
        f'"extra": {nested.replace(":", ",")}',
        f'"extra": 0{"1" * 1100}',
    ]
    invalid += [
        f'"extra": {nested}, "more": NaN',
        f'"extra": {nested}}}]}}{{"data": [{{',
    ]
    bodies = [
        f'{{"data": [{{"pedido_id": {2**63 - 1}, {fields}}}]}}'
        for fields in [*valid, *invalid]
    ]
    rows = [
        (n, 1, DAY, n, NOON, NOON, 200, None, body) for n, body in enumerate(bodies)
    ]
    requests = frame(rows, API_REQUESTS.schema)
    orders = collect_sorted_rows(
        sales_api.flatten_orders(requests), "request_id", "pedido_id", "valor_unitario"
    )
    assert orders == [(n, 2**63 - 1, price) for n, price in enumerate(valid.values())]
    assert sales_api.page_outcomes(requests).filter("ok").count() == len(valid)
    assert sum(map(is_json_object, bodies)) == len(valid)
