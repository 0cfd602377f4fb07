"""Tests for each streaming job across a restart that replays the last micro-batch."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_rows import PAGES, generate_edge_case_tables
from tests.support import assert_matches_sql, list_data_files, collect_sorted_rows
from tillhouse.schemas import CUSTOMERS
from tillhouse.sql_text import load_statement
from tillhouse.streaming.api import ApiErrorWindows, OrderStatusUpsert
from tillhouse.streaming.customers import CustomerHistory
from tillhouse.streaming.order_lines import DailyLineRevenue, RawLineLoad
from tillhouse.streaming.prices import LatestCompetitorPrice

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
EARLY = datetime(2026, 3, 2, 9, 0, 59)
LATE = datetime(2026, 3, 8, 2, 30)


@pytest.fixture
def feed(frame, warehouse, tmp_path):
    def run_with_replay(job_type, first_batch, second_batch):
        input_dir = str(tmp_path / "inbox")

        def process_batch(rows):
            job = job_type(warehouse)
            writer = frame(rows, job.source.schema).coalesce(1).write.mode("append")
            writer.format(job.source.landing_format).save(input_dir)
            job.run(job.watch(input_dir, state_partitions=2))
            return job

        # Delete the first batch's commit log entry to simulate a crash just after the write.
        commits_dir = (
            Path(process_batch(first_batch).folder.path) / "progress" / "commits"
        )
        for commit_file in list(commits_dir.iterdir()):
            commit_file.unlink()
        return process_batch(second_batch)

    return run_with_replay


def line(item_id, sale_date, quantity, load_date):
    return (item_id, 1, 1, 1, sale_date, quantity, 0.1, load_date)


def test_raw_load_writes_each_row_exactly_once(feed):
    duplicate = line(1, "junk", 2, TUESDAY)
    job = feed(
        RawLineLoad, [duplicate, duplicate], [duplicate, line(None, None, None, MONDAY)]
    )
    assert collect_sorted_rows(job.control_totals()) == [
        (MONDAY, 1, 0, 0),
        (TUESDAY, 3, 1, 6),
    ]


def test_corrections_update_revenue_and_sale_date(feed):
    first_batch = [line(1, "2020-01-01", 9, MONDAY), line(2, "2026-01-02", 1, TUESDAY)]
    second_batch = [line(1, "2026-01-02", 2, TUESDAY), line(2, "2026-01-05", 7, MONDAY)]
    second_batch += [
        line(3, "junk", None, MONDAY),
        line(None, "2026-01-02", 5, TUESDAY),
    ]
    totals_df = feed(DailyLineRevenue, first_batch, second_batch).result()
    assert collect_sorted_rows(totals_df) == [
        (None, 1, 0),
        (date(2026, 1, 2), 2, Decimal("0.3")),
    ]


def order(key, status, updated_at, load_date):
    return (key, 1, 1, None, updated_at, status, 1, 1.0, 1, load_date)


def test_late_arriving_data_does_not_overwrite_newer_status(feed):
    first_batch = [order(1, "pago", str(EARLY), TUESDAY), order(2, None, None, MONDAY)]
    first_batch += [order(None, "cancelado", None, MONDAY)]
    second_batch = [
        order(1, "pendente", str(LATE), MONDAY),
        order(1, "cancelado", None, TUESDAY),
    ]
    second_batch += [order(2, "pago", None, MONDAY), order(None, "pago", None, MONDAY)]
    job = feed(OrderStatusUpsert, first_batch, second_batch)
    expected = [(1, "pago", EARLY, TUESDAY, MONDAY), (2, "pago", None, MONDAY, MONDAY)]
    assert collect_sorted_rows(job.result()) == expected
    assert collect_sorted_rows(job.quarantine()) == [first_batch[-1], second_batch[-1]]
    job.compact()
    assert collect_sorted_rows(job.result()) == expected
    assert all("/snapshot/" in path for path in job.result().inputFiles())


def priced_page(key, day):
    html = PAGES[4].replace("Pá", f"{key * 2654435761 % 2**32}")
    return (key, day, "https://loja.example/", datetime(2026, 3, day.day), 200, html)


@pytest.mark.parametrize(
    ("job_type", "make_row"),
    [
        (OrderStatusUpsert, lambda key, day: order(key, f"{day}", None, day)),
        (DailyLineRevenue, lambda key, day: line(key, f"{day}", key, day)),
        (LatestCompetitorPrice, priced_page),
    ],
)
def test_small_batch_writes_output_and_state_incrementally(
    frame, warehouse, tmp_path, job_type, make_row
):
    job = job_type(warehouse)
    input_dir = str(tmp_path / "inbox")

    def process_batch(keys, day):
        """Process one row per key and return the cumulative rows and state bytes written."""
        df = frame((make_row(key, day) for key in keys), job.source.schema)
        df.write.save(input_dir, job.source.landing_format, "append")
        job.run(job.watch(input_dir, state_partitions=2))
        changelogs = Path(job.folder.path).rglob("*.changelog")
        row_counts = (
            pq.read_metadata(path).num_rows for path in list_data_files(job.folder.path)
        )
        return sum(row_counts), sum(path.stat().st_size for path in changelogs)

    rows_before, state_bytes_before = process_batch(range(10_000), MONDAY)
    rows_after, state_bytes_after = process_batch(range(10), TUESDAY)
    assert 0 < rows_after - rows_before <= 10
    assert 0 < state_bytes_after - state_bytes_before < state_bytes_before / 10


def test_stream_uses_isolated_session_config(spark, warehouse, tmp_path, setting):
    setting("spark.sql.shuffle.partitions", 77)
    stream_conf = ApiErrorWindows(warehouse).watch(str(tmp_path)).sparkSession.conf
    assert [
        conf.get("spark.sql.shuffle.partitions") for conf in (stream_conf, spark.conf)
    ] == ["8", "77"]
    assert stream_conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )


def test_late_requests_are_counted_in_their_event_time_window(feed):
    def make_request(status, finished_at):
        return (1, 1, MONDAY, 1, EARLY, finished_at, status, None, None)

    first_batch = [make_request(200, LATE), make_request(429, EARLY)]
    second_batch = [make_request(None, EARLY)]
    assert collect_sorted_rows(
        feed(ApiErrorWindows, first_batch, second_batch).result()
    ) == [
        (EARLY.replace(second=0), 2, 1, 1, 1, 0.5),
        (LATE, 1, 0, 0, 0, 0.0),
    ]


def test_stale_and_unparseable_pages_do_not_overwrite_price(feed):
    def make_download(html, fetched_at):
        return (1, MONDAY, "https://loja.example/", fetched_at, 200, html)

    cards_html = PAGES[4]
    first_batch = [
        make_download(cards_html, LATE),
        make_download(cards_html.replace(">3<", ">8<"), LATE),
    ]
    second_batch = [
        make_download(cards_html.replace(">3<", ">1<"), EARLY),
        make_download("<p><b>2</b></p>", LATE),
    ]
    assert collect_sorted_rows(
        feed(LatestCompetitorPrice, first_batch, second_batch).result()
    ) == [(" Pá & cia ", "Loja", 3.0, LATE)]


def test_streamed_history_matches_backfill(feed, odd_dir):
    rows = generate_edge_case_tables()[CUSTOMERS]
    first_batch, second_batch = (
        [row for row in rows if (row[-1].day > 4) == after_cutoff]
        for after_cutoff in (False, True)
    )
    history_df = feed(CustomerHistory, first_batch, second_batch).result()
    assert_matches_sql(history_df, odd_dir, load_statement("customer_history_backfill"))
