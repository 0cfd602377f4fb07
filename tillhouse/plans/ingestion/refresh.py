"""Load newly fetched data while preserving existing data for sources that failed.

A source is one shop's pull or one URL's page on a given day. Its requests, including response
bodies, are stored in the raw layer and replaced only by a successful fetch. Landing files and raw
rows are derived from that log, and are rewritten only for dates with a successful fetch or no
existing data.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.ingestion.api_orders import load_api_orders
from tillhouse.plans.ingestion.competitor_prices import load_competitor_prices
from tillhouse.runtime import materialize, union_by_name
from tillhouse.schemas import (
    API_ORDERS,
    API_REQUESTS,
    PAGE_DOWNLOADS,
    QUOTES,
    InputTable,
)
from tillhouse.sources import price_pages, sales_api
from tillhouse.sources.http import RetryPolicy
from tillhouse.sources.warehouse import Warehouse

FETCH_OUTCOMES = "fetch_outcomes"
LOADED = "loaded"
ABORTED = "aborted"
UNREACHABLE = "unreachable"
UNREADABLE = "unreadable"

_log = logging.getLogger(__name__)


def refresh_api_orders(
    warehouse: Warehouse,
    requests: DataFrame,
    dates: Sequence[date],
    policy: RetryPolicy = sales_api.RETRY_POLICY,
) -> DataFrame:
    """Ingest the pulls for ``dates``; store and return each pull's ``outcome`` and ``reason``."""
    pull_key = list(sales_api.PULL_KEY)
    pages = materialize(sales_api.page_outcomes(requests, policy))
    first_pages = pages.filter("page = 1").select(*pull_key, "http_status")
    pull_statuses = sales_api.evaluate_circuit_breaker(pages).join(
        first_pages, pull_key, "left"
    )
    reason = F.when(
        ~F.col("first_page_ok"),
        F.format_string("page 1 failed with status %s", "http_status"),
    ).when(F.col("aborted"), f"{sales_api.FAILURES_TO_ABORT} pages failed in a row")
    outcome = F.when(F.col("aborted"), ABORTED).otherwise(LOADED)
    outcomes = materialize(
        pull_statuses.select(
            *pull_key, outcome.alias("outcome"), reason.alias("reason")
        )
    )
    if dates_to_load := _update_log(
        warehouse, API_REQUESTS, API_ORDERS, requests, outcomes, dates
    ):
        load_api_orders(
            warehouse,
            warehouse.raw(API_REQUESTS).read(dates_to_load),
            dates_to_load,
            policy=policy,
        )
    return outcomes


def refresh_competitor_prices(
    warehouse: Warehouse, downloads: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Ingest the pages for ``dates``; store and return each page's ``outcome`` and ``reason``."""
    final_downloads = materialize(price_pages.select_final_downloads(downloads))
    parsed = price_pages.extract_quotes(
        price_pages.daily_pages(downloads, final_downloads)
    )
    first_quotes = parsed.filter("row_pos = 1").select("dt", "url", "row_pos")
    is_failed = ~F.col("ok")
    has_no_quotes = F.isnull("row_pos")
    outcome = (
        F.when(is_failed, UNREACHABLE).when(has_no_quotes, UNREADABLE).otherwise(LOADED)
    )
    reason = F.when(
        is_failed,
        F.format_string("the last attempt failed with status %s", "http_status"),
    ).when(has_no_quotes, "no layout finds a quote")
    outcomes = materialize(
        final_downloads.join(first_quotes, ["dt", "url"], "left").select(
            "dt", "url", outcome.alias("outcome"), reason.alias("reason")
        )
    )
    if dates_to_load := _update_log(
        warehouse, PAGE_DOWNLOADS, QUOTES, downloads, outcomes, dates
    ):
        load_competitor_prices(
            warehouse, warehouse.raw(PAGE_DOWNLOADS).read(dates_to_load), dates_to_load
        )
    return outcomes


def count_failed_fetches(
    warehouse: Warehouse, table: InputTable, dates: Sequence[date]
) -> int:
    """Count a raw table's sources that failed in the most recent fetch for ``dates``."""
    outcomes = warehouse.audit(
        FETCH_OUTCOMES, table.name, "outcome string, dt date"
    ).read(dates)
    return outcomes.filter(F.col("outcome") != LOADED).count()


def _update_log(
    warehouse: Warehouse,
    log_table: InputTable,
    target_table: InputTable,
    fetched_requests: DataFrame,
    outcomes: DataFrame,
    dates: Sequence[date],
) -> list[date]:
    """Record fetch outcomes, upsert requests into the log by source, and return the dates to load.

    A failed source that is not yet in the log is still inserted, for auditing.
    """
    warehouse.audit(FETCH_OUTCOMES, target_table.name).replace_compactly(
        outcomes, dates
    )
    source_key = outcomes.drop("outcome", "reason").columns
    example_source = F.min(source_key[-1])
    outcome_counts = (
        outcomes.groupBy("dt", "outcome", "reason")
        .agg(F.count("*"), example_source)
        .collect()
    )
    for summary in outcome_counts:
        if summary.outcome != LOADED:
            _log.error(
                "%s %s: %s, as %s: %d, such as %s",
                summary.dt,
                target_table.name,
                *summary[1:],
            )

    existing_requests = warehouse.raw(log_table).read(dates)
    succeeded = F.col("outcome") == LOADED
    new_failed_sources = outcomes.filter(~succeeded).join(
        existing_requests, source_key, "left_anti"
    )
    upsert_keys = materialize(
        union_by_name([outcomes.filter(succeeded), new_failed_sources]).select(
            *source_key
        )
    )
    if changed_dates := [
        row.dt for row in upsert_keys.select("dt").distinct().collect()
    ]:
        retained_requests = existing_requests.join(upsert_keys, source_key, "left_anti")
        merged_requests = union_by_name(
            [
                fetched_requests.join(upsert_keys, source_key, "left_semi"),
                retained_requests,
            ]
        )
        warehouse.raw(log_table).replace(
            merged_requests.select(*log_table.columns), changed_dates
        )

    refreshed_dates = {
        summary.dt for summary in outcome_counts if summary.outcome == LOADED
    }
    existing_dates = warehouse.raw(target_table).dates()
    return [day for day in dates if day in refreshed_dates or day not in existing_dates]
