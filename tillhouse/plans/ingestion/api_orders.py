"""Ingest orders from the sales API request log and report on pull quality."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.json_values import json_kind
from tillhouse.operators.checks import WARN
from tillhouse.plans.ingestion.raw_layer import LoadCheck, land_and_load
from tillhouse.runtime import (
    run_concurrently,
    materialize,
    create_small_dataframe,
    repartition_small_scan,
    union_by_name,
)
from tillhouse.schemas import API_ORDERS, API_REQUESTS
from tillhouse.sources import sales_api
from tillhouse.sources.http import RetryPolicy
from tillhouse.sources.loads import exclude_dates_in, read_loads, read_table
from tillhouse.sources.sales_api import PAGE_KEY, PULL_KEY
from tillhouse.sources.warehouse import Warehouse

# Request IDs are only unique within a day.
_REQUEST_KEY = ("dt", "request_id")
_CHECKS = (
    LoadCheck("check_aborted_pulls", lambda metrics: metrics.aborted_pulls),
    LoadCheck("check_lost_pages", lambda metrics: metrics.lost_pages, WARN),
)


def load_api_orders(
    warehouse: Warehouse,
    requests: DataFrame,
    dates: Sequence[date],
    default_orders: DataFrame | None = None,
    policy: RetryPolicy = sales_api.RETRY_POLICY,
) -> DataFrame:
    """Load orders from ``requests``, the request log for ``dates``, and return the load metrics.

    Aborted pulls are excluded entirely, while an isolated page failure drops only that page. Both
    are quarantined. Dates with no orders use the rows from ``default_orders``, if provided.
    """
    parsed_requests, orders = sales_api.read_pages(repartition_small_scan(requests))
    outcomes = materialize(sales_api.resolve_page_outcomes(parsed_requests, policy))
    aborted_pulls = materialize(
        sales_api.evaluate_circuit_breaker(outcomes).filter("aborted")
    )
    pages = outcomes.join(
        aborted_pulls.select(*PULL_KEY, "aborted"), list(PULL_KEY), "left"
    ).fillna(False)
    is_loadable = F.expr("ok AND NOT aborted AND orders > 0")
    is_failed = F.expr("NOT (ok OR aborted)")
    loadable_pages = materialize(
        pages.filter(is_loadable).select(*_REQUEST_KEY, F.col("orders").alias("rows"))
    )
    orders = orders.join(loadable_pages, list(_REQUEST_KEY), "left_semi")
    date_spine = create_small_dataframe(
        warehouse.spark, [(day, 0) for day in dates], "dt date, rows int"
    )
    report_inputs = [
        date_spine,
        pages,
        loadable_pages,
        aborted_pulls.select("dt", F.lit(True).alias("is_aborted_pull")),
    ]
    if default_orders is not None:
        substitute_orders = exclude_dates_in(default_orders, loadable_pages)
        orders = union_by_name([orders, substitute_orders])
        report_inputs.append(substitute_orders.select("dt", F.lit(1).alias("rows")))

    report = (
        union_by_name(report_inputs)
        .groupBy("dt")
        .agg(
            F.sum("rows").alias("reported_rows"),
            F.count("is_aborted_pull").alias("aborted_pulls"),
            F.count_if(is_failed).alias("lost_pages"),
            *sales_api.fetch_stats(),
        )
    )
    load_orders = partial(
        land_and_load, warehouse, API_ORDERS, report=report, checks=_CHECKS
    )
    metrics, *_ = run_concurrently(
        warehouse.spark,
        [
            partial(load_orders, orders, dates),
            partial(
                warehouse.quarantine("aborted_pulls").replace, aborted_pulls, dates
            ),
            partial(
                warehouse.quarantine("lost_pages").replace,
                pages.filter(is_failed),
                dates,
            ),
        ],
    )
    return metrics


def ingest_api_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest the pulls for ``run_date`` (default: all dates) and return the raw order table."""
    (requests,) = read_loads(spark, data_dir, API_REQUESTS)
    warehouse = Warehouse(spark, warehouse_dir)
    dates = [run_date] if run_date else requests.run_dates
    load_api_orders(warehouse, requests.among(dates), dates)
    return warehouse.raw(API_ORDERS).read()


def api_page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and final request for each page of each pull under the retry policy."""
    detail_columns = (
        "request_id",
        "http_status",
        "finished_at",
        "attempts",
        "retryable_errors",
        "ok",
    )
    outcomes = sales_api.page_outcomes(read_table(spark, data_dir, API_REQUESTS))
    return outcomes.select(*PAGE_KEY, *detail_columns)


def api_page_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every well-formed API response into order rows with numeric prices."""
    return sales_api.flatten_orders(
        repartition_small_scan(read_table(spark, data_dir, API_REQUESTS))
    ).drop("dt")


def api_fetch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's attempts, retryable errors, error rate and seconds spent rate-limited."""
    outcomes = sales_api.page_outcomes(read_table(spark, data_dir, API_REQUESTS))
    return outcomes.groupBy(*PULL_KEY).agg(*sales_api.fetch_stats())


def api_circuit_breaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each pull as aborted if its first page or three consecutive pages failed."""
    outcomes = sales_api.page_outcomes(read_table(spark, data_dir, API_REQUESTS))
    return sales_api.evaluate_circuit_breaker(
        materialize(outcomes.select(*PAGE_KEY, "finished_at", "ok"))
    )


def api_pull_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect partial pulls by comparing received pages and records with the totals on page 1."""
    requests = read_table(spark, data_dir, API_REQUESTS)
    pages = materialize(sales_api.page_outcomes(requests).filter("ok"))
    expected_totals = pages.filter("page = 1").select(
        *PULL_KEY, "total_pages", "total_records"
    )
    received_totals = (
        pages.select(*PAGE_KEY, "orders")
        .join(expected_totals, list(PULL_KEY))
        .groupBy(*expected_totals.columns)
        .agg(
            F.count_if(F.expr("page BETWEEN 1 AND total_pages")).alias(
                "expected_pages"
            ),
            F.sum("orders").alias("received_records"),
        )
    )
    distinct_counts = (
        sales_api.flatten_orders(requests)
        .select(*_REQUEST_KEY, "pedido_id")
        .join(pages, list(_REQUEST_KEY))
        .groupBy(*PULL_KEY)
        .agg(F.count_distinct("pedido_id").alias("distinct_orders"))
    )
    missing_pages = F.when(F.col("total_pages") < 0, 0).otherwise(
        F.expr("total_pages - expected_pages")
    )
    is_complete = (missing_pages == 0) & (
        F.col("received_records") == F.col("total_records")
    )
    return received_totals.join(distinct_counts, list(PULL_KEY), "left").select(
        *expected_totals.columns,
        missing_pages.alias("missing_pages"),
        "received_records",
        F.coalesce("distinct_orders", F.lit(0)).alias("distinct_orders"),
        is_complete.eqNullSafe(True).alias("is_complete"),
    )


def api_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count and share of API orders by field name and JSON type."""
    requests = repartition_small_scan(read_table(spark, data_dir, API_REQUESTS))
    fields = sales_api.explode_orders(requests, "map<string, variant>", "dt").select(
        "dt", F.posexplode_outer("order").alias("place", "member_name", "value")
    )
    # Count each order once (position 0, or null if it has no fields) to also get the daily total.
    type_counts = fields.groupBy(
        "dt", "member_name", json_kind(F.col("value")).alias("json_kind")
    ).agg(
        F.count("*").alias("order_count"),
        F.count_if(F.expr("place IS NULL OR place = 0")).alias("firsts"),
    )
    share = F.col("order_count") / F.sum("firsts").over(Window.partitionBy("dt"))
    return (
        type_counts.withColumn("share", share)
        .filter("member_name IS NOT NULL")
        .drop("firsts")
    )
