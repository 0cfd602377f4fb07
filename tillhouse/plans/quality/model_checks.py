"""Data quality checks on the models, run individually or as a suite."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.checks import TableChecks, CheckResult, find_grain_violations
from tillhouse.operators.history import find_overlapping_versions
from tillhouse.plans.models import declared_checks, marts, staging
from tillhouse.plans.models.customer_history import build_customer_history
from tillhouse.plans.models.declared_checks import ORPHAN_RATE, primary_key_checks
from tillhouse.plans.models.incremental import merged_keys
from tillhouse.plans.publishing import CHECK_RESULTS, record_verdicts
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import (
    API_ORDERS,
    PRODUCTS,
    RAW_TABLES,
    SALES_TABLES,
    STORED_HISTORY,
)
from tillhouse.sources.loads import (
    Loads,
    latest_date,
    read_latest_loads,
    read_loads,
    read_table,
)
from tillhouse.sources.warehouse import Warehouse


def check_mart_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates, including null, with more than one row in the daily revenue mart."""
    mart = marts.build_mart_from_loads(
        *read_latest_loads(spark, data_dir, *SALES_TABLES)
    )
    return find_grain_violations(mart, ["data"]).toDF("data", "linhas")


def check_history_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of a CPF's stored versions where the second starts while the first is valid."""
    overlaps = find_overlapping_versions(
        read_table(spark, data_dir, STORED_HISTORY), "cpf"
    )
    return overlaps.toDF(
        "cpf", "versao_a_inicio", "versao_a_fim", "versao_b_inicio", "versao_b_fim"
    )


def check_open_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return version counts for CPFs without exactly one open version in the stored history.

    A dimension built on that history would drop or duplicate these customers. The overlap check
    misses both cases, unless the open versions start at different times.
    """
    history = read_table(spark, data_dir, STORED_HISTORY).filter(
        F.col("cpf").isNotNull()
    )
    open_count = F.count_if(F.isnull("valid_to")).alias("open_versions")
    version_counts = history.groupBy("cpf").agg(
        F.count("*").alias("versions"), open_count
    )
    return version_counts.filter("open_versions != 1")


def check_suite(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all declared checks, even if some fail, and store one result per check.

    The two merged tables are read from the warehouse if they exist there. No model is written,
    so Spark can prune the columns that the checks do not use.
    """
    inputs = customers, products, lines, orders, quotes = read_loads(
        spark, data_dir, *RAW_TABLES
    )
    latest_masters = customers.newest(), products.newest()
    # The orphan rate uses master data as of the order-line load date, ignoring later loads.
    masters_as_of_load = customers.as_of(latest_date(lines)), products.as_of(
        latest_date(lines)
    )
    parsed_products = staging.parse_columns(products.newest(), PRODUCTS)
    warehouse = Warehouse(spark, warehouse_dir)
    run_date = latest_date(*inputs)

    def get_merged_table(checks: TableChecks, loads: Loads) -> DataFrame:
        table = warehouse.model(checks.model)
        if table.versions():
            return table.read()
        return merged_keys(loads, checks.unique, ignored=["source_page"])

    model_builders = {
        declared_checks.DAILY_REVENUE_MART: lambda: marts.build_mart_from_loads(
            *latest_masters, lines.newest(), orders.newest()
        ),
        primary_key_checks(
            "stg_order_lines_merge", "item_id"
        ): lambda: get_merged_table(declared_checks.STG_ORDER_LINES, lines),
        primary_key_checks(
            "stg_api_orders_merge", "pedido_id"
        ): lambda: get_merged_table(declared_checks.STG_API_ORDERS, orders),
        declared_checks.INHERITED_HISTORY: lambda: read_table(
            spark, data_dir, STORED_HISTORY
        ),
        primary_key_checks("fct_order_lines", "item_id"): lambda: marts.order_line_fact(
            staging.stage_order_lines(lines.newest(), *latest_masters)
        ),
        TableChecks(
            "fct_order_lines", rules=(ORPHAN_RATE,)
        ): lambda: staging.with_validity_flags(lines.newest(), *masters_as_of_load),
        declared_checks.FCT_API_ORDERS: lambda: marts.api_order_fact(
            staging.parse_columns(orders.newest(), API_ORDERS), *latest_masters
        ),
        declared_checks.DIM_CUSTOMER: lambda: marts.customer_dimension(
            build_customer_history(customers.rows)
        ),
        declared_checks.DIM_PRODUCT: lambda: marts.product_dimension(parsed_products),
        declared_checks.STG_CUSTOMERS: lambda: staging.people(customers.newest()),
        declared_checks.STG_PRODUCTS: lambda: parsed_products,
        declared_checks.STG_COMPETITOR_PRICES: lambda: staging.stage_quotes(
            quotes.rows
        ),
    }

    def run_checks(checks: TableChecks) -> list[CheckResult]:
        return checks.run({run_date: model_builders[checks]()})

    model_results = run_concurrently(
        spark, [partial(run_checks, checks) for checks in model_builders]
    )
    record_verdicts(
        warehouse, "suite", [result for results in model_results for result in results]
    )
    stored_results = warehouse.audit(CHECK_RESULTS, "suite").read([run_date])
    return stored_results.select(
        "model", "check_name", "severity", "failures", "passed"
    )
