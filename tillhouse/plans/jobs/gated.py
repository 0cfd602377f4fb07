"""A quality-gated build that skips everything downstream of a model that fails a blocking check."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.checks import TableChecks
from tillhouse.plans.models import marts, staging
from tillhouse.plans.models.customer_history import build_customer_history
from tillhouse.plans.models.declared_checks import (
    CUSTOMER_ID_BRIDGE,
    DAILY_REVENUE_MART,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FCT_API_ORDERS,
    FCT_ORDER_LINES,
    HISTORY_BACKFILL,
    PUBLISHED_CHECKS,
    STG_API_ORDERS,
    STG_COMPETITOR_PRICES,
    STG_CUSTOMERS,
    STG_ORDER_LINES,
    STG_PRODUCTS,
)
from tillhouse.plans.publishing import publish_tables, record_checks
from tillhouse.runtime import run_concurrently, create_small_dataframe
from tillhouse.schemas import (
    API_ORDERS,
    CUSTOMERS,
    ORDER_LINES,
    PRODUCTS,
    QUOTES,
    RAW_TABLES,
    InputTable,
)
from tillhouse.sources.loads import Loads, read_loads
from tillhouse.sources.warehouse import Warehouse


class Model(NamedTuple):
    """A model definition. ``build`` receives raw inputs as ``Loads`` and models as DataFrames."""

    checks: TableChecks
    inputs: tuple[InputTable | TableChecks, ...]
    build: Callable[..., DataFrame]


# Models depend only on earlier layers, so the models within a layer are built concurrently.
LAYERS = (
    (
        Model(
            STG_CUSTOMERS, (CUSTOMERS,), lambda loads: staging.people(loads.newest())
        ),
        Model(
            CUSTOMER_ID_BRIDGE,
            (CUSTOMERS,),
            lambda loads: staging.id_bridge(loads.newest()),
        ),
        Model(
            STG_PRODUCTS,
            (PRODUCTS,),
            lambda loads: staging.parse_columns(loads.newest(), PRODUCTS),
        ),
        Model(
            STG_COMPETITOR_PRICES,
            (QUOTES,),
            lambda loads: staging.stage_quotes(loads.rows),
        ),
        Model(
            STG_API_ORDERS,
            (API_ORDERS,),
            lambda loads: staging.staged_orders(loads.newest()),
        ),
    ),
    (
        Model(
            STG_ORDER_LINES,
            (ORDER_LINES, CUSTOMER_ID_BRIDGE, STG_PRODUCTS),
            lambda loads, *master_dfs: staging.stage_order_lines(
                loads.newest(), *master_dfs
            ),
        ),
        Model(
            HISTORY_BACKFILL,
            (CUSTOMERS, STG_CUSTOMERS),
            lambda loads, _: build_customer_history(loads.rows),
        ),
        Model(DIM_PRODUCT, (STG_PRODUCTS,), marts.product_dimension),
    ),
    (
        Model(DIM_CUSTOMER, (HISTORY_BACKFILL,), marts.customer_dimension),
        Model(FCT_ORDER_LINES, (STG_ORDER_LINES,), marts.order_line_fact),
        Model(
            FCT_API_ORDERS,
            (STG_API_ORDERS, CUSTOMER_ID_BRIDGE, DIM_PRODUCT),
            marts.api_order_fact,
        ),
    ),
    (
        Model(
            DAILY_REVENUE_MART, (FCT_API_ORDERS, FCT_ORDER_LINES), marts.mart_from_facts
        ),
    ),
)
# Registered as temp views named <model>_<yyyymmdd>. All other models are written as tables.
VIEWS = (STG_CUSTOMERS, CUSTOMER_ID_BRIDGE, STG_PRODUCTS, STG_COMPETITOR_PRICES)

_OUTCOME_SCHEMA = "run_date date, model string, outcome string, row_count bigint"


def build_gated(
    warehouse: Warehouse, raw: Mapping[InputTable, Loads], day: date
) -> list[tuple]:
    """Build every model from the loads up to ``day``; return (day, model, outcome, row_count)."""
    available_inputs = {table: loads.until(day) for table, loads in raw.items()}

    def build_model(model: Model) -> tuple:
        name = model.checks.model
        if not all(source in available_inputs for source in model.inputs):
            return day, name, "skipped", None
        df = model.build(*(available_inputs[source] for source in model.inputs))
        if model.checks in VIEWS:
            df.createOrReplaceTempView(f"{name}_{day:%Y%m%d}")
        else:
            df = warehouse.model(name).write(df, day)
        check_results = record_checks(warehouse, model.checks, {day: df})
        row_count = check_results[0].row_count if check_results else df.count()
        if any(result.blocks for result in check_results):
            return day, name, "failed", row_count
        available_inputs[model.checks] = df
        return day, name, "ok", row_count

    outcomes = []
    for layer in LAYERS:
        outcomes += run_concurrently(
            warehouse.spark, [partial(build_model, model) for model in layer]
        )
    return outcomes


def gated_model_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Run a gated build; return each model's outcome (``ok``, ``failed``, ``skipped``) and row count.

    Builds from scratch for ``run_date``, or for each date with an order-line load. Warnings do not
    block. Mart-layer tables that are ``ok`` in the last build are published.
    """
    raw = dict(zip(RAW_TABLES, read_loads(spark, data_dir, *RAW_TABLES)))
    warehouse = Warehouse(spark, warehouse_dir)
    dates = [run_date] if run_date else raw[ORDER_LINES].dates
    builds = run_concurrently(
        spark, [partial(build_gated, warehouse, raw, day) for day in dates]
    )
    outcomes = [row for build in builds for row in build]
    passed_models = {
        model
        for day, model, outcome, _ in outcomes
        if (day, outcome) == (dates[-1], "ok")
    }
    models_to_publish = passed_models.intersection(
        checks.model for checks in PUBLISHED_CHECKS
    )
    publish_tables(
        warehouse,
        {name: warehouse.model(name).read(dates[-1]) for name in models_to_publish},
    )
    return create_small_dataframe(spark, outcomes, _OUTCOME_SCHEMA)
