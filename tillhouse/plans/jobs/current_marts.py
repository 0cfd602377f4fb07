"""Build the five mart-layer tables from raw loads and publish them under stable names."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, total_or_zero
from tillhouse.plans.models import marts
from tillhouse.plans.models.customer_history import build_customer_history
from tillhouse.plans.models.staging import stage_order_lines, parse_columns
from tillhouse.plans.publishing import publish_tables
from tillhouse.runtime import run_concurrently, create_small_dataframe, union_by_name
from tillhouse.schemas import API_ORDERS, PRODUCTS, SALES_TABLES
from tillhouse.sources.loads import Loads, read_loads
from tillhouse.sources.warehouse import Warehouse

SUPERSEDED_BUILDS = 2

_REVENUE_COLUMNS = {
    "dim_customer": (),
    "dim_product": (),
    "fct_order_lines": ("receita",),
    "fct_api_orders": ("receita",),
    "daily_revenue_mart": ("receita_api", "receita_itens_pedido"),
}


def build_marts(
    warehouse: Warehouse,
    run_date: date,
    customers: Loads,
    products: Loads,
    order_lines: Loads,
    orders: Loads,
) -> dict[str, DataFrame]:
    """Build the five tables from loads up to ``run_date`` and write them versioned by that date."""
    master_snapshots = customers.as_of(run_date), products.as_of(run_date)
    models = {
        "dim_customer": marts.customer_dimension(
            build_customer_history(customers.until(run_date).rows)
        ),
        "dim_product": marts.product_dimension(
            parse_columns(products.as_of(run_date), PRODUCTS)
        ),
        "fct_order_lines": marts.order_line_fact(
            stage_order_lines(order_lines.as_of(run_date), *master_snapshots)
        ),
        "fct_api_orders": marts.api_order_fact(
            parse_columns(orders.as_of(run_date), API_ORDERS), *master_snapshots
        ),
    }
    write_tasks = [
        partial(warehouse.model(name).write, df, run_date)
        for name, df in models.items()
    ]
    written_models = dict(zip(models, run_concurrently(warehouse.spark, write_tasks)))
    mart = marts.mart_from_facts(
        written_models["fct_api_orders"], written_models["fct_order_lines"]
    )
    return written_models | {
        "daily_revenue_mart": warehouse.model("daily_revenue_mart").write(
            mart, run_date
        )
    }


def publish_current_marts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
    keep_builds: int | None = SUPERSEDED_BUILDS,
) -> DataFrame:
    """Publish the dimensions, facts and mart under stable names and return their control totals.

    Runs one build for ``run_date``, or by default one per order-line load date, oldest first.
    Nothing is published until all five tables are built, so a failed build does not affect readers.
    Totals are read back from the published tables. At most ``keep_builds`` superseded builds are
    retained, or all if it is None.
    """
    inputs = _, _, order_lines, _ = read_loads(spark, data_dir, *SALES_TABLES)
    warehouse = Warehouse(
        spark, warehouse_dir, None if keep_builds is None else keep_builds + 1
    )
    summary_rows = []
    for day in [run_date] if run_date else order_lines.dates:
        publish_tables(warehouse, build_marts(warehouse, day, *inputs))
        summary_rows += [
            (day, *totals) for totals in published_totals(warehouse).collect()
        ]
    schema = f"run_date date, model string, row_count bigint, receita {TOTAL_TYPE}"
    return create_small_dataframe(spark, summary_rows, schema)


def published_totals(warehouse: Warehouse) -> DataFrame:
    """Return ``control_totals`` for the five published tables, read as plain Parquet directories."""
    return union_by_name(
        control_totals(name, warehouse.current(name).read())
        for name in _REVENUE_COLUMNS
    )


def control_totals(model_name: str, df: DataFrame) -> DataFrame:
    """Return one row with the model name, row count and exact revenue (null if not applicable)."""
    revenue_columns = _REVENUE_COLUMNS.get(model_name)
    amounts = F.array(*revenue_columns or [F.lit(None).cast(TOTAL_TYPE)])
    total_revenue = total_or_zero(F.sum("col")) if revenue_columns else F.sum("col")
    return (
        df.select(F.posexplode(amounts))
        .agg(F.lit(model_name), F.count_if(F.col("pos") == 0), total_revenue)
        .toDF("model", "row_count", "receita")
    )
