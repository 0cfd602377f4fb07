"""The mart layer: two dimensions, two facts and the daily revenue table, each fully refreshed.

``within`` lists additional grouping columns that separate builds in the inputs, so that one job
can build the tables for multiple run dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import line_revenue, total_or_zero
from tillhouse.functions.numbers import percent
from tillhouse.functions.text import fill_null_label, status_label
from tillhouse.functions.times import truncate_to_day
from tillhouse.operators.history import open_versions
from tillhouse.operators.skew import skew_join
from tillhouse.plans.models import declared_checks
from tillhouse.plans.models.customer_history import build_customer_history
from tillhouse.plans.models.sales import channel_sales, revenue
from tillhouse.plans.models.staging import (
    stage_order_lines,
    parse_columns,
    with_validity_flags,
)
from tillhouse.plans.publishing import publish
from tillhouse.schemas import API_ORDERS, CUSTOMERS, ORDER_LINES, PRODUCTS, SALES_TABLES
from tillhouse.sources.loads import latest_date, read_latest_loads, read_loads
from tillhouse.sources.warehouse import Warehouse

_FLAGS = ("fk_cliente_valido", "fk_produto_valido", "quantidade_valida")
# Additive measures per channel and day, which can be aggregated in any number of stages.
_MEASURE_COLUMNS = ("sales", "receita", "known_customers", "known_products")


def customer_dimension(history: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each customer's current version, labelling nulls in the columns reports group by."""
    filled_columns = {
        name: fill_null_label(F.col(name)) for name in ("estado", "segmento")
    }
    attributes = (
        "cliente_id",
        "nome",
        "email",
        "cidade",
        "estado",
        "data_cadastro",
        "segmento",
    )
    return (
        open_versions(history)
        .withColumns(filled_columns)
        .select(*within, "cpf", *attributes)
    )


def product_dimension(staged_products: DataFrame) -> DataFrame:
    """Return staged products with labels for null categories and for the active flag."""
    return staged_products.withColumns(
        {
            "categoria": fill_null_label(F.col("categoria")),
            "status_ativo": status_label(F.col("ativo")),
        }
    )


def order_line_fact(staged_lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add revenue to staged order lines, preserving their validity flags from staging."""
    attributes = ("pedido_id", "cliente_cpf", "produto_id", "data_item")
    return _build_fact(staged_lines, *within, "item_id", *attributes)


def api_order_fact(
    staged_orders: DataFrame,
    bridge: DataFrame,
    products: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add revenue to staged API orders and recompute all validity flags from the master data."""
    flagged = with_validity_flags(staged_orders, bridge, products, within)
    attributes = ("data_pedido", "updated_at", "status")
    return _build_fact(
        flagged, *within, "pedido_id", "cliente_cpf", "produto_id", *attributes
    )


def line_totals(line_fact: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate the order-line fact to daily totals, the only grain the mart needs."""
    sums = (F.sum(name).alias(name) for name in _MEASURE_COLUMNS)
    measures = _select_sale_measures(line_fact, "itens", "data_item", within)
    return measures.groupBy(*within, "channel", "data").agg(*sums)


def mart_from_totals(
    api_fact: DataFrame, totals: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Build the daily revenue mart from the API order fact and the output of ``line_totals``."""
    api_measures = _select_sale_measures(api_fact, "api", "data_pedido", within)
    return _aggregate_daily_by_channel(totals.unionByName(api_measures), within)


def mart_from_facts(api_fact: DataFrame, line_fact: DataFrame) -> DataFrame:
    """Build the daily revenue mart from the two stored fact tables."""
    return mart_from_totals(api_fact, line_totals(line_fact))


def build_mart_from_loads(
    customers: DataFrame, products: DataFrame, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build the daily revenue mart from one raw load of each table, bypassing the fact tables.

    A single scan pre-aggregates sales by day and customer, and by day and product. Only those
    aggregates are shuffled and joined, so the walk-in customer's hot key has one row per day.
    """
    customer_key, product_key = (
        F.struct(
            F.lit(key == "cliente_id").alias("is_customer"), F.col(key).alias("id")
        )
        for key in ("cliente_id", "produto_id")
    )
    is_customer = F.col("is_customer")
    sale_count = F.col("sales")
    totals_by_key = (
        channel_sales(lines, orders)
        .select("*", F.inline(F.array(customer_key, product_key)))
        .withColumn("valor_unitario", F.when(is_customer, F.col("valor_unitario")))
        .groupBy("channel", "data", "is_customer", "id")
        .agg(F.count("*").alias("sales"), revenue().alias("receita"))
    )
    master_keys = customers.select(customer_key.alias("key")).union(
        products.select(product_key)
    )
    known_keys = (
        master_keys.select("key.*").distinct().withColumn("is_known", F.lit(True))
    )
    valid_count = F.when(F.col("is_known"), sale_count).otherwise(0)
    measures = skew_join(
        totals_by_key, known_keys, ["is_customer", "id"], "left"
    ).withColumns(
        {
            "sales": F.when(is_customer, sale_count),
            "known_customers": F.when(is_customer, valid_count),
            "known_products": F.when(~is_customer, valid_count),
        }
    )
    return _aggregate_daily_by_channel(measures)


def headline(mart: DataFrame) -> DataFrame:
    """Summarize a mart in one row: row count, revenue per channel and date range."""
    return mart.agg(
        F.count("*").alias("linhas"),
        total_or_zero(F.sum("receita_api")).alias("receita_api_total"),
        total_or_zero(F.sum("receita_itens_pedido")).alias(
            "receita_itens_pedido_total"
        ),
        F.min("data").alias("data_min"),
        F.max("data").alias("data_max"),
    )


def _build_fact(flagged: DataFrame, *leading_columns: str) -> DataFrame:
    revenue_column = line_revenue(F.col("quantidade"), F.col("valor_unitario")).alias(
        "receita"
    )
    return flagged.select(
        *leading_columns, "quantidade", "valor_unitario", revenue_column, *_FLAGS
    )


def _select_sale_measures(
    fact: DataFrame, channel: str, time_column: str, within: Sequence[str]
) -> DataFrame:
    """Select the channel, date and additive measures for each sale in a fact table."""
    return fact.select(
        *within,
        F.lit(channel).alias("channel"),
        truncate_to_day(F.col(time_column)).alias("data"),
        F.lit(1).alias("sales"),
        "receita",
        F.col("fk_cliente_valido").cast("int").alias("known_customers"),
        F.col("fk_produto_valido").cast("int").alias("known_products"),
    )


def _aggregate_daily_by_channel(
    measures: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate each channel's measures into one row per day. Null dates get a row per channel."""

    def build_channel_aggs(
        channel: str, count_alias: str, revenue_alias: str
    ) -> list[Column]:
        sale_count, total_revenue, valid_customer_count, valid_product_count = (
            F.sum(F.when(F.col("channel") == channel, F.col(name)))
            for name in _MEASURE_COLUMNS
        )
        return [
            sale_count.alias(count_alias),
            total_revenue.alias(revenue_alias),
            percent(valid_customer_count, sale_count).alias(
                f"pct_fk_cliente_valida_{channel}"
            ),
            percent(valid_product_count, sale_count).alias(
                f"pct_fk_produto_valida_{channel}"
            ),
        ]

    null_date_key = F.when(F.isnull("data"), F.col("channel") == "api").alias("undated")
    api_aggs = build_channel_aggs("api", "pedidos_api_count", "receita_api")
    line_aggs = build_channel_aggs(
        "itens", "itens_pedido_count", "receita_itens_pedido"
    )
    return (
        measures.groupBy(*within, "data", null_date_key)
        .agg(*api_aggs, *line_aggs)
        .drop("undated")
    )


def dim_customer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the current version of every customer seen in any load."""
    (customers,) = read_loads(spark, data_dir, CUSTOMERS)
    df = customer_dimension(build_customer_history(customers.rows))
    warehouse = Warehouse(spark, warehouse_dir)
    return publish(warehouse, declared_checks.DIM_CUSTOMER, df, latest_date(customers))


def dim_product(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the latest product catalogue with readable labels."""
    (products,) = read_loads(spark, data_dir, PRODUCTS)
    df = product_dimension(parse_columns(products.newest(), PRODUCTS))
    warehouse = Warehouse(spark, warehouse_dir)
    return publish(warehouse, declared_checks.DIM_PRODUCT, df, latest_date(products))


def fct_order_lines(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish all lines in the latest load with exact revenue, flagging invalid foreign keys."""
    inputs = read_loads(spark, data_dir, ORDER_LINES, CUSTOMERS, PRODUCTS)
    df = order_line_fact(stage_order_lines(*(loads.newest() for loads in inputs)))
    warehouse = Warehouse(spark, warehouse_dir)
    return publish(warehouse, declared_checks.FCT_ORDER_LINES, df, latest_date(*inputs))


def fct_api_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish all orders in the latest API load with UTC times, flagging invalid foreign keys."""
    inputs = read_loads(spark, data_dir, API_ORDERS, CUSTOMERS, PRODUCTS)
    orders, customers, products = (loads.newest() for loads in inputs)
    df = api_order_fact(parse_columns(orders, API_ORDERS), customers, products)
    warehouse = Warehouse(spark, warehouse_dir)
    return publish(warehouse, declared_checks.FCT_API_ORDERS, df, latest_date(*inputs))


def daily_revenue_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the daily sale count, revenue and valid foreign key percentages for both channels.

    All sales are included, even orphan records and cancelled orders. A channel's metrics are null
    on days when it has no sales, and each channel's sales with a null date form a separate row.
    """
    inputs = read_loads(spark, data_dir, *SALES_TABLES)
    df = build_mart_from_loads(*(loads.newest() for loads in inputs))
    warehouse = Warehouse(spark, warehouse_dir)
    return publish(
        warehouse, declared_checks.DAILY_REVENUE_MART, df, latest_date(*inputs)
    )


def mart_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the daily revenue mart in one row: row count, channel revenue and date range."""
    return headline(
        build_mart_from_loads(*read_latest_loads(spark, data_dir, *SALES_TABLES))
    )
