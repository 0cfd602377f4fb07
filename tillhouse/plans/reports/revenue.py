"""Revenue reports by product, customer and time. Orphan sales are labelled so totals reconcile.

Sales are aggregated per customer or product before joining master data, so a skewed key
contributes only one row to the join.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import total_or_zero, ratio
from tillhouse.functions.text import UNKNOWN, fill_null_label
from tillhouse.functions.times import epoch_micros, truncate_to_month
from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.periods import flatten_periods, lookup_as_of, with_period
from tillhouse.plans.models.customer_history import build_customer_history
from tillhouse.plans.models.marts import customer_dimension
from tillhouse.plans.models.sales import channel_sales, revenue
from tillhouse.plans.models.staging import typed_columns, with_customer_cpf
from tillhouse.runtime import create_small_dataframe, union_by_name
from tillhouse.schemas import (
    API_ORDERS,
    CUSTOMERS,
    ORDER_LINES,
    PRODUCTS,
    STORED_HISTORY,
)
from tillhouse.sources.loads import read_latest_loads, read_loads, read_table

TOP_PRODUCTS = 10


def revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate row count, units and revenue by channel, sale month and product category."""
    lines, orders, products = read_latest_loads(
        spark, data_dir, ORDER_LINES, API_ORDERS, PRODUCTS
    )
    return (
        channel_sales(lines, orders)
        .groupBy(
            "channel",
            truncate_to_month(F.col("data")).alias("month_start"),
            "produto_id",
        )
        .agg(*_revenue_aggregates(), F.sum("quantidade").alias("units"))
        .join(_categories(products), "produto_id", "left")
        .groupBy(
            "channel",
            "month_start",
            fill_null_label(F.col("categoria"), UNKNOWN).alias("categoria"),
        )
        .agg(*_rollup_aggregates(), F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
        .select("channel", "month_start", "categoria", "row_count", "units", "receita")
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return each category's top products by order-line revenue, with their revenue share."""
    lines, products = read_latest_loads(spark, data_dir, ORDER_LINES, PRODUCTS)
    product_revenue = lines.groupBy("produto_id").agg(
        total_or_zero(revenue()).alias("receita")
    )
    product_revenue = product_revenue.join(_categories(products), "produto_id")
    top_products = top_n_per_key(
        product_revenue,
        ["categoria"],
        [F.desc("receita"), "produto_id"],
        top_n,
        "ranking",
    )
    category_totals = product_revenue.groupBy("categoria").agg(
        F.sum("receita").alias("total")
    )
    share = ratio(F.col("receita"), F.col("total")).alias("revenue_share")
    return top_products.join(category_totals, "categoria").select(
        "categoria", "ranking", "produto_id", "receita", share
    )


def revenue_by_state_and_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order-line revenue and buyers by current state and segment, with subtotals."""
    lines, customers = read_loads(spark, data_dir, ORDER_LINES, CUSTOMERS)
    dim_customer = customer_dimension(build_customer_history(customers.rows))
    revenue_by_id = with_customer_cpf(
        lines.newest().groupBy("cliente_id").agg(*_revenue_aggregates()),
        customers.newest(),
    )
    revenue_by_cpf = (
        revenue_by_id.groupBy(F.col("cliente_cpf").alias("cpf"))
        .agg(*_rollup_aggregates())
        .join(dim_customer, "cpf", "left")
        .withColumns(
            {
                name: fill_null_label(F.col(name), UNKNOWN)
                for name in ("estado", "segmento")
            }
        )
    )
    # Each CPF has one state and segment, so buyer subtotals are additive without a distinct count.
    grain = F.lit(["state_segment", "state", "segment", "total"])[
        F.grouping_id().cast("int")
    ]
    cube = revenue_by_cpf.cube("estado", "segmento").agg(
        grain.alias("grain"), *_rollup_aggregates(), F.count("cpf").alias("buyers")
    )
    default_total = create_small_dataframe(
        spark, [("total", 0)], "grain string, buyers bigint"
    )
    return (
        union_by_name([cube, default_total])
        .groupBy("grain", "estado", "segmento")
        .agg(*_rollup_aggregates(), F.sum("buyers").alias("buyers"))
        .select("grain", "estado", "segmento", "row_count", "buyers", "receita")
    )


def revenue_by_segment_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly order-line revenue by the buyer's segment as of the time of sale.

    Overlapping stored versions are resolved by latest ``valid_from``, then by segment ascending.
    """
    lines, customers = read_latest_loads(spark, data_dir, ORDER_LINES, CUSTOMERS)
    valid_from_micros = epoch_micros(F.col("valid_from"))
    versions = with_period(
        read_table(spark, data_dir, STORED_HISTORY),
        valid_from_micros,
        epoch_micros(F.col("valid_to")),
    ).withColumns(
        {
            "cliente_cpf": F.col("cpf"),
            "version": F.struct(
                -valid_from_micros, F.col("segmento").isNull(), "segmento"
            ),
        }
    )
    timeline = flatten_periods(versions, "cliente_cpf", "version")
    sold_at = typed_columns(ORDER_LINES)["data_item"]
    sales = with_customer_cpf(lines.withColumn("sold", sold_at), customers)
    segment = F.when(F.isnull("version"), UNKNOWN).otherwise(
        fill_null_label(F.col("version.segmento"))
    )
    return (
        lookup_as_of(sales, timeline, "cliente_cpf", epoch_micros(F.col("sold")))
        .groupBy(
            truncate_to_month(F.col("sold")).alias("month_start"),
            segment.alias("segmento"),
        )
        .agg(
            F.count("sold").alias("row_count"),
            total_or_zero(revenue()).alias("receita"),
        )
        .filter("row_count > 0")
    )


def revenue_trend_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per channel, with 7-day, month-to-date and week-ago values."""
    lines, orders = read_latest_loads(spark, data_dir, ORDER_LINES, API_ORDERS)
    # Aggregate by channel and day first, so window partitions hold at most one row per day.
    daily_revenue = (
        channel_sales(lines, orders)
        .groupBy("channel", F.col("data").alias("sale_day"))
        .agg(revenue().alias("sold"), F.count("data").alias("dated_rows"))
        .filter("dated_rows > 0")
    )
    next_sale_date = F.lead("sale_day").over(
        Window.partitionBy("channel").orderBy("sale_day")
    )
    gap_filled = (
        daily_revenue.withColumn(
            "idle", F.coalesce(F.datediff(next_sale_date, "sale_day") - 1, F.lit(0))
        )
        .withColumn("later", F.explode(F.sequence(F.lit(0), "idle")))
        .select(
            "channel",
            F.date_add("sale_day", "later").alias("data"),
            total_or_zero(F.when(F.col("later") == 0, F.col("sold"))).alias("receita"),
        )
    )
    channel_window = Window.partitionBy("channel").orderBy("data")
    month_window = Window.partitionBy(
        "channel", truncate_to_month(F.col("data"))
    ).orderBy("data")
    return gap_filled.withColumns(
        {
            "receita_7d": F.sum("receita").over(channel_window.rowsBetween(-6, 0)),
            "receita_mtd": F.sum("receita").over(month_window),
            "receita_week_before": F.lag("receita", 7).over(channel_window),
        }
    )


def _categories(products: DataFrame) -> DataFrame:
    """Return one category per product id, since the catalog may contain duplicate ids."""
    return products.groupBy("produto_id").agg(
        fill_null_label(F.min("categoria")).alias("categoria")
    )


def _revenue_aggregates() -> list[Column]:
    return [F.count("*").alias("row_count"), revenue().alias("receita")]


def _rollup_aggregates() -> list[Column]:
    row_count = F.coalesce(F.sum("row_count"), F.lit(0))
    return [
        row_count.alias("row_count"),
        total_or_zero(F.sum("receita")).alias("receita"),
    ]
