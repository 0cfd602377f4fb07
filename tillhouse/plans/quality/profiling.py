"""Data profiling of the latest source loads, before any cleaning."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import profiles
from tillhouse.plans.models.staging import typed_columns
from tillhouse.runtime import with_literal_columns, union_by_name
from tillhouse.schemas import (
    API_ORDERS,
    CUSTOMERS,
    ORDER_LINES,
    PRODUCTS,
    SALES_TABLES,
    InputTable,
)
from tillhouse.sources.loads import read_latest_loads

CANDIDATE_KEYS = {
    CUSTOMERS: [["cliente_id"], ["cpf"], ["email"], ["nome", "cpf"]],
    PRODUCTS: [["produto_id"], ["nome_produto"]],
    ORDER_LINES: [["item_id"], ["pedido_id"], ["pedido_id", "produto_id"]],
    API_ORDERS: [["pedido_id"]],
}
FORMATTED_TEXT_COLUMNS = {
    CUSTOMERS: ["cpf", "data_cadastro"],
    PRODUCTS: ["preco_tabela"],
    ORDER_LINES: ["data_item"],
    API_ORDERS: ["data_pedido", "updated_at"],
}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: row, null and distinct counts, min, max and suspect values."""
    return _profile_each_table(
        spark, data_dir, lambda _, df: profiles.profile_columns(df)
    )


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the uniqueness of each candidate key, since the sources declare no keys."""
    return _profile_each_table(
        spark,
        data_dir,
        lambda table, df: profiles.profile_keys(df, CANDIDATE_KEYS[table]),
    )


def text_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all formats, including rare ones, of the dates, prices and tax ids stored as strings."""
    return _profile_each_table(
        spark,
        data_dir,
        lambda table, df: profiles.profile_formats(df, FORMATTED_TEXT_COLUMNS[table]),
    )


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the lenient casts in staging silently convert to null."""
    return _profile_each_table(
        spark,
        data_dir,
        lambda table, df: profiles.profile_casts(df, typed_columns(table)),
    )


def orphan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile orphan foreign keys in both sales sources, comparing id ranges with master data."""
    customers, products, lines, orders = read_latest_loads(
        spark, data_dir, *SALES_TABLES
    )
    masters = {"cliente_id": customers, "produto_id": products}
    return union_by_name(
        with_literal_columns(
            profiles.profile_orphans(sales, masters), tabela=table.name
        )
        for table, sales in ((ORDER_LINES, lines), (API_ORDERS, orders))
    )


def order_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether order ids found in both sales sources are true matches or collisions.

    For true matches, nearly all shared ids would also share a customer. The sources are unioned
    and aggregated level by level, which avoids a many-to-many join on large orders.
    """
    lines, orders = read_latest_loads(spark, data_dir, ORDER_LINES, API_ORDERS)
    id_columns = ("pedido_id", "cliente_id", "produto_id")
    sales = orders.select(*id_columns, F.lit(True).alias("api")).union(
        lines.select(*id_columns, F.lit(False))
    )
    source_flags = F.bool_or("in_api").alias("in_api"), F.bool_or("in_lines").alias(
        "in_lines"
    )
    in_both = F.col("in_api") & F.col("in_lines")
    has_customer = F.col("cliente_id").isNotNull()
    return (
        sales.filter(F.col("pedido_id").isNotNull())
        .groupBy(*id_columns)
        .agg(
            F.bool_or("api").alias("in_api"), F.bool_or(~F.col("api")).alias("in_lines")
        )
        .groupBy("pedido_id", "cliente_id")
        .agg(
            *source_flags,
            F.bool_or(in_both & F.col("produto_id").isNotNull()).alias("product"),
        )
        .groupBy("pedido_id")
        .agg(
            *source_flags,
            F.bool_or(has_customer & in_both).alias("customer"),
            F.bool_or(has_customer & F.col("product")).alias("product"),
        )
        .agg(
            F.count_if(~F.col("in_lines")).alias("api_only"),
            F.count_if(~F.col("in_api")).alias("lines_only"),
            F.count_if(in_both).alias("in_both"),
            F.count_if("customer").alias("same_customer"),
            F.count_if("product").alias("same_customer_and_product"),
        )
    )


def _profile_each_table(
    spark: SparkSession,
    data_dir: str,
    profile_fn: Callable[[InputTable, DataFrame], DataFrame],
) -> DataFrame:
    loads = zip(SALES_TABLES, read_latest_loads(spark, data_dir, *SALES_TABLES))
    return union_by_name(
        with_literal_columns(profile_fn(table, df), tabela=table.name)
        for table, df in loads
    )
