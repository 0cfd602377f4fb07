"""Staging: parse raw values, deduplicate customers and validate keys. Nulls are preserved."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import exact_money, parse_list_price
from tillhouse.functions.text import parse_boolean
from tillhouse.functions.times import parse_timestamp, safe_date, safe_datetime
from tillhouse.operators.dedup import (
    deduplicate_by_key,
    completeness_score,
    desc_nulls_last_order,
    asc_nulls_last_order,
)
from tillhouse.operators.lookup import flag_key_exists, resolve_key
from tillhouse.operators.merge import split_by_key_uniqueness
from tillhouse.plans.models import declared_checks
from tillhouse.plans.publishing import record_checks
from tillhouse.runtime import union_by_name
from tillhouse.schemas import (
    API_ORDERS,
    CUSTOMERS,
    ORDER_LINES,
    PRODUCTS,
    QUOTES,
    InputTable,
)
from tillhouse.sources.loads import latest_date, read_latest_loads, read_loads
from tillhouse.sources.price_pages import FALLBACK
from tillhouse.sources.warehouse import Warehouse

# Parsers for the raw columns that need type conversion. Other columns pass through unchanged.
PARSERS = {
    CUSTOMERS: {"data_cadastro": safe_date},
    PRODUCTS: {"preco_tabela": parse_list_price, "ativo": parse_boolean},
    ORDER_LINES: {"data_item": safe_datetime, "valor_unitario": exact_money},
    API_ORDERS: {
        "data_pedido": lambda text: parse_timestamp(text, day_first=True),
        "updated_at": parse_timestamp,
        "valor_unitario": exact_money,
    },
    QUOTES: {"preco": exact_money},
}

REGISTRATION_DETAILS = (
    "nome",
    "email",
    "cidade",
    "estado",
    "data_cadastro",
    "segmento",
)


def typed_columns(table: InputTable) -> dict[str, Column]:
    """Return the parsing expression for each column of a raw table that has a parser."""
    return {name: parse(F.col(name)) for name, parse in PARSERS[table].items()}


def parse_columns(df: DataFrame, table: InputTable) -> DataFrame:
    """Parse a raw table's columns into their target types. Unparseable values become null."""
    return df.withColumns(typed_columns(table))


def registration_order() -> list[Column]:
    """Return the deduplication sort order: most complete first, then latest by raw date string.

    The remaining columns break ties, so that a rerun cannot add a spurious change to the history.
    """
    return [
        completeness_score(REGISTRATION_DETAILS).desc(),
        *desc_nulls_last_order("data_cadastro"),
        *asc_nulls_last_order(
            "cliente_id", "nome", "email", "cidade", "estado", "segmento"
        ),
    ]


def people(customers: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate and parse customers. The key is CPF, as customers re-register under new ids."""
    return parse_columns(
        deduplicate_by_key(customers, ["cpf", *within], registration_order()), CUSTOMERS
    )


def deduplicate_large_customer_loads(
    customers: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like ``people``, but materialize the duplicate CPFs and rank only their rows."""
    unique, duplicates = split_by_key_uniqueness(customers, "cpf", within)
    return union_by_name([parse_columns(unique, CUSTOMERS), people(duplicates, within)])


def id_bridge(customers: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return all distinct (cliente_id, cpf) pairs. Sales also use ids dropped by deduplication."""
    return customers.select("cliente_id", "cpf", *within).distinct()


def with_customer_cpf(
    sales: DataFrame, bridge: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``cliente_cpf`` and ``fk_cliente_valido``, from the bridge or a full customer load."""
    return resolve_key(
        sales, bridge, "cliente_id", "fk_cliente_valido", "cpf", "cliente_cpf", within
    )


def with_validity_flags(
    sales: DataFrame, bridge: DataFrame, products: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add the customer's CPF and the three validity flags. Orphan sales still count as revenue."""
    # Look up products first: that lookup may scan sales twice and must not repeat a shuffle.
    product_flag = "fk_produto_valido"
    with_product_flag = flag_key_exists(
        sales, products, "produto_id", product_flag, within, sales
    )
    with_cpf = with_customer_cpf(with_product_flag, bridge, within)
    flagged = with_cpf.select(*with_cpf.drop(product_flag).columns, product_flag)
    return flagged.withColumn("quantidade_valida", F.col("quantidade").isNotNull())


def stage_order_lines(
    lines: DataFrame, bridge: DataFrame, products: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Flag and parse order lines. Parsed timestamps and raw prices are cheaper to shuffle."""
    columns = typed_columns(ORDER_LINES)
    with_timestamp = lines.withColumn("data_item", columns.pop("data_item"))
    return with_validity_flags(with_timestamp, bridge, products, within).withColumns(
        columns
    )


def staged_orders(orders: DataFrame) -> DataFrame:
    """Parse API orders and drop the pagination column, which is not needed downstream."""
    return parse_columns(orders.drop("source_page"), API_ORDERS)


def is_fallback() -> Column:
    """Return whether a raw quote came from the fallback parser for unknown page layouts."""
    return F.col("parser_strategy") == FALLBACK.name


def stage_quotes(quotes: DataFrame) -> DataFrame:
    """Parse quotes from any number of loads, using the load date as the collection date."""
    return parse_columns(quotes, QUOTES).select(
        F.col("dt").alias("data_coleta"),
        *("produto_nome", "categoria", "preco", "concorrente", "disponibilidade"),
        is_fallback().alias("linha_via_fallback"),
    )


def stg_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the latest customer load by CPF and run its data quality checks."""
    (customers,) = read_loads(spark, data_dir, CUSTOMERS)
    staged = people(customers.newest())
    snapshots = {latest_date(customers): staged}
    record_checks(
        Warehouse(spark, warehouse_dir), declared_checks.STG_CUSTOMERS, snapshots
    )
    return staged


def stg_products(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the latest catalogue's prices and active flags, keeping all rows, and run checks."""
    (products,) = read_loads(spark, data_dir, PRODUCTS)
    staged = parse_columns(products.newest(), PRODUCTS)
    snapshots = {latest_date(products): staged}
    record_checks(
        Warehouse(spark, warehouse_dir), declared_checks.STG_PRODUCTS, snapshots
    )
    return staged


def customer_id_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every customer id in the latest load to its CPF (tax id), before deduplication."""
    return id_bridge(*read_latest_loads(spark, data_dir, CUSTOMERS))


def stg_competitor_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse and check competitor quotes from all loads, since each day's quotes are new facts."""
    (quotes,) = read_loads(spark, data_dir, QUOTES)
    staged = stage_quotes(quotes.rows)
    snapshots = {latest_date(quotes): staged}
    record_checks(
        Warehouse(spark, warehouse_dir),
        declared_checks.STG_COMPETITOR_PRICES,
        snapshots,
    )
    return staged
