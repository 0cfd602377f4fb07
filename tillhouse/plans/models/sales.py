"""A lightweight view of the two sales channels, for aggregate-only queries.

It has the same rows as the fact tables, with the sale date in ``data``. Prices remain doubles
until ``revenue`` sums them exactly, which avoids a per-row decimal conversion. The channels hold
distinct sales whose order ids overlap by coincidence, so they are never joined by id.

Spark would push a filter on ``data`` down to the scan and parse each timestamp twice. Queries that
exclude undated sales therefore aggregate first, then drop the group whose ``count(data)`` is 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_revenue
from tillhouse.functions.times import truncate_to_day
from tillhouse.plans.models.staging import PARSERS
from tillhouse.schemas import API_ORDERS, ORDER_LINES

_SHARED_COLUMNS = ("data", "cliente_id", "produto_id", "quantidade", "valor_unitario")


def line_sales(lines: DataFrame) -> DataFrame:
    """Add the sale date to raw order lines."""
    return lines.withColumn(
        "data", truncate_to_day(PARSERS[ORDER_LINES]["data_item"](F.col("data_item")))
    )


def api_sales(orders: DataFrame) -> DataFrame:
    """Add the UTC order date to raw API orders."""
    ordered_at = PARSERS[API_ORDERS]["data_pedido"](F.col("data_pedido"))
    return orders.withColumn("data", truncate_to_day(ordered_at))


def channel_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Union both sales channels, with ``channel`` set to ``api`` or ``itens``."""
    api_df = api_sales(orders).select(F.lit("api").alias("channel"), *_SHARED_COLUMNS)
    return api_df.union(line_sales(lines).select(F.lit("itens"), *_SHARED_COLUMNS))


def revenue() -> Column:
    """Return an aggregate expression for exact revenue, which is null if no row has a price."""
    return sum_revenue(F.col("quantidade"), F.col("valor_unitario"))
