"""The mart that compares list prices with competitor quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import (
    comparable_money,
    exact_money,
    is_positive_money,
    ratio,
)
from tillhouse.functions.text import name_key
from tillhouse.plans.models.staging import is_fallback, parse_columns
from tillhouse.schemas import PRODUCTS, QUOTES
from tillhouse.sources.loads import read_loads
from tillhouse.sources.warehouse import Warehouse


def daily_offers(quotes: DataFrame) -> DataFrame:
    """Return the ``lowest`` and ``highest`` price per product name, competitor and collection date.

    Excludes quotes that come from the fallback parser, lack a product or competitor name, or have
    no positive price. Prices remain doubles, normalized by ``comparable_money``.
    """
    named_quotes = quotes.dropna(subset=["produto_nome", "concorrente"])
    return (
        named_quotes.filter(~is_fallback() & is_positive_money(F.col("preco")))
        .groupBy("produto_nome", "concorrente", F.col("dt").alias("data_coleta"))
        .agg(F.min("preco").alias("lowest"), F.max("preco").alias("highest"))
        .withColumns(
            {name: comparable_money(F.col(name)) for name in ("lowest", "highest")}
        )
    )


def price_comparison(products: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compare the list price with the competitor price range per collection date and product.

    Quotes have no product id, so the join key is the normalized name. They are pre-aggregated to
    one row per name and date, which keeps the join as small as the result even for common names.
    """
    catalogue = (
        parse_columns(products.filter(F.col("produto_id").isNotNull()), PRODUCTS)
        .groupBy("produto_id")
        .agg(
            name_key(F.min("nome_produto")).alias("name"),
            F.min(F.when(F.col("preco_tabela") > 0, F.col("preco_tabela"))).alias(
                "preco_tabela"
            ),
        )
    )
    competitor_prices = (
        daily_offers(quotes.withColumn("produto_nome", name_key(F.col("produto_nome"))))
        .groupBy(F.col("produto_nome").alias("name"), "data_coleta")
        .agg(
            F.count("*").alias("competitors"),
            F.min(F.struct("lowest", "concorrente")).alias("cheapest"),
            F.max("highest").alias("highest"),
        )
    )
    return competitor_prices.join(catalogue, "name").select(
        *("data_coleta", "produto_id", "preco_tabela", "competitors"),
        exact_money(F.col("cheapest.lowest")).alias("min_preco"),
        exact_money(F.col("highest")).alias("max_preco"),
        F.col("cheapest.concorrente").alias("cheapest_concorrente"),
        ratio(F.col("preco_tabela"), F.col("cheapest.lowest")).alias("price_index"),
    )


def price_competitiveness_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a daily comparison of each product's list price with competitor quotes."""
    products, quotes = read_loads(spark, data_dir, PRODUCTS, QUOTES)
    table = Warehouse(spark, warehouse_dir).current("price_competitiveness_mart")
    return table.replace(price_comparison(products.newest(), quotes.rows))
