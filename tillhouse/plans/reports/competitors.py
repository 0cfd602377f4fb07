"""Competitor price and availability reports. An offer is a (product name, competitor) pair.

Quotes are first aggregated to one row per offer and day, so window partition sizes are bounded
by the number of days.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import TOTAL_TYPE, exact_money, ratio
from tillhouse.functions.text import name_key
from tillhouse.functions.times import truncate_to_day
from tillhouse.operators.fuzzy import edit_distance_join
from tillhouse.operators.periods import build_daily_timeline, lookup_as_of
from tillhouse.plans.models.price_mart import daily_offers, price_comparison
from tillhouse.plans.models.staging import is_fallback, parse_columns
from tillhouse.runtime import materialize, union_by_name
from tillhouse.schemas import API_ORDERS, PRODUCTS, QUOTES
from tillhouse.sources.loads import read_latest_loads, read_table

OFFER_KEY = ("produto_nome", "concorrente")
SOLD_OUT = "esgotado"
MAX_TYPOS = 2


def competitor_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which an offer's lowest price changed from its previous quoted day."""
    offer_window = Window.partitionBy(*OFFER_KEY).orderBy("data_coleta")
    changes = (
        daily_offers(read_table(spark, data_dir, QUOTES))
        .withColumn("previous_date", F.lag("data_coleta").over(offer_window))
        .withColumn("previous", F.lag("lowest").over(offer_window))
        .filter("lowest != previous")
    )
    return changes.select(
        *OFFER_KEY,
        "data_coleta",
        exact_money(F.col("lowest")).alias("preco"),
        "previous_date",
        exact_money(F.col("previous")).alias("previous_preco"),
        ratio(F.col("lowest"), F.col("previous")).alias("change_ratio"),
    )


def competitor_stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each offer's consecutive sold-out observations into periods, with restock dates."""
    quotes = read_table(spark, data_dir, QUOTES).filter(~is_fallback())
    offer_window = Window.partitionBy(*OFFER_KEY).orderBy("dt")
    return (
        quotes.dropna(subset=[*OFFER_KEY, "disponibilidade"])
        .groupBy(*OFFER_KEY, "dt")
        .agg(
            F.bool_and(F.lower(F.trim("disponibilidade")) == SOLD_OUT).alias("sold_out")
        )
        .withColumn("days_in_stock", F.count_if(~F.col("sold_out")).over(offer_window))
        .withColumn("next_dt", F.lead("dt").over(offer_window))
        .filter("sold_out")
        .groupBy(*OFFER_KEY, "days_in_stock")
        .agg(
            F.min("dt").alias("first_date"),
            F.max("dt").alias("last_date"),
            F.count("*").alias("observed_days"),
            F.max_by("next_dt", "dt").alias("restocked_date"),
        )
        .drop("days_in_stock")
    )


def orders_vs_competitor_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each API order's price with the lowest competitor price as of the order date."""
    orders, products = read_latest_loads(spark, data_dir, API_ORDERS, PRODUCTS)
    prices = price_comparison(products, read_table(spark, data_dir, QUOTES))
    timeline = build_daily_timeline(
        prices.select("produto_id", "data_coleta", "min_preco"),
        "produto_id",
        "data_coleta",
    )
    parsed_orders = parse_columns(orders, API_ORDERS).withColumn(
        "data", truncate_to_day(F.col("data_pedido"))
    )
    return lookup_as_of(
        parsed_orders, timeline, "produto_id", F.unix_date("data")
    ).select(
        *(
            "pedido_id",
            "produto_id",
            "data",
            "valor_unitario",
            "data_coleta",
            "min_preco",
        ),
        (F.col("valor_unitario") - F.col("min_preco"))
        .cast(TOTAL_TYPE)
        .alias("price_gap"),
    )


def quote_catalog_match(
    spark: SparkSession, data_dir: str, max_typos: int = MAX_TYPOS
) -> DataFrame:
    """Match each quoted name to the closest catalog product within ``max_typos`` edits, if any.

    Case and spacing are ignored, and ties are broken by the smallest id. Fuzzy matching runs
    only on names without an exact match.
    """
    (products,) = read_latest_loads(spark, data_dir, PRODUCTS)
    quote_names = (
        read_table(spark, data_dir, QUOTES)
        .filter(~is_fallback())
        .select("produto_nome")
    )
    quote_names = (
        quote_names.dropna()
        .distinct()
        .withColumn("name", name_key(F.col("produto_nome")))
    )
    product_names = products.select(
        "produto_id", name_key(F.col("nome_produto")).alias("name")
    ).dropna()
    all_names = materialize(
        union_by_name([product_names, quote_names])
        .groupBy("name")
        .agg(F.min("produto_id").alias("id"))
    )

    catalog_names = all_names.filter("id IS NOT NULL")
    unmatched_names = all_names.filter("id IS NULL").select(
        F.col("name").alias("query")
    )
    candidates = catalog_names.toDF("candidate", "id")
    fuzzy_matches = edit_distance_join(unmatched_names, candidates, max_typos).join(
        candidates, "candidate"
    )
    best_fuzzy_matches = (
        fuzzy_matches.groupBy("query")
        .agg(F.min(F.struct("edit_distance", "id")).alias("best"))
        .select("query", "best.id", "best.edit_distance")
    )
    matches = catalog_names.withColumn("edit_distance", F.lit(0)).union(
        best_fuzzy_matches
    )
    return quote_names.join(matches, "name", "left").select(
        "produto_nome", F.col("id").alias("produto_id"), "edit_distance"
    )
