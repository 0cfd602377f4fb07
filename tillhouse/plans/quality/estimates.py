"""Approximate, sketch-based profiles of the order lines, for when exact results are too costly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import is_finite
from tillhouse.functions.times import truncate_to_month
from tillhouse.operators import sketches
from tillhouse.plans.models.sales import line_sales
from tillhouse.schemas import ORDER_LINES
from tillhouse.sources.loads import read_latest_loads, read_table

# Midway between the share at which a key must be reported (1%) and must not be (0.5%).
HEAVY_KEY_SHARE = 0.0075
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each id column in every order-line load."""
    id_columns = ("item_id", "pedido_id", "cliente_id", "produto_id")
    return sketches.estimate_cardinalities(
        read_table(spark, data_dir, ORDER_LINES), ["dt"], id_columns
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and products that account for about 1% or more of the latest order lines."""
    (lines,) = read_latest_loads(spark, data_dir, ORDER_LINES)
    return sketches.estimate_heavy_keys(
        lines, ["cliente_id", "produto_id"], HEAVY_KEY_SHARE
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly median and tail quantiles of unit prices to detect price or unit drift."""
    (lines,) = read_latest_loads(spark, data_dir, ORDER_LINES)
    estimates = F.percentile_approx(
        "valor_unitario", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        line_sales(lines.filter(is_finite(F.col("valor_unitario"))))
        .groupBy(truncate_to_month(F.col("data")).alias("month_start"))
        .agg(
            F.count("*").alias("row_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
