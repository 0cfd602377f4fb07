"""Estimates from mergeable sketches. Each task shuffles a few KB per group instead of raw keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# A frequent-items sketch of this size has an error below 0.1% of the row count.
TRACKED_ITEMS = 4096


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type, including empty strings, into a HyperLogLog sketch."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), HLL_PRECISION)


def estimate_cardinalities(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return exact non-null and approximate distinct counts per group and column (``coluna``)."""
    column_stats = [
        F.struct(
            F.lit(name).alias("coluna"),
            F.count(name).alias("filled_rows"),
            F.hll_sketch_estimate(distinct_sketch(F.col(name))).alias(
                "distinct_estimate"
            ),
        )
        for name in columns
    ]
    stats_df = df.groupBy(*group_cols).agg(F.array(*column_stats).alias("reports"))
    return stats_df.select(*group_cols, F.inline_outer("reports"))


def estimate_rolling_distinct(
    df: DataFrame, date_col: str, value_col: str, window_days: int, output_col: str
) -> DataFrame:
    """Return each input date's ``row_count`` and distinct estimate over the last ``window_days``.

    Rows are aggregated once into daily sketches. Only the sketches are replicated across windows.
    """
    daily_sketches_df = df.groupBy(date_col).agg(
        F.count(date_col).alias("row_count"),
        distinct_sketch(F.col(value_col)).alias("sketch"),
    )
    return (
        daily_sketches_df.withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add(date_col, F.col("later")).alias(date_col))
        .agg(
            F.sum(F.when(F.col("later") == 0, F.col("row_count"))).alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(output_col),
        )
        .filter("row_count > 0")
    )


def estimate_heavy_keys(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find the heavy hitters in each column (``coluna``).

    Returns each ``key_id`` whose ``row_estimate`` is at least ``min_share`` of the column's rows.
    Nulls are neither reported nor counted.
    """
    keys_df = df.unpivot([], list(columns), "coluna", "key").filter("key IS NOT NULL")
    top_keys = F.expr(f"approx_top_k(key, {math.ceil(2 / min_share)}, {TRACKED_ITEMS})")
    return (
        keys_df.groupBy("coluna")
        .agg(F.count("*").alias("filled"), top_keys.alias("leaders"))
        .select("coluna", "filled", F.inline_outer("leaders"))
        .filter(F.col("count") >= F.col("filled") * min_share)
        .select(
            "coluna",
            F.col("item").alias("key_id"),
            F.col("count").alias("row_estimate"),
        )
    )
