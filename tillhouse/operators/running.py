"""Running sums and ranks over groups of any size.

A window function processes each group in a single task, or the whole table if it is unpartitioned.
These operators range-partition the rows into similar sizes instead. Each partition is summed
independently, and a group that spans several is offset by its total from the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.runtime import materialize


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the inclusive cumulative sum of the integer ``value`` for each key.

    Keys and values must not be null. Rows that tie on ``order_by`` get the same sum and are
    processed in one task, so pre-aggregate large groups of ties.
    """
    # Range boundaries are sampled, so materialize to give both reads below the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_range": F.spark_partition_id(), "_value": value.cast("bigint")}
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(F.sum("_value").alias("_subtotal"))
        .select(
            *keys, "_range", F.sum("_subtotal").over(preceding_window).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    local_sum = F.sum("_value").over(
        Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    # Only a partition's first key can start in an earlier partition, so the broadcast has at most
    # one offset row per partition.
    return (
        partitioned_df.withColumn("_local", local_sum)
        .join(F.broadcast(offsets_df), [*keys, "_range"], "left")
        .select(
            *df.columns,
            (F.col("_local") + F.coalesce("_carried", F.lit(0))).alias(output_col)
        )
    )


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``, the SQL ``RANK`` by descending ``value_col``, which must not be null."""
    value_counts_df = df.groupBy(value_col).agg(F.count("*").alias("_ties"))
    cumulative_df = running_sum(
        value_counts_df, [], [F.desc(value_col)], F.col("_ties"), "_through"
    )
    ranks_df = cumulative_df.select(
        value_col, (F.col("_through") - F.col("_ties") + 1).alias(output_col)
    )
    return df.join(ranks_df, value_col).select(*df.columns, output_col)
