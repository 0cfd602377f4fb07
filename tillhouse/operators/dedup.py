"""Deduplication and top-N selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def completeness_score(columns: Sequence[str]) -> Column:
    """Count the non-null ``columns`` in each row. Empty strings count as non-null."""
    return sum(F.col(name).isNotNull().cast("int") for name in columns)


def desc_nulls_last_order(*columns: str) -> list[Column]:
    """Return descending sort expressions with nulls last."""
    return [F.desc_nulls_last(name) for name in columns]


def asc_nulls_last_order(*columns: str) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies a row number limit both before and after the shuffle, so each task sends at
    most ``limit`` rows per key and a hot key cannot overload a single partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key, with all its columns. Null is treated as a regular key.

    ``order_by`` should end in tie-breakers, or the result is nondeterministic across reruns.
    """
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")
