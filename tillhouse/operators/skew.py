"""Joins for data with skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 1_000_000
MAX_HOT_KEYS = 10_000

_MAX_INT32 = 2**31 - 1


def skew_join(
    rows: DataFrame,
    per_key: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a DataFrame that was just aggregated to one or a few rows per key.

    Spark broadcasts ``per_key`` if it is small enough. Otherwise, adaptive query execution (AQE) can
    split a skewed partition, but only if both sides come directly from a shuffle, and an aggregation
    on the join key would have its output partitioning reused instead. A no-op coalesce hides that
    partitioning from the planner, at the cost of one extra shuffle of the small side.
    """
    return rows.join(per_key.coalesce(_MAX_INT32), on, how)


def salted_join(
    rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like ``skew_join``, using salting for narrow rows whose hot keys compress very well.

    AQE measures skew in bytes and misses such keys, so hot keys are detected by row count. A hot
    key gets one salt value per ``ROWS_PER_SALT`` rows, and its ``per_key`` row is replicated for each
    salt. Only the ``MAX_HOT_KEYS`` largest hot keys are broadcast; all other keys join unsalted.
    """
    salt_counts_df = rows.groupBy(key).agg(
        F.ceil(F.count("*") / ROWS_PER_SALT).alias("_salts")
    )
    hot_keys_df = F.broadcast(
        salt_counts_df.filter("_salts > 1")
        .orderBy(F.desc("_salts"), key)
        .limit(MAX_HOT_KEYS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = rows.join(hot_keys_df, key, "left").select(
        *rows.columns, F.pmod(F.xxhash64(*rows.columns), num_salts).alias("_salt")
    )
    replicated_df = per_key.join(hot_keys_df, key, "left").select(
        *per_key.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
