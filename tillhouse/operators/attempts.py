"""Retry log analysis: find each request's final attempt and detect consecutive failures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.dedup import top_n_per_key
from tillhouse.operators.running import running_sum
from tillhouse.runtime import union_by_name


def filter_attempts_within_limit(
    attempts: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_attempts: int,
    is_final: Column,
) -> DataFrame:
    """Keep the attempts a client capped at ``max_attempts`` would make, numbered in ``attempt``.

    Attempts stop at the first that ``is_final``, or at the cap. The last determines the outcome.
    """
    within_limit = top_n_per_key(attempts, keys, order_by, max_attempts, "attempt")
    first_final = F.min(F.when(is_final, F.col("attempt"))).over(
        Window.partitionBy(*keys)
    )
    with_last_attempt = within_limit.withColumn(
        "_last", F.coalesce(first_final, F.lit(max_attempts))
    )
    return with_last_attempt.filter("attempt <= _last").drop("_last")


def compute_failure_streaks(
    outcomes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    success_col: str,
    trip_threshold: int,
) -> DataFrame:
    """Return the ``longest_streak`` of consecutive failures for each key that has failures.

    Rows are sorted by ``order_by``. ``tripped_at`` holds those columns for the row at which a
    streak first reached ``trip_threshold``, or null if none did.
    """
    # Failures belong to the same streak if the same number of successes came before them.
    with_streak_id = running_sum(
        outcomes.select(*keys, *order_by, success_col),
        keys,
        order_by,
        F.col(success_col),
        "_streak",
    )
    failures = with_streak_id.filter(~F.col(success_col))
    streak_lengths = failures.groupBy(*keys, "_streak").agg(
        F.count("*").alias("_length")
    )
    trip_events = (
        top_n_per_key(failures, [*keys, "_streak"], order_by, trip_threshold, "_place")
        .filter(F.col("_place") == trip_threshold)
        .select(*keys, F.struct(*order_by).alias("_trip"))
    )
    return (
        union_by_name([streak_lengths, trip_events])
        .groupBy(*keys)
        .agg(
            F.max("_length").alias("longest_streak"), F.min("_trip").alias("tripped_at")
        )
    )
