"""SCD Type 2 history: one row per version of a key, valid from ``valid_from`` to ``valid_to``."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.times import epoch_micros
from tillhouse.operators.periods import join_periods, with_period
from tillhouse.operators.running import running_sum
from tillhouse.operators.skew import skew_join
from tillhouse.runtime import union_by_name

# Sentinel that replaces an open version's null valid_to when comparing versions.
END_OF_TIME = "9999-12-31 00:00:00"


def open_versions(history: DataFrame) -> DataFrame:
    """Return the current versions, whose ``valid_to`` is null."""
    return history.filter(F.col("valid_to").isNull())


def extend_history(
    history: DataFrame | None,
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Extend a consistent history, or create one, from any number of later loads at once.

    ``snapshots`` has one row per key and load, with the load time in ``valid_from``, so the number
    of loads bounds each window partition. A row opens a version, and closes the previous one, if
    any of ``tracked_cols`` changed. A key missing from a load keeps its open version. Rows that
    are not later than their key's open version are ignored, so replaying a load is idempotent.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    if history is not None:
        current = (
            open_versions(history).drop("valid_to").withColumn("_stored", F.lit(True))
        )
        forward_window = window.rangeBetween(
            Window.currentRow, Window.unboundedFollowing
        )
        snapshots = (
            union_by_name([snapshots, current])
            .withColumn("_superseded", F.max("_stored").over(forward_window))
            .filter("_stored OR _superseded IS NULL")
            .drop("_stored", "_superseded")
        )
    state = F.struct(*tracked_cols)
    versions = (
        snapshots.withColumn("_same", state.eqNullSafe(F.lag(state).over(window)))
        .filter(~F.col("_same"))
        .drop("_same")
        .withColumn("valid_to", F.lead("valid_from").over(window))
    )
    return (
        versions if history is None else versions.unionByName(_closed_versions(history))
    )


def apply_scd2_snapshot(
    history: DataFrame,
    source: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    run_time: Column,
    version_id_col: str,
) -> DataFrame:
    """Merge a snapshot with one row per key into an existing, possibly inconsistent, history.

    Every open version that differs from the source is closed at ``run_time``, and a new one is
    opened unless an identical one is still open. All existing rows are kept, including overlaps and
    duplicates. New versions get distinct, unused ids in ``version_id_col``, stable across reruns.
    """
    source_states = source.select(key, F.struct(*tracked_cols).alias("_state"))
    joined = skew_join(open_versions(history), source_states, key, "left")
    is_unchanged = F.struct(*tracked_cols) == F.col("_state")
    updated = joined.withColumn("valid_to", F.when(~is_unchanged, run_time)).drop(
        "_state"
    )

    new_id = _generate_version_ids(
        history.select(version_id_col), source.select(key).distinct(), run_time
    )
    new_versions = source.join(
        joined.filter(is_unchanged).select(key).distinct(), key, "left_anti"
    )
    new_versions = new_versions.withColumns(
        {version_id_col: new_id, "valid_from": run_time}
    )
    return union_by_name([_closed_versions(history), updated, new_versions])


def find_overlapping_versions(history: DataFrame, key: str) -> DataFrame:
    """Return each pair (a, b) of a key's versions where b starts strictly inside a.

    Columns: the key, a_from, a_to, b_from, b_to. Versions that are only adjacent or that start at
    the same time are not paired, and duplicate rows produce duplicate pairs.
    """
    a, b = (
        _validity_intervals(history, key).toDF(key, f"{side}_from", f"{side}_to")
        for side in "ab"
    )
    # Deduplicate before the range join, then restore duplicates only for the matched pairs.
    a_periods = with_period(
        a.distinct(), epoch_micros(F.col("a_from")) + 1, epoch_micros(F.col("a_to"))
    )
    return join_periods(b, a_periods, key, epoch_micros(F.col("b_from"))).join(
        a, a.columns
    )


def count_overlaps(
    history: DataFrame,
    key: str,
    group_by: Sequence[str] = (),
    few_versions: bool = False,
) -> DataFrame:
    """Count ``find_overlapping_versions`` pairs per group as ``failures``, without building them.

    Runs a sweep line over each key's boundaries: a version overlaps all those active at its start.
    Set ``few_versions`` if no key has more than one version per load, so one shuffle is enough.
    """
    keys = [*group_by, key]
    intervals = _validity_intervals(history, key, group_by)
    boundaries = (
        (intervals.repartition(*keys) if few_versions else intervals)
        .selectExpr(
            "*", "stack(2, `from`, 1, `to`, -1) AS (at, step)", "`from` < `to` AS lasts"
        )
        .groupBy(*keys, "at")
        .agg(
            F.count_if(F.expr("step = 1")).alias("starts"),
            F.count_if(F.expr("step = 1 AND lasts")).alias("opens"),
            F.sum(F.expr("if(lasts, step, 0)")).alias("change"),
        )
    )
    if few_versions:
        window = Window.partitionBy(*keys).orderBy("at")
        active_counts = boundaries.withColumn("under_way", F.sum("change").over(window))
    else:
        active_counts = running_sum(
            boundaries, keys, ["at"], F.col("change"), "under_way"
        )
    return active_counts.groupBy(*group_by).agg(
        F.expr("sum(starts * (under_way - opens)) AS failures")
    )


def _generate_version_ids(
    existing_ids: DataFrame, keys: DataFrame, run_time: Column
) -> Column:
    """Hash the key and run time into an id, retrying with a new salt on the rare collision."""
    for salt in count():
        new_id = F.shiftrightunsigned(
            F.xxhash64(*keys.columns, run_time, F.lit(salt)), 1
        )
        ids = keys.select(new_id.alias("id"), F.lit(True).alias("is_new"))
        ids = ids.union(existing_ids.withColumn("is_new", F.lit(False))).groupBy("id")
        collision_flags = ids.agg(
            (F.bool_or("is_new") & (F.count("*") > 1)).alias("collides")
        )
        if collision_flags.filter("collides").isEmpty():
            return new_id


def _closed_versions(history: DataFrame) -> DataFrame:
    return history.filter(F.col("valid_to").isNotNull())


def _validity_intervals(
    history: DataFrame, key: str, group_by: Sequence[str] = ()
) -> DataFrame:
    end = F.coalesce("valid_to", F.lit(END_OF_TIME).cast("timestamp_ntz"))
    keyed = history.filter(F.col(key).isNotNull())
    return keyed.select(
        *group_by, key, F.col("valid_from").alias("from"), end.alias("to")
    )
