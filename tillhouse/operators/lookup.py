"""Validate and resolve foreign keys without dropping or duplicating fact rows.

The master table is first reduced to one narrow row per key. Facts may be heavily skewed towards a
walk-in customer or the null key, so the join is one that Spark can split. With ``scope_cols``, a
fact matches only master rows with the same values in those columns, such as the run date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sieve import build_bloom_filter, align_key_types
from tillhouse.operators.skew import skew_join
from tillhouse.runtime import fits_broadcast, materialize, union_by_name


def flag_key_exists(
    facts: DataFrame,
    master: DataFrame,
    key: str,
    flag_col: str,
    scope_cols: Sequence[str] = (),
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Add ``flag_col`` indicating whether ``key`` exists in ``master``. It is false for null keys.

    ``fact_keys`` is a DataFrame from which the fact keys are cheap to read. If given, the orphan
    keys are materialized first and joined instead of the master. When orphans are rare, Spark can
    broadcast them even if the master is too large to broadcast, so the facts are not shuffled.
    Otherwise, a Bloom filter of the orphans is broadcast and its false positives are corrected.
    """
    join_keys = [*scope_cols, key]
    master_keys = master.select(*join_keys).distinct()
    if fact_keys is None:
        return _left_join_with_flag(facts, master_keys, join_keys, flag_col)
    scope = F.struct(*scope_cols) if scope_cols else F.lit(True)
    referenced_keys = fact_keys.select(*join_keys).filter(F.isnotnull(key)).distinct()
    # Avoid an anti join: Spark would push it below the distinct and shuffle a key for every fact.
    flagged_keys = _left_join_with_flag(
        referenced_keys, master_keys, join_keys, flag_col
    )
    missing_keys = flagged_keys.filter(~F.col(flag_col))
    orphans = materialize(
        missing_keys.groupBy(F.col(key).alias("_orphan")).agg(
            F.collect_list(scope).alias("_missing_in")
        )
    )
    if not fits_broadcast(orphans):
        scope_exprs = [F.inline("_missing_in")] if scope_cols else []
        orphan_keys = orphans.select(*scope_exprs, F.col("_orphan").alias(key))
        return _flag_with_bloom_filter(
            facts,
            orphan_keys,
            flagged_keys.filter(F.col(flag_col)).drop(flag_col),
            flag_col,
        )
    key_exists = F.isnotnull(key) & ~F.array_contains("_missing_in", scope).eqNullSafe(
        True
    )
    joined = skew_join(facts, orphans, F.col(key) == F.col("_orphan"), "left")
    return joined.withColumn(flag_col, key_exists).drop(*orphans.columns)


def resolve_key(
    facts: DataFrame,
    master: DataFrame,
    key: str,
    flag_col: str,
    value_col: str,
    output_col: str,
    scope_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``flag_col`` and look up the key's ``value_col`` in ``master`` as ``output_col``.

    Null values are ignored. A key with several distinct values is valid but resolves to null.
    """
    join_keys = [*scope_cols, key]
    unique_value = F.when(F.min(value_col) == F.max(value_col), F.min(value_col))
    return _left_join_with_flag(
        facts,
        master.groupBy(*join_keys).agg(unique_value.alias(output_col)),
        join_keys,
        flag_col,
    )


def _flag_with_bloom_filter(
    facts: DataFrame, orphan_keys: DataFrame, valid_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Like ``flag_key_exists``, given non-null keys split into ``orphan_keys`` and ``valid_keys``.

    A Bloom filter of the orphans plus a list of its few false positives classifies every fact
    exactly. If that list is too large to broadcast, only facts that match the filter are shuffled.
    """
    join_keys = orphan_keys.columns
    has_key = F.isnotnull(join_keys[-1])
    bloom_filter, maybe_orphan = build_bloom_filter(align_key_types(orphan_keys, facts))
    false_positives = materialize(
        align_key_types(valid_keys, facts).join(bloom_filter, maybe_orphan, "left_semi")
    )
    if fits_broadcast(false_positives):
        joined = _left_join_with_flag(
            facts.join(bloom_filter, maybe_orphan, "left"),
            false_positives,
            join_keys,
            flag_col,
        )
        is_definitely_valid = has_key & F.isnull(bloom_filter.columns[0])
        return joined.withColumn(flag_col, is_definitely_valid | F.col(flag_col)).drop(
            *bloom_filter.columns
        )
    non_orphans = facts.join(bloom_filter, maybe_orphan, "left_anti").withColumn(
        flag_col, has_key
    )
    possible_orphans = materialize(facts.join(bloom_filter, maybe_orphan, "left_semi"))
    return union_by_name(
        [
            non_orphans,
            _left_join_with_flag(
                possible_orphans, false_positives, join_keys, flag_col
            ),
        ]
    )


def _left_join_with_flag(
    facts: DataFrame, unique_keys: DataFrame, join_keys: list[str], flag_col: str
) -> DataFrame:
    key_aliases = {name: f"_known_{name}" for name in join_keys}
    join_condition = F.expr(
        " AND ".join(f"`{name}` = `{alias}`" for name, alias in key_aliases.items())
    )
    joined = skew_join(
        facts, unique_keys.withColumnsRenamed(key_aliases), join_condition, "left"
    )
    return joined.withColumn(flag_col, F.isnotnull(key_aliases[join_keys[-1]])).drop(
        *key_aliases.values()
    )
