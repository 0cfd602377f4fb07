"""Upserts by key, with validation and deduplication for sources that do not enforce a key.

Exact duplicates count as one row. Rows with a null key and conflicting rows with the same key
cannot be merged: ``get_mergeable_rows`` excludes them and ``get_unmergeable_rows`` returns them.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.runtime import (
    fits_broadcast,
    materialize,
    create_small_dataframe,
    union_by_name,
)


def find_unstable_keys(
    target_df: DataFrame | None,
    loads_df: DataFrame,
    key: str,
    load_dates: Sequence[date],
) -> DataFrame:
    """Find keys that any load duplicates or drops, with their row count (``_rows``) per ``dt``.

    Every other key appears exactly once in each load from its first appearance onward, so its rows
    need no validation and are never carried forward. Uses one aggregation with a count per load.
    """
    key_dates_df = loads_df.filter(F.col(key).isNotNull()).select(key, "dt")
    count_exprs = {
        str(day): F.count_if(F.col("dt") == day) for day in sorted(load_dates)
    }
    load_cols = list(count_exprs)
    if target_df is not None:
        key_dates_df = union_by_name([key_dates_df, target_df.select(key)])
        count_exprs = {"_stored": F.count_if(F.isnull("dt"))} | count_exprs
    # A stable key's count never decreases between consecutive loads, and ends at one.
    decrease_conditions = (
        before > after
        for before, after in pairwise([*map(F.col, count_exprs), F.lit(1)])
    )
    return (
        key_dates_df.groupBy(key)
        .agg(*(count.alias(name) for name, count in count_exprs.items()))
        .filter(reduce(or_, decrease_conditions))
        .unpivot(key, load_cols, "dt", "_rows")
        .withColumn("dt", F.col("dt").cast("date"))
    )


def split_by_key_uniqueness(
    df: DataFrame,
    key: str,
    within: Sequence[str] = (),
    key_counts_df: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a non-null key unique in every ``within`` group, and the rest.

    Only the rest need validation. Duplicate keys are found from the key columns alone and
    materialized, so that Spark knows their size and can split the rows with a broadcast join. If
    they are too large to broadcast, a Bloom filter is used, whose false positives put some unique
    keys in the second result.

    ``key_counts_df`` optionally supplies precomputed ``_rows`` per group, and must cover at least
    the duplicate keys.
    """
    has_key = F.col(key).isNotNull()
    keyed_df = df.filter(has_key)
    if key_counts_df is None:
        key_counts_df = keyed_df.groupBy(*within, key).agg(F.count("*").alias("_rows"))
    duplicate_keys_df = materialize(
        key_counts_df.filter("_rows > 1").select(key).distinct()
    )
    if fits_broadcast(duplicate_keys_df):
        unique_df = keyed_df.join(duplicate_keys_df, key, "left_anti")
        flagged_df = df.join(
            duplicate_keys_df.withColumn("_repeats", F.lit(True)), key, "left"
        )
        remaining_df = flagged_df.filter(~has_key | F.col("_repeats"))
    else:
        null_key_df = create_small_dataframe(
            df.sparkSession, [(None,)], duplicate_keys_df.schema
        )
        unique_df, remaining_df = split_by_bloom_filter(
            df, union_by_name([duplicate_keys_df, null_key_df])
        )
    return unique_df.select(*df.columns), materialize(remaining_df.select(*df.columns))


def get_mergeable_rows(
    df: DataFrame,
    key: str,
    within: Sequence[str] = (),
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate to one row per key and ``within`` group, dropping null and conflicting keys.

    Uses a single aggregation, which reduces hot keys before the shuffle and leaves the rows
    partitioned for ``upsert``. Transformations that would lose that partitioning, such as a lookup,
    belong in ``prepare``, which must map rows one-to-one and pass through unknown columns. Rows are
    compared on their values before ``prepare`` runs.
    """
    keys = [*within, key]
    hashed_df = df.filter(F.col(key).isNotNull()).withColumn("_digest", _digest(df))
    prepared_df = prepare(hashed_df) if prepare else hashed_df
    columns = prepared_df.drop("_digest").columns
    hashes_match = (F.min("_digest") == F.max("_digest")).alias("_agree")
    # Pack each row into a struct so sorts and shuffles copy it as bytes rather than field by field.
    packed_df = prepared_df.select(*keys, "_digest", F.struct(*columns).alias("_row"))
    deduped_df = (
        packed_df.groupBy(*keys)
        .agg(hashes_match, F.first("_row").alias("_row"))
        .filter("_agree")
    )
    return deduped_df.select(
        *(name if name in keys else f"_row.`{name}`" for name in columns)
    )


def get_unmergeable_rows(
    df: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct unmergeable rows, with their count (``copies``) and a ``reason``.

    Conflicts are detected from keys and row hashes alone. They are materialized, so that Spark
    knows their size and can use a broadcast join if they are small enough. Null keys bypass the join.
    """
    keys = [*within, key]
    has_key = F.col(key).isNotNull()
    hashes_by_key = (
        df.filter(has_key).select(*keys, _digest(df).alias("_digest")).groupBy(*keys)
    )
    conflicting_keys_df = hashes_by_key.agg(
        (F.min("_digest") < F.max("_digest")).alias("_differ")
    ).filter("_differ")
    conflicting_rows_df = df.filter(has_key).join(
        materialize(conflicting_keys_df), keys, "left_semi"
    )
    return (
        union_by_name([df.filter(~has_key), conflicting_rows_df])
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("reason", F.when(has_key, "conflicting_key").otherwise("null_key"))
    )


def upsert(
    target_df: DataFrame | None,
    source_df: DataFrame,
    keys: Sequence[str],
    full_refresh: bool = False,
    source_keys: DataFrame | None = None,
    carryover_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``source_df`` into ``target_df``. Source keys must be unique and non-null.

    Target rows missing from the source are retained. The source is cast to the target schema, so a
    type change in a model only reaches its table with ``full_refresh``, which rebuilds the table
    from the source alone. Each side is read once and joined once.

    ``source_keys`` is a DataFrame from which the source's keys are cheap to read. Passing it avoids
    shuffling the source: the target rows to retain are determined from keys alone and selected with
    a broadcast join if possible. Otherwise a Bloom filter is applied to the target first, and only
    candidate rows are shuffled. If the source is known to replace every target key except those in
    ``carryover_keys_df``, the target keys are not scanned and ``source_keys`` need only cover those.
    """
    if target_df is None or full_refresh:
        return source_df
    if source_keys is not None:
        target_keys_df = _stored_keys(target_df, keys, carryover_keys_df)
        unmatched_keys_df = target_keys_df.join(
            source_keys.select(*_cast_to_schema(target_keys_df)), list(keys), "anti"
        )
        retained_keys_df = materialize(unmatched_keys_df)
        candidates_df = (
            target_df
            if fits_broadcast(retained_keys_df)
            else split_by_bloom_filter(target_df, retained_keys_df)[1]
        )
        key_conditions = [
            candidates_df[key].eqNullSafe(retained_keys_df[key]) for key in keys
        ]
        retained_df = candidates_df.join(retained_keys_df, key_conditions, "semi")
        return union_by_name(
            [source_df.select(*_cast_to_schema(target_df)), retained_df]
        )
    old_df = target_df.select(*keys, F.struct("*").alias("_old"))
    new_df = source_df.select(*_cast_to_schema(target_df)).select(
        *keys, F.struct("*").alias("_new")
    )
    merged_df = old_df.join(new_df, list(keys), "full").select(
        F.coalesce("_new", "_old").alias("_row")
    )
    return merged_df.select("_row.*")


def upsert_sequentially(
    target_df: DataFrame | None,
    loads_df: DataFrame,
    keys: Sequence[str],
    load_dates: Sequence[date],
    load_keys_df: DataFrame | None = None,
    carryover_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Return the snapshot ``upsert`` would produce after each load, with its date in ``version``.

    ``loads_df`` holds the source rows for all ``load_dates``, identified by ``dt``. A row appears in
    every version until the next row for its key replaces it. This is computed from keys and dates
    alone, which ``load_keys_df`` may supply more cheaply. A key has at most one row per date, which
    bounds the window size. Only the keys of rows carried forward to later versions are materialized
    and joined back, with a broadcast join if possible. Otherwise a Bloom filter is applied first,
    and only candidate rows are shuffled.

    If ``carryover_keys_df`` lists every key that can be carried forward, without duplicates, the
    target keys are not scanned and ``load_keys_df`` need only cover the listed keys.
    """
    key_dates_df = (loads_df if load_keys_df is None else load_keys_df).select(
        *keys, "dt"
    )
    if target_df is not None:
        target_keys_df = _stored_keys(target_df, keys, carryover_keys_df)
        key_dates_df = union_by_name(
            [
                key_dates_df.select(*_cast_to_schema(target_keys_df), "dt"),
                target_keys_df,
            ]
        )
        loads_df = union_by_name(
            [loads_df.select(*_cast_to_schema(target_df), "dt"), target_df]
        )
    replaced_on = F.lead("dt").over(
        Window.partitionBy(*keys).orderBy(F.asc_nulls_first("dt"))
    )
    default_versions = F.array_compact(F.array("dt"))

    def is_active_on(day: Column) -> Column:
        return ~((day < F.col("dt")) | (day >= F.col("_replaced_on"))).eqNullSafe(True)

    aliases = {name: f"_lasting_{name}" for name in key_dates_df.columns}
    retained_keys_df = materialize(
        key_dates_df.withColumn("_replaced_on", replaced_on)
        .select(
            *aliases, F.filter(F.lit(list(load_dates)), is_active_on).alias("_versions")
        )
        .filter(F.col("_versions") != default_versions)
        .withColumnsRenamed(aliases)
    )
    key_conditions = [F.col(key) == F.col(aliases[key]) for key in keys]
    join_conditions = [*key_conditions, F.col("dt").eqNullSafe(F.col(aliases["dt"]))]
    if fits_broadcast(retained_keys_df):
        joined_df = loads_df.join(retained_keys_df, join_conditions, "left")
    else:
        unmatched_df, candidates_df = split_by_bloom_filter(
            loads_df, retained_keys_df.select(*aliases.values()).toDF(*aliases)
        )
        joined_df = union_by_name(
            [
                unmatched_df,
                candidates_df.join(retained_keys_df, join_conditions, "left"),
            ]
        )
    versions = F.explode(F.coalesce("_versions", default_versions))
    return joined_df.withColumn("version", versions).drop(
        "dt", *retained_keys_df.columns
    )


def _stored_keys(
    target_df: DataFrame, keys: Sequence[str], carryover_keys_df: DataFrame | None
) -> DataFrame:
    all_keys_df = target_df.select(*keys)
    return (
        all_keys_df
        if carryover_keys_df is None
        else carryover_keys_df.select(*_cast_to_schema(all_keys_df))
    )


def _cast_to_schema(target_df: DataFrame) -> list[Column]:
    return [F.col(field.name).cast(field.dataType) for field in target_df.schema]


def _digest(df: DataFrame) -> Column:
    """Hash all columns of a row. ``xxhash64`` skips nulls, so null flags are hashed too."""
    return F.xxhash64(
        *(expr for name in df.columns for expr in (F.isnull(name), F.col(name)))
    )
