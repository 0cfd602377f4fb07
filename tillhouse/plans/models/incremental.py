"""Incremental staging tables, upserted once per load. Rows deleted from the source are retained."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.checks import TableChecks
from tillhouse.operators.dedup import (
    deduplicate_by_key,
    desc_nulls_last_order,
    asc_nulls_last_order,
)
from tillhouse.operators.merge import (
    get_mergeable_rows,
    split_by_key_uniqueness,
    get_unmergeable_rows,
    find_unstable_keys,
    upsert,
    upsert_sequentially,
)
from tillhouse.plans.models.declared_checks import STG_API_ORDERS, STG_ORDER_LINES
from tillhouse.plans.models.staging import stage_order_lines, staged_orders
from tillhouse.plans.publishing import record_checks
from tillhouse.runtime import run_concurrently, materialize, union_by_name
from tillhouse.schemas import API_ORDERS, CUSTOMERS, ORDER_LINES, PRODUCTS
from tillhouse.sources.loads import Loads, latest_date, read_loads
from tillhouse.sources.warehouse import Warehouse

# Each load widens the rows in ``find_unstable_keys``, so count at most a week of loads at once.
MAX_LOADS_COUNTED_TOGETHER = 7


class _MergeInputs(NamedTuple):
    """Rows to merge, quarantine candidates, and the keys that decide which target rows are kept."""

    accepted: DataFrame
    doubtful: DataFrame
    load_keys: DataFrame
    may_stay: DataFrame | None


def merge_loads(
    warehouse: Warehouse,
    model: str,
    loads: DataFrame,
    key: str,
    stage: Callable[[DataFrame, date], DataFrame],
    dates: Sequence[date],
    full_refresh: bool = False,
) -> dict[date, DataFrame]:
    """Upsert the ``loads`` for ``dates`` into a model, oldest first, and return each version.

    Rows with a null or conflicting ``key`` are quarantined instead of merged. ``stage`` transforms
    each date's remaining rows into model rows, one-to-one and preserving keys. With
    ``full_refresh``, the first date starts from an empty table.
    """
    if not dates:
        return {}
    table = warehouse.model(model)
    initial_df = None if full_refresh else table.before(min(dates))
    accepted_df, suspect_df, load_keys_df, retention_candidates_df = (
        _prepare_merge_inputs(initial_df, loads, key, dates)
    )
    rows_by_date = Loads.of_frame(accepted_df, dates)
    keys_by_date = Loads.of_frame(load_keys_df, dates)

    def merge(target_df: DataFrame | None, day: date) -> DataFrame:
        staged_df = stage(rows_by_date.on(day), day)
        overwrite = full_refresh and day == min(dates)
        return upsert(
            target_df,
            staged_df,
            [key],
            overwrite,
            keys_by_date.on(day),
            retention_candidates_df,
        )

    write_versions = partial(table.advance, dates, merge)
    return _with_quarantine(write_versions, warehouse, model, suspect_df, key, dates)


def catch_up(
    warehouse: Warehouse,
    model: str,
    loads: DataFrame,
    key: str,
    stage: Callable[[DataFrame], DataFrame],
    dates: Sequence[date],
    full_refresh: bool = False,
) -> dict[date, DataFrame]:
    """Store the same versions as ``merge_loads`` in one write. ``stage`` receives all loads at once."""
    table = warehouse.model(model)
    target_df = None if full_refresh else table.before(min(dates))
    accepted_df, suspect_df, load_keys_df, retention_candidates_df = (
        _prepare_merge_inputs(target_df, loads, key, dates)
    )
    versions_df = upsert_sequentially(
        target_df,
        stage(accepted_df),
        [key],
        dates,
        load_keys_df,
        retention_candidates_df,
    )
    write_versions = partial(table.write_all, versions_df, dates, keep_previous=True)
    return _with_quarantine(write_versions, warehouse, model, suspect_df, key, dates)


def merged_keys(loads: Loads, key: str, ignored: Sequence[str] = ()) -> DataFrame:
    """Return the key column ``merge_loads`` would produce, for checks that have no stored table."""
    earlier_df = get_mergeable_rows(
        loads.among(loads.dates[:-1]).drop(*ignored), key, ["dt"]
    )
    latest_df = get_mergeable_rows(loads.newest().drop(*ignored), key)
    return upsert(earlier_df.select(key).distinct(), latest_df, [key])


def merge_order_lines(
    warehouse: Warehouse,
    lines: Loads,
    customers: Loads,
    products: Loads,
    dates: Sequence[date],
    full_refresh: bool = False,
    at_once: bool = False,
) -> dict[date, DataFrame]:
    """Upsert into ``stg_order_lines``, flagging foreign keys against master data as of each load."""

    def stage_load(load_df: DataFrame, day: date) -> DataFrame:
        return stage_order_lines(load_df, customers.as_of(day), products.as_of(day))

    def union_snapshots(master_loads: Loads) -> DataFrame:
        return union_by_name(
            master_loads.as_of(day).withColumn("dt", F.lit(day)) for day in dates
        )

    def stage_all_loads(loads_df: DataFrame) -> DataFrame:
        return stage_order_lines(
            loads_df, union_snapshots(customers), union_snapshots(products), ["dt"]
        )

    merge_args = warehouse, STG_ORDER_LINES.model, lines.among(dates), "item_id"
    if at_once and len(dates) > 1:
        return catch_up(*merge_args, stage_all_loads, dates, full_refresh)
    return merge_loads(*merge_args, stage_load, dates, full_refresh)


def merge_api_orders(
    warehouse: Warehouse,
    orders: Loads,
    dates: Sequence[date],
    full_refresh: bool = False,
    at_once: bool = False,
) -> dict[date, DataFrame]:
    """Upsert into ``stg_api_orders``. Identical orders on different pages are not a key conflict."""
    merge_args = (
        warehouse,
        STG_API_ORDERS.model,
        orders.among(dates).drop("source_page"),
        "pedido_id",
    )
    if at_once and len(dates) > 1:
        return catch_up(*merge_args, staged_orders, dates, full_refresh)
    return merge_loads(
        *merge_args, lambda load_df, _: staged_orders(load_df), dates, full_refresh
    )


def stg_order_lines_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert every load on ``item_id`` and return the typed, flagged order lines.

    A line deleted from the source is retained with the values and flags from its last merge.
    """
    lines, customers, products = read_loads(
        spark, data_dir, ORDER_LINES, CUSTOMERS, PRODUCTS
    )
    warehouse = Warehouse(spark, warehouse_dir)
    versions = merge_order_lines(warehouse, lines, customers, products, lines.run_dates)
    return _check_latest_version(warehouse, STG_ORDER_LINES, versions)


def stg_api_orders_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert every API pull on ``pedido_id`` and return the typed orders.

    The later pull always takes precedence, even if its ``updated_at`` is older.
    """
    (orders,) = read_loads(spark, data_dir, API_ORDERS)
    warehouse = Warehouse(spark, warehouse_dir)
    versions = merge_api_orders(warehouse, orders, orders.run_dates)
    return _check_latest_version(warehouse, STG_API_ORDERS, versions)


def get_latest_updates(orders: DataFrame) -> DataFrame:
    """Return the most recently updated row per order, given typed rows from any number of loads."""
    tiebreakers = (
        "status",
        "cliente_id",
        "produto_id",
        "data_pedido",
        "quantidade",
        "valor_unitario",
    )
    sort_order = [
        *desc_nulls_last_order("updated_at", "dt"),
        *asc_nulls_last_order(*tiebreakers),
    ]
    return deduplicate_by_key(
        orders.filter("pedido_id IS NOT NULL"), ["pedido_id"], sort_order
    )


def api_orders_newest_update_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge API orders, keeping each order's latest update with its load date as ``dt``.

    Unlike in ``stg_api_orders_merge``, a stale or replayed pull cannot undo a status change.
    """
    (orders,) = read_loads(spark, data_dir, API_ORDERS)

    def merge(target_df: DataFrame | None, day: date) -> DataFrame:
        staged_df = staged_orders(orders.among([day]))
        return get_latest_updates(
            staged_df if target_df is None else staged_df.unionByName(target_df)
        )

    table = Warehouse(spark, warehouse_dir).model("api_orders_newest_update")
    return table.advance(orders.run_dates, merge)[latest_date(orders)]


def _prepare_merge_inputs(
    target_df: DataFrame | None, loads: DataFrame, key: str, dates: Sequence[date]
) -> _MergeInputs:
    """Prepare loads for a merge. One key count finds both duplicates and candidate keys to retain."""
    unstable_keys_df = None
    if len(dates) <= MAX_LOADS_COUNTED_TOGETHER:
        unstable_keys_df = materialize(find_unstable_keys(target_df, loads, key, dates))
    unique_df, suspect_df = split_by_key_uniqueness(
        loads, key, ["dt"], unstable_keys_df
    )
    deduplicated_df = materialize(get_mergeable_rows(suspect_df, key, ["dt"]))
    accepted_df = union_by_name([unique_df, deduplicated_df])
    if unstable_keys_df is None:
        return _MergeInputs(accepted_df, suspect_df, accepted_df, None)
    load_keys_df = (
        union_by_name([unstable_keys_df.filter("_rows = 1"), deduplicated_df])
        .select(key, "dt")
        .distinct()
    )
    return _MergeInputs(
        accepted_df,
        suspect_df,
        load_keys_df,
        unstable_keys_df.filter(F.col("dt") == min(dates)),
    )


def _with_quarantine(
    merge: Callable[[], dict[date, DataFrame]],
    warehouse: Warehouse,
    model: str,
    loads: DataFrame,
    key: str,
    dates: Sequence[date],
) -> dict[date, DataFrame]:
    """Run ``merge`` while concurrently writing unmergeable rows to the quarantine table."""

    def write_quarantine() -> None:
        warehouse.quarantine(model).replace(
            get_unmergeable_rows(loads, key, ["dt"]), dates
        )

    versions, _ = run_concurrently(warehouse.spark, [merge, write_quarantine])
    return versions


def _check_latest_version(
    warehouse: Warehouse, checks: TableChecks, versions: dict[date, DataFrame]
) -> DataFrame:
    latest_version = max(versions)
    record_checks(warehouse, checks, {latest_version: versions[latest_version]})
    return versions[latest_version]
