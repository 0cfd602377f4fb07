"""Drills that verify failure recovery and idempotency on real data."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.fingerprints import fingerprint
from tillhouse.plans.jobs.current_marts import (
    build_marts,
    control_totals,
    published_totals,
)
from tillhouse.plans.jobs.daily import DailyRun, open_sources, source_dates
from tillhouse.runtime import create_small_dataframe, union_by_name
from tillhouse.schemas import SALES_TABLES
from tillhouse.sources.loads import Loads, latest_date, read_loads
from tillhouse.sources.warehouse import Warehouse


def daily_run_resume(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Interrupt the last day's run after the order-line merge, resume it, and return control totals.

    The resumed run is a new instance that relies only on state persisted in the warehouse. Readers
    keep seeing the previous day's marts until it replaces them.
    """
    sources = open_sources(spark, data_dir, SALES_TABLES)
    warehouse = Warehouse(spark, warehouse_dir)
    *earlier_dates, last_date = source_dates(sources)
    if earlier_dates:
        DailyRun(warehouse, sources, earlier_dates).run()

    interrupted_run = DailyRun(warehouse, sources, [last_date])
    interrupted_run.load(*SALES_TABLES)
    interrupted_run.merge_order_lines()

    reopened_warehouse = Warehouse(spark, warehouse.root.path)
    DailyRun(reopened_warehouse, sources, [last_date]).run()
    history_totals_df = control_totals(
        "customer_history", reopened_warehouse.model("customer_history").read()
    )
    return history_totals_df.union(published_totals(reopened_warehouse))


def rerun_idempotency_proof(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the five mart-layer tables twice in one warehouse and compare counts and checksums."""
    warehouse = Warehouse(spark, warehouse_dir)
    inputs = read_loads(spark, data_dir, *SALES_TABLES)
    first_fingerprints = _build_and_fingerprint(warehouse, inputs)
    second_fingerprints = _build_and_fingerprint(warehouse, inputs)
    return create_small_dataframe(
        spark,
        [
            (
                first.model,
                first.row_count,
                second.row_count,
                first.checksum,
                second.checksum,
                first == second,
            )
            for first, second in zip(first_fingerprints, second_fingerprints)
        ],
        "model string, rows_first bigint, rows_second bigint, checksum_first string,"
        " checksum_second string, identical boolean",
    )


def _build_and_fingerprint(warehouse: Warehouse, inputs: list[Loads]) -> list[Row]:
    tables = build_marts(warehouse, latest_date(*inputs), *inputs)
    fingerprints = (
        fingerprint(df).withColumn("model", F.lit(name)) for name, df in tables.items()
    )
    return sorted(union_by_name(fingerprints).collect(), key=lambda row: row.model)
