"""SCD Type 2 history of each customer's name, contact details and segment."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.history import apply_scd2_snapshot, extend_history
from tillhouse.plans.models.declared_checks import CUSTOMER_HISTORY, HISTORY_BACKFILL
from tillhouse.plans.models.staging import people
from tillhouse.plans.publishing import publish
from tillhouse.runtime import run_concurrently
from tillhouse.schemas import CUSTOMERS, STORED_HISTORY
from tillhouse.sources.loads import Loads, latest_date, read_loads, read_table
from tillhouse.sources.warehouse import Warehouse

# A change in one of these opens a new version. A new id or registration date alone does not.
TRACKED_COLUMNS = ("nome", "email", "cidade", "estado", "segmento")
# Loads take effect at this hour of the load date, not wall-clock time, so reruns are deterministic.
RUN_HOUR_UTC = 9


def run_time(load_date: Column) -> Column:
    """Return the effective timestamp for a load date."""
    return load_date.cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.lit(RUN_HOUR_UTC)
    )


def build_customer_history(
    customer_loads_df: DataFrame,
    existing_df: DataFrame | None = None,
    deduplicate: Callable[..., DataFrame] = people,
) -> DataFrame:
    """Apply full customer snapshots to the history. All must be newer than ``existing_df``."""
    deduplicated_df = deduplicate(
        customer_loads_df.filter(F.col("cpf").isNotNull()), within=["dt"]
    )
    snapshots_df = deduplicated_df.withColumn("valid_from", run_time(F.col("dt"))).drop(
        "dt"
    )
    return extend_history(existing_df, snapshots_df, "cpf", TRACKED_COLUMNS)


def advance_history(
    warehouse: Warehouse, staged_people: Loads, dates: Sequence[date]
) -> dict[date, DataFrame]:
    """Apply the loads for ``dates`` to the stored history and return the history as of each date.

    Each load must already be deduplicated as in ``people``. All dates are written in one job: the
    history as of a date is derived from the final history by excluding later changes.
    """
    if not dates:
        return {}
    table = warehouse.model(CUSTOMER_HISTORY.model)
    existing_df = table.before(min(dates))
    history_df = build_customer_history(
        staged_people.among(dates), existing_df, deduplicate=lambda df, within: df
    )
    as_of_ts = run_time(F.col("version"))
    versions_df = (
        history_df.withColumn("version", F.explode(F.lit(list(dates))))
        .filter(F.col("valid_from") <= as_of_ts)
        .withColumn(
            "valid_to", F.when(F.col("valid_to") <= as_of_ts, F.col("valid_to"))
        )
    )
    return table.write_all(versions_df, dates, keep_previous=True)


def customer_history_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the full customer history from all loads, then store it and run its checks."""
    (customers,) = read_loads(spark, data_dir, CUSTOMERS)
    history_df = build_customer_history(customers.rows)
    return publish(
        Warehouse(spark, warehouse_dir),
        HISTORY_BACKFILL,
        history_df,
        latest_date(customers),
    )


def customer_history_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the latest customer snapshot to a legacy history without repairing existing defects.

    The staged row with a null cpf cannot be matched to a customer and is quarantined.
    """
    (customers,) = read_loads(spark, data_dir, CUSTOMERS)
    warehouse = Warehouse(spark, warehouse_dir)
    run_date = latest_date(customers)
    model = "customer_history_snapshot"
    staged_df = people(customers.newest())
    null_cpf_df = staged_df.filter(F.col("cpf").isNull()).withColumn(
        "dt", F.lit(run_date)
    )

    def write_history() -> DataFrame:
        existing_df = read_table(spark, data_dir, STORED_HISTORY)
        source_df = staged_df.filter(F.col("cpf").isNotNull())
        updated_df = apply_scd2_snapshot(
            existing_df,
            source_df,
            "cpf",
            TRACKED_COLUMNS,
            run_time(F.lit(run_date)),
            "scd_id",
        )
        return warehouse.model(model).write(updated_df, run_date)

    history_df, _ = run_concurrently(
        spark,
        [
            write_history,
            lambda: warehouse.quarantine(model).replace(null_cpf_df, [run_date]),
        ],
    )
    return history_df
