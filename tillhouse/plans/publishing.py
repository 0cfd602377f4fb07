"""Write models and their data quality check results to the warehouse."""

import logging
import math
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.checks import TableChecks, CheckResult
from tillhouse.runtime import run_concurrently, create_small_dataframe
from tillhouse.sources.tables import DatedTable
from tillhouse.sources.warehouse import Warehouse

CHECK_RESULTS = "check_results"

_CHECK_RESULT_SCHEMA = "model string, check_name string, severity string, failures bigint, row_count bigint, dt date"
_DATES_PER_TASK = 8
_log = logging.getLogger(__name__)


def publish(
    warehouse: Warehouse, checks: TableChecks, df: DataFrame, run_date: date
) -> DataFrame:
    """Overwrite a model's current table, run its checks for the run date, and return the table."""
    published = warehouse.current(checks.model).replace(df)
    record_checks(warehouse, checks, {run_date: published})
    return published


def publish_tables(warehouse: Warehouse, tables: Mapping[str, DataFrame]) -> None:
    """Concurrently overwrite each named current table with its DataFrame."""
    write_tasks = [
        partial(warehouse.current(name).replace, df) for name, df in tables.items()
    ]
    run_concurrently(warehouse.spark, write_tasks)


def record_checks(
    warehouse: Warehouse, checks: TableChecks, snapshots: Mapping[date, DataFrame]
) -> list[CheckResult]:
    """Run checks on a model's snapshot for each run date; write, log and return the results."""
    results = checks.run(snapshots)
    record_verdicts(warehouse, checks.model, results)
    return results


def record_verdicts(
    warehouse: Warehouse, subject: str, verdicts: Sequence[CheckResult]
) -> None:
    """Write check results partitioned by run date, and log each failure at its severity level."""
    for result in verdicts:
        if result.failures:
            level = logging.ERROR if result.blocks else logging.WARNING
            log_args = result.dt, result.model, result.check_name, result.failures
            _log.log(level, "%s %s: %s found %d", *log_args)
    results_df = create_small_dataframe(warehouse.spark, verdicts, _CHECK_RESULT_SCHEMA)
    results_df = results_df.withColumn("passed", F.col("failures") == 0)
    dates = sorted({result.dt for result in verdicts})
    store_report(warehouse.audit(CHECK_RESULTS, subject), results_df, dates)


def store_report(table: DatedTable, report: DataFrame, dates: Sequence[date]) -> None:
    """Write a report with a few rows per date, coalescing to avoid one small file per core."""
    if dates:
        table.replace(report.coalesce(math.ceil(len(dates) / _DATES_PER_TASK)), dates)
