"""Ingestion steps shared by all sources: write landing files, load the raw table, record metrics.

Loading operates on a list of dates. A daily run passes one; a backfill passes many and produces
the same partitions and reports with one Spark job per step.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.operators.checks import ERROR, CheckResult
from tillhouse.plans.publishing import record_verdicts, store_report
from tillhouse.runtime import (
    run_concurrently,
    with_literal_columns,
    create_small_dataframe,
    union_by_name,
)
from tillhouse.schemas import InputTable
from tillhouse.sources.loads import Loads, row_counts
from tillhouse.sources.warehouse import Warehouse

LOAD_METRICS = "load_metrics"


class LoadCheck(NamedTuple):
    """A data quality check that derives its failure count from one load's metrics."""

    name: str
    failures: Callable[[Row], int | None]
    severity: str = ERROR


def _count_unreconciled_rows(load: Row) -> int:
    """Return loaded minus reported rows. A load with no reported count fails, even if empty."""
    if load.reported_rows is None:
        return max(load.loaded_rows, 1)
    return load.loaded_rows - load.reported_rows


RECONCILIATION_CHECK = LoadCheck("check_load_reconciles", _count_unreconciled_rows)


def land_and_load(
    warehouse: Warehouse,
    table: InputTable,
    rows: DataFrame,
    dates: Sequence[date],
    chunk_rows: int = 0,
    report: DataFrame | None = None,
    checks: Sequence[LoadCheck] = (),
) -> DataFrame:
    """Overwrite a table's landing and raw partitions for ``dates`` and return the load metrics.

    ``chunk_rows`` limits the rows per landing file. ``report`` holds the extractor's metrics, one
    row per ``dt`` with ``reported_rows`` and any extra columns; dates missing from it fail
    reconciliation. If it is omitted, source rows are counted independently of the write.
    ``checks`` run in addition to the standard checks. Metrics and check results are persisted,
    and failed checks do not abort the load.
    """
    landing = warehouse.landing(table)
    raw = warehouse.raw(table)
    report = row_counts(rows, dates) if report is None else report
    landing.replace(rows.select(*table.columns), dates, chunk_rows)
    landing_df = landing.read(dates)
    raw.replace(landing_df, dates)

    metrics_query = _compute_load_metrics(
        table, dates, landing_df, raw.read(dates), report
    )
    metric_rows = sorted(metrics_query.collect(), key=itemgetter("dt"))
    not_null_checks = (
        LoadCheck(f"not_null_{name}", itemgetter(f"null_{name}"))
        for name in table.required
    )
    checks = [RECONCILIATION_CHECK, *not_null_checks, *checks]
    check_results = [
        CheckResult(
            table.name,
            name,
            severity,
            abs(count_failures(row) or 0),
            row.loaded_rows,
            row.dt,
        )
        for row in metric_rows
        for name, count_failures, severity in checks
    ]
    metrics = create_small_dataframe(warehouse.spark, metric_rows, metrics_query.schema)
    run_concurrently(
        warehouse.spark,
        [
            partial(
                store_report, warehouse.audit(LOAD_METRICS, table.name), metrics, dates
            ),
            partial(record_verdicts, warehouse, table.name, check_results),
        ],
    )
    return metrics


def rebuild_raw(warehouse: Warehouse, tables: Sequence[InputTable]) -> DataFrame:
    """Rebuild raw tables using only their landing files, and profile each rebuilt partition.

    Returns tabela, dt, row_count, null_cells and text_length. These metrics reveal whether the file
    format dropped rows, conflated nulls with empty strings or altered string values.
    """

    def rebuild_table(table: InputTable) -> DataFrame:
        landing_loads = Loads.of_table(warehouse.landing(table))
        warehouse.raw(table).replace(landing_loads.rows, landing_loads.dates)
        raw_df = warehouse.raw(table).read(landing_loads.dates)
        null_count = sum(F.col(name).isNull().cast("bigint") for name in raw_df.columns)
        string_columns = [name for name, dtype in raw_df.dtypes if dtype == "string"]
        text_length = sum(
            F.coalesce(F.length(name), F.lit(0)).cast("bigint")
            for name in string_columns
        )
        return raw_df.groupBy(F.lit(table.name).alias("tabela"), "dt").agg(
            F.count("*").alias("row_count"),
            F.sum(null_count).alias("null_cells"),
            F.sum(text_length).alias("text_length"),
        )

    return union_by_name(
        run_concurrently(
            warehouse.spark, [partial(rebuild_table, table) for table in tables]
        )
    )


def _compute_load_metrics(
    table: InputTable,
    dates: Sequence[date],
    landing_df: DataFrame,
    raw_df: DataFrame,
    report: DataFrame,
) -> DataFrame:
    """Return one row of metrics for each of ``dates``, with zero counts for empty loads."""
    files_per_partition = Counter(
        path.split("/")[-2] for path in landing_df.inputFiles()
    )
    file_counts = [(day, files_per_partition[f"dt={day}"]) for day in dates]
    extract_metrics = union_by_name(
        [
            create_small_dataframe(
                landing_df.sparkSession, file_counts, "dt date, landed_files bigint"
            ),
            report,
        ]
    )
    null_flags = (F.col(name).isNull().alias(f"null_{name}") for name in table.required)
    row_flags = raw_df.select("dt", F.lit(True).alias("loaded_rows"), *null_flags)
    metrics = (
        union_by_name([row_flags, extract_metrics])
        .groupBy("dt")
        .agg(
            *(
                F.count_if(name).alias(name)
                for name in row_flags.columns
                if name != "dt"
            ),
            *(
                F.max(name).alias(name)
                for name in extract_metrics.columns
                if name != "dt"
            ),
        )
    )
    return with_literal_columns(metrics, tabela=table.name)
