"""Daily job: load all sources, update the incremental tables, rebuild the marts and run checks.

Each step reads state from before its date and overwrites that date's output, so steps and runs are
idempotent. If none of a table's sources has a load on a date, the table keeps its previous version
instead of being copied. Consumer-facing tables are published last.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.checks import ERROR, TableChecks, CheckResult
from tillhouse.plans.ingestion import refresh
from tillhouse.plans.ingestion.api_orders import load_api_orders
from tillhouse.plans.ingestion.competitor_prices import (
    load_competitor_prices,
    load_quotes,
)
from tillhouse.plans.ingestion.database import EXPECTED_ORDER_LINES, load_order_lines
from tillhouse.plans.ingestion.raw_layer import LOAD_METRICS, land_and_load
from tillhouse.plans.jobs.progress import ProgressTracker
from tillhouse.plans.models import incremental, marts, staging
from tillhouse.plans.models.customer_history import advance_history
from tillhouse.plans.models.declared_checks import (
    CUSTOMER_HISTORY,
    CUSTOMER_ID_BRIDGE,
    DAILY_REVENUE_MART,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FCT_API_ORDERS,
    FCT_ORDER_LINES,
    PUBLISHED_CHECKS,
    STG_API_ORDERS,
    STG_CUSTOMERS,
    STG_ORDER_LINES,
    STG_PRODUCTS,
    with_orphan_rate_from_totals,
)
from tillhouse.plans.publishing import CHECK_RESULTS, record_verdicts, store_report
from tillhouse.runtime import run_concurrently, releasing_scratch, union_by_name
from tillhouse.schemas import (
    API_ORDERS,
    API_REQUESTS,
    CUSTOMERS,
    ORDER_LINES,
    PAGE_DOWNLOADS,
    PRODUCTS,
    QUOTES,
    RAW_TABLES,
    SALES_TABLES,
    InputTable,
)
from tillhouse.sources.http import RetryPolicy
from tillhouse.sources.loads import Loads, read_loads
from tillhouse.sources.sales_api import RETRY_POLICY
from tillhouse.sources.sqlite import CHUNK_ROWS
from tillhouse.sources.warehouse import Warehouse

Versions = dict[date, DataFrame]

SOURCES = (*RAW_TABLES, API_REQUESTS, PAGE_DOWNLOADS)

# Daily order-line aggregates, so the mart need not rescan the large fact table when it is unchanged.
LINE_TOTALS = TableChecks("order_line_day_totals")
# Each stored model gets a new version whenever one of these tables has a load.
SOURCE_DEPENDENCIES = {
    STG_ORDER_LINES: (ORDER_LINES,),
    STG_API_ORDERS: (API_ORDERS,),
    CUSTOMER_HISTORY: (CUSTOMERS,),
    DIM_CUSTOMER: (CUSTOMERS,),
    DIM_PRODUCT: (PRODUCTS,),
    LINE_TOTALS: (ORDER_LINES,),
    FCT_API_ORDERS: (API_ORDERS, CUSTOMERS, PRODUCTS),
    DAILY_REVENUE_MART: SALES_TABLES,
}

# Models that are views over a raw load or another model, and so have no stored versions.
_VIEWS = {
    CUSTOMER_ID_BRIDGE: (CUSTOMERS, staging.id_bridge),
    STG_PRODUCTS: (PRODUCTS, lambda df, within=(): staging.parse_columns(df, PRODUCTS)),
    FCT_ORDER_LINES: (STG_ORDER_LINES, marts.order_line_fact),
}
_FETCH_LOG_BY_TABLE = {API_ORDERS: API_REQUESTS, QUOTES: PAGE_DOWNLOADS}
_SOURCE_CHECKS = (
    "check_aborted_pulls",
    "check_rejected_pages",
    "check_failed_downloads",
)
_log = logging.getLogger(__name__)


class DailyRun:
    """Runs the daily job against a warehouse for one or more dates.

    ``sources`` may contain any subset of ``SOURCES``. Orders parsed from the API request log and
    quotes parsed from downloaded pages replace any pre-parsed rows for the same date. A multi-date
    run produces the same tables as one run per date, oldest first, but shares Spark jobs.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        sources: Mapping[InputTable, Loads],
        dates: Sequence[date],
        chunk_rows: int = CHUNK_ROWS,
        expected_order_lines: int = EXPECTED_ORDER_LINES,
        full_refresh: bool = False,
        start_over: bool = False,
        api_policy: RetryPolicy = RETRY_POLICY,
    ):
        self.warehouse = warehouse.compressing_text()
        self.sources = sources
        self.dates = sorted(set(dates))
        self.chunk_rows = chunk_rows
        self.expected_order_lines = expected_order_lines
        self.full_refresh = full_refresh
        self.api_policy = api_policy
        origins = sorted(
            (table.name, loads.origin, loads.dates) for table, loads in sources.items()
        )
        job_params = (
            self.dates,
            origins,
            chunk_rows,
            expected_order_lines,
            full_refresh,
            api_policy,
        )
        self._progress = ProgressTracker(
            warehouse.root / "progress", repr(job_params), start_over
        )
        self._errors: list[Exception] = []
        # Safe to cache because a table is only opened after the step that writes it.
        self._raw = cache(lambda table: Loads.of_table(warehouse.raw(table)))
        self._written: dict[TableChecks, Versions] = {}
        self._stacked = cache(self._stack_versions)

    def run(self) -> DataFrame:
        """Run all pending steps and return the revenue mart for the last date.

        Failed checks are recorded and logged but do not stop the run. A failed source falls back
        to its earlier data and is reported by ``failed_sources``. An exception raised while reading
        a source is re-raised once everything else is up to date.
        """
        with releasing_scratch():
            self._together(self._update_sales, partial(self.load, QUOTES))
        self.finish()
        return self._as_of(DAILY_REVENUE_MART, self.dates[-1])

    def load(self, *tables: InputTable) -> None:
        """Land and load the given raw tables concurrently."""
        self._together(*(partial(self._try_to_load, table) for table in tables))

    def finish(self) -> None:
        """Mark the attempt finished so it cannot be resumed, and raise the first load error, if any."""
        self._progress.finish()
        if self._errors:
            raise self._errors[0]

    def failed_sources(self) -> int:
        """Count this run's aborted API pulls, failed downloads and rejected pages."""
        failure_count = 0
        for table, log_table in _FETCH_LOG_BY_TABLE.items():
            if log_table in self.sources and self.sources[log_table].is_live:
                failure_count += refresh.count_failed_fetches(
                    self.warehouse, table, self.sources[log_table].dates
                )
            elif log_table in self.sources:
                schema = "check_name string, failures bigint, dt date"
                results_df = self.warehouse.audit(
                    CHECK_RESULTS, table.name, schema
                ).read(self.dates)
                source_checks_df = results_df.filter(
                    F.col("check_name").isin(*_SOURCE_CHECKS)
                )
                failure_count += source_checks_df.agg(F.sum("failures")).first()[0] or 0
        return failure_count

    def merge_order_lines(self) -> None:
        """Upsert the new order-line loads into their staging table."""
        inputs = map(self._raw, (ORDER_LINES, CUSTOMERS, PRODUCTS))
        merge = partial(
            incremental.merge_order_lines, self.warehouse, *inputs, at_once=True
        )
        self._advance(STG_ORDER_LINES, partial(merge, full_refresh=self.full_refresh))

    def _update_sales(self) -> None:
        self._together(self._update_from_database, self._update_from_api)
        self._rebuild(
            FCT_API_ORDERS, marts.api_order_fact, STG_API_ORDERS, CUSTOMERS, PRODUCTS
        )
        self._together(
            self._update_mart, partial(self._test, STG_API_ORDERS, FCT_API_ORDERS)
        )

    def _update_mart(self) -> None:
        self._rebuild(
            DAILY_REVENUE_MART, marts.mart_from_totals, FCT_API_ORDERS, LINE_TOTALS
        )
        self._together(
            partial(self._test, DAILY_REVENUE_MART),
            self._report_headlines,
            *(partial(self._publish, checks) for checks in PUBLISHED_CHECKS),
        )

    def _update_from_api(self) -> None:
        self.load(API_ORDERS)
        merge = partial(
            incremental.merge_api_orders, self.warehouse, self._raw(API_ORDERS)
        )
        self._advance(
            STG_API_ORDERS, partial(merge, full_refresh=self.full_refresh, at_once=True)
        )

    def _update_from_database(self) -> None:
        self.load(CUSTOMERS, PRODUCTS, ORDER_LINES)
        self._together(
            self._update_order_lines, self._update_customers, self._update_products
        )

    def _update_order_lines(self) -> None:
        self.merge_order_lines()
        self._rebuild(LINE_TOTALS, marts.line_totals, FCT_ORDER_LINES)
        self._progress.step("order-line-tests", self._test_order_lines)

    def _update_customers(self) -> None:
        staged_customers = _deduplicate_customer_loads(self._raw(CUSTOMERS))
        self._advance(
            CUSTOMER_HISTORY, partial(advance_history, self.warehouse, staged_customers)
        )
        self._rebuild(DIM_CUSTOMER, marts.customer_dimension, CUSTOMER_HISTORY)
        check_customers = partial(self._test_people, staged_customers)
        self._together(
            partial(
                self._progress.step, f"{STG_CUSTOMERS.model}-tests", check_customers
            ),
            partial(self._test, CUSTOMER_ID_BRIDGE, CUSTOMER_HISTORY, DIM_CUSTOMER),
        )

    def _update_products(self) -> None:
        self._rebuild(
            DIM_PRODUCT, lambda df, _: marts.product_dimension(df), STG_PRODUCTS
        )
        self._test(STG_PRODUCTS, DIM_PRODUCT)

    def _try_to_load(self, table: InputTable) -> None:
        try:
            self._progress.step(table.name, partial(self._load, table))
        except Exception as error:
            # Downstream steps continue without this load, so a retry must not skip them.
            self._progress.finish()
            self._errors.append(error)
            _log.error("%s could not be loaded: %s", table.name, error)
            failures = [
                CheckResult(table.name, "check_extracted", ERROR, 1, 0, d)
                for d in self.dates
            ]
            record_verdicts(self.warehouse, table.name, failures)

    def _load(self, table: InputTable) -> None:
        source, fetch_log = self.sources.get(table), self.sources.get(
            _FETCH_LOG_BY_TABLE.get(table)
        )
        # A missing load is reported as empty, unless its date precedes the source's first load.
        first_load_date = self._first_load(table)
        dates = [day for day in self.dates if day >= first_load_date]
        if fetch_log and fetch_log.is_live:
            fetched_df = fetch_log.among(fetch_log.dates)
            if table == API_ORDERS:
                refresh.refresh_api_orders(
                    self.warehouse, fetched_df, fetch_log.dates, self.api_policy
                )
            else:
                refresh.refresh_competitor_prices(
                    self.warehouse, fetched_df, fetch_log.dates
                )
            dates, fetch_log = [
                day for day in dates if day not in fetch_log.dates
            ], None
        if not dates or not (source or fetch_log):
            return
        source_df = source.among(dates) if source else None
        report = source.account(dates) if source and source.account else None
        if fetch_log and table == API_ORDERS:
            load_api_orders(
                self.warehouse,
                fetch_log.among(dates),
                dates,
                source_df,
                self.api_policy,
            )
        elif fetch_log:
            load_competitor_prices(
                self.warehouse, fetch_log.among(dates), dates, source_df
            )
        elif table == ORDER_LINES:
            sizes = self.chunk_rows, self.expected_order_lines
            load_order_lines(self.warehouse, source_df, dates, *sizes, report)
        elif table == QUOTES:
            load_quotes(self.warehouse, source_df, dates)
        else:
            land_and_load(self.warehouse, table, source_df, dates, report=report)

    def _first_load(self, table: InputTable) -> date:
        source_loads = filter(
            None, map(self.sources.get, (table, _FETCH_LOG_BY_TABLE.get(table)))
        )
        dates = [day for loads in source_loads for day in loads.dates]
        return min(dates + self.warehouse.raw(table).dates(), default=date.max)

    def _advance(
        self, checks: TableChecks, write: Callable[[list[date]], Versions]
    ) -> None:
        """Call ``write`` for all versions of a model after the last one that predates this run.

        Reloading an old date therefore also rebuilds the later versions that depend on it.
        """
        versions = self.warehouse.model(checks.model).versions()
        load_dates = (
            day
            for table in SOURCE_DEPENDENCIES[checks]
            for day in self._raw(table).dates
        )
        base_version = max(
            (day for day in versions if day < self.dates[0]), default=date.min
        )
        pending_dates = {day for day in (*versions, *load_dates) if day > base_version}
        if base_version == date.min:
            # Start all models on the same date, empty if necessary, so their inputs always exist.
            pending_dates.add(min(self.dates[-1], *map(self._first_load, SALES_TABLES)))
        self._written[checks] = (
            self._progress.step(checks.model, partial(write, sorted(pending_dates)))
            or {}
        )

    def _rebuild(
        self, checks: TableChecks, build: Callable, *inputs: TableChecks | InputTable
    ) -> None:
        """Write all pending versions of a model in one job."""

        def write_versions(dates: list[date]) -> Versions:
            df = build(
                *(self._stacked(source, *dates) for source in inputs), ["version"]
            )
            return self.warehouse.model(checks.model).write_all(df, dates)

        self._advance(checks, lambda dates: write_versions(dates) if dates else {})

    def _publish(self, checks: TableChecks) -> None:
        backing_table = _VIEWS[checks][0] if checks in _VIEWS else checks
        stamp = self.warehouse.model(backing_table.model).stamp()
        self.warehouse.current(checks.model).mirror(
            stamp, partial(self._as_of, checks, date.max)
        )

    def _test_order_lines(self) -> None:
        """Check the order-line fact and staging tables in one shuffle, as their keys are identical."""
        if not (dates := self._new_dates(FCT_ORDER_LINES)):
            return
        checks = FCT_ORDER_LINES
        staging_model = STG_ORDER_LINES.model
        # An interrupted run may have left an order-line version that was never aggregated.
        if dates == self._new_dates(LINE_TOTALS):
            checks = with_orphan_rate_from_totals(
                checks, self._stacked(LINE_TOTALS, *dates), "version"
            )
        results = checks.run_on(
            self._stacked(FCT_ORDER_LINES, *dates), "version", dates
        )
        key_results = [
            r._replace(model=staging_model)
            for r in results
            if "item_id" in r.check_name
        ]
        record = partial(record_verdicts, self.warehouse)
        self._together(
            partial(record, FCT_ORDER_LINES.model, results),
            partial(record, staging_model, key_results),
        )

    def _test_people(self, staged_customers: Loads) -> None:
        if dates := self._new_dates(CUSTOMERS):
            results = STG_CUSTOMERS.run_on(staged_customers.among(dates), "dt", dates)
            record_verdicts(self.warehouse, STG_CUSTOMERS.model, results)

    def _test(self, *models: TableChecks) -> None:
        def run_checks(checks: TableChecks) -> None:
            record_verdicts(self.warehouse, checks.model, self._verdicts(checks))

        self._together(
            *(
                partial(self._progress.step, f"{m.model}-tests", partial(run_checks, m))
                for m in models
            )
        )

    def _verdicts(self, checks: TableChecks) -> list[CheckResult]:
        if not (dates := self._new_dates(checks)):
            return []
        return checks.run_on(self._stacked(checks, *dates), "version", dates)

    def _report_headlines(self) -> None:
        def get_headline_metrics(day: date) -> DataFrame:
            # The mart has only one row per day, so coalesce it to avoid a shuffle.
            mart_df = self._as_of(DAILY_REVENUE_MART, day).coalesce(1)
            return marts.headline(mart_df).withColumn("dt", F.lit(day))

        if dates := self._new_dates(DAILY_REVENUE_MART):
            table = self.warehouse.audit("headline", DAILY_REVENUE_MART.model)
            store_report(table, union_by_name(map(get_headline_metrics, dates)), dates)

    def _new_dates(self, table: TableChecks | InputTable) -> list[date]:
        """Return the table's version or load dates, from this run's first date onward."""
        source = _VIEWS[table][0] if table in _VIEWS else table
        if isinstance(source, InputTable):
            dates = self._raw(source).dates
        else:
            dates = self.warehouse.model(source.model).versions()
        return [day for day in dates if day >= self.dates[0]]

    def _stack_versions(
        self, source: TableChecks | InputTable, *dates: date
    ) -> DataFrame:
        """Union the ``_as_of`` snapshots for several dates, with the date in a ``version`` column.

        Dates with their own load, or a version written by this run, share one scan. Versions from
        other runs may have different column types, so each is read separately.
        """
        if source in _VIEWS:
            table, view = _VIEWS[source]
            return view(self._stacked(table, *dates), ["version"])
        is_raw = isinstance(source, InputTable)
        same_schema_dates = (
            self._raw(source).dates if is_raw else self._written.get(source, {})
        )
        # Keep a single date as a literal, which Spark drops from grouping and join keys.
        batch_dates = (
            [day for day in dates if day in same_schema_dates] if len(dates) > 1 else []
        )
        other_dates = (day for day in dates if day not in batch_dates)
        scans = [
            self._as_of(source, day).withColumn("version", F.lit(day))
            for day in other_dates
        ]
        return union_by_name(
            [self._scan_together(source, batch_dates), *scans] if batch_dates else scans
        )

    def _scan_together(
        self, source: TableChecks | InputTable, dates: list[date]
    ) -> DataFrame:
        if isinstance(source, InputTable):
            return self._raw(source).among(dates).withColumnRenamed("dt", "version")
        schema = self._written[source][dates[0]].schema
        return self.warehouse.model(source.model).read_all(dates, schema)

    def _as_of(self, source: TableChecks | InputTable, day: date) -> DataFrame:
        """Return a snapshot of a raw table, view or stored model as of the given date."""
        if isinstance(source, InputTable):
            return self._raw(source).as_of(day)
        if source in _VIEWS:
            table, view = _VIEWS[source]
            return view(self._as_of(table, day))
        written_versions = self._written.get(source, {})
        if eligible_dates := [
            version for version in written_versions if version <= day
        ]:
            return written_versions[max(eligible_dates)]
        return self.warehouse.model(source.model).read(day)

    def _together(self, *actions: Callable[[], object]) -> list:
        return run_concurrently(self.warehouse.spark, actions)


def _deduplicate_customer_loads(customers: Loads) -> Loads:
    """Deduplicate customers within each load, memoizing the result for each set of dates."""

    @cache
    def deduplicate(*dates: date) -> DataFrame:
        return staging.deduplicate_large_customer_loads(customers.among(dates), ["dt"])

    return Loads(
        customers.dates,
        lambda dates: deduplicate(*sorted(set(dates) & set(customers.dates))),
    )


def open_sources(
    spark: SparkSession, data_dir: str, tables: Sequence[InputTable] = SOURCES
) -> dict[InputTable, Loads]:
    """Open the sources for a daily run from a directory of input tables."""
    table_loads = read_loads(spark, data_dir, *tables)
    return {
        table: replace(loads, origin=data_dir)
        for table, loads in zip(tables, table_loads)
    }


def source_dates(sources: Mapping[InputTable, Loads]) -> list[date]:
    """Return the sorted load dates across all sources, or today's date if there are none."""
    return sorted({day for loads in sources.values() for day in loads.dates}) or [
        date.today()
    ]


def daily_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Run the whole job for ``run_date``, or for every date in the inputs, and return the mart.

    Facts are built from the merged staging tables, so sales deleted from the source still count.
    """
    sources = open_sources(spark, data_dir)
    dates = [run_date] if run_date else source_dates(sources)
    return DailyRun(Warehouse(spark, warehouse_dir), sources, dates).run()


def load_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the five raw tables without building any models, and return the load metrics.

    A table is reported on every run date from its first load on, so a missed day shows as 0 rows.
    """
    sources = open_sources(spark, data_dir, RAW_TABLES)
    warehouse = Warehouse(spark, warehouse_dir)
    run = DailyRun(warehouse, sources, source_dates(sources), start_over=True)
    run.load(*RAW_TABLES)
    run.finish()
    schema = (
        "tabela string, reported_rows bigint, loaded_rows bigint, strategies string,"
        " fallback_rows bigint, dt date"
    )
    return union_by_name(
        warehouse.audit(LOAD_METRICS, table.name, schema).read() for table in RAW_TABLES
    )
