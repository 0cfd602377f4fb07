"""Command-line interface for scheduled jobs and ad hoc queries."""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import plans, schemas
from tillhouse.filesystem import Folder
from tillhouse.plans.ingestion import live, refresh
from tillhouse.plans.ingestion.database import (
    DATABASE_TABLES,
    EXPECTED_ORDER_LINES,
    extract_table,
)
from tillhouse.plans.ingestion.raw_layer import rebuild_raw
from tillhouse.plans.jobs.current_marts import SUPERSEDED_BUILDS, publish_current_marts
from tillhouse.plans.jobs.daily import SOURCES, DailyRun, open_sources, source_dates
from tillhouse.plans.models.marts import headline
from tillhouse.runtime import build_session, releasing_scratch
from tillhouse.sources.sales_api import RETRY_POLICY, WORKERS_PER_SHOP
from tillhouse.sources.sqlite import CHUNK_ROWS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.api import ApiErrorWindows, OrderStatusUpsert
from tillhouse.streaming.customers import CustomerHistory
from tillhouse.streaming.order_lines import DailyLineRevenue, RawLineLoad
from tillhouse.streaming.prices import LatestCompetitorPrice
from tillhouse.streaming.runner import KeyedStreamJob

TOKEN_ENV_VAR = "TILLHOUSE_API_TOKEN"
STREAM_JOBS = {
    job.name: job
    for job in (
        RawLineLoad,
        DailyLineRevenue,
        OrderStatusUpsert,
        ApiErrorWindows,
        CustomerHistory,
        LatestCompetitorPrice,
    )
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find the public ``(spark, data_dir) -> DataFrame`` functions under ``tillhouse.plans``."""
    queries = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        members = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in members:
            signature = inspect.signature(function)
            is_public_definition = (
                function.__module__ == module.name and not name.startswith("_")
            )
            has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
            if (
                is_public_definition
                and has_query_params
                and signature.return_annotation is DataFrame
            ):
                queries[name] = function
    return queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show its result. Exit with a non-zero status if any source failed."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query_fn in discover_queries().items():
            print(f"{name}: {query_fn.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    with releasing_scratch():
        options.run(build_session(f"tillhouse {options.command}"), options).show(
            50, truncate=60
        )


def _daily(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse, options.keep_versions)
    run_date = options.date or date.today()
    retry_policy = replace(RETRY_POLICY, attempts=options.attempts)
    sources = _open_recorded_sources(spark, options.data) if options.data else {}
    for table in DATABASE_TABLES if options.database else ():
        sources[table] = extract_table(
            spark, options.database, table, run_date, options.read_rows
        )
    if options.api:
        sources[schemas.API_REQUESTS] = live.fetch_api_pulls(
            warehouse,
            options.api,
            _get_api_token(),
            run_date,
            retry_policy,
            options.workers,
        )
    if options.page:
        sources[schemas.PAGE_DOWNLOADS] = live.fetch_price_pages(
            warehouse, options.page, run_date
        )
    if not sources:
        raise SystemExit("no source to load: give --database, --api, --page or --data")
    job = DailyRun(
        warehouse,
        sources,
        source_dates(sources) if options.backfill else [run_date],
        chunk_rows=options.chunk_rows,
        expected_order_lines=options.expected_lines,
        full_refresh=options.full_refresh,
        start_over=options.start_over,
        api_policy=retry_policy,
    )
    mart_df = job.run()
    _exit_if_failed(job.failed_sources())
    return headline(mart_df)


def _scrape(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse)
    dates = [options.date or date.today()]
    downloads = live.fetch_price_pages(warehouse, options.page, *dates)
    outcomes_df = refresh.refresh_competitor_prices(warehouse, downloads.rows, dates)
    _exit_if_failed(refresh.count_failed_fetches(warehouse, schemas.QUOTES, dates))
    return outcomes_df


def _exit_if_failed(failed_source_count: int) -> None:
    if failed_source_count:
        raise SystemExit(
            f"{failed_source_count} of the sources failed; everything else is up to date"
        )


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return publish_current_marts(
        spark, options.data, options.warehouse, options.date, options.keep_builds
    )


def _rebuild_raw(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    tables = (*schemas.SALES_TABLES, schemas.SCRAPED_QUOTES)
    return rebuild_raw(Warehouse(spark, options.warehouse), tables)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = STREAM_JOBS[options.job](Warehouse(spark, options.warehouse))
    if options.compact and isinstance(job, KeyedStreamJob):
        job.compact()
    return job.run(
        job.watch(options.inbox, state_partitions=options.partitions), options.every
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query_fn = discover_queries()[options.name]
    kwargs = {"warehouse_dir": options.warehouse, "run_date": options.date}
    kwargs = {name: value for name, value in kwargs.items() if value is not None}
    if (
        unsupported_args := kwargs.keys()
        - inspect.signature(query_fn).parameters.keys()
    ):
        raise SystemExit(
            f"{options.name} takes no {' and no '.join(sorted(unsupported_args))}"
        )
    result_df = query_fn(spark, options.data, **kwargs)
    if options.output is None:
        return result_df
    result_df.write.parquet(options.output)
    return spark.read.parquet(options.output)


def _open_recorded_sources(spark: SparkSession, data_dir: str) -> dict:
    available_tables = [
        table for table in SOURCES if Folder(spark, data_dir).holds(table.file_name)
    ]
    return open_sources(spark, data_dir, available_tables)


def _get_api_token() -> str:
    if not os.environ.get(TOKEN_ENV_VAR):
        raise SystemExit(f"set {TOKEN_ENV_VAR} to the sales API's bearer token")
    return os.environ[TOKEN_ENV_VAR]


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    def add_command(name: str, handler: Callable, summary: str) -> Callable:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse", required=name != "query", help="the warehouse folder"
        )
        return subparser.add_argument

    add_arg = add_command(
        "daily", _daily, "load all sources and bring every table up to date"
    )
    add_arg("--date", type=date.fromisoformat, help="the run date; today by default")
    add_arg("--database", nargs="+", metavar="FILE", help="the shop's SQLite files")
    add_arg(
        "--api",
        nargs="+",
        metavar="URL",
        help=f"order endpoints; the token is ${TOKEN_ENV_VAR}",
    )
    add_arg("--page", nargs="+", metavar="URL", help="competitors' price pages")
    add_arg("--data", help="a folder of input tables, for every source not given live")
    add_arg(
        "--backfill", action="store_true", help="run every date that the sources hold"
    )
    add_arg(
        "--workers",
        type=_positive,
        default=WORKERS_PER_SHOP,
        help="requests at a time per shop",
    )
    add_arg(
        "--attempts",
        type=_positive,
        default=RETRY_POLICY.attempts,
        help="tries per API page",
    )
    add_arg(
        "--read-rows",
        type=_positive,
        default=CHUNK_ROWS,
        help="database rows read at a time",
    )
    add_arg(
        "--keep-versions",
        type=_positive,
        help="versions kept per model; all by default",
    )
    add_arg(
        "--chunk-rows",
        type=int,
        default=CHUNK_ROWS,
        help="order lines per landing file",
    )
    add_arg(
        "--expected-lines",
        type=int,
        default=EXPECTED_ORDER_LINES,
        help="order lines per load",
    )
    add_arg(
        "--full-refresh",
        action="store_true",
        help="rebuild merged tables from the new load alone",
    )
    add_arg(
        "--start-over",
        action="store_true",
        help="redo the completed steps of a broken run",
    )

    add_arg = add_command(
        "scrape", _scrape, "download competitors' price pages and load their quotes"
    )
    add_arg("--date", type=date.fromisoformat, help="the run date; today by default")
    add_arg("--page", nargs="+", metavar="URL", required=True)

    add_arg = add_command(
        "publish", _publish, "rebuild and publish dimensions, facts and mart from loads"
    )
    add_arg(
        "--data",
        required=True,
        help="a folder of input tables, such as <warehouse>/raw",
    )
    add_arg(
        "--date",
        type=date.fromisoformat,
        help="the run date; by default every date in turn",
    )
    add_arg(
        "--keep-builds",
        type=int,
        default=SUPERSEDED_BUILDS,
        help="superseded builds to keep",
    )

    add_command(
        "rebuild-raw", _rebuild_raw, "recreate the raw tables from the landing files"
    )

    add_arg = add_command(
        "stream", _stream, "apply the files that land in a folder to a table"
    )
    add_arg("job", choices=STREAM_JOBS)
    add_arg("--inbox", required=True, help="the folder to watch")
    add_arg(
        "--every", help="keep running with a batch at this interval, such as '1 minute'"
    )
    add_arg(
        "--partitions",
        type=_positive,
        help="partitions of the job's state, on its first run",
    )
    add_arg(
        "--compact",
        action="store_true",
        help="first store a keyed table whole, for faster reads",
    )

    add_arg = add_command("query", _query, "run one query")
    add_arg(
        "name", choices=discover_queries(), metavar="NAME", help="see 'tillhouse list'"
    )
    add_arg(
        "--data",
        required=True,
        help="a folder of input tables, such as <warehouse>/raw",
    )
    add_arg(
        "--date", type=date.fromisoformat, help="the run date, for jobs that take one"
    )
    add_arg("--output", help="a new folder for the result, as Parquet")
    return parser
