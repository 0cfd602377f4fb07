"""Parse downloaded price pages into raw quotes and report on parser results."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.checks import WARN
from tillhouse.operators.markup import Layout, NumericFallbackLayout
from tillhouse.plans.ingestion.raw_layer import LoadCheck, land_and_load
from tillhouse.plans.models.staging import is_fallback
from tillhouse.runtime import (
    run_concurrently,
    with_literal_columns,
    materialize,
    create_small_dataframe,
    repartition_small_scan,
    union_by_name,
)
from tillhouse.schemas import PAGE_DOWNLOADS, QUOTES, SCRAPED_QUOTES
from tillhouse.sources import price_pages
from tillhouse.sources.loads import exclude_dates_in, read_loads, read_table
from tillhouse.sources.warehouse import Warehouse

_REJECTED_COLUMNS = ("fetch_id", "url", "parser_strategy", "html", "dt")
_CHECKS = (
    LoadCheck("check_fallback_quotes", lambda metrics: metrics.fallback_rows, WARN),
    LoadCheck("check_rejected_pages", lambda metrics: metrics.rejected_pages),
    LoadCheck("check_failed_downloads", lambda metrics: metrics.failed_downloads),
)


def load_competitor_prices(
    warehouse: Warehouse,
    downloads: DataFrame,
    dates: Sequence[date],
    default_quotes: DataFrame | None = None,
) -> DataFrame:
    """Load quotes from ``downloads``, the download log for ``dates``, and return the load metrics.

    Failed downloads and pages with no quotes fail a check without blocking other pages. Pages with
    no quotes are quarantined with their HTML. Dates with no quotes use the rows from
    ``default_quotes``, if provided.
    """
    final_downloads = materialize(price_pages.select_final_downloads(downloads))
    parsed = materialize(
        price_pages.extract_quotes(price_pages.daily_pages(downloads, final_downloads))
    )
    quotes = parsed.filter("row_pos IS NOT NULL")
    rejected = parsed.filter("row_pos IS NULL").select(*_REJECTED_COLUMNS)
    failed = final_downloads.filter("NOT ok")
    lost_pages = union_by_name(
        [
            with_literal_columns(rejected, loss="rejected"),
            with_literal_columns(failed, loss="not_downloaded"),
        ]
    )
    if default_quotes is not None:
        quotes = union_by_name(
            [
                quotes,
                repartition_small_scan(exclude_dates_in(default_quotes, quotes), "dt"),
            ]
        )
    metrics, _ = run_concurrently(
        warehouse.spark,
        [
            partial(load_quotes, warehouse, quotes, dates, lost_pages),
            partial(
                warehouse.quarantine("rejected_pages").replace_compactly,
                rejected,
                dates,
            ),
        ],
    )
    return metrics


def load_quotes(
    warehouse: Warehouse,
    quotes: DataFrame,
    dates: Sequence[date],
    lost_pages: DataFrame | None = None,
) -> DataFrame:
    """Land and load extracted quotes, and return load metrics that include the parsers used.

    ``lost_pages`` has one row per page that produced no quotes, with the reason in ``loss``.
    """
    date_spine = create_small_dataframe(
        warehouse.spark, [(day, None) for day in dates], "dt date, loss string"
    )
    report_inputs = [date_spine, quotes.withColumn("is_quote", F.lit(True))]
    if lost_pages is not None:
        report_inputs.append(lost_pages)
    strategies = F.array_join(F.sort_array(F.collect_set("parser_strategy")), ",")
    report = (
        union_by_name(report_inputs)
        .groupBy("dt")
        .agg(
            F.count("is_quote").alias("reported_rows"),
            F.when(strategies != "", strategies).alias("strategies"),
            F.sum(is_fallback().cast("int")).alias("fallback_rows"),
            F.count_if(F.col("loss") == "rejected").alias("rejected_pages"),
            F.count_if(F.col("loss") == "not_downloaded").alias("failed_downloads"),
        )
    )
    table = SCRAPED_QUOTES if "fetch_id" in quotes.columns else QUOTES
    return land_and_load(warehouse, table, quotes, dates, report=report, checks=_CHECKS)


def ingest_competitor_prices(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest the pages for ``run_date`` (default: all dates) and return the raw quote table."""
    (downloads,) = read_loads(spark, data_dir, PAGE_DOWNLOADS)
    warehouse = Warehouse(spark, warehouse_dir)
    dates = [run_date] if run_date else downloads.run_dates
    load_competitor_prices(warehouse, downloads.among(dates), dates)
    return warehouse.raw(SCRAPED_QUOTES).read()


def price_page_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final download attempt per URL and day, within the three-attempt limit."""
    return price_pages.select_final_downloads(
        read_table(spark, data_dir, PAGE_DOWNLOADS)
    )


def html_table_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract quotes from all downloaded pages in layout A (table cells identified by class)."""
    return _extract_layout_quotes(spark, data_dir, price_pages.TABLE_LAYOUT)


def html_card_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract quotes from all downloaded pages in layout B (cards with product/store attributes)."""
    return _extract_layout_quotes(spark, data_dir, price_pages.CARD_LAYOUT)


def html_composite_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract quotes from all downloaded pages in layout C (product and category in one cell)."""
    return _extract_layout_quotes(spark, data_dir, price_pages.COMPOSITE_LAYOUT)


def html_fallback_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fallback parser on all downloaded pages, extracting each number and nearby text."""
    return _extract_layout_quotes(spark, data_dir, price_pages.FALLBACK)


def rejected_price_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily pages that yield no quotes, with their HTML to help write a new parser."""
    pages = price_pages.daily_pages(read_table(spark, data_dir, PAGE_DOWNLOADS))
    return (
        price_pages.extract_quotes(pages)
        .filter("row_pos IS NULL")
        .select(*_REJECTED_COLUMNS)
    )


def html_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily layout usage and layout change counts to detect parser degradation early."""
    pages = price_pages.daily_pages(read_table(spark, data_dir, PAGE_DOWNLOADS))
    page_stats = (
        price_pages.extract_quotes(pages)
        .groupBy("url", "dt", "parser_strategy")
        .agg(F.count("row_pos").alias("quotes"))
    )
    previous_strategy = F.lag("parser_strategy").over(
        Window.partitionBy("url").orderBy("dt")
    )
    daily_stats = (
        page_stats.withColumn(
            "is_switch", F.col("parser_strategy") != previous_strategy
        )
        .groupBy("dt", "parser_strategy")
        .agg(
            F.count("*").alias("pages"),
            F.sum("quotes").alias("quotes"),
            F.count_if("is_switch").alias("switched"),
        )
    )
    total_pages = F.sum("pages").over(Window.partitionBy("dt"))
    return daily_stats.withColumn("page_share", F.col("pages") / total_pages)


def _extract_layout_quotes(
    spark: SparkSession, data_dir: str, layout: Layout | NumericFallbackLayout
) -> DataFrame:
    downloads = read_table(spark, data_dir, PAGE_DOWNLOADS)
    pages = repartition_small_scan(
        downloads.filter(price_pages.succeeded()).select("fetch_id", "html"), "fetch_id"
    )
    quotes = price_pages.extract_quotes(pages, [layout]).filter("row_pos IS NOT NULL")
    return quotes.select("fetch_id", "row_pos", *price_pages.QUOTE_COLUMNS)
