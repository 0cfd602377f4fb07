"""Data quality checks on raw loads: completeness, key uniqueness and referential integrity."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import percent
from tillhouse.operators.checks import (
    find_duplicate_values,
    find_rows_with_nulls,
    find_unaccepted_values,
)
from tillhouse.operators.dedup import deduplicate_by_key, desc_nulls_last_order
from tillhouse.operators.merge import get_unmergeable_rows
from tillhouse.plans.ingestion.database import EXPECTED_ORDER_LINES
from tillhouse.plans.models.declared_checks import (
    MAX_ORPHAN_PERCENT,
    ORDER_STATUSES,
    ORPHAN_METRICS,
)
from tillhouse.plans.models.staging import is_fallback
from tillhouse.runtime import (
    run_concurrently,
    with_literal_columns,
    create_small_dataframe,
    union_by_name,
)
from tillhouse.schemas import (
    API_ORDERS,
    CUSTOMERS,
    LOAD_REPORTS,
    ORDER_LINES,
    PRODUCTS,
    QUOTES,
    RAW_TABLES,
    SALES_TABLES,
)
from tillhouse.sources.loads import Loads, read_latest_loads, read_loads, read_table
from tillhouse.sources.warehouse import Warehouse

# Columns that should each be unique, although no source enforces the constraint.
SOURCE_KEYS = {
    CUSTOMERS: ("cliente_id", "cpf"),
    PRODUCTS: ("produto_id",),
    ORDER_LINES: ("item_id",),
    API_ORDERS: ("pedido_id",),
}


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate key values in the latest load of each source."""
    return union_by_name(
        with_literal_columns(
            find_duplicate_values(load_df, key), tabela=table.name, coluna=key
        ).select(
            "tabela",
            "coluna",
            F.col(key).cast("string").alias("key_value"),
            "row_count",
        )
        for table, load_df in zip(
            SALES_TABLES, read_latest_loads(spark, data_dir, *SALES_TABLES)
        )
        for key in SOURCE_KEYS[table]
    )


def check_not_null(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count nulls per load and required column, and copy the failing rows to quarantine."""
    warehouse = Warehouse(spark, warehouse_dir)
    counts, writes = [], []
    for table, loads in zip(RAW_TABLES, read_loads(spark, data_dir, *RAW_TABLES)):
        write_quarantine = warehouse.quarantine(table.name).replace_compactly
        writes.append(
            partial(
                write_quarantine,
                find_rows_with_nulls(loads.rows, table.required),
                loads.dates,
            )
        )
        null_counts = (
            F.count_if(F.col(name).isNull()).alias(name) for name in table.required
        )
        per_load = loads.rows.groupBy("dt").agg(
            F.count("*").alias("row_count"), *null_counts
        )
        per_column = per_load.unpivot(
            ["dt", "row_count"], list(table.required), "coluna", "failures"
        )
        counts.append(with_literal_columns(per_column, tabela=table.name))
    run_concurrently(spark, writes)
    passed = (F.col("failures") == 0).alias("passed")
    return union_by_name(counts).select(
        "tabela", "coluna", "dt", "row_count", "failures", passed
    )


def check_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statuses in the latest API load that do not exactly match an accepted value."""
    return find_unaccepted_values(
        *read_latest_loads(spark, data_dir, API_ORDERS), "status", ORDER_STATUSES
    )


def check_row_count(
    spark: SparkSession, data_dir: str, expected_rows: int = EXPECTED_ORDER_LINES
) -> DataFrame:
    """Compare daily order-line counts with ``expected_rows``, including days with no load."""
    (lines,) = read_loads(spark, data_dir, ORDER_LINES)
    num_days = (lines.dates[-1] - lines.dates[0]).days + 1 if lines.dates else 0
    days = [lines.dates[0] + timedelta(offset) for offset in range(num_days)]
    days_with_previous_load = [
        (day, lines.date_as_of(day - timedelta(1))) for day in days
    ]
    load_counts = lines.rows.groupBy("dt").count()
    row_count = F.coalesce("count", F.lit(0))
    return (
        create_small_dataframe(
            spark, days_with_previous_load, "dt date, previous_dt date"
        )
        .join(
            F.broadcast(load_counts), "dt", "left"
        )  # Safe to broadcast: one row per load.
        .join(
            F.broadcast(load_counts.toDF("previous_dt", "previous_count")),
            "previous_dt",
            "left",
        )
        .select(
            "dt",
            row_count.alias("row_count"),
            F.lit(expected_rows).cast("bigint").alias("expected_rows"),
            (row_count - F.col("previous_count")).alias("row_change"),
            (row_count == expected_rows).alias("passed"),
        )
    )


def check_load_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's row count with the latest reports of its batches.

    A load with no report fails the check.
    """
    reports = read_table(spark, data_dir, LOAD_REPORTS)
    reports = reports.filter(
        F.col("tabela").isin([table.name for table in SALES_TABLES])
    )
    latest_reports = deduplicate_by_key(
        reports,
        ["tabela", "dt", "lote_id"],
        desc_nulls_last_order("reported_at", "relatorio_id"),
    )
    load_counts = [
        with_literal_columns(
            read_table(spark, data_dir, table).groupBy("dt").count(), tabela=table.name
        )
        for table in SALES_TABLES
    ]
    return (
        union_by_name([latest_reports, *load_counts])
        .groupBy("tabela", "dt")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("loaded_rows"),
            F.sum("linhas_processadas").alias("reported_rows"),
        )
        .withColumn("passed", F.col("loaded_rows").eqNullSafe(F.col("reported_rows")))
    )


def check_fallback_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads with quotes from the fallback parser, which indicate a page layout change."""
    (quotes,) = read_loads(spark, data_dir, QUOTES)
    return quotes.rows.groupBy("dt").agg(
        F.count("*").alias("quotes"),
        F.count_if(is_fallback()).alias("linhas_via_fallback"),
        (F.count_if(is_fallback()) == 0).alias("passed"),
        (F.col("dt") == F.lit(quotes.newest_date)).alias("is_newest"),
    )


def check_ambiguous_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer ids that map to multiple CPFs, with counts of their unattributable sales."""
    customers, lines, orders = read_latest_loads(
        spark, data_dir, CUSTOMERS, ORDER_LINES, API_ORDERS
    )
    ambiguous_ids = (
        customers.filter(F.col("cliente_id").isNotNull())
        .groupBy("cliente_id")
        .agg(F.count_distinct("cpf").alias("cpf_count"))
        .filter("cpf_count > 1")
    )
    for sales, count_column in ((lines, "line_rows"), (orders, "api_rows")):
        counts = sales.groupBy("cliente_id").agg(F.count("*").alias(count_column))
        ambiguous_ids = ambiguous_ids.join(counts, "cliente_id", "left")
    return ambiguous_ids.fillna(0, ["line_rows", "api_rows"])


def check_orphan_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each load's percentage of order lines with an orphan customer or product id.

    Ids are checked against the master data as of the load date.
    """
    usage = key_usage(*read_loads(spark, data_dir, ORDER_LINES, CUSTOMERS, PRODUCTS))
    invalid_rows = F.sum(F.when(F.col("is_orphan"), F.col("line_rows")).otherwise(0))
    orphan_rate = percent(invalid_rows, F.sum("line_rows"))
    return (
        usage.groupBy("dt", F.col("coluna").alias("metrica"))
        .agg(
            invalid_rows.alias("invalid_rows"),
            orphan_rate.alias("taxa_pct"),
            (orphan_rate > MAX_ORPHAN_PERCENT).alias("warn"),
        )
        .replace(ORPHAN_METRICS, subset="metrica")
    )


def late_arriving_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and product ids that were ever orphans, with their resolution date, if any."""
    usage = key_usage(*read_loads(spark, data_dir, ORDER_LINES, CUSTOMERS, PRODUCTS))
    next_master_date = F.array_min(
        F.filter("master_dates", lambda day: day > F.col("dt"))
    )
    return (
        usage.filter("is_orphan AND key_id IS NOT NULL")
        .groupBy("coluna", "key_id")
        .agg(
            F.min("dt").alias("first_orphan_dt"),
            F.min_by("line_rows", "dt").alias("line_rows"),
            F.min(next_master_date).alias("resolved_dt"),
        )
    )


def key_usage(lines: Loads, customers: Loads, products: Loads) -> DataFrame:
    """Count order lines per load, foreign key column (``coluna``) and value (``key_id``).

    ``is_orphan`` is true if the id was missing from the master data as of the load date, and
    ``master_dates`` lists the master loads that contain it. Lines are aggregated before the join,
    so a skewed key contributes only one row per load.
    """
    masters = {"cliente_id": customers, "produto_id": products}
    key_counts = (
        lines.rows.unpivot("dt", list(masters), "coluna", "key_id")
        .groupBy("coluna", "key_id", "dt")
        .agg(F.count("*").alias("line_rows"))
    )
    master_keys = (
        union_by_name(
            master.rows.unpivot("dt", key, "coluna", "key_id")
            for key, master in masters.items()
        )
        .groupBy("coluna", "key_id")
        .agg(F.collect_set("dt").alias("master_dates"))
    )
    as_of_dates = create_small_dataframe(
        lines.rows.sparkSession,
        [
            (key, day, master.date_as_of(day))
            for key, master in masters.items()
            for day in lines.dates
        ],
        "coluna string, dt date, master_dt date",
    )
    exists_in_master = F.array_contains("master_dates", F.col("master_dt")).eqNullSafe(
        True
    )
    return (
        key_counts.join(
            F.broadcast(as_of_dates), ["coluna", "dt"]
        )  # Broadcasts two rows per load.
        .join(master_keys, ["coluna", "key_id"], "left")
        .withColumn("is_orphan", ~exists_in_master)
    )


def merge_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys and rows quarantined by the merges, per sales source, load and reason."""

    def summarize(df: DataFrame, table_name: str, key: str) -> DataFrame:
        quarantined = get_unmergeable_rows(df, key, within=["dt"])
        return (
            with_literal_columns(quarantined, tabela=table_name)
            .groupBy("tabela", "dt", "reason")
            .agg(
                F.count_distinct(key).alias("key_count"),
                F.sum("copies").alias("row_count"),
            )
        )

    lines, orders = (
        read_table(spark, data_dir, table) for table in (ORDER_LINES, API_ORDERS)
    )
    summary_tasks = [
        partial(summarize, lines, ORDER_LINES.name, "item_id"),
        partial(summarize, orders.drop("source_page"), API_ORDERS.name, "pedido_id"),
    ]
    return union_by_name(run_concurrently(spark, summary_tasks))
