"""Ingest customers, products and order lines from the shop database without transformation."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.ingestion.raw_layer import LoadCheck, land_and_load
from tillhouse.schemas import CUSTOMERS, ORDER_LINES, PRODUCTS, InputTable
from tillhouse.sources.loads import Loads, latest_date, read_loads, row_counts
from tillhouse.sources.sqlite import CHUNK_ROWS, read_sqlite
from tillhouse.sources.warehouse import Warehouse

# Source table names in the shop database.
DATABASE_TABLES = {
    CUSTOMERS: "clientes",
    PRODUCTS: "produtos",
    ORDER_LINES: "itens_pedido",
}
# Expected row count for a full extract of the order lines.
EXPECTED_ORDER_LINES = 5_000_000


def extract_table(
    spark: SparkSession,
    database_files: Sequence[str],
    table: InputTable,
    run_date: date,
    chunk_rows: int = CHUNK_ROWS,
) -> Loads:
    """Extract one of ``DATABASE_TABLES`` as the load for ``run_date``. Files are opened lazily."""

    def read_rows(schema: str, dates: Sequence[date]) -> DataFrame:
        df = read_sqlite(
            spark, database_files, DATABASE_TABLES[table], schema, chunk_rows
        )
        return df.withColumn("dt", F.lit(run_date)).filter(F.lit(run_date in dates))

    return Loads(
        (run_date,),
        partial(read_rows, table.schema.removesuffix(", dt date")),
        origin=" ".join(sorted(map(str, database_files))),
        account=lambda dates: row_counts(read_rows("_rowid_ bigint", dates), dates),
    )


def load_order_lines(
    warehouse: Warehouse,
    order_lines: DataFrame,
    dates: Sequence[date],
    chunk_rows: int = CHUNK_ROWS,
    expected_rows: int = EXPECTED_ORDER_LINES,
    report: DataFrame | None = None,
) -> DataFrame:
    """Land order lines in chunks, load them, validate the row count and return the load metrics."""
    row_count_check = LoadCheck(
        "check_row_count", lambda metrics: metrics.loaded_rows - expected_rows
    )
    return land_and_load(
        warehouse,
        ORDER_LINES,
        order_lines,
        dates,
        chunk_rows,
        report,
        [row_count_check],
    )


def ingest_order_lines(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
    chunk_rows: int = CHUNK_ROWS,
    expected_rows: int = EXPECTED_ORDER_LINES,
) -> DataFrame:
    """Ingest order lines for ``run_date`` (default: the latest date) and return that partition."""
    (order_lines,) = read_loads(spark, data_dir, ORDER_LINES)
    warehouse = Warehouse(spark, warehouse_dir)
    dates = [run_date or latest_date(order_lines)]
    load_order_lines(
        warehouse, order_lines.among(dates), dates, chunk_rows, expected_rows
    )
    return warehouse.raw(ORDER_LINES).read(dates)


def ingest_customers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest customers for ``run_date`` (default: all dates) and return the raw table."""
    return _ingest_master(spark, data_dir, CUSTOMERS, warehouse_dir, run_date)


def ingest_products(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest products for ``run_date`` (default: all dates) and return the raw table."""
    return _ingest_master(spark, data_dir, PRODUCTS, warehouse_dir, run_date)


def _ingest_master(
    spark: SparkSession,
    data_dir: str,
    table: InputTable,
    warehouse_dir: str | None,
    run_date: date | None,
) -> DataFrame:
    """Ingest a master data table for ``run_date`` and return the raw table.

    If ``run_date`` is None, backfill all dates, then run the regular daily load for the latest one.
    """
    (source,) = read_loads(spark, data_dir, table)
    warehouse = Warehouse(spark, warehouse_dir)
    if run_date is None and source.dates:
        land_and_load(warehouse, table, source.rows, source.dates)
    dates = [run_date or latest_date(source)]
    land_and_load(warehouse, table, source.among(dates), dates)
    return warehouse.raw(table).read()
