"""Live pipeline sources for the sales API and competitor websites.

Data is fetched lazily when a step reads it, so a resumed run that has already loaded the data
makes no requests.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime import create_small_dataframe
from tillhouse.schemas import API_REQUESTS, PAGE_DOWNLOADS, InputTable
from tillhouse.sources.http import RetryPolicy
from tillhouse.sources.loads import Loads
from tillhouse.sources.price_pages import download_pages
from tillhouse.sources.sales_api import RETRY_POLICY, WORKERS_PER_SHOP, pull_pages
from tillhouse.sources.warehouse import Warehouse


def fetch_api_pulls(
    warehouse: Warehouse,
    endpoints: Sequence[str],
    token: str,
    run_date: date,
    policy: RetryPolicy = RETRY_POLICY,
    workers: int = WORKERS_PER_SHOP,
) -> Loads:
    """Lazily pull each shop's order endpoint. A shop's ``pull_id`` is stable across runs."""
    rows = [(run_date, endpoint) for endpoint in sorted(set(endpoints))]
    shops = create_small_dataframe(warehouse.spark, rows, "dt date, endpoint string")
    shops = shops.withColumn("pull_id", F.xxhash64("endpoint"))

    def fetch() -> DataFrame:
        return pull_pages(shops, token, policy=policy, workers=workers)

    return _lazy_loads(warehouse, API_REQUESTS, fetch, run_date, endpoints)


def fetch_price_pages(
    warehouse: Warehouse, urls: Sequence[str], run_date: date
) -> Loads:
    """Lazily download each price page, producing one row per attempt."""
    rows = [(run_date, url) for url in urls]
    urls_df = create_small_dataframe(warehouse.spark, rows, "dt date, url string")
    return _lazy_loads(
        warehouse, PAGE_DOWNLOADS, lambda: download_pages(urls_df), run_date, urls
    )


def _lazy_loads(
    warehouse: Warehouse,
    log: InputTable,
    fetch: Callable[[], DataFrame],
    run_date: date,
    urls: Sequence[str],
) -> Loads:
    """Return loads that refetch on every read, offsetting IDs past the day's highest logged ID."""
    id_column = log.columns[0]

    def read_rows(dates: Sequence[date]) -> DataFrame:
        max_id = (
            warehouse.raw(log).read([run_date]).agg(F.max(id_column)).first()[0] or 0
        )
        return (
            fetch()
            .withColumn(id_column, F.col(id_column) + max_id + 1)
            .filter(F.col("dt").isin(*dates))
        )

    return Loads((run_date,), read_rows, origin=" ".join(sorted(urls)), is_live=True)
