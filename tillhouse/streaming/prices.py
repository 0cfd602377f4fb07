"""Streaming job for downloaded price pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import PAGE_DOWNLOADS
from tillhouse.sources.price_pages import KNOWN_LAYOUTS, extract_quotes, succeeded
from tillhouse.streaming.runner import KeyedStreamJob


class LatestCompetitorPrice(KeyedStreamJob):
    """Maintains the latest price per product and competitor, breaking ties by lowest price.

    Only known layouts are parsed, so if a page's layout changes, earlier prices are retained
    rather than overwritten with unreliable values.
    """

    name = "latest_competitor_price"
    source = PAGE_DOWNLOADS

    def rows(self, stream: DataFrame) -> DataFrame:
        pages = stream.filter(succeeded()).select("fetched_at", "html")
        quotes = extract_quotes(pages, KNOWN_LAYOUTS)
        return quotes.select(
            "produto_nome", "concorrente", "preco", "fetched_at"
        ).dropna()

    def reduce(self, df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("fetched_at", -F.col("preco"), "preco")).alias("latest")
        prices = df.groupBy("produto_nome", "concorrente").agg(latest)
        return prices.select(
            "produto_nome", "concorrente", "latest.preco", "latest.fetched_at"
        )
