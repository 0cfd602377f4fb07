"""Download competitor price pages and extract quotes from their changing HTML layouts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import parse_price
from tillhouse.functions.text import split_trailing_label
from tillhouse.operators.attempts import filter_attempts_within_limit
from tillhouse.operators.markup import Layout, NumericFallbackLayout, extract_records
from tillhouse.runtime import repartition_small_scan
from tillhouse.sources import http

# Any failure is retried: three attempts, two seconds apart.
RETRY_POLICY = http.RetryPolicy(attempts=3, first_wait=2, longest_wait=2)

# Selectors and attributes for the three known page layouts.
TABLE_LAYOUT = Layout(
    "A",
    container="#tabela-precos",
    rows=("tr.produto-row",),
    cells={
        "produto_nome": ".nome",
        "categoria": ".categoria",
        "preco": ".preco",
        "concorrente": ".concorrente",
        "disponibilidade": ".estoque",
    },
)
CARD_LAYOUT = Layout(
    "B",
    container="#price-grid",
    every_container=True,
    rows=(".price-card",),
    cells={
        "categoria": ".pc-cat",
        "preco": ".pc-price",
        "disponibilidade": ".pc-stock",
    },
    attributes={"produto_nome": "data-product", "concorrente": "data-store"},
)
COMPOSITE_LAYOUT = Layout(
    "C",
    container=".comparativo",
    rows=("tbody", "tr"),
    cells={
        "concorrente": ".col-loja",
        "nome_e_categoria": ".col-item",
        "preco": ".col-valor",
        "disponibilidade": ".col-disp",
    },
)
FALLBACK = NumericFallbackLayout(
    "fallback",
    number="preco",
    context=("produto_nome", "categoria", "concorrente", "disponibilidade"),
)
KNOWN_LAYOUTS = (TABLE_LAYOUT, CARD_LAYOUT, COMPOSITE_LAYOUT)
LAYOUT_CHAIN = (*KNOWN_LAYOUTS, FALLBACK)
# The parser strategy recorded when no layout, including the fallback, extracts a quote.
NO_STRATEGY = "nenhuma"

QUOTE_COLUMNS = ("produto_nome", "categoria", "preco", "concorrente", "disponibilidade")


def download_pages(
    addresses: DataFrame,
    transport: http.Transport | None = None,
    policy: http.RetryPolicy = RETRY_POLICY,
    tasks: int | None = None,
) -> DataFrame:
    """Download each (dt, url) and return every attempt in the ``schemas.PAGE_DOWNLOADS`` schema.

    ``tasks`` is the number of concurrent downloads, by default one per core.
    """
    tasks = tasks or addresses.sparkSession.sparkContext.defaultParallelism
    # The URL list is tiny but slow to fetch; without repartitioning, Spark would use a single task.
    requests = (
        addresses.select("dt", "url")
        .distinct()
        .repartitionById(tasks, F.hash("dt", "url"))
    )
    log = http.fetch(requests, policy, transport or http.Transport())
    return log.selectExpr(
        "log_id AS fetch_id",
        "dt",
        "url",
        "finished_at AS fetched_at",
        "http_status",
        "body AS html",
    )


def succeeded() -> Column:
    """Return whether a download has status 200 and non-null HTML. The result is never null."""
    return F.col("http_status").eqNullSafe(200) & F.col("html").isNotNull()


def select_final_downloads(
    downloads: DataFrame, max_attempts: int = RETRY_POLICY.attempts
) -> DataFrame:
    """Select the first success within the retry limit, or else the last failure, per (dt, url)."""
    flagged_downloads = downloads.withColumn("ok", succeeded())
    eligible_attempts = filter_attempts_within_limit(
        flagged_downloads,
        ["dt", "url"],
        ["fetched_at", "fetch_id"],
        max_attempts,
        is_final=F.col("ok"),
    )
    return eligible_attempts.groupBy("dt", "url").agg(
        F.max_by("fetch_id", "attempt").alias("fetch_id"),
        F.max_by("http_status", "attempt").alias("http_status"),
        F.count("*").alias("attempts"),
        F.bool_or("ok").alias("ok"),
    )


def daily_pages(
    downloads: DataFrame, final_downloads: DataFrame | None = None
) -> DataFrame:
    """Return the page (fetch_id, dt, url, html) of each successful final download per URL and date.

    Pass ``final_downloads`` to reuse an existing result of ``select_final_downloads``.
    """
    final_downloads = (
        select_final_downloads(downloads)
        if final_downloads is None
        else final_downloads
    )
    join_keys = ["fetch_id", "dt"]  # fetch_id is only unique within a day's log.
    pages = repartition_small_scan(
        downloads.filter(succeeded()).select(*join_keys, "url", "html"), *join_keys
    )
    return pages.join(final_downloads.filter("ok"), join_keys, "left_semi")


def extract_quotes(
    pages: DataFrame, layouts: Sequence[Layout | NumericFallbackLayout] = LAYOUT_CHAIN
) -> DataFrame:
    """Extract typed quotes with each page's first matching layout, named in ``parser_strategy``.

    An unmatched page yields one row with ``NO_STRATEGY``, a null ``row_pos`` and its ``html``.
    A layout may combine name and category in ``nome_e_categoria``, as ``Name (Category)``.
    """
    records = extract_records(pages, layouts)
    columns = {
        name: F.col(name) if name in records.columns else F.lit(None).cast("string")
        for name in QUOTE_COLUMNS
    }
    columns["preco"] = parse_price(columns["preco"])
    if "nome_e_categoria" in records.columns:
        name, category = split_trailing_label(F.col("nome_e_categoria"))
        columns["produto_nome"] = F.coalesce(columns["produto_nome"], name)
        columns["categoria"] = F.coalesce(columns["categoria"], category)
    return records.select(
        *pages.columns,
        "row_pos",
        *(column.alias(name) for name, column in columns.items()),
        F.coalesce("layout", F.lit(NO_STRATEGY)).alias("parser_strategy"),
    )
