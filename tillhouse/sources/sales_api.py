"""Fetch pages from the paginated sales API and parse its request logs.

A pull is one attempt to read all pages of one shop. The functions here operate on a log with the
``schemas.API_REQUESTS`` schema, whether recorded externally or produced by ``pull_pages``.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.json_limits import is_json_object, sanitize_json
from tillhouse.functions.json_values import json_amount, json_integer, json_text
from tillhouse.operators.attempts import (
    filter_attempts_within_limit,
    compute_failure_streaks,
)
from tillhouse.runtime import configure, materialize, scratch_folder, union_by_name
from tillhouse.sources import http

# The API's retry rules: retryable statuses and retry limits.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)
RETRY_POLICY = http.RetryPolicy(
    attempts=6, first_wait=1, longest_wait=10, jitter=1, statuses=RETRYABLE_STATUSES
)
FAILURES_TO_ABORT = 3
WORKERS_PER_SHOP = 4
PAGE_SIZE = 500

PULL_KEY = ("dt", "pull_id")
PAGE_KEY = (*PULL_KEY, "page")

_PAGES_PER_BATCH = 100_000
_ORDER_PARSERS = {
    "pedido_id": json_integer,
    "cliente_id": json_integer,
    "produto_id": json_integer,
    "data_pedido": json_text,
    "updated_at": json_text,
    "status": json_text,
    "quantidade": lambda value: json_integer(value, "int"),
    "valor_unitario": json_amount,
}
_ORDER_SCHEMA = f"struct<{', '.join(f'{name}: variant' for name in _ORDER_PARSERS)}>"


def with_envelope(requests: DataFrame) -> DataFrame:
    """Add ``envelope``: the body as a variant if the status is 200 and it is one JSON object."""
    configure(requests.sparkSession)
    body = F.col("body")
    # Spark's parser ignores content after the first value. Wrap the body in an array with its hash
    # as a sentinel: the hash is the second element only if the body was exactly one value.
    body_hash = F.xxhash64(body)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(","), body_hash.cast("string"), F.lit("]"))
    )
    is_candidate = (F.col("http_status") == 200) & F.ltrim(
        body, F.lit(" \t\r\n")
    ).startswith("{")
    is_single_value = F.try_variant_get("_sealed", "$[1]", "bigint") == body_hash
    parsed = F.when(is_single_value, F.try_variant_get("_sealed", "$[0]", "variant"))
    # The few bodies that Spark rejects may be valid JSON that exceeds its parser's limits.
    sanitized = sanitize_json(F.when(is_candidate & F.isnull("_sealed"), body))
    return (
        requests.withColumn("_sealed", F.when(is_candidate, wrapped))
        .withColumn("envelope", F.coalesce(parsed, F.try_parse_json(sanitized)))
        .drop("_sealed")
    )


def explode_orders(
    requests: DataFrame, order_type: str, *keep: Column | str
) -> DataFrame:
    """Explode valid pages' ``data`` into ``order`` (as ``order_type``) and 1-based ``row_pos``."""
    elements = F.try_variant_get("envelope", "$.data", f"array<{order_type}>")
    return (
        with_envelope(requests)
        .select(*keep, F.posexplode(elements).alias("row_pos", "order"))
        .filter(F.col("order").isNotNull())
        .withColumn("row_pos", F.col("row_pos") + 1)
    )


def flatten_orders(requests: DataFrame) -> DataFrame:
    """Return the orders from every valid page, with request_id, row_pos, source_page and dt.

    A field that is missing or has the wrong JSON type is null. The price is the only numeric field
    that may arrive as a string.
    """
    orders = explode_orders(requests, _ORDER_SCHEMA, "request_id", "page", "dt")
    return orders.select(
        "request_id",
        "row_pos",
        *_order_columns(),
        F.col("page").alias("source_page"),
        "dt",
    )


def read_pages(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse every body once, for a job that needs both ``page_outcomes`` and ``flatten_orders``.

    Return the requests with page metadata, for ``resolve_page_outcomes``, and the flattened orders.
    """
    metadata_columns = _page_metadata_columns()
    request_columns = [*requests.drop("body").columns, *metadata_columns]
    elements = F.posexplode_outer(
        F.try_variant_get("envelope", "$.data", f"array<{_ORDER_SCHEMA}>")
    )
    parsed = materialize(
        with_envelope(requests)
        .withColumns(metadata_columns)
        .select(*request_columns, elements.alias("place", "order"))
        .select(
            *request_columns,
            "place",
            F.col("order").isNotNull().alias("is_order"),
            *_order_columns(),
        )
    )
    orders = parsed.filter("is_order").withColumnRenamed("page", "source_page")
    return (
        parsed.filter("place IS NULL OR place = 0").select(*request_columns),
        orders.select("request_id", *_ORDER_PARSERS, "source_page", "dt"),
    )


def page_outcomes(
    requests: DataFrame, policy: http.RetryPolicy = RETRY_POLICY
) -> DataFrame:
    """Return one row per page of each pull, with its final request and retry metrics.

    ``ok`` requires status 200 and a well-formed body; a truncated body fails without a retry.
    Bodies are parsed before the shuffle, so only their metadata is shuffled.
    """
    return resolve_page_outcomes(
        with_envelope(requests).withColumns(_page_metadata_columns()), policy
    )


def resolve_page_outcomes(
    parsed_requests: DataFrame, policy: http.RetryPolicy
) -> DataFrame:
    """Compute ``page_outcomes`` for requests that already have page metadata columns."""
    status = F.col("http_status")
    is_retryable = status.isin(*policy.statuses)
    eligible_attempts = filter_attempts_within_limit(
        parsed_requests,
        PAGE_KEY,
        ["started_at", "request_id"],
        policy.attempts,
        is_final=~is_retryable,
    )
    final_request_columns = (
        "request_id",
        "http_status",
        "finished_at",
        *_page_metadata_columns(),
    )
    retry_after = F.coalesce(
        F.nullif(F.col("retry_after"), F.lit(0)), F.lit(http.DEFAULT_COOLDOWN)
    )
    cooldown = F.when(status == http.TOO_MANY_REQUESTS, retry_after).otherwise(0)
    return eligible_attempts.groupBy(*PAGE_KEY).agg(
        *(F.max_by(name, "attempt").alias(name) for name in final_request_columns),
        F.count("*").alias("attempts"),
        F.count_if(is_retryable).alias("retryable_errors"),
        F.sum(cooldown).alias("cooldown_seconds"),
    )


def fetch_stats() -> list[Column]:
    """Return aggregates over page outcomes: pages, attempts, errors and cooldown seconds."""
    return [
        F.count("page").alias("pages"),
        F.count_if(~F.col("ok")).alias("failed_pages"),
        F.sum("attempts").alias("attempts"),
        F.sum("retryable_errors").alias("retryable_errors"),
        (F.sum("retryable_errors") / F.sum("attempts")).alias("error_rate"),
        F.sum("cooldown_seconds").alias("cooldown_seconds"),
    ]


def evaluate_circuit_breaker(outcomes: DataFrame) -> DataFrame:
    """Return one row per pull, ``aborted`` if page 1 or three consecutive other pages failed.

    Pages are ordered by finish time, because a streak signals that the API is degraded, not that
    particular pages are. ``outcomes`` is read twice, so pass a materialized DataFrame.
    """
    is_first = F.col("page") == 1
    pulls = outcomes.groupBy(*PULL_KEY).agg(
        F.bool_or(is_first & F.col("ok")).alias("first_page_ok")
    )
    streaks = compute_failure_streaks(
        outcomes.filter(~is_first),
        PULL_KEY,
        ["finished_at", "page"],
        "ok",
        FAILURES_TO_ABORT,
    )
    return pulls.join(streaks, list(PULL_KEY), "left").select(
        *PULL_KEY,
        "first_page_ok",
        F.coalesce("longest_streak", F.lit(0)).alias("longest_streak"),
        F.col("tripped_at.page").alias("tripped_page"),
        (~F.col("first_page_ok") | F.col("tripped_at").isNotNull()).alias("aborted"),
    )


def pull_pages(
    shops: DataFrame,
    token: str,
    transport: http.Transport | None = None,
    policy: http.RetryPolicy = RETRY_POLICY,
    workers: int = WORKERS_PER_SHOP,
    page_size: int = PAGE_SIZE,
    tasks: int | None = None,
) -> DataFrame:
    """Fetch every page of each shop (dt, pull_id, endpoint) and return the request log.

    Page 1 provides the total page count. Of the ``tasks``, by default one per core, at most
    ``workers`` call the same shop. They share its cooldown after a 429, and all stop after three
    consecutive page failures. The log is the source of truth: if its timestamps show that a stopped
    pull should not have been aborted, the skipped pages are fetched in another batch.
    """
    spark, transport = shops.sparkSession, transport or http.Transport()
    tasks = tasks or max(spark.sparkContext.defaultParallelism, workers)
    cooldown_folder = scratch_folder(spark, "cooldowns").uri
    headers = {"Authorization": f"Bearer {token}"}

    def fetch_batch(pages: DataFrame, first_id: int) -> DataFrame:
        sep = F.when(F.col("endpoint").contains("?"), "&").otherwise("?")
        url = F.concat(
            "endpoint", sep, F.lit("page="), "page", F.lit(f"&page_size={page_size}")
        )
        partition_id = F.pmod("server", F.lit(tasks)) + F.col("page") % workers
        routing_columns = {
            "url": url,
            "server": F.xxhash64("endpoint"),
            "circuit": F.xxhash64(*PULL_KEY),
        }
        requests = pages.withColumns(routing_columns).select(
            *PAGE_KEY, *routing_columns
        )
        requests = requests.repartitionById(
            tasks, partition_id.cast("int")
        ).sortWithinPartitions("page")
        breaker_folder = scratch_folder(spark, "breaker").uri
        breaker = http.SharedCircuitBreaker(breaker_folder, FAILURES_TO_ABORT, _is_page)
        log = http.fetch(requests, policy, transport, headers, cooldown_folder, breaker)
        return log.select(
            (F.col("log_id") + first_id).alias("request_id"),
            *("pull_id", "dt", "page", "started_at", "finished_at"),
            *("http_status", "retry_after", "body"),
        )

    log = fetch_batch(shops.withColumn("page", F.lit(1)), first_id=0)
    page_counts = (
        page_outcomes(log, policy)
        .filter("total_pages > 1")
        .select(*PULL_KEY, "total_pages")
    )
    pulls = materialize(shops.join(page_counts, list(PULL_KEY)))
    for batch_number in count(1):
        last_page = F.least("total_pages", F.lit(batch_number * _PAGES_PER_BATCH)).cast(
            "int"
        )
        pages = pulls.withColumn("page", F.explode(F.sequence(F.lit(2), last_page)))
        pending = materialize(pages.join(log, list(PAGE_KEY), "left_anti"))
        if batch_number > 1 and not pending.isEmpty():
            aborted = evaluate_circuit_breaker(
                materialize(page_outcomes(log, policy))
            ).filter("aborted")
            pulls = materialize(pulls.join(aborted, list(PULL_KEY), "left_anti"))
            pending = pending.join(pulls, list(PULL_KEY), "left_semi")
        if pending.isEmpty():
            return log
        log = union_by_name(
            [log, fetch_batch(pending, log.agg(F.max("request_id")).first()[0] + 1)]
        )


def _is_page(response: http.Response) -> bool:
    return response.status == 200 and is_json_object(response.body or "")


def _order_columns() -> list[Column]:
    return [
        parser(F.col("order")[name]).alias(name)
        for name, parser in _ORDER_PARSERS.items()
    ]


def _page_metadata_columns() -> dict[str, Column]:
    orders = F.try_variant_get(
        "envelope", "$.data", "array<struct<pedido_id: variant>>"
    )
    return {
        "ok": F.col("envelope").isNotNull(),
        "total_pages": json_integer(
            F.try_variant_get("envelope", "$.total_pages", "variant")
        ),
        "total_records": json_integer(
            F.try_variant_get("envelope", "$.total_records", "variant")
        ),
        "orders": F.coalesce(F.array_size(F.array_compact(orders)), F.lit(0)),
    }
