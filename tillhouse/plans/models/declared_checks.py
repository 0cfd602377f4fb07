"""Data quality checks declared for each model."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import percent
from tillhouse.operators.checks import (
    WARN,
    CustomCheck,
    TableChecks,
    find_grain_violations,
    find_unaccepted_values,
)
from tillhouse.operators.history import count_overlaps
from tillhouse.schemas import STORED_HISTORY

# The statuses that the sales API is known to use: paid, pending, cancelled, refunded.
ORDER_STATUSES = ("pago", "pendente", "cancelado", "reembolsado")
# Some orphaned order lines are expected. A higher rate suggests an incomplete master data load.
MAX_ORPHAN_PERCENT = 5.0
ORPHAN_METRICS = {
    "cliente_id": "fk_cliente_invalido",
    "produto_id": "fk_produto_invalido",
}

_FLAG_COUNT_COLUMNS = {
    "known_customers": "fk_cliente_valido",
    "known_products": "fk_produto_valido",
}


def _with_line_counts(lines_df: DataFrame) -> DataFrame:
    valid_fk_counts = {
        name: F.col(flag_col).cast("int")
        for name, flag_col in _FLAG_COUNT_COLUMNS.items()
    }
    return lines_df.withColumns({"sales": F.lit(1), **valid_fk_counts})


def _excessive_orphan_rates(counts_df: DataFrame, run_col: str) -> DataFrame:
    rate_exprs = (
        percent(F.sum(F.col("sales") - F.col(count_col)), F.sum("sales")).alias(
            flag_col
        )
        for count_col, flag_col in _FLAG_COUNT_COLUMNS.items()
    )
    rates_df = (
        counts_df.groupBy(run_col)
        .agg(*rate_exprs)
        .unpivot(run_col, None, "metrica", "taxa_pct")
    )
    return rates_df.filter(F.col("taxa_pct") > MAX_ORPHAN_PERCENT)


ORPHAN_RATE = CustomCheck(
    "check_orphan_rate",
    lambda df, run_col: _excessive_orphan_rates(_with_line_counts(df), run_col),
    WARN,
)
ORDER_STATUS = CustomCheck(
    "check_order_status",
    lambda df, run_col: find_unaccepted_values(df, "status", ORDER_STATUSES, [run_col]),
)
AMBIGUOUS_IDS = CustomCheck(
    "check_ambiguous_customer_ids",
    lambda df, run_col: find_grain_violations(df.dropna(), [run_col, "cliente_id"]),
    WARN,
)
MART_GRAIN = CustomCheck(
    "check_mart_grain", lambda df, run_col: find_grain_violations(df, [run_col, "data"])
)
MANAGED_HISTORY_OVERLAPS = CustomCheck(
    "check_history_overlaps",
    lambda df, run_col: count_overlaps(df, "cpf", [run_col], few_versions=True),
)
ANY_HISTORY_OVERLAPS = CustomCheck(
    "check_history_overlaps", lambda df, run_col: count_overlaps(df, "cpf", [run_col])
)


def primary_key_checks(model: str, key: str, *rules: CustomCheck) -> TableChecks:
    """Return unique and not-null checks on a model's ``key``, plus any custom ``rules``."""
    return TableChecks(model, unique=key, not_null=(key,), rules=rules)


def with_orphan_rate_from_totals(
    checks: TableChecks, totals_df: DataFrame, totals_run_col: str
) -> TableChecks:
    """Return a copy of the order-line checks that computes the orphan rate from ``line_totals``."""

    def find_violations(_lines_df: DataFrame, run_col: str) -> DataFrame:
        return _excessive_orphan_rates(
            totals_df.withColumnRenamed(totals_run_col, run_col), run_col
        )

    totals_check = replace(ORPHAN_RATE, offenders=find_violations)
    rules = (totals_check if rule is ORPHAN_RATE else rule for rule in checks.rules)
    return replace(checks, rules=tuple(rules))


STG_CUSTOMERS = TableChecks(
    "stg_customers", unique="cpf", not_null=("cpf", "cliente_id")
)
STG_PRODUCTS = primary_key_checks("stg_products", "produto_id")
CUSTOMER_ID_BRIDGE = TableChecks("customer_id_bridge", rules=(AMBIGUOUS_IDS,))
STG_COMPETITOR_PRICES = TableChecks(
    "stg_competitor_prices", not_null=("produto_nome", "concorrente")
)
STG_ORDER_LINES = primary_key_checks("stg_order_lines", "item_id")
STG_API_ORDERS = primary_key_checks("stg_api_orders", "pedido_id", ORDER_STATUS)
CUSTOMER_HISTORY = TableChecks(
    "customer_history", not_null=("cpf",), rules=(MANAGED_HISTORY_OVERLAPS,)
)
HISTORY_BACKFILL = replace(CUSTOMER_HISTORY, model="customer_history_backfill")
INHERITED_HISTORY = TableChecks(
    STORED_HISTORY.name,
    unique="scd_id",
    not_null=("scd_id", "cpf"),
    rules=(ANY_HISTORY_OVERLAPS,),
)
DIM_CUSTOMER = primary_key_checks("dim_customer", "cpf")
DIM_PRODUCT = primary_key_checks("dim_product", "produto_id")
FCT_ORDER_LINES = primary_key_checks("fct_order_lines", "item_id", ORPHAN_RATE)
FCT_API_ORDERS = primary_key_checks("fct_api_orders", "pedido_id", ORDER_STATUS)
DAILY_REVENUE_MART = TableChecks(
    "daily_revenue_mart", not_null=("data",), rules=(MART_GRAIN,)
)

# Models published to downstream consumers under a stable name.
PUBLISHED_CHECKS = (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FCT_ORDER_LINES,
    FCT_API_ORDERS,
    DAILY_REVENUE_MART,
)
