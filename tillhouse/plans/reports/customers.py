"""Customer reports at the person level rather than the registration level."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import total_or_zero
from tillhouse.operators.components import connected_components, link_by_shared_value
from tillhouse.operators.dedup import completeness_score, top_n_per_key
from tillhouse.operators.running import rank_descending
from tillhouse.operators.sketches import estimate_rolling_distinct
from tillhouse.operators.skew import salted_join
from tillhouse.plans.models.sales import channel_sales, line_sales, revenue
from tillhouse.plans.models.staging import (
    REGISTRATION_DETAILS,
    registration_order,
    with_customer_cpf,
)
from tillhouse.runtime import materialize
from tillhouse.schemas import API_ORDERS, CUSTOMERS, ORDER_LINES
from tillhouse.sources.loads import (
    latest_date,
    read_latest_loads,
    read_loads,
    read_table,
)

# Entered at the point of sale when a customer provides no email address.
PLACEHOLDER_EMAIL = "sem.email@balcao.example"
ROLLING_DAYS = 30


def daily_unique_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers, first-time buyers and unidentified sales per channel and day."""
    lines, orders, customers = read_latest_loads(
        spark, data_dir, ORDER_LINES, API_ORDERS, CUSTOMERS
    )
    grouped_sales = channel_sales(lines, orders).groupBy(
        "channel", "cliente_id", "data"
    )
    daily_buyer_sales = (
        with_customer_cpf(
            grouped_sales.agg(F.count("data").alias("rows")).filter("rows > 0"),
            customers,
        )
        .groupBy("channel", "cliente_cpf", "data")
        .agg(F.sum("rows").alias("rows"))
    )
    first_purchase_date = F.min("data").over(
        Window.partitionBy("channel", "cliente_cpf")
    )
    has_cpf = F.col("cliente_cpf").isNotNull()
    return (
        daily_buyer_sales.withColumn(
            "is_new", has_cpf & (F.col("data") == first_purchase_date)
        )
        .groupBy("channel", "data")
        .agg(
            F.count("cliente_cpf").alias("buyers"),
            F.count_if("is_new").alias("new_buyers"),
            F.sum(F.when(has_cpf, 0).otherwise(F.col("rows"))).alias(
                "unidentified_rows"
            ),
        )
    )


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over the rolling 30-day window ending on each sale date."""
    lines, customers = read_latest_loads(spark, data_dir, ORDER_LINES, CUSTOMERS)
    sales = line_sales(
        with_customer_cpf(lines, customers).filter(F.col("cliente_cpf").isNotNull())
    )
    return estimate_rolling_distinct(
        sales, "data", "cliente_cpf", ROLLING_DAYS, "buyers_30d"
    )


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and revenue per CPF across its customer ids, ranked by revenue."""
    lines, customers = read_loads(spark, data_dir, ORDER_LINES, CUSTOMERS)
    sales = with_customer_cpf(line_sales(lines.newest()), customers.newest())
    customer_metrics = (
        sales.filter(F.col("cliente_cpf").isNotNull())
        .groupBy("cliente_cpf")
        .agg(
            F.count_distinct("pedido_id").alias("order_count"),
            F.count("*").alias("row_count"),
            total_or_zero(revenue()).alias("receita"),
            F.min("data").alias("first_date"),
            F.max("data").alias("last_date"),
            F.datediff(F.lit(latest_date(lines)), F.max("data")).alias("idle_days"),
        )
    )
    return rank_descending(materialize(customer_metrics), "receita", "revenue_rank")


def customer_dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which registration staging keeps for each duplicated CPF, and the deciding rule."""
    registrations = read_latest_loads(spark, data_dir, CUSTOMERS)[0].distinct()
    counts = registrations.groupBy("cpf").agg(
        F.count("*").alias("registrations"),
        F.count_distinct("cliente_id").alias("distinct_ids"),
    )
    score = completeness_score(REGISTRATION_DETAILS)

    def top_two_differ(column: Column) -> Column:
        return ~F.min_by(column, "place").eqNullSafe(F.max_by(column, "place"))

    deciding_rule = (
        F.when(top_two_differ(score), "completeness")
        .when(top_two_differ(F.col("data_cadastro")), "recency")
        .otherwise("tie")
    )
    dedup_decisions = (
        top_n_per_key(registrations, ["cpf"], registration_order(), 2, "place")
        .groupBy(F.col("cpf").alias("contested"))
        .agg(
            F.min_by("cliente_id", "place").alias("kept_cliente_id"),
            F.max(score).alias("completude"),
            deciding_rule.alias("decided_by"),
        )
    )
    same_cpf = F.col("cpf").eqNullSafe(F.col("contested"))
    return (
        counts.filter("registrations > 1")
        .join(dedup_decisions, same_cpf)
        .drop("contested")
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids into people or households, linked transitively by CPF or email.

    Placeholder values are excluded because unrelated customers share them.
    """
    customers = read_table(spark, data_dir, CUSTOMERS).filter(
        F.col("cliente_id").isNotNull()
    )
    cpf_digits = F.regexp_replace("cpf", "[^0-9]", "")
    email = F.lower(F.trim("email"))
    match_keys = F.array(
        F.when(cpf_digits.rlike("[1-9]"), F.concat(F.lit("cpf:"), cpf_digits)),
        F.when(~email.isin("", PLACEHOLDER_EMAIL), F.concat(F.lit("email:"), email)),
    )
    identities = customers.select("cliente_id", "cpf", "email").distinct()
    customer_keys = identities.select(
        "cliente_id", F.explode(match_keys).alias("clue")
    ).dropna()
    members = connected_components(
        link_by_shared_value(customer_keys, "cliente_id", "clue")
    )
    cluster_sizes = (
        members.groupBy("parent").agg(F.count("*") + 1).toDF("cluster_id", "size")
    )
    clustered = (
        customers.select("cliente_id")
        .distinct()
        .join(members.toDF("cliente_id", "parent"), "cliente_id", "left")
        .withColumn("cluster_id", F.coalesce("parent", "cliente_id"))
    )
    return salted_join(clustered, cluster_sizes, "cluster_id", "left").select(
        "cliente_id", "cluster_id", F.coalesce("size", F.lit(1)).alias("cluster_size")
    )
