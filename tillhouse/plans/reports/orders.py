"""API order status reports. The revenue mart includes all orders, even cancelled ones."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import total_or_zero
from tillhouse.functions.times import truncate_to_day
from tillhouse.operators.dedup import (
    deduplicate_by_key,
    desc_nulls_last_order,
    asc_nulls_last_order,
)
from tillhouse.plans.models.declared_checks import ORDER_STATUSES
from tillhouse.plans.models.sales import revenue
from tillhouse.plans.models.staging import staged_orders, typed_columns
from tillhouse.schemas import API_ORDERS
from tillhouse.sources.loads import read_latest_loads, read_table

OTHER_STATUS = "outro"


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute API order count, revenue and mean hours to last update by day and status."""
    (orders,) = read_latest_loads(spark, data_dir, API_ORDERS)
    parsed_columns = typed_columns(API_ORDERS)
    parsed_orders = orders.withColumns(
        {name: parsed_columns[name] for name in ("data_pedido", "updated_at")}
    )
    status_group = F.when(
        F.col("status").isin(*ORDER_STATUSES), F.col("status")
    ).otherwise(OTHER_STATUS)
    elapsed_seconds = (
        (F.col("updated_at") - F.col("data_pedido"))
        .cast("decimal(18,6)")
        .cast("double")
    )
    order_date = truncate_to_day(F.col("data_pedido"))
    return parsed_orders.groupBy(
        order_date.alias("data"), status_group.alias("status_group")
    ).agg(
        F.count("*").alias("row_count"),
        total_or_zero(revenue()).alias("receita"),
        (F.avg(F.when(elapsed_seconds >= 0, elapsed_seconds)) / 3600).alias(
            "mean_update_hours"
        ),
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order status changes between loads, and those where ``updated_at`` decreased."""
    orders = staged_orders(read_table(spark, data_dir, API_ORDERS)).filter(
        "pedido_id IS NOT NULL"
    )
    order_snapshots = deduplicate_by_key(
        orders,
        ["pedido_id", "dt"],
        [*desc_nulls_last_order("updated_at"), *asc_nulls_last_order("status")],
    )
    order_window = Window.partitionBy("pedido_id").orderBy("dt")
    return (
        order_snapshots.withColumn(
            "before", F.lag(F.struct("status", "updated_at")).over(order_window)
        )
        .filter("before IS NOT NULL AND NOT before.status <=> status")
        .groupBy(
            "dt",
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("updated_at") < F.col("before.updated_at")).alias(
                "backdated"
            ),
        )
    )
