"""Change detection between consecutive full snapshots of the order lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import total_or_zero
from tillhouse.operators.fingerprints import diff_rows, fingerprint
from tillhouse.plans.models.sales import line_sales, revenue
from tillhouse.schemas import ORDER_LINES
from tillhouse.sources.loads import read_loads


def load_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a checksum per load and sale date, and flag whether it matches the previous load."""
    (lines,) = read_loads(spark, data_dir, ORDER_LINES)
    checksums = fingerprint(line_sales(lines.rows), ["dt", "data"])
    previous = F.lag(F.struct("dt", "checksum")).over(
        Window.partitionBy("data").orderBy("dt")
    )
    is_unchanged = previous.eqNullSafe(
        F.struct(F.col("previous_dt").alias("dt"), "checksum")
    )
    return checksums.join(F.broadcast(lines.successions()), "dt", "left").select(
        *checksums.columns,
        F.when(F.col("previous_dt").isNotNull(), is_unchanged).alias("unchanged")
    )


def load_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines added or removed by the latest load."""
    (lines,) = read_loads(spark, data_dir, ORDER_LINES)
    return diff_rows(lines.on(max(lines.dates[:-1], default=None)), lines.newest())


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return already reported sale dates whose row count or revenue changed in the next load."""
    (lines,) = read_loads(spark, data_dir, ORDER_LINES)
    daily_totals = (
        line_sales(lines.rows)
        .groupBy(F.col("dt").alias("load"), "data")
        .agg(F.count("*").alias("rows"), revenue().alias("receita"))
    )
    # Each load is compared twice: with the previous load and with the next one.
    load_pairs = lines.successions().withColumn(
        "load", F.explode(F.array("previous_dt", "dt"))
    )

    def sum_for_load(load_column: str, measure: str) -> Column:
        return F.sum(F.when(F.col("load") == F.col(load_column), F.col(measure)))

    return (
        daily_totals.join(F.broadcast(load_pairs), "load")
        .filter("coalesce(data, previous_dt) < previous_dt")
        .groupBy("dt", "data", "previous_dt")
        .agg(
            F.zeroifnull(sum_for_load("previous_dt", "rows")).alias("rows_before"),
            F.zeroifnull(sum_for_load("dt", "rows")).alias("rows_after"),
            total_or_zero(sum_for_load("previous_dt", "receita")).alias(
                "receita_before"
            ),
            total_or_zero(sum_for_load("dt", "receita")).alias("receita_after"),
        )
        .filter("rows_before != rows_after OR receita_before != receita_after")
    )
