"""Streaming jobs for order-line chunk files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import line_revenue, total_or_zero
from tillhouse.functions.times import truncate_to_day
from tillhouse.plans.models.staging import parse_columns
from tillhouse.schemas import ORDER_LINES
from tillhouse.sources.loads import read_table
from tillhouse.streaming.runner import StreamJob
from tillhouse.streaming.winners import emit_max_row_changes


class RawLineLoad(StreamJob):
    """Appends incoming order lines to a date-partitioned raw table exactly once.

    Spark's file sink logs the files of each committed batch, and readers see only those. This
    table is therefore separate from the one whose partitions the daily run overwrites.
    """

    name = "raw_load"
    source = ORDER_LINES

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        path = (self.folder / ORDER_LINES.file_name).path
        return (
            stream.writeStream.format("parquet").partitionBy("dt").option("path", path)
        )

    def result(self) -> DataFrame:
        return read_table(self.folder.spark, self.folder.path, ORDER_LINES)

    def control_totals(self) -> DataFrame:
        """Return row, distinct line and unit counts per date to reconcile with the source."""
        return (
            self.result()
            .groupBy("dt")
            .agg(
                F.count("*").alias("row_count"),
                F.count_distinct("item_id").alias("distinct_items"),
                F.coalesce(F.sum("quantidade"), F.lit(0)).alias("units"),
            )
        )


class DailyLineRevenue(StreamJob):
    """Maintains revenue per sale date, counting duplicate, corrected and late lines once each.

    A correction may change a line's amount or date, so batches cannot simply be summed. The state
    store holds each line's top row, ranked by latest load, then highest revenue, then latest sale
    date, with nulls last. When that row changes, the old one is retracted from its daily total and
    the new one is added, so a batch writes at most one row per date.
    """

    name = "daily_line_revenue"
    source = ORDER_LINES

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        lines = parse_columns(
            stream.filter(F.col("item_id").isNotNull()), ORDER_LINES
        ).withColumns(
            {
                "receita": line_revenue(F.col("quantidade"), F.col("valor_unitario")),
                "day": F.unix_date(truncate_to_day(F.col("data_item"))),
            }
        )
        candidates = lines.select(
            "item_id",
            F.unix_date("dt").alias("loaded"),
            F.isnotnull("receita").alias("is_priced"),
            total_or_zero(F.col("receita")).alias("receita"),
            F.isnotnull("day").alias("is_dated"),
            F.coalesce("day", F.lit(0)).alias("day"),
        )
        return super().writer(emit_max_row_changes(candidates)).outputMode("update")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = batch_df.selectExpr(
            "if(is_dated, date_from_unix_date(day), NULL) AS data",
            "sign AS row_count",
            "if(sign > 0, receita, -receita) AS receita",
        )
        table = self.table("result")
        previous_totals = table.before(batch_id)
        combined = (
            deltas if previous_totals is None else deltas.unionByName(previous_totals)
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("row_count", "receita"))
        table.write(
            combined.groupBy("data").agg(*sum_exprs).filter("row_count > 0"), batch_id
        )
