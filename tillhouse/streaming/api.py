"""Streaming jobs for the sales API's orders and request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.times import epoch_micros
from tillhouse.operators.merge import upsert
from tillhouse.plans.models.staging import parse_columns
from tillhouse.schemas import API_ORDERS, API_REQUESTS
from tillhouse.sources.http import TOO_MANY_REQUESTS
from tillhouse.sources.sales_api import RETRYABLE_STATUSES
from tillhouse.streaming.runner import KeyedStreamJob, StreamJob


class OrderStatusUpsert(KeyedStreamJob):
    """Upserts each order's status from its latest extract, even if extracts arrive out of order.

    Rows are ranked by latest extract, then latest update, then smallest status, with nulls last.
    A second query over the same stream writes rows without an order ID to ``quarantine``.
    """

    name = "api_order_upsert"
    source = API_ORDERS

    def rows(self, stream: DataFrame) -> DataFrame:
        return parse_columns(stream.filter("pedido_id IS NOT NULL"), API_ORDERS).select(
            "pedido_id", "status", "updated_at", "dt", F.col("dt").alias("first_dt")
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        sort_key = F.struct(
            -F.unix_date("dt"),
            F.isnull("updated_at"),
            -epoch_micros(F.col("updated_at")),
            F.isnull("status"),
            *("status", "updated_at", "dt"),
        )
        return (
            df.groupBy("pedido_id")
            .agg(F.min(sort_key).alias("winner"), F.min("first_dt").alias("first_dt"))
            .select(
                "pedido_id",
                "winner.status",
                "winner.updated_at",
                "winner.dt",
                "first_dt",
            )
        )

    def side_writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        def quarantine_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.log("quarantine").write(batch_df, batch_id)

        return {
            "quarantine": stream.filter("pedido_id IS NULL").writeStream.foreachBatch(
                quarantine_batch
            )
        }

    def quarantine(self) -> DataFrame:
        """Read the rows quarantined for a missing order ID across all batches."""
        return self.folder.spark.read.parquet(*self.log("quarantine").paths().values())


class ApiErrorWindows(StreamJob):
    """Counts API requests, throttled requests and errors in one-minute tumbling windows.

    There is no watermark, because requests are logged late and all must be counted. State grows
    by 1,440 rows a day, regardless of traffic volume.
    """

    name = "api_error_windows"
    source = API_REQUESTS
    state_partitions = 8

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        status = F.col("http_status")
        error_count = F.count_if(status.isin(*RETRYABLE_STATUSES))
        window_start = F.window("finished_at", "1 minute").start
        metrics = stream.groupBy(window_start.alias("window_start")).agg(
            F.count("*").alias("requests"),
            F.count_if(status == TOO_MANY_REQUESTS).alias("throttled"),
            error_count.alias("retryable_errors"),
            F.count_if(status.isNull()).alias("unanswered"),
            (error_count / F.count("*")).alias("error_rate"),
        )
        return super().writer(metrics).outputMode("update")

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table("result")
        table.write(
            upsert(table.before(batch_id), batch_df, ["window_start"]), batch_id
        )
