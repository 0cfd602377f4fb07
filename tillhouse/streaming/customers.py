"""Streaming job for customer loads."""

from pyspark.sql import DataFrame

from tillhouse.plans.models.customer_history import build_customer_history
from tillhouse.schemas import CUSTOMERS
from tillhouse.streaming.runner import StreamJob


class CustomerHistory(StreamJob):
    """Updates the SCD Type 2 customer history as loads arrive.

    Loads must arrive in date order and atomically, for example by renaming a completed directory
    into the input directory. A micro-batch may contain several loads, each of which still produces
    its own versions. Reprocessing a load is a no-op.
    """

    name = "customer_history"
    source = CUSTOMERS

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.table("result")
        table.write(build_customer_history(batch_df, table.before(batch_id)), batch_id)
