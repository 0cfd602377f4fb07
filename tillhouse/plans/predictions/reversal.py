"""The risk that an API order, which the mart counts as revenue, is cancelled or refunded."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import truncate_to_day
from tillhouse.plans.models.incremental import get_latest_updates
from tillhouse.plans.models.staging import parse_columns
from tillhouse.runtime import materialize
from tillhouse.schemas import API_ORDERS
from tillhouse.sources.loads import latest_date, read_loads

PAID = "pago"
REVERSED = ("cancelado", "reembolsado")
TEST_DAYS = 90
HOURS_PER_BAND = 3


def predict_order_reversal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each dated order's reversal risk using logistic regression on older settled orders.

    The last ninety days are held out as ``test``, and orders not yet settled are ``open``.
    """
    (orders,) = read_loads(spark, data_dir, API_ORDERS)
    status = F.col("status")
    test_start = latest_date(orders) - timedelta(TEST_DAYS)
    was_reversed = F.when(status.isin(*REVERSED), True).when(status == PAID, False)
    is_recent = truncate_to_day(F.col("data_pedido")) >= F.lit(test_start)
    split = (
        F.when(was_reversed.isNull(), "open").when(is_recent, "test").otherwise("train")
    )
    examples = materialize(
        get_latest_updates(parse_columns(orders.rows, API_ORDERS))
        .filter(F.col("data_pedido").isNotNull())
        .withColumns({"reversed": was_reversed, "split": split})
    ).withColumns(
        {"features": _order_time_features(), "label": F.col("reversed").cast("double")}
    )

    train_df = examples.filter(F.col("split") == "train")
    train_count, reversal_count = train_df.agg(
        F.count("*"), F.count_if("reversed")
    ).first()
    if 0 < reversal_count < train_count:
        examples = (
            LogisticRegression(regParam=0.001, maxIter=20)
            .fit(train_df)
            .transform(examples)
        )
        risk = vector_to_array(F.col("probability"))[1]
    else:
        risk = F.lit((reversal_count + 1) / (train_count + 2))
    return examples.select("pedido_id", "reversed", "split", risk.alias("risk"))


def _order_time_features() -> Column:
    """Build a feature vector of price, quantity, null indicators, hour bucket and weekend flag."""
    ordered_at = F.col("data_pedido")
    hour_bucket = F.floor(F.hour(ordered_at) / HOURS_PER_BAND)
    features = [
        *(
            F.log1p(F.greatest(name, F.lit(0)))
            for name in ("valor_unitario", "quantidade")
        ),
        *(
            F.isnull(name)
            for name in ("valor_unitario", "quantidade", "cliente_id", "produto_id")
        ),
        *(hour_bucket == index for index in range(24 // HOURS_PER_BAND)),
        F.weekday(ordered_at) >= 5,
    ]
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))
