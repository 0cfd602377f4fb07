"""Predictions for missing product categories and customer segments.

Every fifth labelled id is held out as ``test``, so accuracy can be measured from each result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import is_finite
from tillhouse.operators.naive_bayes import with_prediction
from tillhouse.plans.models.staging import people, with_customer_cpf
from tillhouse.runtime import materialize
from tillhouse.schemas import CUSTOMERS, ORDER_LINES, PRODUCTS
from tillhouse.sources.loads import read_latest_loads

HOLD_OUT_EVERY = 5


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category using naive Bayes on the tokens in its name."""
    (products,) = read_latest_loads(spark, data_dir, PRODUCTS)
    tokens = F.regexp_extract_all(
        F.lower(F.upper("name")), F.lit(r"[\p{L}\p{M}]{3,}"), 0
    )
    # The first token identifies the product type, so it is added again as a separate term.
    first_token_term = F.concat_ws(" ", F.lit("first:"), F.get(tokens, 0))
    examples = (
        products.dropna(subset=["produto_id", "nome_produto"])
        .groupBy("produto_id")
        .agg(
            F.min("nome_produto").alias("name"),
            F.min(_label("categoria")).alias("categoria"),
        )
        .withColumn("split", _assign_split("categoria", "produto_id"))
        .withColumn("terms", F.array_append(F.array_distinct(tokens), first_token_term))
    )
    return _classify(examples, "produto_id", "categoria")


def predict_missing_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each purchasing customer's segment using naive Bayes on quantities and prices."""
    customers, lines = read_latest_loads(spark, data_dir, CUSTOMERS, ORDER_LINES)
    quantity = F.when(F.col("quantidade") > 0, F.col("quantidade"))
    price = F.when(is_finite(F.col("valor_unitario")), F.abs("valor_unitario"))
    # Each feature is binned on a log scale, and its bin becomes a term.
    features = {
        "usual_quantity": 3 * F.avg(F.log2(quantity)),
        "mean_quantity": 3 * F.log2(F.avg(quantity)),
        "greatest_quantity": 2 * F.log2(F.max(quantity)),
        "usual_price": F.avg(F.log1p(price)),
        "lines": F.log(F.count("*")),
    }
    bins = {name: F.floor(F.round(feature, 9)) for name, feature in features.items()}
    terms = (
        F.concat_ws(":", F.lit(name), bin_index) for name, bin_index in bins.items()
    )
    customer_features = (
        with_customer_cpf(lines, customers)
        .groupBy(F.col("cliente_cpf").alias("cpf"))
        .agg(F.array(*terms).alias("terms"))
    )
    examples = (
        people(customers)
        .select("cpf", "cliente_id", _label("segmento").alias("segmento"))
        .join(customer_features, "cpf")
        .withColumn("split", _assign_split("segmento", "cliente_id"))
    )
    return _classify(examples, "cpf", "segmento")


def _classify(examples: DataFrame, key: str, target: str) -> DataFrame:
    """Fit a classifier on the ``train`` split and predict ``target`` for every row."""
    examples = materialize(examples)
    predictions = with_prediction(
        examples, examples.filter("split = 'train'"), key, target
    )
    return predictions.select(key, target, "split", "predicted")


def _label(column: str) -> Column:
    return F.nullif(F.col(column), F.lit(""))


def _assign_split(target: str, id_column: str) -> Column:
    is_holdout = F.col(id_column) % HOLD_OUT_EVERY == 0
    return (
        F.when(F.col(target).isNull(), "missing")
        .when(is_holdout, "test")
        .otherwise("train")
    )
