"""Multinomial naive Bayes with a DataFrame-backed model, so terms and labels are unbounded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.dedup import deduplicate_by_key
from tillhouse.operators.skew import skew_join
from tillhouse.runtime import materialize

SMOOTHING = 0.5


def with_prediction(
    df: DataFrame, train_df: DataFrame, key: str, label_col: str
) -> DataFrame:
    """Add a ``predicted`` column with each row's most likely label from ``train_df``.

    ``key`` must be unique in ``df``, and both DataFrames need a ``terms`` array. Only labels that
    co-occur with one of a row's terms are scored, and ties go to the smallest label. A row with no
    in-vocabulary terms gets the most frequent label, or null if there is none.
    """
    train_terms_df = train_df.select(
        F.col(label_col).alias("predicted"), F.explode("terms").alias("term")
    )
    term_counts_df = materialize(train_terms_df.groupBy("term", "predicted").count())
    class_stats_df = materialize(
        train_df.groupBy(F.col(label_col).alias("predicted")).agg(
            F.count("*").alias("members"), F.sum(F.size("terms")).alias("all_terms")
        )
    )
    vocab_size = term_counts_df.agg(F.count_distinct("term")).scalar()
    ranked_classes_df = class_stats_df.orderBy(F.desc("members"), "predicted")
    most_frequent_label = ranked_classes_df.select("predicted").limit(1).scalar()

    # Score each in-vocabulary term as unseen for the label, then add a gain for those seen with it.
    terms_df = df.select(key, F.explode("terms").alias("term"))
    known_terms_df = skew_join(
        terms_df, term_counts_df.select("term").distinct(), "term"
    )
    log_prob_gain = F.sum(F.log1p(F.col("count") / SMOOTHING)).alias("gain")
    unseen_log_prob = F.log(SMOOTHING / (F.col("all_terms") + SMOOTHING * vocab_size))
    scored_df = (
        terms_df.join(term_counts_df, "term")
        .groupBy(key, "predicted")
        .agg(log_prob_gain)
        .join(class_stats_df, "predicted")
        .join(known_terms_df.groupBy(key).count(), key)
        .withColumn(
            "score", F.log("members") + F.col("count") * unseen_log_prob + F.col("gain")
        )
    )
    # Round scores so that floating-point summation order cannot decide a tie.
    top_labels_df = deduplicate_by_key(
        scored_df, [key], [F.round("score", 9).desc(), "predicted"]
    )
    predictions_df = df.join(top_labels_df.select(key, "predicted"), key, "left")
    return predictions_df.withColumn(
        "predicted", F.coalesce("predicted", most_frequent_label)
    )
