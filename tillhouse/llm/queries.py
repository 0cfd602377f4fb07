"""Queries that run the operators with production settings on a directory of corpus tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``. Models are
trained on 75% of the documents, and the rest are held out for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.language import fit_language_profiles, with_language
from tillhouse.llm.line_dedup import drop_common_lines
from tillhouse.llm.mixing import SourceMixture, assign_cyclic_weights
from tillhouse.llm.packing import place_documents
from tillhouse.llm.quality_network import (
    QualityNetwork,
    fit_quality_network,
    with_quality_score,
)
from tillhouse.llm.quality_rules import judge_documents
from tillhouse.llm.simhash import find_near_duplicate_groups
from tillhouse.llm.texts import null_to_empty
from tillhouse.llm.top_k import quantize, top_inner_products
from tillhouse.runtime import configure, repartition_small_scan

SOURCE_WEIGHT_CYCLE = (3, 1, 2)
QUANTIZATION_SCALE = 64
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return configure(spark).read.parquet(f"{sf_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, based on a hash of ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_corpus_quality_network(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> QualityNetwork:
    """Fit the quality classifier on the labelled ``docs`` in the training split."""
    return fit_quality_network(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )


def build_corpus_mixture(docs: DataFrame) -> SourceMixture:
    """Build a mixture sized at 150% of the corpus, with source weights cycling through 3, 1, 2."""
    return SourceMixture(assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language from its text alone."""
    docs = repartition_small_scan(read_table(spark, sf_dir, "documents"), "doc_id")
    predictions = with_language(
        docs, fit_language_profiles(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def line_dedup_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's line count, dropped boilerplate line count and cleaned-text digest."""
    cleaned = drop_common_lines(read_table(spark, sf_dir, "documents"))
    digest = F.sha2(null_to_empty("text"), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quality classifier's score and predicted label for each document."""
    docs = read_table(spark, sf_dir, "documents")
    scored = with_quality_score(
        repartition_small_scan(docs, "doc_id"),
        fit_corpus_quality_network(spark, docs, sf_dir),
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def sequence_placements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's placements in packed sequences of 512 to 4,096 words."""
    return place_documents(read_table(spark, sf_dir, "documents"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        repartition_small_scan(read_table(spark, sf_dir, "documents"), "doc_id")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic statistics and whether it passes the weighted quality rules."""
    scored = judge_documents(
        repartition_small_scan(read_table(spark, sf_dir, "documents"), "doc_id")
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *stat_cols, "base_failed", "kept", "probability")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_table(spark, sf_dir, "documents")
    return build_corpus_mixture(docs).plan(docs)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th vector by integer inner product, excluding itself."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize("embedding", QUANTIZATION_SCALE).alias("embedding")
    )
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return top_inner_products(query_vectors, vectors, NUM_NEIGHBOURS)
