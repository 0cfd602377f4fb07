"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the previous stage's output, and the corpus table directory.
All stages except the last preserve their input columns. Every stage handles empty input,
nulls in any column, duplicate rows and extra columns with arbitrary names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.line_dedup import drop_common_lines
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality_network import filter_accepted
from tillhouse.llm.queries import (
    build_corpus_mixture,
    fit_corpus_quality_network,
    read_table,
)
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.texts import unique_column_name
from tillhouse.runtime import (
    build_session,
    configure,
    releasing_scratch,
    scratch_folder,
    repartition_small_scan,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Null, empty and blank texts are dropped. If no document is labelled bad, all others are kept.
    """
    return filter_accepted(
        repartition_small_scan(docs, "doc_id"),
        fit_corpus_quality_network(spark, docs, sf_dir),
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars``.

    All rows are kept, even if their text becomes empty. Null text remains null.
    """
    configure(spark)
    count_cols = unique_column_name(docs, "n_lines"), unique_column_name(
        docs, "n_dropped"
    )
    cleaned = drop_common_lines(docs, count_cols=count_cols).drop(*count_cols)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash cluster.

    Duplicate rows belong to the same cluster, as do all texts with no words.
    """
    configure(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each row zero, one or two times.

    Null is treated as a separate source. Sources with no words are excluded.
    """
    configure(spark)
    return build_corpus_mixture(docs).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words, including those of duplicate rows, into sequences that list their pieces."""
    configure(spark)
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed sequences.

    Each stage writes Parquet under its name in ``output_dir`` (a new directory) or in shared
    scratch space, and the next stage reads it back. Scratch tables are released after each stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_dir = output_dir or scratch_folder(spark, "pipeline").path
    for name, stage in STAGES:
        with releasing_scratch():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline CLI and show the sequence count and mean token count per capacity."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    args = parser.parse_args()
    sequences = run(build_session("corpus pipeline"), args.data, args.output)
    sequences.groupBy("capacity").agg(
        F.count("*").alias("sequences"), F.avg("n_tokens")
    ).show()


if __name__ == "__main__":
    main()
