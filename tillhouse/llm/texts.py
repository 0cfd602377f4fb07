"""Shared helpers for the text operators: tokenization, row keys and element-wise Arrow UDFs."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace into an ordered array of words."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the words in a text."""
    return F.size(words(text)).cast("bigint")


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8. Calling ``bytes.split`` on the result gives the same tokens as ``words``."""
    return null_to_empty(text).cast("binary")


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id.

    The struct fields are nullable to match the schema of a materialized key. Otherwise a join would
    cast the key, and Spark would no longer recognise that the rows are already partitioned by it.
    """
    digest = F.when(F.isnotnull(text_col), F.xxhash64(text_col))
    return F.struct(F.col(id_col).alias("id"), digest.alias("digest"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def apply_elementwise(func: Callable, result_type: str, values: Column) -> Column:
    """Apply ``func`` to each value on the executors using an Arrow UDF.

    Values are transferred in Arrow batches but converted to Python objects one at a time, so a
    worker holds only one batch plus the working memory for one value.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batch: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in batch], arrow_type)

    return F.arrow_udf(apply, spark_type)(values)
