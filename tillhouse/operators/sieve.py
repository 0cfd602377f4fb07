"""Bloom filtering to isolate the few rows that may match a key set without shuffling the rest.

A set of exception keys grows with the data until it is too large to broadcast, and joining to it
then shuffles every row to match only a few. A Bloom filter of the keys has a bounded size, so it
can always be broadcast. Its false positive rate increases with the number of keys.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime import materialize

# Maximum number of rows in the filter. At two longs per row, this is 8 MB of data.
MAX_WORDS = 2**19

_BITS_PER_KEY = 3


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those definitely not in ``keys_df`` and candidates that need an exact check.

    The key consists of all columns of ``keys_df``, with null treated as a regular value. Rows with
    equal keys always end up in the same result.
    """
    bloom_df, might_contain = build_bloom_filter(align_key_types(keys_df, rows))
    return rows.join(bloom_df, might_contain, "left_anti"), rows.join(
        bloom_df, might_contain, "left_semi"
    )


def build_bloom_filter(keys_df: DataFrame) -> tuple[DataFrame, Column]:
    """Build a Bloom filter DataFrame and a join condition that matches each candidate to one row."""
    word_index, bitmask = _place(keys_df.columns)
    bloom_df = keys_df.groupBy(word_index.alias("_sieve_word")).agg(
        F.bit_or(bitmask).alias("_sieve_bits")
    )
    might_contain = (word_index == F.col("_sieve_word")) & (
        bitmask.bitwiseAND(F.col("_sieve_bits")) == bitmask
    )
    return F.broadcast(materialize(bloom_df)), might_contain


def align_key_types(keys_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Cast ``keys_df`` to the column types in ``rows``, since a value's hash depends on its type."""
    key_schema = rows.select(*keys_df.columns).schema
    return keys_df.select(
        *(F.col(field.name).try_cast(field.dataType) for field in key_schema)
    )


def _place(keys: Sequence[str]) -> tuple[Column, Column]:
    """Derive a key's word index and 64-bit mask in the filter from opposite ends of its hash."""
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("long")
    bit_offsets = (
        F.shiftright(key_hash, 58 - 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    )
    return F.pmod(key_hash, MAX_WORDS), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )
