"""Compare DataFrames using order-independent checksums and row-level diffs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PIECE_BITS = 16


def fingerprint(
    df: DataFrame, group_by: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the ``row_count`` and an order-independent ``checksum`` for each group.

    The checksum covers ``columns``, by default all those not in ``group_by``. Row hashes are
    summed rather than XORed, since duplicate rows would cancel out under XOR. They are summed in
    16-bit chunks to avoid overflowing a bigint.
    """
    columns = columns or [name for name in df.columns if name not in group_by]
    # xxhash64 skips nulls, so add null indicators to distinguish nulls in different columns.
    hash_inputs = [
        expr for name in columns for expr in (F.col(name).isNull(), F.col(name))
    ]
    chunk_sums = [
        F.sum(F.shiftright("_hash", shift).bitwiseAND(2**_PIECE_BITS - 1))
        for shift in range(0, 64, _PIECE_BITS)
    ]
    checksum = F.md5(F.concat_ws(":", F.count("*"), *chunk_sums))
    hashed = df.select(*group_by, F.xxhash64(*hash_inputs).alias("_hash"))
    return hashed.groupBy(*group_by).agg(
        F.count("*").alias("row_count"), checksum.alias("checksum")
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose occurrence count changed, with its ``side`` and ``copies``.

    A single aggregation over both inputs finds the ``added`` and ``removed`` rows.
    """
    signed = after.withColumn("_sign", F.lit(1)).unionByName(
        before.withColumn("_sign", F.lit(-1))
    )
    net_counts = signed.groupBy(*after.columns).agg(F.sum("_sign").alias("_balance"))
    return net_counts.filter("_balance != 0").select(
        *after.columns,
        F.when(F.col("_balance") > 0, "added").otherwise("removed").alias("side"),
        F.abs("_balance").alias("copies"),
    )
