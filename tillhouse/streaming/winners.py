"""Tracks a stream's maximum row per key and emits signed changes for incremental aggregation."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, StructType

# Each block of 512 consecutive keys shares a state entry to amortize the Python call overhead.
_BLOCK_BITS = 9


def emit_max_row_changes(stream: DataFrame) -> DataFrame:
    """Emit each key's new maximum row with ``sign`` 1 and retract the previous one with -1.

    The first column is the bigint key. The others are compared in order and must be non-null
    numbers or booleans. Spark's built-in streaming aggregations do not emit retractions, so the
    maximum rows are kept in custom state. A batch reads and writes only the blocks it touches.
    """
    columns = stream.columns
    key_col = columns[0]

    def deduplicate_batches(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Keep the maximum row per key in each Arrow batch to reduce shuffle for hot keys."""
        for pdf in pdfs:
            is_duplicate = pdf.duplicated(key_col, keep=False)
            yield pdf[~is_duplicate]
            yield pdf[is_duplicate].sort_values(columns).drop_duplicates(
                key_col, keep="last"
            )

    def update_state(
        block_key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        max_rows = {row[0]: tuple(row) for row in state.get[0]} if state.exists else {}
        updates = {}
        for pdf in pdfs:
            for row in pdf[columns].itertuples(index=False, name=None):
                if row > updates.get(row[0], max_rows.get(row[0], ())):
                    updates[row[0]] = row
        if updates:
            state.update((list((max_rows | updates).values()),))
            changes = [(*max_rows[key], -1) for key in updates if key in max_rows]
            changes += [(*row, 1) for row in updates.values()]
            yield pd.DataFrame(changes, columns=[*columns, "sign"])

    return (
        stream.mapInPandas(deduplicate_batches, stream.schema)
        .withColumn("_block", F.shiftright(key_col, _BLOCK_BITS))
        .groupBy("_block")
        .applyInPandasWithState(
            update_state,
            StructType([*stream.schema]).add("sign", "integer"),
            StructType().add("winners", ArrayType(stream.schema)),
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
