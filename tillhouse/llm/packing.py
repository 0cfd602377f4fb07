"""Pack documents into training sequences of several allowed lengths.

Implements best-fit decreasing for variable-size, variable-cost bin packing, following Crainic et
al. (2011). Document pieces are assigned, longest first, to the open sequence of any length with
the tightest fit. If none has room, a new sequence is opened using the length with the lowest cost
per token that fits the piece. Finally, each sequence is downsized to the cheapest length that fits
its contents.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillhouse.llm.texts import WHITESPACE_PATTERN, WORD_PATTERN, row_key, word_count
from tillhouse.operators.skew import skew_join
from tillhouse.runtime import materialize

# Cost by sequence length: fixed overhead, a linear token term and a quadratic attention term.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32768 for length in (512, 1024, 2048, 4096)
}
PIECES_PER_SHARD = 20_000

_COPIES_PER_BATCH = 10_000
_PLACEMENT_COLUMNS = ("sequence_id", "capacity", "offset")


def place_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: Column | None = None,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign every token to a sequence, returning one row per document piece.

    A piece is the ``length`` tokens starting at ``start`` in one ``copy`` of a document. It is
    placed at ``offset`` in sequence ``sequence_id``, whose length ``capacity`` is a key of
    ``costs``. ``size`` is the token count of each row and defaults to its word count.

    Only documents longer than the maximum sequence length are split. Rows with no tokens or a null
    size produce no pieces. Duplicate rows are all packed, with ``copy`` numbered from 0. Null ids
    are passed through, pieces of equal length are ordered by hash, and other columns are ignored.
    Empty input returns an empty DataFrame.

    Token counts, not texts, are shuffled into shards of about ``shard_pieces`` pieces, and each
    shard is packed independently.
    """
    size = word_count(text_col) if size is None else size
    placements = _place(
        _count_copies(docs, row_key(id_col, text_col), size), costs, shard_pieces
    )
    return placements.select(
        F.col("row.id").alias(id_col), "copy", "start", "length", *_PLACEMENT_COLUMNS
    )


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Build packed sequences using the rules of ``place_documents``, with words as tokens.

    Returns one row per sequence: ``sequence_id``, ``capacity``, ``n_tokens``, and the ``doc_ids``,
    ``starts``, ``lengths`` and ``texts`` of its pieces in order. Whitespace is preserved, so
    concatenating a document's pieces reproduces its text.
    """
    keyed_texts = docs.select(
        row_key(id_col, text_col).alias("row"), F.col(text_col).alias("text")
    )
    copy_counts = _count_copies(keyed_texts, F.col("row"), word_count("text"))
    # A skew join shuffles the texts an extra time, so only use it when there is a hot key.
    is_balanced = copy_counts.filter(F.col("count") > _COPIES_PER_BATCH).isEmpty()
    join_fn = DataFrame.join if is_balanced else skew_join
    piece = F.struct("offset", "row.id", "start", "length", "text")
    sequences = (
        join_fn(
            _place(copy_counts, costs, shard_pieces),
            _split_texts(keyed_texts, max(costs)),
            ["row", "start"],
        )
        .repartition("sequence_id")
        .groupBy("sequence_id", "capacity")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(piece)).alias("pieces"),
        )
    )
    field_by_column = {
        "doc_ids": "id",
        "starts": "start",
        "lengths": "length",
        "texts": "text",
    }
    array_columns = {
        name: F.col("pieces")[field] for name, field in field_by_column.items()
    }
    return sequences.withColumns(array_columns).drop("pieces")


def pack_best_fit(
    lengths: list[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Pack pieces in input order and return (sequence index, capacity, offset) for each."""
    by_cost_per_token = sorted(
        costs, key=lambda capacity: (costs[capacity] / capacity, -capacity)
    )
    by_cost = sorted(costs, key=lambda capacity: (costs[capacity], capacity))
    open_sequences: list[tuple[int, int]] = []
    used_tokens, placements = [], []
    for length in lengths:
        best_fit_idx = bisect_left(open_sequences, (length, 0))
        if best_fit_idx < len(open_sequences):
            remaining, sequence_idx = open_sequences.pop(best_fit_idx)
        else:
            remaining = next(
                capacity for capacity in by_cost_per_token if capacity >= length
            )
            sequence_idx = len(used_tokens)
            used_tokens.append(0)
        placements.append((sequence_idx, used_tokens[sequence_idx]))
        used_tokens[sequence_idx] += length
        if remaining > length:
            insort(open_sequences, (remaining - length, sequence_idx))
    final_capacities = [
        next(capacity for capacity in by_cost if capacity >= used)
        for used in used_tokens
    ]
    return [
        (sequence_idx, final_capacities[sequence_idx], offset)
        for sequence_idx, offset in placements
    ]


def _count_copies(docs: DataFrame, key: Column, size: Column) -> DataFrame:
    """Return ``size`` and ``count`` per distinct row key, excluding rows with no tokens."""
    sizes = docs.select(key.alias("row"), size.cast("bigint").alias("size"))
    # Filtering before materializing would evaluate the token count twice.
    return materialize(sizes.groupBy("row", "size").count()).filter("size > 0")


def _place(
    copy_counts: DataFrame, costs: Mapping[int, float], shard_pieces: int
) -> DataFrame:
    if not costs or min(costs) < 1:
        raise ValueError(
            "costs must name at least one sequence length, and only positive ones"
        )
    max_length, costs = max(costs), dict(costs)
    n_pieces = copy_counts.agg(
        F.sum(F.col("count") * F.ceil(F.col("size") / max_length))
    ).first()[0]
    pieces = (
        _explode_copies(copy_counts)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(max_length))),
        )
        .withColumn(
            "length", F.least(F.col("size") - F.col("start"), F.lit(max_length))
        )
        .withColumn("draw", F.xxhash64("row", "size", "copy", "start"))
        .withColumn("shard", F.pmod("draw", F.lit((n_pieces or 0) // shard_pieces + 1)))
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("draw", "ascending")])
        placements = np.array(
            pack_best_fit(shard["length"].to_pylist(), costs), np.int64
        )
        placements[:, 0] += shard["shard"][0].as_py() << 32
        return pa.table(
            [*shard.columns, *placements.T], [*shard.column_names, *_PLACEMENT_COLUMNS]
        )

    schema = pieces.schema.toNullable()
    for name in _PLACEMENT_COLUMNS:
        schema.add(name, LongType())
    return pieces.groupBy("shard").applyInArrow(pack_shard, schema)


def _explode_copies(copy_counts: DataFrame) -> DataFrame:
    """Explode each count into numbered copies, spreading hot keys across tasks."""
    last_copy = F.col("count") - 1
    batches = copy_counts.withColumn(
        "run", F.explode(F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_BATCH)))
    )
    copy_idx = F.explode(
        F.sequence("run", F.least(last_copy, F.col("run") + _COPIES_PER_BATCH - 1))
    )
    return batches.repartition("row", "run").select(
        "row", "size", copy_idx.alias("copy")
    )


def _split_texts(keyed_texts: DataFrame, max_length: int) -> DataFrame:
    """Split texts into pieces, deduplicated by row key and starting word index."""
    # Each word takes at least two bytes with its separator, so most texts can skip tokenization.
    may_need_split = F.octet_length("text") > 2 * max_length
    spaced_words = F.regexp_extract_all(
        "text", F.lit(rf"\G{WHITESPACE_PATTERN}*{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    piece_starts = F.sequence(F.lit(1), F.size("words"), F.lit(max_length))
    pieces = F.transform(
        piece_starts,
        lambda start: F.array_join(F.slice("words", start, max_length), ""),
    )
    texts = F.when(F.size("words") > max_length, pieces).otherwise(F.array("text"))
    return (
        keyed_texts.withColumn("words", F.when(may_need_split, spaced_words))
        .select("row", F.posexplode(texts).alias("number", "text"))
        .select(
            "row", (F.col("number").cast("bigint") * max_length).alias("start"), "text"
        )
        .dropDuplicates(["row", "start"])
    )
