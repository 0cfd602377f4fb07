"""Near-duplicate detection using SimHash fingerprints and tiled exact comparison.

Distinct fingerprints are grouped into tiles by popcount. Tile pairs are compared exhaustively
using XOR and bit count. A pair is pruned if its popcounts differ by more than the maximum Hamming
distance, since it cannot contain a match.

Popcount pruning removes only half of all pairs, so the work would still be quadratic. Large inputs
are therefore first sharded under several bit masks, chosen so that any two fingerprints within the
maximum distance share at least one shard. No matches are lost, and the expected shard size is
independent of corpus size.
"""

import math
from collections.abc import Iterator
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import (
    apply_elementwise,
    row_key,
    unique_column_name,
    encode_utf8,
)
from tillhouse.operators.components import (
    EDGES_PER_LOCAL_CONTRACTION,
    connected_components,
    shortcut_batches,
)
from tillhouse.operators.skew import skew_join
from tillhouse.runtime import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
ROWS_PER_SHARD = 8192

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_HASHES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 16
_TILE_KEYS = ["mask", "shard", "ones", "slice"]


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a bigint.

    A bit is 1 if it is set in the XXH64 hash of more than half the word shingles, after ASCII
    lowercasing. Text shorter than ``shingle_words`` is a single shingle. Null or blank text has
    fingerprint 0.
    """
    return apply_elementwise(
        lambda value: _simhash(value, shingle_words), "bigint", encode_utf8(text)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    A group is a connected component of the graph linking fingerprints within Hamming distance
    ``max_distance``. Blank texts are linked like any others. Duplicate rows are preserved,
    ``component_id`` is null only if every id in the group is null, and other columns are ignored.
    Empty input returns an empty DataFrame. All shingles are used, regardless of text length.
    """
    members = _assign_groups(docs, id_col, text_col, shingle_words, max_distance)
    component_ids = members.groupBy("group").agg(F.min("row.id").alias("component_id"))
    labelled = skew_join(members, component_ids, "group")
    return labelled.select(F.col("row.id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_near_duplicate_groups``.

    Null ids sort last, and ties on id are broken by text hash. Among rows with the same id and
    text, an arbitrary one is kept. All columns are returned unchanged, regardless of their names.
    """
    key_col = unique_column_name(docs, "key")
    members = _assign_groups(docs, id_col, text_col, shingle_words, max_distance)
    min_key = F.min(F.struct(F.isnull("row.id"), "row"))["row"]
    canonical_keys = (
        members.groupBy("group").agg(min_key.alias(key_col)).select(key_col)
    )
    canonical_docs = docs.withColumn(key_col, row_key(id_col, text_col)).join(
        canonical_keys, key_col
    )
    return canonical_docs.dropDuplicates([key_col]).drop(key_col)


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shard_rows: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Build (child, parent) edges whose connected components are exactly the near-duplicate groups.

    Fingerprints are deduplicated first, and each task contracts its edges into star graphs, so a
    dense group produces roughly one edge per member.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BITS // 4 - 1}")
    distinct_fingerprints = materialize(fingerprints.select("fingerprint").distinct())
    masks = build_shard_masks(distinct_fingerprints.count(), max_distance, shard_rows)
    tile_pairs = find_candidate_tile_pairs(
        partition_into_tiles(distinct_fingerprints, masks, shard_rows), max_distance
    )
    return tile_pairs.mapInArrow(
        lambda batches: shortcut_batches(_find_near_pairs(batches, max_distance)),
        "child bigint, parent bigint",
    )


def build_shard_masks(
    n_fingerprints: int, max_distance: int, shard_rows: int
) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match under at least one.

    A subset of the bits is split into equal-width blocks. Near duplicates differ in at most
    ``max_distance`` blocks, and there is one mask for each possible set of remaining blocks.
    """
    shard_bits = math.ceil(math.log2(max(n_fingerprints / shard_rows, 1)))
    for blocks_per_mask in count(1):
        block_width = math.ceil(shard_bits / blocks_per_mask)
        if block_width * (blocks_per_mask + max_distance) < _FINGERPRINT_BITS:
            blocks = [
                (1 << block_width) - 1 << block_width * n
                for n in range(blocks_per_mask + max_distance)
            ]
            return sorted(
                {
                    sum(mask_blocks)
                    for mask_blocks in combinations(blocks, blocks_per_mask)
                }
            )


def partition_into_tiles(
    distinct_fingerprints: DataFrame, masks: list[int], shard_rows: int
) -> DataFrame:
    """Return one row per tile, where ``members`` holds a shard's fingerprints with popcount ``ones``.

    Near duplicates cause skew by landing in the same shard. Oversized shards are hash-partitioned
    into normal-sized ``slices``, so tiles stay small regardless of the number of near duplicates.
    """
    mask = F.explode(F.array(*(F.lit(mask).cast("bigint") for mask in masks)))
    sharded = distinct_fingerprints.withColumn("mask", mask).withColumn(
        "shard", F.expr("fingerprint & mask")
    )
    n_slices = F.ceil(F.count("*") / (2 * shard_rows)).alias("slices")
    skewed_shards = materialize(
        sharded.groupBy("mask", "shard").agg(n_slices).filter("slices > 1")
    )
    tile_assignments = (
        sharded.join(skewed_shards, ["mask", "shard"], "left")
        .fillna({"slices": 1})
        .withColumn("ones", F.bit_count("fingerprint"))
        .withColumn("slice", F.pmod(F.xxhash64("fingerprint"), F.col("slices")))
    )
    members = F.collect_list("fingerprint").alias("members")
    return materialize(tile_assignments.groupBy(*_TILE_KEYS, "slices").agg(members))


def find_candidate_tile_pairs(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Return the unique tile pairs in each shard whose popcounts differ by at most ``max_distance``."""
    popcount_delta = F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
    first_slice = F.when(F.col("step") == 0, F.col("slice")).otherwise(0)
    probe_tiles = tiles.withColumn("step", popcount_delta).select(
        "mask",
        "shard",
        (F.col("ones") + F.col("step")).alias("ones"),
        F.explode(F.sequence(first_slice, F.col("slices") - 1)).alias("slice"),
        F.col("members").alias("visitors"),
    )
    # Force a sort-merge join over a broadcast: the shuffle spreads comparisons across the cluster.
    return probe_tiles.join(tiles.hint("merge"), _TILE_KEYS).select(
        "visitors", "members"
    )


def _assign_groups(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and ``group`` (the smallest fingerprint in its component)."""
    fingerprints = materialize(
        docs.select(
            row_key(id_col, text_col).alias("row"),
            fingerprint(text_col, shingle_words).alias("fingerprint"),
        )
    )
    edges = materialize(build_fingerprint_edges(fingerprints, max_distance))
    # Fewer, larger partitions let each task contract more of the graph locally.
    edges = edges.coalesce(edges.count() // EDGES_PER_LOCAL_CONTRACTION + 1)
    roots = connected_components(edges).select(
        F.col("child").alias("fingerprint"), "parent"
    )
    with_roots = skew_join(fingerprints, roots, "fingerprint", "left")
    return with_roots.select(
        "row", "fingerprint", F.coalesce("parent", "fingerprint").alias("group")
    )


def _find_near_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left_tile, right_tile in zip(batch["visitors"], batch["members"]):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            for left_chunk in np.array_split(
                left, math.ceil(len(left) * len(right) / _PAIRS_PER_BATCH)
            ):
                distances = np.bitwise_count(
                    (left_chunk[:, None] ^ right).view(np.uint64)
                )
                left_idx, right_idx = np.divmod(
                    np.flatnonzero(distances <= max_distance), len(right)
                )
                low, high = np.sort([left_chunk[left_idx], right[right_idx]], axis=0)
                if (is_distinct := low != high).any():
                    yield pa.record_batch(
                        {"child": high[is_distinct], "parent": low[is_distinct]}
                    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])
