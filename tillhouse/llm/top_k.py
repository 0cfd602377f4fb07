"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Based on Cao and Wang, "Efficient Top-K Query Calculation in Distributed Networks" (2004). The
dimensions are split into m slices, so a score is the sum of m partial scores, and every block of
candidates has m local lists of partial scores for each query.

1. Compute full scores for the top entries of every local list. The k-th best is a safe cutoff,
   because k candidates are known to reach it. (The paper treats unseen partial scores as zero;
   here they can be negative, so they are looked up.)
2. Broadcast the cutoff and select from every list the entries at or above the uniform threshold,
   cutoff / m. A candidate that is not selected from any list cannot reach the cutoff.
3. Compute exact scores for the selected candidates from their remaining partial scores, and rank
   those that reach the cutoff.

All m lists of a block are processed in one task, so the last two phases share a scan, and only
the few selected entries that reach the cutoff are shuffled.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.running import running_sum
from tillhouse.runtime import materialize, scratch_folder, create_small_dataframe

NUM_SLICES = 4
MAX_BROADCAST_VALUES = 1 << 21

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
_ENTRIES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_CANDIDATES_PER_BATCH = 4096
_QUERIES_PER_TILE = 64
_NO_CUTOFF = -(2**62)
# Numeric dtypes, fastest first, with the magnitude below which integer addition is exact.
_EXACT_INTEGER_LIMITS = ((np.float32, 2**24), (np.float64, 2**53), (np.int64, 2**62))


class _QueryBatch(NamedTuple):
    """A batch of queries searched together, sorted by id."""

    ids: np.ndarray
    vectors: np.ndarray
    k: int
    slices: int


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Non-finite components become null."""

    def quantize_component(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * scale))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    slices: int = NUM_SLICES,
    broadcast_values: int = MAX_BROADCAST_VALUES,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as (query_id, rank, vec_id, score).

    Ids and vector components are integers. Ties go to the smaller id, and a query never matches
    its own id. Rows with a null id, vector or component are dropped. Short and empty vectors are
    zero-padded. Duplicate candidates are ranked separately; queries are deduplicated by id, keeping
    the smallest vector. Other columns are ignored, and the result is empty if either input is.
    Raises ValueError if the components are so large that a score could overflow a bigint.

    Candidates are never shuffled. Queries are broadcast in batches whose vectors and results hold
    at most ``broadcast_values`` numbers, and each batch's result is written before the next starts.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be positive")
    spark = candidates.sparkSession
    candidates = materialize(_filter_valid_vectors(candidates, id_col, vector_col))
    queries = _filter_valid_vectors(queries, id_col, vector_col)
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    queries = materialize(running_sum(queries, [], ["id"], F.lit(1), "number"))
    n_queries, dim, query_max_abs = _compute_vector_stats(queries)
    if not n_queries:
        return create_small_dataframe(spark, [], _RESULT_SCHEMA)
    dtype = _select_exact_dtype(
        dim * query_max_abs * _compute_vector_stats(candidates)[2]
    )

    results_dir = scratch_folder(spark, "neighbours")
    batch_size = max(broadcast_values // (dim + k), 1)
    for offset in range(0, n_queries, batch_size):
        batch_rows = queries.filter(
            F.col("number").between(offset + 1, offset + batch_size)
        )
        batch_rows = batch_rows.toArrow().sort_by("id")
        vectors = _to_matrix(batch_rows["vector"].combine_chunks(), dim, dtype)
        query_batch = _QueryBatch(batch_rows["id"].to_numpy(), vectors, k, slices)
        _search(candidates, query_batch, (results_dir / f"from-{offset}").path)
    return spark.read.schema(_RESULT_SCHEMA).parquet(
        results_dir.path, recursiveFileLookup=True
    )


def _search(candidates: DataFrame, query_batch: _QueryBatch, output_path: str) -> None:
    sc = candidates.sparkSession.sparkContext
    # Broadcast a plain tuple, since executors may not have this package to unpickle the class.
    queries_bc = sc.broadcast(tuple(query_batch))

    initial_cutoffs_bc = sc.broadcast(np.full(len(query_batch.ids), _NO_CUTOFF))
    initial_top_k = _rank_entries(
        candidates, queries_bc, initial_cutoffs_bc, _mask_local_top_k
    )
    kth_best = (
        initial_top_k.filter(F.col("rank") == query_batch.k)
        .select("query_id", "score")
        .toArrow()
    )
    cutoffs = np.full(len(query_batch.ids), _NO_CUTOFF)
    cutoffs[np.searchsorted(query_batch.ids, kth_best["query_id"].to_numpy())] = (
        kth_best["score"].to_numpy()
    )

    cutoffs_bc = sc.broadcast(cutoffs)
    _rank_entries(candidates, queries_bc, cutoffs_bc, _mask_by_threshold).write.parquet(
        output_path
    )
    for broadcast_var in (queries_bc, initial_cutoffs_bc, cutoffs_bc):
        broadcast_var.destroy()


def _mask_local_top_k(lists: np.ndarray, cutoffs: np.ndarray, k: int) -> np.ndarray:
    """Phase 1: select the top k + 1 entries of each list, since one may be the query itself."""
    top_start = max(lists.shape[2] - k - 1, 0)
    mask = np.zeros(lists.shape[1:], bool)
    for partial_scores in lists:
        np.put_along_axis(
            mask,
            np.argpartition(partial_scores, top_start)[:, top_start:],
            True,
            axis=1,
        )
    return mask


def _mask_by_threshold(lists: np.ndarray, cutoffs: np.ndarray, k: int) -> np.ndarray:
    """Phase 2: select the entries that reach the uniform threshold (cutoff / m) in any list."""
    thresholds = -(-cutoffs // len(lists))
    return (lists >= thresholds.astype(lists.dtype)[:, None]).any(axis=0)


def _rank_entries(
    candidates: DataFrame,
    queries_bc: Broadcast,
    cutoffs_bc: Broadcast,
    report: Callable,
) -> DataFrame:
    """Return each query's top k entries that pass the ``report`` mask and reach its cutoff."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_batch = _QueryBatch(*queries_bc.value)
        top_k = {}
        for start, candidate_ids, partial_scores in _iter_tile_scores(
            batches, query_batch
        ):
            tile = slice(start, start + _QUERIES_PER_TILE)
            query_ids = query_batch.ids[tile]
            cutoffs = cutoffs_bc.value[tile]
            query_idx, candidate_idx = np.nonzero(
                report(partial_scores, cutoffs, query_batch.k)
            )
            scores = (
                partial_scores[:, query_idx, candidate_idx].sum(axis=0).astype(np.int64)
            )
            hits = np.stack(
                [query_ids[query_idx], candidate_ids[candidate_idx], scores]
            )
            hits = hits[:, (scores >= cutoffs[query_idx]) & (hits[0] != hits[1])]
            top_k[start] = _select_top_k(
                np.hstack([top_k.get(start, hits[:, :0]), hits]), query_batch.k
            )
        for entries in top_k.values():
            yield pa.record_batch(list(entries), ["query_id", "vec_id", "score"])

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    entries = candidates.mapInArrow(scan_partition, _ENTRIES_SCHEMA)
    ranked = entries.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= _QueryBatch(*queries_bc.value).k)


def _iter_tile_scores(
    batches: Iterator[pa.RecordBatch], query_batch: _QueryBatch
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each tile's query offset, candidate ids and scores by (slice, query, candidate)."""
    for batch in batches:
        for offset in range(0, len(batch), _CANDIDATES_PER_BATCH):
            block = batch.slice(offset, _CANDIDATES_PER_BATCH)
            vectors = _to_matrix(
                block["vector"], query_batch.vectors.shape[1], query_batch.vectors.dtype
            )
            candidate_slices = np.array_split(vectors.T, query_batch.slices)
            for start in range(0, len(query_batch.ids), _QUERIES_PER_TILE):
                query_vectors = query_batch.vectors[start : start + _QUERIES_PER_TILE]
                query_slices = np.array_split(query_vectors, query_batch.slices, axis=1)
                yield start, block["id"].to_numpy(), np.stack(
                    list(map(np.matmul, query_slices, candidate_slices))
                )


def _select_top_k(entries: np.ndarray, k: int) -> np.ndarray:
    """Keep the top k entries per query. Each array column is (query id, candidate id, score)."""
    entries = entries[:, np.lexsort((entries[1], -entries[2], entries[0]))]
    return entries[
        :, np.arange(entries.shape[1]) - np.searchsorted(entries[0], entries[0]) < k
    ]


def _to_matrix(vectors: pa.ListArray, dim: int, dtype: type) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``dim`` (queries are zero beyond it)."""
    vectors = pc.list_slice(vectors, 0, dim)
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    typed = df.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(vector_col).cast("array<bigint>").alias("vector"),
    )
    return typed.filter(F.col("id").isNotNull() & F.forall("vector", F.isnotnull))


def _compute_vector_stats(df: DataFrame) -> tuple[int, int, int]:
    """Return the vector count, maximum dimension and maximum absolute component value."""
    n_vectors, dim, min_value, max_value = df.agg(
        F.count("*"),
        F.max(F.size("vector")),
        F.min(F.array_min("vector")),
        F.max(F.array_max("vector")),
    ).first()
    return n_vectors, dim or 1, max(-(min_value or 0), max_value or 0)


def _select_exact_dtype(score_bound: int) -> type:
    for dtype, limit in _EXACT_INTEGER_LIMITS:
        if score_bound < limit:
            return dtype
    raise ValueError(
        "the components are too large for their inner products to fit a bigint"
    )
