"""Connected components of a graph with bigint nodes.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), whose iteration count is logarithmic in the size of a component.
Each step is an aggregation and a join that salts high-degree nodes, so the edges of such a node
never all end up in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import salted_join
from tillhouse.runtime import materialize, union_by_name

EDGES_PER_LOCAL_CONTRACTION = 1_000_000


def link_by_shared_value(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Return (child, parent) edges linking nodes that share a value, as a star, not a clique."""
    groups = df.groupBy(value_col).agg(
        F.min(node_col).alias("parent"), F.max(node_col).alias("_greatest")
    )
    linked = salted_join(df, groups.filter("parent < _greatest"), value_col)
    return (
        linked.select(F.col(node_col).alias("child"), "parent")
        .filter("child != parent")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node (``child``) to the smallest node in its component (``parent``).

    In every input edge, ``child`` must be greater than ``parent``. Components leave the loop as
    soon as they converge, so later iterations process only the long chains.
    """
    converged = []
    while True:
        contracted = edges.mapInArrow(shortcut_batches, "child bigint, parent bigint")
        # Batch contents can differ between task attempts, so materialize the result.
        edges = materialize(contracted).distinct()
        unconverged = materialize(_find_unconverged_parents(edges))
        if unconverged.isEmpty():
            return union_by_name([edges, *converged])
        converged.append(salted_join(edges, unconverged, "parent", "left_anti"))
        remaining = materialize(salted_join(edges, unconverged, "parent", "left_semi"))
        edges = _small_star(_large_star(remaining))


def _find_unconverged_parents(edges: DataFrame) -> DataFrame:
    """Return the parents in components that are not yet stars (exactly one edge per child)."""
    as_child = edges.select(F.col("child").alias("node"), F.lit(True).alias("is_child"))
    as_parent = edges.select(
        F.col("parent").alias("node"), F.lit(False).alias("is_child")
    )
    inner_nodes = (
        as_child.union(as_parent)
        .groupBy("node")
        .agg((F.bool_or("is_child") & (F.count("*") > 1)).alias("is_inner"))
        .filter("is_inner")
        .select(F.col("node").alias("child"))
    )
    return (
        salted_join(edges, inner_nodes, "child", "left_semi")
        .select("parent")
        .union(inner_nodes)
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach every child to the smallest parent of its parent, if there is one."""
    grandparents = (
        edges.groupBy("child")
        .agg(F.min("parent").alias("smallest"))
        .toDF("parent", "smallest")
    )
    joined = salted_join(edges, grandparents, "parent", "left")
    return joined.select(
        "child", F.coalesce("smallest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach every child and all its parents to the smallest of those parents."""
    min_parents = edges.groupBy("child").agg(F.min("parent").alias("smallest"))
    other_parents = salted_join(edges, min_parents, "child").filter(
        "parent != smallest"
    )
    return (
        min_parents.union(other_parents.select("parent", "smallest"))
        .toDF("child", "parent")
        .distinct()
    )


def shortcut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges locally, in bounded chunks, to save distributed iterations."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= EDGES_PER_LOCAL_CONTRACTION:
            yield _contract_to_stars(pa.Table.from_batches(pending))
            pending = []
    if pending:
        yield _contract_to_stars(pa.Table.from_batches(pending))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["child"].to_numpy(), edges["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        lower = np.minimum(root[left], root[right])
        higher = np.maximum(root[left], root[right])
        np.minimum.at(root, higher, lower)
        while (root[root] != root).any():
            root = root[root]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"child": nodes[is_child], "parent": nodes[root[is_child]]})
