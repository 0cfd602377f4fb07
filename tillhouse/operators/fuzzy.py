"""An exact edit distance join that uses blocking to avoid a cross join.

If two strings are at most k edits apart and one is split into k + 1 segments, some segment appears
unchanged in the other at nearly the same position (Li et al., "Pass-Join", 2011). Strings that
share such a segment form a block. Product names share many words, so blocks can be large. An
oversized block is therefore split again on the remainders of its strings, which are still at most
k edits apart, until every block is small or cannot be split further.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import skew_join
from tillhouse.runtime import materialize, union_by_name

# Maximum number of candidates a query is compared with in a block that can still be split.
MAX_BLOCK_SIZE = 64


def edit_distance_join(
    queries: DataFrame,
    candidates: DataFrame,
    max_distance: int,
    max_block_size: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Return (query, candidate, edit_distance) for all pairs within ``max_distance`` edits.

    ``queries`` must have a string column ``query`` and ``candidates`` one named ``candidate``,
    each without duplicates or nulls. An edit inserts, deletes or substitutes one code point.
    """
    initial_block = F.lit(0).cast("bigint").alias("block")
    queries = queries.select("query", initial_block, F.col("query").alias("rest"))
    candidates = candidates.select(
        "candidate", initial_block, F.col("candidate").alias("rest")
    )
    distance = F.levenshtein("query", "candidate", max_distance).alias("edit_distance")
    matches = []
    while True:
        candidates = _explode_segments(
            candidates, "candidate", _candidate_segments(max_distance), max_distance
        )
        queries = _explode_segments(
            queries, "query", _query_segments(max_distance), max_distance
        )
        splittable = candidates.filter(F.length("rest") > max_distance)
        oversized_blocks = (
            splittable.groupBy("block").count().filter(F.col("count") > max_block_size)
        )
        oversized_blocks = materialize(
            oversized_blocks.select("block").join(
                queries.select("block").distinct(), "block"
            )
        )
        pairs = skew_join(
            queries, candidates.join(oversized_blocks, "block", "left_anti"), "block"
        )
        matches.append(
            pairs.select("query", "candidate", distance).filter("edit_distance >= 0")
        )
        if oversized_blocks.isEmpty():
            return union_by_name(matches).distinct()
        candidates = materialize(
            candidates.join(oversized_blocks, "block", "left_semi")
        )
        queries = materialize(
            queries.join(oversized_blocks, "block", "left_semi").distinct()
        )


def _candidate_segments(max_distance: int) -> list[tuple[int, int, int]]:
    return [(0, segment_idx, 0) for segment_idx in range(max_distance + 1)]


def _query_segments(max_distance: int) -> list[tuple[int, int, int]]:
    """Return each (query length minus candidate length, segment index, shift) to probe.

    Some unchanged segment always has no more edits on either side than segments on that side.
    """
    return [
        (length_diff, segment_idx, shift)
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_idx in range(max_distance + 1)
        for shift in range(-segment_idx, segment_idx + 1)
        if abs(length_diff - shift) <= max_distance - segment_idx
    ]


def _explode_segments(
    df: DataFrame,
    text_col: str,
    segments: list[tuple[int, int, int]],
    max_distance: int,
) -> DataFrame:
    """Emit one row per segment, removing it from ``rest`` and hashing it into the blocking key."""
    candidate_length = F.col("_own_length") - F.col("longer_by")

    def compute_offset(segment_idx: Column) -> Column:
        return F.floor(segment_idx * candidate_length / (max_distance + 1)).cast(
            "int"
        ) + F.col("shift")

    segments_sql = ", ".join(f"struct{segment}" for segment in segments)
    return (
        df.withColumn("_own_length", F.length("rest"))
        .selectExpr("*", f"inline(array({segments_sql})) AS (longer_by, piece, shift)")
        .withColumns(
            {
                "_from": compute_offset(F.col("piece")),
                "_to": compute_offset(F.col("piece") + 1),
            }
        )
        .filter((candidate_length >= 0) & F.expr("_from >= 0 AND _to <= _own_length"))
        .select(
            text_col,
            F.xxhash64(
                "block",
                candidate_length,
                "piece",
                F.expr("substr(rest, _from + 1, _to - _from)"),
            ),
            F.expr("concat(left(rest, _from), substr(rest, _to + 1))"),
        )
        .toDF(text_col, "block", "rest")
    )
