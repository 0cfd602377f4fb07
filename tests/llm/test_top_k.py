import pickle
import random
from operator import mul

import pytest

from tests.support import collect_sorted_rows
from tillhouse.llm.top_k import quantize, top_inner_products

VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def reference_top_k(queries, candidates, k):
    expected = []
    for query_id, query in sorted(queries):
        scores = sorted(
            (-sum(map(mul, query, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return expected


@pytest.mark.parametrize(
    ("low", "high", "options"),
    [
        (-30, 30, {"broadcast_values": 1000}),
        (-1, 1, {"slices": 3}),
        (2**20, 2**20 + 3, {"slices": 20}),
        (-(2**28), -(2**28) + 3, {}),
    ],
)
def test_results_match_brute_force(frame, low, high, options):
    rng = random.Random(1)
    rows = [(n, [rng.randint(low, high) for _ in range(7)]) for n in range(-50, 350)]
    queries = [*rows[::5], (999, [-x for x in rows[0][1]])]
    candidates_df = frame(rows, VECTORS_SCHEMA).repartition(3)
    result_df = top_inner_products(
        frame(queries, VECTORS_SCHEMA), candidates_df, 6, **options
    )
    assert collect_sorted_rows(result_df) == reference_top_k(queries, rows, 6)


def test_finds_best_match_with_no_maximal_coordinate_among_duplicates(frame):
    rows = [(n, [10, -9] if n % 2 else [-9, 10]) for n in range(9000)] + [
        (9000, [2, 2])
    ]
    candidates_df = frame(rows, VECTORS_SCHEMA).coalesce(1)
    result_df = top_inner_products(
        frame([(0, [1, 1])], VECTORS_SCHEMA), candidates_df, 3, slices=2
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 9000, 4),
        (0, 2, 1, 1),
        (0, 3, 2, 1),
    ]


def test_broadcasts_are_bounded_and_deserializable_without_the_package(
    spark, frame, monkeypatch
):
    payloads = []
    original_broadcast = spark.sparkContext.broadcast

    def record_broadcast(value):
        payloads.append(pickle.dumps(value))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast)
    vectors_df = frame([(n, [n] * 100) for n in range(40)], VECTORS_SCHEMA)
    assert (
        top_inner_products(vectors_df, vectors_df, 1, broadcast_values=2020).count()
        == 40
    )
    assert payloads and all(
        len(payload) < 10_000 and b"tillhouse" not in payload for payload in payloads
    )


def test_handles_nulls_duplicate_ids_and_mixed_dimensions(frame):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [1] * 5000),
        (4, [1] * 5000),
        (5, [-1, -1]),
    ]
    invalid_rows = [(None, [9, 9]), (6, None), (7, [9, None])]
    schema = f"{VECTORS_SCHEMA}, score int, id int"
    candidates_df = frame([(*row, 0, 0) for row in valid_rows + invalid_rows], schema)
    queries_df = frame(
        [(1, [1, 2]), (1, [5, 5]), (3, []), *invalid_rows], VECTORS_SCHEMA
    )
    expected = reference_top_k([(1, [1, 2]), (3, [])], valid_rows, 10)
    assert (
        collect_sorted_rows(top_inner_products(queries_df, candidates_df, 10))
        == expected
    )


def test_handles_empty_inputs_and_rejects_bigint_overflow(frame):
    large_value_df = frame([(1, [2**40])], VECTORS_SCHEMA)
    empty_df = frame([], VECTORS_SCHEMA)
    assert (
        top_inner_products(large_value_df, empty_df, 3).isEmpty()
        and top_inner_products(empty_df, large_value_df, 3).isEmpty()
    )
    with pytest.raises(ValueError, match="too large"):
        top_inner_products(large_value_df, large_value_df, 3)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(frame):
    df = frame(
        [([0.999, -0.001, float("nan"), float("-inf"), None],)], "v array<double>"
    )
    assert df.select(quantize("v", 64)).first()[0] == [63, -1, None, None, None]
