"""Compare skew-handling operators with brute-force results on inputs dominated by one hot key."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import edit_distance, sort_rows, collect_sorted_rows
from tillhouse.operators.attempts import compute_failure_streaks
from tillhouse.operators.components import connected_components, link_by_shared_value
from tillhouse.operators.fuzzy import edit_distance_join
from tillhouse.operators.periods import (
    flatten_periods,
    join_periods,
    lookup_as_of,
    with_period,
)
from tillhouse.operators.running import rank_descending, running_sum

pytestmark = pytest.mark.usefixtures("many_partitions")

KEYS = ["hot"] * 12 + ["a", "b", "z"]


def test_running_sum_accumulates_across_range_partitions(frame):
    rng = random.Random(1)
    rows = [
        (rng.choice(KEYS), rng.randrange(200), rng.randrange(-5, 9)) for _ in range(400)
    ]
    df = frame(rows, "key string, at int, value int")
    expected = [
        (key, ts, value, sum(row[2] for row in rows if row[0] == key and row[1] <= ts))
        for key, ts, value in rows
    ]
    assert collect_sorted_rows(
        running_sum(df, ["key"], ["at"], F.col("value"), "total")
    ) == sort_rows(expected)


def test_ties_share_a_rank(frame):
    values = [0] * 100 + random.Random(2).choices(range(-50, 50), k=200)
    ranked_df = rank_descending(
        frame([(value,) for value in values], "value int"), "value", "rank"
    )
    assert collect_sorted_rows(ranked_df) == sort_rows(
        (v, 1 + sum(other > v for other in values)) for v in values
    )


def test_failure_streaks_span_range_partitions(frame):
    patterns = {"hot": "+--+" * 20 + "-" * 70 + "+---", "calm": "-+--+", "sound": "+++"}
    rows = [
        (key, ts, outcome == "+")
        for key, outcomes in patterns.items()
        for ts, outcome in enumerate(outcomes)
    ]
    streaks = compute_failure_streaks(
        frame(rows, "key string, at int, ok boolean"), ["key"], ["at"], "ok", 3
    )
    actual = collect_sorted_rows(streaks, "key", "longest_streak", "tripped_at.at")
    assert actual == [("calm", 2, None), ("hot", 70, patterns["hot"].index("---") + 2)]


@pytest.fixture
def periods_and_points(frame):
    rng = random.Random(3)
    periods = []
    for _ in range(300):
        start = rng.randrange(-3000, 3000)
        end = start + rng.choice([-5, 0, 1, 2, 15, 16, 17, 40, 256, 700])
        open_ended = start > 2500 and rng.random() < 0.3
        periods.append(
            (
                rng.choice([*KEYS, None]),
                start,
                None if open_ended else end,
                rng.randrange(99),
            )
        )
    periods += periods[:20]
    boundaries = [
        ts + offset
        for _, *bounds, _ in periods
        for ts in bounds
        if ts
        for offset in (-1, 0)
    ]
    points = [
        (rng.choice([*KEYS, "other", None]), ts)
        for ts in [*boundaries, -(10**9), 10**9]
    ]
    periods_df = frame(periods, "key string, start bigint, end bigint, value int")
    periods_df = with_period(periods_df, F.col("start"), F.col("end")).drop(
        "start", "end"
    )

    def get_values_at(key, ts):
        return [
            value
            for period_key, start, end, value in periods
            if key and period_key == key and start <= ts and (end is None or ts < end)
        ]

    return periods_df, points, get_values_at


def test_join_periods_matches_points_to_containing_periods(frame, periods_and_points):
    periods_df, points, get_values_at = periods_and_points
    joined_df = join_periods(
        frame(points, "key string, at bigint"), periods_df, "key", F.col("at")
    )
    assert collect_sorted_rows(joined_df) == sort_rows(
        (*point, value) for point in points for value in get_values_at(*point)
    )


def test_as_of_lookup_on_flattened_periods_returns_one_row_per_point(
    frame, periods_and_points
):
    periods_df, points, get_values_at = periods_and_points
    points_df = frame([*points, ("hot", None)], "key string, at bigint")
    result_df = lookup_as_of(
        points_df, flatten_periods(periods_df, "key", "value"), "key", F.col("at")
    )
    expected = [(*point, min(get_values_at(*point), default=None)) for point in points]
    assert collect_sorted_rows(result_df) == sort_rows([*expected, ("hot", None, None)])


def test_connected_components_handles_chains_and_hubs(frame):
    rng = random.Random(4)
    chain_nodes = rng.sample(range(-40, 40), 80)
    rows = [
        (node, f"chain{index + offset}")
        for index, node in enumerate(chain_nodes)
        for offset in (0, 1)
    ]
    rows += [
        (node, f"line{node + offset}") for node in range(100, 140) for offset in (0, 1)
    ]
    rows += [(node, "hub") for node in range(200, 300)] + [
        (2**62, "hub"),
        (999, "alone"),
    ]
    rows += [
        (rng.randrange(300, 400), f"random{rng.randrange(90)}") for _ in range(120)
    ]
    roots = {node: node for node, _ in rows}
    pairs = [(a, b) for (a, x), (b, y) in product(rows, rows) if x == y]
    while unconverged := [(a, b) for a, b in pairs if roots[a] > roots[b]]:
        for a, b in unconverged:
            roots[a] = min(roots[a], roots[b])
    edges = link_by_shared_value(
        frame(rows, "node bigint, value string"), "node", "value"
    )
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert collect_sorted_rows(
        connected_components(edges), "child", "parent"
    ) == sort_rows(expected)


@pytest.mark.parametrize(("max_distance", "block_limit"), [(2, 1000), (2, 2), (1, 8)])
def test_edit_distance_join_finds_all_pairs(frame, max_distance, block_limit):
    rng = random.Random(5)

    def generate_names(count):
        prefixes = rng.choices(["", "", "trena "], k=count)
        return sorted(
            {
                prefix + "".join(rng.choices("abé\U0001f381", k=rng.randrange(7)))
                for prefix in prefixes
            }
        )

    queries = generate_names(150)
    candidates = generate_names(150)
    matches = edit_distance_join(
        frame([(name,) for name in queries], "query string"),
        frame([(name,) for name in candidates], "candidate string"),
        max_distance,
        block_limit,
    )
    distances = [(*pair, edit_distance(*pair)) for pair in product(queries, candidates)]
    assert collect_sorted_rows(matches) == sort_rows(
        row for row in distances if row[2] <= max_distance
    )
