import random
from datetime import datetime, timedelta
from itertools import product

from pyspark.sql import functions as F

from tests.support import assert_same_rows, sort_rows, run_sql, collect_sorted_rows
from tillhouse.operators import history
from tillhouse.plans.models.customer_history import customer_history_snapshot
from tillhouse.sql_text import load_statement

FIRST, SECOND, THIRD = (datetime(2026, 3, day, 9) for day in (1, 2, 3))
OBSERVATION_SCHEMA = "key string, city string, note string, valid_from timestamp_ntz"


def test_changes_and_reverts_create_versions_regardless_of_batching(frame):
    rows = [("a", "X", "1", FIRST), ("a", None, "2", SECOND), ("a", "X", "3", THIRD)]
    rows += [
        ("b", None, "1", FIRST),
        ("b", None, "3", THIRD),
        ("gone", "X", "1", FIRST),
    ]
    observations = frame(rows, OBSERVATION_SCHEMA)
    expected = [
        ("a", None, "2", SECOND, THIRD),
        ("a", "X", "1", FIRST, SECOND),
        ("a", "X", "3", THIRD, None),
        ("b", None, "1", FIRST, None),
        ("gone", "X", "1", FIRST, None),
    ]
    assert (
        collect_sorted_rows(history.extend_history(None, observations, "key", ["city"]))
        == expected
    )
    initial_df = history.extend_history(
        None, observations.filter("note = '1'"), "key", ["city"]
    )
    extended_df = history.extend_history(
        initial_df, observations.filter("note > '1'"), "key", ["city"]
    )
    assert collect_sorted_rows(extended_df) == expected
    assert (
        collect_sorted_rows(
            history.extend_history(extended_df, observations, "key", ["city"])
        )
        == expected
    )


def test_scd2_snapshot_handles_two_open_versions_and_is_idempotent(frame):
    rows = [
        (1, "a", "X", FIRST, None),
        (7, "a", "Y", SECOND, None),
        (3, "b", "X", FIRST, SECOND),
    ]
    target_df = frame(
        rows,
        "id bigint, key string, city string, valid_from timestamp_ntz, valid_to timestamp_ntz",
    )
    source_df = frame([("a", "Y"), ("b", "X")], "key string, city string")
    args = source_df, "key", ["city"], F.lit(str(THIRD)).cast("timestamp_ntz"), "id"
    result_df = history.apply_scd2_snapshot(target_df, *args)
    *existing_rows, (new_id, *new_version) = collect_sorted_rows(result_df)
    assert existing_rows == [(1, "a", "X", FIRST, THIRD), rows[2], rows[1]]
    assert new_id > 7 and new_version == ["b", "X", THIRD, None]
    id_collision_df = target_df.union(
        frame([(new_id, "z", "X", FIRST, None)], target_df.schema)
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    history.apply_scd2_snapshot(id_collision_df, *args), "id"
                )
            )
        )
        == 5
    )
    reloaded_df = frame(result_df.collect(), result_df.schema)
    assert collect_sorted_rows(
        history.apply_scd2_snapshot(reloaded_df, *args)
    ) == collect_sorted_rows(reloaded_df)


def test_overlap_pairs_and_counts_match_brute_force(frame, many_partitions):
    rng = random.Random(1)
    rows = []
    for _ in range(200):
        start = FIRST + timedelta(hours=rng.randrange(300))
        end = start + timedelta(
            hours=rng.choice([-1, 0, 1, 2, 30]), microseconds=rng.randrange(2)
        )
        rows.append(
            (
                rng.choice(["hot"] * 6 + ["a", None]),
                start,
                rng.choice([end] * 20 + [None]),
            )
        )
    rows += rows[:15]
    intervals = [
        (key, start, end or datetime(9999, 12, 31)) for key, start, end in rows if key
    ]
    pairs = [
        (*a, *b[1:])
        for a, b in product(intervals, intervals)
        if a[0] == b[0] and a[1] < b[1] < a[2]
    ]
    df = frame(rows, "key string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    assert collect_sorted_rows(
        history.find_overlapping_versions(df, "key")
    ) == sort_rows(pairs)
    for few_versions in (False, True):
        assert history.count_overlaps(
            df, "key", [], few_versions
        ).first().failures == len(pairs)


def test_customer_snapshot_matches_sql_and_quarantines_null_cpf(
    spark, odd_dir, warehouse
):
    result = customer_history_snapshot(spark, odd_dir, warehouse.root.path).collect()
    _, expected = run_sql(odd_dir, load_statement("versions_after_snapshot"))
    existing_ids = {row[0] for row in expected}
    new_ids = [row.scd_id for row in result if row.scd_id not in existing_ids]
    assert new_ids and len(set(new_ids)) == len(new_ids)
    assert_same_rows(
        [(None if row[0] in new_ids else row[0], *row[1:]) for row in result], expected
    )
    assert collect_sorted_rows(
        warehouse.quarantine("customer_history_snapshot").read(), "cpf"
    ) == [(None,)]
