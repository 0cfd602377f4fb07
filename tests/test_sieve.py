"""Tests that Bloom filtering avoids shuffling most rows without changing results.

All data is synthetic.
"""

from datetime import date

import pytest

from tests.support import collect_sorted_rows
from tillhouse.operators import sieve
from tillhouse.operators.lookup import flag_key_exists
from tillhouse.operators.merge import (
    get_mergeable_rows,
    split_by_key_uniqueness,
    get_unmergeable_rows,
    upsert,
    upsert_sequentially,
)
from tillhouse.runtime import fits_broadcast, materialize


@pytest.fixture
def crowded_sieve(setting, monkeypatch):
    """Disable broadcast joins and shrink the Bloom filter to force many false positives."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(sieve, "MAX_WORDS", 2)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(-10_000, 10_000).selectExpr("nullif(id, 0) key")
    keys_df = df.filter("key % 20 = 0 OR key IS NULL").selectExpr("int(key) key")
    unmatched_df, candidates_df = sieve.split_by_bloom_filter(df, keys_df)
    assert collect_sorted_rows(
        unmatched_df.union(candidates_df)
    ) == collect_sorted_rows(df)
    assert set(collect_sorted_rows(candidates_df)) >= set(collect_sorted_rows(keys_df))
    assert candidates_df.count() < 1010
    assert [
        split_df.count()
        for split_df in sieve.split_by_bloom_filter(df, keys_df.limit(0))
    ] == [20_000, 0]


def test_fits_broadcast_compares_table_size_to_threshold(spark, tmp_path, setting):
    path = str(tmp_path / "a list")
    spark.range(10_000).write.parquet(path)
    for threshold, expected in [("10MB", True), ("1k", False), (-1, False)]:
        setting("spark.sql.autoBroadcastJoinThreshold", threshold)
        assert fits_broadcast(spark.read.parquet(path)) == expected


def test_false_positives_are_merged_not_quarantined(frame, crowded_sieve):
    duplicates = [(key, key % 20) for key in range(0, 500, 10)]
    df = frame(
        [(None, 0), *((key, 0) for key in range(500)), *duplicates], "id int, price int"
    )
    unique_df, remaining_df = split_by_key_uniqueness(df, "id")
    assert 0 < unique_df.count() < 450
    assert collect_sorted_rows(
        unique_df.union(get_mergeable_rows(remaining_df, "id"))
    ) == collect_sorted_rows(get_mergeable_rows(df, "id"))
    assert collect_sorted_rows(
        get_unmergeable_rows(remaining_df, "id")
    ) == collect_sorted_rows(get_unmergeable_rows(df, "id"))


def test_upsert_replaces_false_positive_target_rows(frame, crowded_sieve):
    schema = "id int, shop string, price int"
    keys = ["id", "shop"]
    target_df = frame(
        [(None, "a", 1), (1, None, 1), *((key, "a", 1) for key in range(500))], schema
    )
    source_df = frame([(key, "a", 2) for key in range(520) if key % 10], schema)
    result_df = upsert(target_df, source_df, keys, source_keys=source_df)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        upsert(target_df, source_df, keys)
    )


def test_sequential_upsert_leaves_no_stale_false_positives(frame, crowded_sieve):
    days = [date(2026, 3, 2), date(2026, 3, 3)]
    target_df = frame([(key, 0) for key in range(200)], "id int, price int")
    rows = [
        (key, day.day, day) for day in days for key in range(220) if key % (5 * day.day)
    ]
    loads_df = frame(rows, "id bigint, price int, dt date")
    versions_df = materialize(upsert_sequentially(target_df, loads_df, ["id"], days))
    for day in days:
        target_df = upsert(target_df, loads_df.filter(loads_df.dt == day), ["id"])
        assert collect_sorted_rows(
            versions_df.filter(versions_df.version == day).drop("version")
        ) == collect_sorted_rows(target_df)


@pytest.mark.parametrize("within", [[], ["shop"]])
def test_false_positives_are_not_flagged_as_orphans(frame, crowded_sieve, within):
    schema = "id int, shop string"
    facts_df = frame(
        [(key, shop) for key in (None, *range(500)) for shop in ("a", "a", None)],
        schema,
    )
    dimension_df = frame([(key, "a") for key in range(500) if key % 10], schema)
    lookup_args = facts_df, dimension_df, "id", "known", within
    assert collect_sorted_rows(
        flag_key_exists(*lookup_args, fact_keys=facts_df)
    ) == collect_sorted_rows(flag_key_exists(*lookup_args))


@pytest.mark.parametrize("within", [[], ["shop"]])
def test_flags_orphans_above_broadcast_threshold_in_one_scan_without_shuffle(
    frame, setting, monkeypatch, capsys, within
):
    setting("spark.sql.autoBroadcastJoinThreshold", "16k")
    # Shrink the Bloom filter so that many matched keys become false-positive orphan candidates.
    monkeypatch.setattr(sieve, "MAX_WORDS", 512)
    rows = [
        (key, shop, 1) for key in (None, *range(10_000)) for shop in ("a", "a", None)
    ]
    facts_df = materialize(frame(rows, "id bigint, shop string, price int"))
    dimension_df = frame(
        [(key, "a") for key in range(0, 10_000, 50)], "id int, shop string"
    )
    lookup_args = facts_df, dimension_df, "id", "known", within
    flagged_df = flag_key_exists(
        *lookup_args, fact_keys=facts_df.selectExpr("int(id) id", "shop")
    )
    flagged_df.explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan
    assert (
        sum("FileScan" in line and "price" in line for line in plan.splitlines()) == 1
    )
    expected_df = flag_key_exists(*lookup_args)
    assert (flagged_df.dtypes, collect_sorted_rows(flagged_df)) == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )
