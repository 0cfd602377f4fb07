from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from tests.support import sort_rows, collect_sorted_rows
from tillhouse.operators.checks import WARN, CustomCheck, TableChecks
from tillhouse.operators.dedup import (
    deduplicate_by_key,
    desc_nulls_last_order,
    asc_nulls_last_order,
)
from tillhouse.operators.fingerprints import diff_rows, fingerprint
from tillhouse.operators.lookup import flag_key_exists, resolve_key
from tillhouse.operators.merge import (
    get_mergeable_rows,
    get_unmergeable_rows,
    upsert,
    upsert_sequentially,
)
from tillhouse.plans.models.declared_checks import ORPHAN_RATE

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


def test_deduplicate_keeps_top_ranked_row_with_nulls_last(frame):
    rows = [
        ("a", None, 1),
        ("a", 5, 9),
        ("a", 5, 2),
        ("a", 5, None),
        (None, 1, 1),
        (None, 2, 7),
    ]
    order_by = [*desc_nulls_last_order("score"), *asc_nulls_last_order("id")]
    deduplicated = deduplicate_by_key(
        frame(rows, "key string, score int, id int"), ["key"], order_by
    )
    assert collect_sorted_rows(deduplicated) == [(None, 2, 7), ("a", 5, 2)]


def test_lookups_do_not_drop_or_duplicate_fact_rows(frame):
    facts = frame([(1,), (1,), (2,), (3,), (4,), (None,)], "id int")
    dimension = frame(
        [(1, "x"), (1, "x"), (1, None), (2, "x"), (2, "y"), (3, None), (None, "z")],
        "id int, v string",
    )
    resolved = resolve_key(facts, dimension, "id", "known", "v", "value")
    assert collect_sorted_rows(resolved, "id", "known", "value") == [
        (None, False, None),
        (1, True, "x"),
        (1, True, "x"),
        (2, True, None),
        (3, True, None),
        (4, False, None),
    ]
    assert collect_sorted_rows(
        flag_key_exists(facts, dimension, "id", "known")
    ) == collect_sorted_rows(resolved, "id", "known")


def test_merge_validation_deduplicates_rows_and_quarantines_conflicts(frame):
    rows = [
        (1, "a"),
        (2, None),
        (2, None),
        (3, "a"),
        (3, "a"),
        (3, None),
        (None, "a"),
        (None, "a"),
    ]
    source = frame(rows, "id int, v string")
    assert collect_sorted_rows(get_mergeable_rows(source, "id")) == [
        (1, "a"),
        (2, None),
    ]
    assert collect_sorted_rows(get_unmergeable_rows(source, "id")) == [
        (None, "a", 2, "null_key"),
        (3, None, 1, "conflicting_key"),
        (3, "a", 2, "conflicting_key"),
    ]


def test_conflicts_are_detected_on_rows_before_prepare(frame):
    rows = [(1, "x", None), (1, None, "x"), (2, "x", None), (2, "x", None)]
    source = frame(rows, "id int, a string, b string")
    assert collect_sorted_rows(
        get_mergeable_rows(source, "id", prepare=lambda df: df.drop("a", "b"))
    ) == [(2,)]


def test_upsert_preserves_target_keys_and_types_unless_full_refresh(frame):
    target = frame([(1, 1.5), (2, 2.5)], "id int, price double")
    source = frame(
        [(2, Decimal("9.25")), (3, Decimal("3.00"))], "id int, price decimal(27,9)"
    )
    merged = upsert(target, source, ["id"])
    assert merged.dtypes == target.dtypes
    assert collect_sorted_rows(merged) == [(1, 1.5), (2, 9.25), (3, 3.0)]
    assert collect_sorted_rows(
        upsert(target, frame([(1, None)], target.schema), ["id"])
    ) == [(1, None), (2, 2.5)]
    assert collect_sorted_rows(upsert(merged, source, ["id"])) == collect_sorted_rows(
        merged
    )
    refreshed = upsert(target, source, ["id"], full_refresh=True)
    assert (refreshed.dtypes, collect_sorted_rows(refreshed)) == (
        source.dtypes,
        collect_sorted_rows(source),
    )


def test_upsert_sequentially_returns_one_version_per_load(frame):
    target = frame([(1, 1.0), (2, 2.0), (3, 3.0)], "id int, price double")
    rows = [(1, 10, MONDAY), (4, 40, MONDAY), (1, None, TUESDAY), (2, 20, TUESDAY)]
    loads = frame(rows, "id int, price int, dt date")
    versions = upsert_sequentially(target, loads, ["id"], [MONDAY, TUESDAY])
    for day in (MONDAY, TUESDAY):
        target = upsert(target, loads.filter(loads.dt == day), ["id"])
        version = versions.filter(versions.version == day).drop("version")
        assert (version.dtypes, collect_sorted_rows(version)) == (
            target.dtypes,
            collect_sorted_rows(target),
        )


def test_each_check_passes_and_fails_per_run_date(frame):
    too_large_check = CustomCheck(
        "too_large", lambda df, run: df.filter("id > 1"), WARN
    )
    checks = TableChecks(
        "model", unique="id", not_null=("id", "v"), rules=(too_large_check,)
    )
    invalid_df = frame(
        [(1, None), (1, 1), (1, 1), (None, 1), (None, 1), (2, 1)], "id int, v int"
    )
    check_results = checks.run({MONDAY: invalid_df, TUESDAY: invalid_df.limit(0)})
    actual = {
        (r.dt, r.check_name): (r.failures, r.blocks, r.row_count) for r in check_results
    }
    check_names = ("not_null_id", "not_null_v", "unique_id", "too_large")
    assert actual == {
        (MONDAY, "not_null_id"): (2, True, 6),
        (MONDAY, "not_null_v"): (1, True, 6),
        (MONDAY, "unique_id"): (1, True, 6),
        (MONDAY, "too_large"): (1, False, 6),
        **{(TUESDAY, name): (0, False, 0) for name in check_names},
    }


def test_orphan_rate_warns_only_above_five_percent(spark):
    lines = spark.range(10_000).selectExpr(
        "id >= 500 fk_cliente_valido", "id >= 501 fk_produto_valido"
    )
    (result,) = TableChecks("lines", rules=(ORPHAN_RATE,)).run({MONDAY: lines})
    assert (result.failures, result.blocks) == (1, False)


def test_checksum_ignores_row_order_but_detects_content_changes(frame):
    datasets = [
        [("a", None), ("b", "c")],
        [("b", "c"), ("a", None)],
        [(None, "a"), ("b", "c")],
        [("a", ""), ("b", "c")],
        [("a", None), ("bc", "")],
        [("a", "c"), ("b", None)],
        [("a", None), ("b", "c"), ("x", "x"), ("x", "x")],
        [("a", None), ("b", "c"), ("y", "y"), ("y", "y")],
    ]
    rows = [(index, *row) for index, dataset in enumerate(datasets) for row in dataset]
    df = frame(rows, "number int, x string, y string")
    checksums = [
        checksum
        for _, checksum in collect_sorted_rows(
            fingerprint(df, ["number"]), "number", "checksum"
        )
    ]
    assert checksums[0] == checksums[1]
    assert len(set(checksums)) == len(datasets) - 1
    assert fingerprint(df.filter(F.lit(False))).first().checksum is not None


def test_diff_counts_added_and_removed_rows_including_duplicates(frame):
    before = frame(
        [(1, None), (2, "a"), (2, "a"), (2, "a"), (3, "a")], "id int, v string"
    )
    after = frame([(1, None), (2, "a"), (3, "b")], "id int, v string")
    expected = [(2, "a", "removed", 2), (3, "a", "removed", 1), (3, "b", "added", 1)]
    assert collect_sorted_rows(diff_rows(before, after)) == sort_rows(expected)
