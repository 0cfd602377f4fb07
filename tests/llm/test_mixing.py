import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_prose
from tests.support import collect_sorted_rows
from tillhouse.llm.mixing import SourceMixture, assign_cyclic_weights

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, budget_ratio=1.5, max_epochs=2):
    """Compute per-source targets by iteratively redistributing any budget above the epoch cap."""
    capped = {}
    while True:
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s, share in shares.items()
            if share > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_sources_reach_targets_with_full_epochs_plus_sampled_remainder(
    frame, many_partitions
):
    rng = random.Random(1)
    counts = {"Z": 5, "a": 400, "b": 150, "c": 190, "é": 60, None: 300}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, generate_prose(n, rng.randrange(40)), source)
        for n, source in enumerate(sources)
    ]
    docs = frame(rows, SOURCE_DOCS_SCHEMA)
    mixture = SourceMixture(assign_cyclic_weights(docs, [3, 1, 2]))
    plan = mixture.plan(docs).collect()

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    for source, target in reference_targets(
        sizes, dict(zip(counts, [3, 1, 2] * 2))
    ).items():
        source_rows = [row for row in plan if row.source == source]
        assert len(source_rows) == counts[source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 20
        assert {row.copies - target // sizes[source] for row in source_rows} <= {0, 1}
    assert all(row.taken == row.copies * row.size and row.copies <= 2 for row in plan)
    mixed = mixture.apply(frame(rows[::-1], SOURCE_DOCS_SCHEMA).repartition(5))
    assert Counter(collect_sorted_rows(mixed)) == Counter(
        {rows[row.doc_id]: row.copies for row in plan}
    )


def test_single_draw_probability_is_proportional_to_quality(spark):
    pairs = spark.range(4000).selectExpr(
        "id doc_id", "'word' text", "string(id div 2) source"
    )
    quality = F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    mixed = SourceMixture(
        assign_cyclic_weights(pairs, [1]), budget_ratio=0.5, quality=quality
    ).apply(pairs)
    sampled_ids = collect_sorted_rows(mixed, "doc_id")
    assert len(sampled_ids) == 2000
    assert sum(n % 2 == 0 for (n,) in sampled_ids) / 2000 == pytest.approx(
        0.75, abs=0.03
    )


def test_handles_edge_case_rows_invalid_weights_and_column_name_collisions(frame):
    rows = [
        (1, "w " * 100_000, "long", 1.0),
        (None, "w " * 100_000, "long", float("nan")),
        (2, "a b", "tied", None),
        (2, "a b", "tied", None),
        (3, None, "wordless", 1.0),
        (4, "", "wordless", 1.0),
        (5, "a", "unlisted", 1.0),
        (6, "a", "unwanted", -1.0),
    ]
    docs = frame(
        [(*row, 7, 8) for row in rows],
        f"{SOURCE_DOCS_SCHEMA}, weight double, size int, _quota int",
    )
    weights = [
        ("long", 1.0),
        ("long", None),
        ("tied", 1.0),
        ("wordless", 1.0),
        ("unwanted", -2.0),
    ]
    mixture = SourceMixture(
        frame(weights, WEIGHTS_SCHEMA), budget_ratio=0.5, quality=F.col("weight")
    )
    assert collect_sorted_rows(
        mixture.plan(docs), "doc_id", "size", "target", "taken"
    ) == [
        (None, 100_000, 99_995.0, 0),
        (1, 100_000, 99_995.0, 100_000),
        *[(2, 2, 8.0, 4)] * 2,
        (3, 0, 0.0, 0),
        (4, 0, 0.0, 0),
        (5, 1, 0.0, 0),
        (6, 1, 0.0, 0),
    ]
    mixed = mixture.apply(docs)
    assert mixed.columns == docs.columns
    assert collect_sorted_rows(mixed, "doc_id", "size", "_quota") == [
        (1, 7, 8),
        *[(2, 7, 8)] * 4,
    ]


def test_handles_empty_input_and_uses_no_python_udfs(frame, plans_of):
    docs = frame([], SOURCE_DOCS_SCHEMA)
    mixture = SourceMixture(assign_cyclic_weights(docs, [3, 1, 2]))
    assert mixture.plan(docs).isEmpty()
    plans = plans_of(lambda: mixture.apply(frame([(1, "a", "b")], SOURCE_DOCS_SCHEMA)))
    assert "rangepartitioning" in plans
    assert not any(keyword in plans for keyword in ("Python", "Arrow", "Pandas"))


@pytest.mark.parametrize("ratio", [0.3, 1.7])
def test_budget_cutoff_can_fall_within_duplicate_rows(frame, many_partitions, ratio):
    rows = [(1, "a b c d", "web")] * 500 + [(None, "e f g h", None)] * 500
    rows += [(n, f"i j k {n}", ["web", None][n % 2]) for n in range(2, 22)]
    docs = frame(rows, SOURCE_DOCS_SCHEMA).repartition(4)
    mixture = SourceMixture(assign_cyclic_weights(docs, [1]), budget_ratio=ratio)
    plan = mixture.plan(docs).collect()
    planned_copies = Counter()
    for row in plan:
        planned_copies[row.doc_id, row.source] += row.copies

    assert len(plan) == len(rows) and {row.copies - int(ratio) for row in plan} == {
        0,
        1,
    }
    for source in ("web", None):
        assert sum(row.taken for row in plan if row.source == source) == round(
            ratio * 2040
        )
    assert (
        Counter(collect_sorted_rows(mixture.apply(docs), "doc_id", "source"))
        == planned_copies
    )
