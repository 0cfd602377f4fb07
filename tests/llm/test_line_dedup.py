import random
from collections import defaultdict

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS
from tests.support import sort_rows, collect_sorted_rows
from tillhouse.llm.line_dedup import drop_common_lines

FOOTER = "All rights to this made-up page are reserved."


def reference_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 40
            or len(doc_ids) < 5
            or doc_id == max(doc_ids - {None})
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_results_match_brute_force(frame, many_partitions):
    rng = random.Random(1)
    line_pool = [
        FOOTER,
        FOOTER.upper(),
        f"\t {FOOTER}\r",
        f"\u00a0{FOOTER}",
        "",
        "x" * 39,
        "🎁" * 39,
    ]
    line_pool += [
        "Á" + "b" * 39,
        "Á" + "B" * 39,
        "á" + "b" * 39,
        *(f"{n}" * 40 for n in range(30)),
    ]
    doc_ids = [*range(-3, 30), None, None, 29, 5]
    rows = [(n, "\n".join(rng.choices(line_pool, k=rng.randrange(9)))) for n in doc_ids]
    rows += [*enumerate(EDGE_CASE_TEXTS, 100), *rows[:5]]
    expected = sort_rows(reference_dedup(rows))
    assert collect_sorted_rows(drop_common_lines(frame(rows, DOCS_SCHEMA))) == expected
    assert any(row[-1] for row in expected)


def test_threshold_counts_distinct_documents_not_line_occurrences(frame):
    text = f"{FOOTER}\nown\n{FOOTER}"
    four_docs = [(n, text) for n in range(4)]
    assert {
        row.text
        for row in drop_common_lines(frame(four_docs * 2, DOCS_SCHEMA)).collect()
    } == {text}
    cleaned = drop_common_lines(frame([*four_docs, (4, text)], DOCS_SCHEMA))
    assert collect_sorted_rows(cleaned) == [
        *((n, "own", 3, 2) for n in range(4)),
        (4, text, 3, 0),
    ]


def test_preserves_line_order_in_long_text(frame):
    unique_lines = [f"line {n}" for n in range(40_000)]
    rows = [
        (0, f"\n{FOOTER}\n".join(unique_lines)),
        *((n, FOOTER) for n in range(1, 5)),
    ]
    cleaned = collect_sorted_rows(drop_common_lines(frame(rows, DOCS_SCHEMA)))
    assert cleaned[:2] == [(0, "\n".join(unique_lines), 79_999, 39_999), (1, "", 1, 1)]


def test_preserves_extra_columns_with_arbitrary_names(frame):
    schema = f"{DOCS_SCHEMA}, _key int, _lines int, `a.b` int, row int, n_lines string"
    docs = frame([(n, FOOTER, 1, 2, 3, 4, "old") for n in range(5)], schema)
    assert collect_sorted_rows(drop_common_lines(docs))[0] == (0, "", 1, 2, 3, 4, 1, 1)


def test_handles_empty_input_and_uses_no_python_udfs(frame, plans_of):
    assert drop_common_lines(frame([], DOCS_SCHEMA)).isEmpty()
    plans = plans_of(lambda: drop_common_lines(frame([(1, FOOTER)], DOCS_SCHEMA)))
    assert "posexplode" in plans
    assert not any(keyword in plans for keyword in ("Python", "Arrow", "Pandas"))
