from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    FULL_DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    junk,
    generate_prose,
    write_table,
)
from tillhouse.runtime import materialize

LABELS_SCHEMA = "doc_id bigint, quality int"
FOOTER = generate_prose(999, 12)


def test_each_stage_transforms_previous_stage_output(spark, frame, tmp_path):
    clean_texts = {n: generate_prose(n, 40 + n) for n in range(60)} | {
        60: generate_prose(60, 30_000)
    }
    texts = {
        n: f"{text}\n{FOOTER}" if n < 10 else text for n, text in clean_texts.items()
    }
    texts |= {70: clean_texts[20], 71: f"{clean_texts[60]} kalo"} | {
        n: junk(n, 90) for n in range(100, 130)
    }
    rows = [
        (n, text, None, [None, "web", "books"][n % 3], None, 5, 6)
        for n, text in texts.items()
    ]
    docs = frame([*rows, rows[30]], f"{FULL_DOCS_SCHEMA}, score int, n_lines int")
    corpus_dir = write_table(
        tmp_path, "labels", LABELS_SCHEMA, [(n, int(n < 100)) for n in texts]
    )

    results, columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus_dir))
        results.append(docs.collect())
    accepted, cleaned, deduplicated, mixed, sequences = results

    assert sorted(row.doc_id for row in accepted) == sorted([*clean_texts, 30, 70, 71])
    assert [row.doc_id for row in cleaned if FOOTER in row.text] == [9]
    assert len(cleaned) == len(accepted) and all(
        row.n_chars == len(row.text) for row in cleaned
    )
    assert sorted((row.doc_id, row.text) for row in deduplicated) == [
        *(clean_texts | {9: texts[9]}).items()
    ]
    assert set(mixed) <= set(deduplicated) and max(Counter(mixed).values()) == 2
    assert {(row.score, row.n_lines) for row in mixed} == {(5, 6)}
    packed_word_counts = Counter(
        word for row in sequences for text in row.texts for word in text.split()
    )
    assert packed_word_counts == Counter(
        word for row in mixed for word in row.text.split()
    )


def test_every_stage_handles_edge_case_rows(spark, frame, tmp_path):
    rows = [
        (n or None, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    corpus_dir = write_table(tmp_path, "labels", LABELS_SCHEMA, [(1, None), (None, 0)])
    docs = frame(rows, FULL_DOCS_SCHEMA)
    row_counts = [
        len(stage(spark, docs, corpus_dir).collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert (
        row_counts[:3] == [10, 16, 6]
        and 16 <= row_counts[3] <= 32
        and row_counts[4] == 1
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    write_table(tmp_path, "documents", FULL_DOCS_SCHEMA, [])
    assert corpus_pipeline.run(
        spark, write_table(tmp_path, "labels", LABELS_SCHEMA, [])
    ).isEmpty()
