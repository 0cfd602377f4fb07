"""Test the queries with production settings on the supplied datasets and edge-case rows."""

import zlib

import pytest

from tests.llm.corpus import (
    FULL_DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    junk,
    generate_prose,
    fetch_sql_rows,
    write_table,
)
from tests.support import assert_same_rows, get_dataset_path, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.statements import LINE_DEDUP_DIGESTS_SQL, NEAREST_EMBEDDINGS_SQL


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = EDGE_CASE_TEXTS + [
        f"{generate_prose(n, 20)}\n {generate_prose(0, 12).upper()}\r\n"
        for n in range(8)
    ]
    write_table(
        data_dir,
        "documents",
        FULL_DOCS_SCHEMA,
        [(*row, None, None, None) for row in enumerate(texts)],
    )
    vectors = [
        None,
        [0.5, None],
        [float("nan"), 0.1],
        [float("inf"), 0.0],
        [0.5, -0.01],
        [0.0, 0.0],
    ]
    rows = [
        (10 * n, vectors[n % 7] if n % 7 < 6 else [n / 9, 0.3]) for n in range(-20, 60)
    ]
    return write_table(
        data_dir, "embeddings", "vec_id bigint, embedding array<float>", rows
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize("data", ["odd_rows", "supplied"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.line_dedup_digests, LINE_DEDUP_DIGESTS_SQL),
        (queries.nearest_embeddings, NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["lines", "neighbours"],
)
def test_query_matches_sql(spark, odd_corpus, query, sql, data):
    data_dir = odd_corpus if data == "odd_rows" else get_dataset_path("sf0.01")
    assert_same_rows(query(spark, data_dir).collect(), fetch_sql_rows(data_dir, sql))


def test_language_accuracy_on_held_out_set(spark):
    data_dir = get_dataset_path("sf0.01")
    languages = dict(fetch_sql_rows(data_dir, "SELECT doc_id, lang FROM documents"))
    rows = queries.document_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: is_held_out(doc_id) for doc_id in languages
    }
    correct = [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
    assert sum(correct) >= 0.98 * len(correct) > 0


def test_quality_recall_per_label_on_held_out_set(spark):
    data_dir = get_dataset_path("sf0.01")
    labels = dict(fetch_sql_rows(data_dir, "SELECT doc_id, quality FROM labels"))
    rows = queries.quality_scores(spark, data_dir).filter("held_out").collect()
    for label, min_recall in ((0, 0.9), (1, 0.97)):
        correct = [
            row.predicted == label for row in rows if labels.get(row.doc_id) == label
        ]
        assert sum(correct) >= min_recall * len(correct) > 0


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def collect_predictions(flip_held_out):
        data_dir = tmp_path / str(flip_held_out)
        data_dir.mkdir()
        labels = [(n, n % 2 ^ (flip_held_out and is_held_out(n))) for n in range(24)]
        texts = [
            generate_prose(n, 30, "bb") if n % 2 else junk(n, 30) for n, _ in labels
        ]
        rows = [(n, texts[n], f"l{label}", "s", 0) for n, label in labels]
        write_table(data_dir, "documents", FULL_DOCS_SCHEMA, rows)
        write_table(data_dir, "labels", "doc_id bigint, quality int", labels)
        classifier_queries = queries.document_languages, queries.quality_scores
        return [
            collect_sorted_rows(query(spark, str(data_dir)))
            for query in classifier_queries
        ]

    assert collect_predictions(flip_held_out=False) == collect_predictions(
        flip_held_out=True
    )


def test_rule_verdicts_agree_with_unseen_labels(spark):
    data_dir = get_dataset_path("sf0.01")
    labels = dict(fetch_sql_rows(data_dir, "SELECT doc_id, quality FROM labels"))
    rows = queries.rule_verdicts(spark, data_dir).filter("NOT base_failed").collect()
    for label in (0, 1):
        correct = [row.kept == label for row in rows if labels.get(row.doc_id) == label]
        assert sum(correct) >= 0.95 * len(correct) > 0


def test_fingerprints_are_formatted_as_sixteen_hex_digits(spark, odd_corpus):
    rows = collect_sorted_rows(queries.simhash_groups(spark, odd_corpus))
    assert rows[:3] == [(n, "0" * 16, 0) for n in range(3)]
    assert all(f"{int(hex_digits, 16):016x}" == hex_digits for _, hex_digits, _ in rows)
