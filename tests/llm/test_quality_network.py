import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, junk, generate_prose
from tests.support import collect_sorted_rows
from tillhouse.llm.quality_network import (
    CHUNK_BYTES,
    FILTER_WIDTH,
    QualityNetwork,
    compute_chunk_offsets,
    encode_chunks,
    fit_quality_network,
    filter_accepted,
    sample_training_data,
    with_quality_score,
)
from tillhouse.runtime import create_small_dataframe

LABELS_SCHEMA = "doc_id bigint, quality int"
TRAINING_DOCS = [
    (n, junk(n, 80) if n % 4 == 0 else generate_prose(n, 10 + n)) for n in range(120)
]
TRAINING_LABELS = [(n, int(n % 4 != 0)) for n in range(120)]


@pytest.fixture(scope="module")
def network(spark):
    docs = create_small_dataframe(spark, TRAINING_DOCS, DOCS_SCHEMA)
    labels = create_small_dataframe(spark, TRAINING_LABELS, LABELS_SCHEMA)
    return fit_quality_network(docs, labels, steps=200)


def test_classifies_held_out_texts(frame, network):
    rows = [(0, junk(n, 150)) for n in range(500, 530)]
    rows += [(1, generate_prose(n, 150)) for n in range(600, 630)]
    docs = frame(rows, "label int, text string")
    scored = with_quality_score(docs, network)
    assert scored.filter("label = predicted").count() >= 57
    accepted = collect_sorted_rows(scored.filter("score >= 0.7"), *docs.columns)
    assert collect_sorted_rows(filter_accepted(docs, network)) == accepted


@pytest.mark.parametrize("length", [0, 1, 128, 129, 240, 241, 5000])
def test_chunks_cover_every_byte_window(length):
    offsets = compute_chunk_offsets(length)
    assert offsets[0] == 0 and offsets[-1] == max(length - CHUNK_BYTES, 0)
    assert all(
        0 < stride <= CHUNK_BYTES - FILTER_WIDTH + 1 for stride in np.diff(offsets)
    )


def test_detects_repetition_of_unseen_words(network):
    repetitive_text = " ".join(
        word for word in generate_prose(7, 12, "bb").split() for _ in range(12)
    )
    assert network.probability(repetitive_text.encode()) < 0.3


def test_scores_long_text_without_truncation(network):
    clean_prefix = generate_prose(1, 20_000)
    assert network.probability(clean_prefix.encode()) > 0.7
    assert network.probability(f"{clean_prefix} {junk(1, 100_000)}".encode()) < 0.3


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    base_model = QualityNetwork(
        *(rng.normal(0, 0.2, weights.shape) for weights in network)
    )
    texts = [generate_prose(1, 60).encode()[:240], junk(1, 60).encode()[:240]]
    labels = np.array([1, 0])
    chunks = np.hstack(
        [encode_chunks(text, compute_chunk_offsets(len(text))) for text in texts]
    )

    def loss(model):
        probabilities = np.array([model.probability(text) for text in texts])
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in base_model.gradient(chunks, labels)._asdict().items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        perturbed_model = base_model._replace(
            **{name: getattr(base_model, name) + delta}
        )
        assert loss(perturbed_model) - loss(base_model) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_training_ignores_partitioning_duplicates_and_invalid_labels(frame):
    expected = fit_quality_network(
        frame(TRAINING_DOCS, DOCS_SCHEMA),
        frame(TRAINING_LABELS, LABELS_SCHEMA),
        steps=5,
    )
    docs = frame(
        [*TRAINING_DOCS[::-1] * 2, (None, "x"), (200, "y"), (201, "z")], DOCS_SCHEMA
    ).repartition(5)
    labels = frame(
        [*TRAINING_LABELS, (0, 1), (None, 0), (200, None), (201, 7), (999, 0)],
        LABELS_SCHEMA,
    )
    actual = fit_quality_network(docs.withColumn("quality", F.lit(1)), labels, steps=5)
    assert all(map(np.array_equal, expected, actual))


def test_sampling_respects_row_and_byte_limits_without_truncation(frame):
    texts = frame(
        [(n, b"x" * (10 if n else 99)) for n in range(50)], "id bigint, text binary"
    )
    labels = frame([(n, 1) for n in range(50)], "id bigint, label int")
    assert sample_training_data(texts, labels, 7, 1000, seed=0).count() == 7
    assert (
        collect_sorted_rows(sample_training_data(texts, labels, 50, 35, seed=0), "text")
        == [(b"x" * 10,)] * 3
    )


def test_scores_edge_case_rows(frame, network):
    docs = frame(
        [(text, "old") for text in EDGE_CASE_TEXTS * 2], "text string, score string"
    )
    scored = collect_sorted_rows(with_quality_score(docs, network))
    assert len(scored) == 2 * len(set(scored)) == 2 * len(EDGE_CASE_TEXTS)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scored
    )
    assert [score for text, score, _ in scored if not (text or "").strip()] == [0] * 6
    assert with_quality_score(docs.limit(0), network).isEmpty()


def test_empty_or_single_class_training_data_gives_constant_prediction(frame):
    assert (
        fit_quality_network(
            frame([], DOCS_SCHEMA), frame([], LABELS_SCHEMA)
        ).probability(b"any")
        > 0.99
    )
    negative_only_model = fit_quality_network(
        frame([(1, None)], DOCS_SCHEMA), frame([(1, 0)], LABELS_SCHEMA)
    )
    assert negative_only_model.probability(b"any") < 0.01
