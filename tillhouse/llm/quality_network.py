"""Document quality classification with a small byte-level convolutional network.

Each text is split into overlapping chunks. A convolution, max pooling and one hidden layer produce
a logit per chunk, and the sigmoid of the mean logit is the document's probability. Pooling per
chunk lets the network detect both the presence and the local absence of features, such as variety.

A convolution filter cannot compare positions, so it could only memorise specific examples of
repetition. Each byte therefore has two token ids, the second marking a repeat of recent bytes.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.texts import apply_elementwise, encode_utf8
from tillhouse.runtime import materialize

ACCEPT_THRESHOLD = 0.7
MAX_TRAINING_ROWS = 8_000
MAX_TRAINING_BYTES = 32 << 20
TRAINING_STEPS = 400

CHUNK_BYTES = 128
CHUNK_STRIDE = 112
FILTER_WIDTH = 4
NUM_FILTERS = 32
HIDDEN_UNITS = 32

_PADDING_ID = 256
_VOCAB_SIZE = _PADDING_ID + 1
_REPEAT_MATCH_BYTES = 6
_REPEAT_LOOKBACK = 20
_CHUNKS_PER_BATCH = 32
_BATCH_TEXTS_PER_CLASS = 16
_BATCH_CHUNKS_PER_TEXT = 6
_LEARNING_RATE = 0.02
_SATURATED_LOGIT = 20.0


class QualityNetwork(NamedTuple):
    """Model weights. ``filters[offset, token_id]`` holds one weight per convolution filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probability(self, text: bytes) -> float:
        """Return the probability that the full text has label 1. Blank text scores 0."""
        if not text.strip():
            return 0.0
        offsets = compute_chunk_offsets(len(text))
        logit_sum = 0.0
        for start in range(0, len(offsets), _CHUNKS_PER_BATCH):
            pooled = self.convolve(
                encode_chunks(text, offsets[start : start + _CHUNKS_PER_BATCH])
            ).max(axis=0)
            logit_sum += float(self.combine(pooled)[1].sum())
        return float(_sigmoid(logit_sum / len(offsets)))

    def convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return feature maps indexed by (position, chunk, filter). One-hot input makes this a lookup."""
        n_positions = CHUNK_BYTES - FILTER_WIDTH + 1
        feature_maps = self.filters[0].take(chunks[:n_positions], axis=0)
        for offset in range(1, FILTER_WIDTH):
            feature_maps += self.filters[offset].take(
                chunks[offset : offset + n_positions], axis=0
            )
        return feature_maps

    def combine(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and the logit for each chunk."""
        activations = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return activations, activations @ self.output + self.output_bias

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> "QualityNetwork":
        """Return the mean log loss gradient. ``chunks`` must be grouped by text, in equal-sized groups."""
        feature_maps = self.convolve(chunks)
        max_positions = feature_maps.argmax(axis=0)
        pooled = feature_maps.max(axis=0)
        activations, logits = self.combine(pooled)
        errors = _sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels
        grad_logits = np.repeat(errors, len(logits) // len(labels)) / len(logits)
        grad_hidden = np.outer(grad_logits, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_filters = np.zeros(self.filters.shape)
        chunk_idx, filter_idx = np.indices(max_positions.shape)
        for offset in range(FILTER_WIDTH):
            np.add.at(
                grad_filters[offset],
                (chunks[max_positions + offset, chunk_idx], filter_idx),
                grad_pooled,
            )
        return QualityNetwork(
            filters=grad_filters,
            hidden=pooled.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=activations.T @ grad_logits,
            output_bias=grad_logits.sum(keepdims=True),
        )


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> QualityNetwork:
    """Train on up to ``max_rows`` untruncated labelled texts, totalling at most ``max_bytes``.

    Labels other than 0 and 1, null ids and labels with no matching document are ignored. Rows are
    deduplicated, and conflicting labels resolve to 0. With no negative examples the network accepts
    every non-blank text; with only negative examples it rejects everything.
    """
    texts_df = docs.select(
        F.col(id_col).alias("id"), encode_utf8(text_col).alias("text")
    )
    labels_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label")
    )
    sample = sample_training_data(
        texts_df, labels_df, max_rows, max_bytes, seed
    ).toArrow()
    rows = sample.sort_by("draw").to_pylist()
    negatives, positives = (
        [row["text"] for row in rows if row["label"] == label] for label in (0, 1)
    )
    return _train(negatives, positives, steps, np.random.default_rng(seed))


def sample_training_data(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> DataFrame:
    """Return a hash-based sample of (draw, label, text) within the row and byte limits.

    ``texts`` has columns (id, text) and ``labels`` has (id, label). Ids are sampled first, so the
    texts are scanned once and only sampled texts are shuffled. Both broadcasts and the window hold
    at most ``max_rows`` narrow rows.
    """
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts.select("id"), "id", "left_semi")
        .orderBy(F.xxhash64(F.lit(seed), "id"), "id")
        .limit(max_rows)
    )
    examples = materialize(
        texts.filter(F.length("text") <= max_bytes)
        .join(F.broadcast(sampled_labels), "id")
        .select(F.xxhash64(F.lit(seed), "id", "text").alias("draw"), "label", "text")
        .distinct()
    )
    sizes = (
        examples.select("draw", F.length("text").alias("size"))
        .orderBy("draw")
        .limit(max_rows)
    )
    cumulative_sizes = sizes.select(
        "draw", F.sum("size").over(Window.orderBy("draw")).alias("bytes")
    )
    within_budget = cumulative_sizes.filter(F.col("bytes") <= max_bytes)
    return examples.join(F.broadcast(within_budget), "draw", "left_semi")


def with_quality_score(
    docs: DataFrame,
    network: QualityNetwork,
    text_col: str = "text",
    threshold: float = ACCEPT_THRESHOLD,
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) without a shuffle.

    Texts are scored in full, in batches of chunks. Null, empty or blank text scores 0. Identical
    texts get identical scores, and duplicate rows are preserved. Existing ``score`` and
    ``predicted`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    scored = docs.withColumn(
        "score", apply_elementwise(network.probability, "double", encode_utf8(text_col))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_accepted(
    docs: DataFrame,
    network: QualityNetwork,
    text_col: str = "text",
    threshold: float = ACCEPT_THRESHOLD,
) -> DataFrame:
    """Return the unmodified rows for which ``with_quality_score`` predicts 1."""
    return docs.filter(
        apply_elementwise(network.probability, "double", encode_utf8(text_col))
        >= threshold
    )


def compute_chunk_offsets(length: int) -> np.ndarray:
    """Return the start offsets of overlapping chunks, aligning the last with the end of the text."""
    last_offset = max(length - CHUNK_BYTES, 0)
    return np.minimum(
        np.arange(0, last_offset + CHUNK_STRIDE, CHUNK_STRIDE), last_offset
    )


def encode_chunks(text: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return token ids indexed by (position, chunk), padding texts shorter than one chunk."""
    byte_values = np.frombuffer(text, np.uint8)
    if len(byte_values) < CHUNK_BYTES:
        byte_values = np.concatenate(
            [byte_values, np.full(CHUNK_BYTES - len(byte_values), _PADDING_ID)]
        )
    chunks = byte_values[np.arange(CHUNK_BYTES)[:, None] + offsets].astype(np.int64)
    ngram_ids = chunks.copy()
    is_repeat = np.zeros(chunks.shape, bool)
    for lag in range(1, _REPEAT_MATCH_BYTES):
        ngram_ids[lag:] += chunks[:-lag] * _VOCAB_SIZE**lag
    for distance in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[distance:] |= ngram_ids[distance:] == ngram_ids[:-distance]
    return chunks + _VOCAB_SIZE * is_repeat


def _train(
    negatives: list[bytes], positives: list[bytes], steps: int, rng: np.random.Generator
) -> QualityNetwork:
    """Train with Adam on class-balanced batches, sampling chunks at random offsets in each text."""
    shapes = [
        (FILTER_WIDTH, 2 * _VOCAB_SIZE, NUM_FILTERS),
        (NUM_FILTERS, HIDDEN_UNITS),
        (HIDDEN_UNITS,),
        (HIDDEN_UNITS,),
        (1,),
    ]
    network = QualityNetwork(
        *(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes)
    )
    if not negatives or not positives:
        network.output[:] = 0
        network.output_bias[:] = -_SATURATED_LOGIT if negatives else _SATURATED_LOGIT
        return network

    def sample_chunks(texts: list[bytes]) -> np.ndarray:
        text = texts[rng.integers(len(texts))]
        n_offsets = max(len(text) - CHUNK_BYTES, 0) + 1
        return encode_chunks(text, rng.integers(n_offsets, size=_BATCH_CHUNKS_PER_TEXT))

    labels = np.repeat([0, 1], _BATCH_TEXTS_PER_CLASS)
    moments = [(np.zeros(shape), np.zeros(shape)) for shape in shapes]
    for step in range(1, steps + 1):
        chunks = np.hstack(
            [sample_chunks(positives if label else negatives) for label in labels]
        )
        grads = network.gradient(chunks, labels)
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, (first_moment, second_moment) in zip(
            network, grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    # Batches were class-balanced, so adjust the bias to restore the sample's class prior.
    network.output_bias[:] += np.log(len(positives) / len(negatives))
    return network


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
