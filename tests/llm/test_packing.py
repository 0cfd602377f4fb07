import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_prose
from tests.support import sort_rows, collect_sorted_rows
from tillhouse.llm.packing import pack_best_fit, pack_documents, place_documents

# Sequence length 16 has the lowest cost per token, followed by 32, then 8.
COSTS = {8: 12.0, 16: 17.0, 32: 40.0}


def reference_best_fit(lengths):
    """Yield the best-fit (sequence, offset) for each piece by scanning all open sequences."""
    capacities, used = [], []
    for length in lengths:
        candidates = [(capacities[n] - used[n], n) for n in range(len(used))]
        _, best_index = min(
            (candidate for candidate in candidates if candidate[0] >= length),
            default=(0, len(used)),
        )
        if best_index == len(used):
            capacities.append(16 if length <= 16 else 32)
            used.append(0)
        yield best_index, used[best_index]
        used[best_index] += length


def test_selects_cheapest_capacity_and_downsizes_last_sequence():
    placements = pack_best_fit([20, 13, 10, 5, 3, 2], COSTS)
    assert placements == [
        (0, 32, 0),
        (1, 16, 0),
        (0, 32, 20),
        (2, 8, 0),
        (1, 16, 13),
        (0, 32, 30),
    ]


def test_best_fit_matches_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        lengths = sorted(
            (rng.randint(1, 32) for _ in range(rng.randrange(40))), reverse=True
        )
        placements = [
            (sequence, offset) for sequence, _, offset in pack_best_fit(lengths, COSTS)
        ]
        assert placements == list(reference_best_fit(lengths))


def test_places_each_token_exactly_once_regardless_of_partitioning(
    frame, many_partitions
):
    rng = random.Random(1)
    rows = [
        (n, str(n), rng.choice([1, 2, 3, 5, 7, 12, 32, 33, 100])) for n in range(600)
    ]
    rows += [(None, None, 9), (700, "", 0), (701, "", None), *[(702, "copy", 3)] * 300]
    docs = frame(rows, f"{DOCS_SCHEMA}, length int")
    options = {"size": F.col("length"), "costs": COSTS, "shard_pieces": 200}
    pieces = place_documents(docs, **options).collect()
    assert sort_rows(pieces) == collect_sorted_rows(
        place_documents(docs.repartition(7), **options)
    )

    copies, expected = Counter(), []
    for doc_id, _, size in rows:
        expected += [
            (doc_id, copies[doc_id], start, min(32, size - start))
            for start in range(0, size or 0, 32)
        ]
        copies[doc_id] += 1
    assert sort_rows(piece[:4] for piece in pieces) == sort_rows(expected)

    token_counts, capacities = Counter(), {}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        assert (
            capacities.setdefault(piece.sequence_id, piece.capacity) == piece.capacity
        )
        token_counts[piece.sequence_id] += piece.length
    assert capacities == {
        n: min(size for size in COSTS if size >= token_counts[n]) for n in token_counts
    }
    assert token_counts.total() > 0.97 * sum(capacities.values())
    assert len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 702}) > 1


def test_texts_can_be_reconstructed_from_packed_sequences(frame):
    texts = [
        *EDGE_CASE_TEXTS,
        f"\n {generate_prose(1, 64)} \n",
        "a " * 32,
        "a " * 32 + "a",
        generate_prose(2, 50_000),
    ]
    rows = [(n, text, 1, 2) for n, text in enumerate(texts)]
    docs = frame(rows * 2, f"{DOCS_SCHEMA}, words int, capacity int")
    pieces_by_doc = defaultdict(list)
    for sequence in pack_documents(docs, costs=COSTS).collect():
        assert sequence.lengths == [
            len(text.encode().split()) for text in sequence.texts
        ]
        assert sum(sequence.lengths) == sequence.n_tokens <= sequence.capacity
        for doc_id, start, text in zip(
            sequence.doc_ids, sequence.starts, sequence.texts
        ):
            pieces_by_doc[doc_id].append((start, text))
    expected = {
        n: text for n, text in enumerate(texts) if (text or "").encode().split()
    }
    for copy_index in (0, 1):
        reconstructed = {
            n: "".join(text for _, text in sorted(pieces)[copy_index::2])
            for n, pieces in pieces_by_doc.items()
        }
        assert reconstructed == expected


def test_packs_every_copy_of_heavily_duplicated_row(spark):
    docs = spark.range(24_000).selectExpr("7L AS doc_id", "'two words' AS text")
    texts = pack_documents(docs, costs=COSTS).select(F.explode("texts").alias("text"))
    assert collect_sorted_rows(texts.groupBy("text").count()) == [("two words", 24_000)]


def test_handles_empty_input_and_rejects_empty_costs(frame):
    assert place_documents(frame([], DOCS_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="sequence length"):
        place_documents(frame([], DOCS_SCHEMA), costs={})
