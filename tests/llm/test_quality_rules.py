import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, junk, generate_prose
from tests.support import collect_sorted_rows
from tillhouse.llm.quality_rules import (
    RULES,
    LabellingRule,
    fit_label_model,
    judge_documents,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_base(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    line_counts = Counter(
        line for line in text.split("\n") if WORD_PATTERN.search(line)
    )
    offsets = range(len(words) - 2)
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in offsets)
    repeated_positions = {
        i + n
        for i in offsets
        if trigram_counts[tuple(words[i : i + 3])] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(count - 1 for count in line_counts.values()),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_base_statistics_match_brute_force(frame):
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "é#",
        "<b>",
        "\u00a0",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_prose(1, 49),
        generate_prose(1, 50),
        generate_prose(2, 150_000),
    ]
    scored = judge_documents(frame(enumerate(texts), DOCS_SCHEMA))
    assert [
        row[1:] for row in collect_sorted_rows(scored, "doc_id", *BASE_COLUMNS)
    ] == list(map(plain_base, texts))
    assert scored.filter("base_failed AND kept").isEmpty()


def test_rejects_junk_but_tolerates_single_negative_vote(frame):
    clean_texts = [generate_prose(n, 60 + n) for n in range(200)]
    clean_texts += [generate_prose(n, 100).replace(".", "") for n in range(200, 220)]
    rows = [(1, text) for text in clean_texts] + [(0, junk(n, 200)) for n in range(45)]
    scored = judge_documents(frame(rows, DOCS_SCHEMA))
    assert set(collect_sorted_rows(scored, "doc_id", "kept")) == {(0, False), (1, True)}
    assert scored.filter("kept AND votes.sentences = -1").count() == 20


def test_label_model_recovers_rule_accuracies_without_labels(frame):
    rng = random.Random(1)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.75, "d": 0.55}

    def simulate_votes(true_label):
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies.values()
        )
        return true_label, *(vote if rng.random() < 0.7 else 0 for vote in votes)

    rows = [simulate_votes(1 if rng.random() < 0.7 else -1) for _ in range(20_000)]
    votes = frame(rows, "truth int, a int, b int, c int, d int")
    model = fit_label_model(
        votes,
        [LabellingRule(name, f"{name} < 0", f"{name} > 0") for name in accuracies],
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert model.shares[1] == pytest.approx(0.7, abs=0.03)
    n_correct = votes.filter((model.probability > 0.5) == (votes.truth > 0)).count()
    assert n_correct > votes.filter("(a + b + c + d >= 0) = (truth > 0)").count()


def test_handles_duplicates_null_ids_and_column_name_collisions(frame):
    rows = [
        (None, generate_prose(1, 80), "x", "y"),
        *[(1, generate_prose(2, 70), "x", "y")] * 2,
    ]
    scored = judge_documents(
        frame(rows, f"{DOCS_SCHEMA}, n_words string, statistics string")
    )
    expected = [(None, 80, True), (1, 70, True), (1, 70, True)]
    assert collect_sorted_rows(scored, "doc_id", "n_words", "kept") == expected


def test_handles_empty_input_and_rejects_too_many_rules(frame):
    assert judge_documents(frame([], DOCS_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="rules"):
        fit_label_model(frame([], DOCS_SCHEMA), RULES * 2)
