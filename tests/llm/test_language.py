from collections import Counter

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, generate_prose
from tests.support import collect_sorted_rows
from tillhouse.llm.language import count_ngrams, fit_language_profiles, with_language

LABELLED_SCHEMA = "text string, lang string"


def reference_ngram_counts(text):
    """Count the character n-grams in a text, one word at a time."""
    counts = Counter()
    for word in "".join(
        c if c.isalpha() else " " for c in (text or "").lower()
    ).split():
        padded = f" {word} "
        counts.update(word)
        counts.update(
            padded[i : i + n] for n in (2, 3) for i in range(len(padded) - n + 1)
        )
    return counts


def reference_profile(text, size):
    counts = reference_ngram_counts(text)
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_prediction(text, profiles, size, document_size):
    doc_profile = reference_profile(text, document_size)
    if not doc_profile:
        return "und", 0.0

    def out_of_place_distance(profile):
        return sum(
            abs(profile.index(g) - rank) if g in profile else size
            for rank, g in enumerate(doc_profile)
        )

    distance, language = min(
        (out_of_place_distance(profile), name) for name, profile in profiles.items()
    )
    return language, pytest.approx(1 - distance / (size * len(doc_profile)))


def test_predictions_match_brute_force(frame):
    training_rows = [
        (generate_prose(n, 40, language), language)
        for language in SYLLABLES
        for n in range(4)
    ]
    training_rows += [
        training_rows[0],
        (None, "aa"),
        ("123", "dd"),
        (generate_prose(9, 40, "cc"), None),
    ]
    profiles = fit_language_profiles(
        frame(training_rows, LABELLED_SCHEMA).repartition(3), size=80
    )
    expected_profiles = {
        language: reference_profile(
            " ".join(
                text for text, label in training_rows if label == language and text
            ),
            80,
        )
        for language in SYLLABLES
    }
    texts = [
        generate_prose(n, n, language) for language in SYLLABLES for n in (1, 5, 200)
    ] + EDGE_CASE_TEXTS
    docs = frame(enumerate(texts), "n int, text string")
    actual = collect_sorted_rows(
        with_language(docs, profiles, document_size=30), "n", "lang_pred", "score"
    )
    assert [row[1:] for row in actual] == [
        reference_prediction(text, expected_profiles, 80, 30) for text in texts
    ]
    assert [row[1] for row in actual[:9]] == [
        language for language in SYLLABLES for _ in range(3)
    ]


def test_counts_ngrams_in_long_text_without_truncation(frame):
    text = generate_prose(1, 25_000, "aa") + " " + generate_prose(2, 75_000, "cc")
    counts = reference_ngram_counts(text)
    sorted_ngrams = sorted(counts, key=lambda ngram: (len(ngram), ngram))
    assert count_ngrams(text.encode())[1].tolist() == [
        counts[ngram] for ngram in sorted_ngrams
    ]
    profiles = fit_language_profiles(
        frame(
            [(generate_prose(3, 900, name), name) for name in SYLLABLES],
            LABELLED_SCHEMA,
        )
    )
    assert (
        with_language(frame([(text,)], "text string"), profiles).first().lang_pred
        == "cc"
    )


def test_handles_ties_duplicates_and_column_name_collisions(frame):
    profiles = fit_language_profiles(
        frame([("same words", "zz"), ("same words", "yy")], LABELLED_SCHEMA)
    )
    docs = frame(
        [("same words", 1, "old")] * 2, "text string, _language int, score string"
    )
    assert (
        collect_sorted_rows(with_language(docs, profiles))
        == [("same words", 1, 1.0, "yy")] * 2
    )


def test_handles_empty_input(frame):
    profiles = fit_language_profiles(frame([], LABELLED_SCHEMA))
    docs = frame([("words",)], "text string")
    assert collect_sorted_rows(with_language(docs, profiles)) == [("words", "und", 0.0)]
    assert with_language(docs.limit(0), profiles).isEmpty()
