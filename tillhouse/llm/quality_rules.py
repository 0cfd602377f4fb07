"""Heuristic quality rules combined by weak supervision.

Each rule votes for a document, votes against it, or abstains. Rule accuracies are estimated from
their agreement, without labels, using the expectation-maximisation (EM) algorithm of Dawid and
Skene (1979). Documents are filtered on their posterior probability of being good, so a single
unreliable rule cannot reject a document, as it could if every rule had to pass.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import WHITE_SPACE, apply_elementwise, encode_utf8
from tillhouse.runtime import materialize

AGAINST, ABSTAIN, FOR = -1, 0, 1
KEEP_THRESHOLD = 0.5
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
# Each rule has three outcomes, so at most 3 ** MAX_RULES vote patterns are collected to the driver.
MAX_RULES = 12


class TextStatistics(NamedTuple):
    """Per-document statistics available to rules. All non-ASCII characters count as letters."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_distinct_words: int
    n_letterless_words: int
    n_short_words: int
    n_letters: int
    n_capitals: int
    n_exclamations: int
    n_lines: int
    n_finished_lines: int


class LabellingRule(NamedTuple):
    """A pair of SQL predicates over ``TextStatistics``. The rule abstains if neither matches."""

    name: str
    against: str
    in_favour: str = "false"

    @property
    def vote(self) -> Column:
        """Column expression for the rule's vote on a row of statistics."""
        vote_expr = F.when(F.expr(self.against), AGAINST).when(
            F.expr(self.in_favour), FOR
        )
        return vote_expr.otherwise(ABSTAIN)


RULES = (
    LabellingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.05 * n_words"),
    LabellingRule(
        "letters", "n_letters < 0.8 * word_chars", "n_letters > 0.88 * word_chars"
    ),
    LabellingRule(
        "real_words",
        "n_letterless_words > 0.2 * n_words",
        "n_letterless_words < 0.1 * n_words",
    ),
    LabellingRule(
        "short_words", "n_short_words < 0.05 * n_words", "n_short_words > 0.1 * n_words"
    ),
    LabellingRule(
        "word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"
    ),
    LabellingRule(
        "repeated_phrases",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words < 0.3 * n_words",
    ),
    LabellingRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    LabellingRule(
        "variety",
        "n_distinct_words < pow(n_words, 0.7)",
        "n_distinct_words > pow(n_words, 0.8)",
    ),
    LabellingRule(
        "capitals", "n_capitals > 0.4 * n_letters", "n_capitals < 0.2 * n_letters"
    ),
    LabellingRule("exclamations", "n_exclamations > 0.2 * n_words"),
    LabellingRule(
        "sentences",
        "n_finished_lines < 0.3 * n_lines",
        "n_finished_lines > 0.5 * n_lines",
    ),
)

# Priors that initialise EM and smooth its estimates on small datasets. Rows are (bad, good) and
# columns are (against, abstain, for). They carry the weight of ``_PRIOR_DOCUMENTS`` observations.
_PRIOR_VOTES = np.array([[0.45, 0.25, 0.30], [0.02, 0.25, 0.73]])
_PRIOR_CLASSES = np.array([0.2, 0.8])
_PRIOR_DOCUMENTS = 4.0
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9

# Characters are counted by their UTF-8 leading byte.
_SPACES = WHITE_SPACE.encode()
_LETTERS = ascii_letters.encode() + bytes(range(0xC0, 0x100))
_WORD_CHARACTERS = bytes([*range(0x80), *range(0xC0, 0x100)]).translate(None, _SPACES)
_NEITHER_LETTER_NOR_SPACE = bytes(range(0x100)).translate(None, _LETTERS + _SPACES)
_CAPITALS = ascii_uppercase.encode()
_SYMBOLS = b"#*$%&|<>"
_SENTENCE_ENDS = tuple(mark.encode() for mark in '.!?"”»。！？')


@dataclass(frozen=True)
class LabelModel:
    """Class priors ``shares`` (bad, good) and vote likelihoods ``chances[rule, is_good, vote + 1]``."""

    rules: Sequence[LabellingRule]
    shares: np.ndarray
    chances: np.ndarray

    @property
    def accuracies(self) -> dict[str, float]:
        """Estimated accuracy of each rule, excluding abstentions."""
        joint_probs = self.chances * self.shares[:, None]
        correct = joint_probs[:, 0, AGAINST + 1] + joint_probs[:, 1, FOR + 1]
        incorrect = joint_probs[:, 1, AGAINST + 1] + joint_probs[:, 0, FOR + 1]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + incorrect)).tolist(),
            )
        )

    @property
    def probability(self) -> Column:
        """Posterior probability that a document is good, as an expression over its statistics."""
        log_odds = F.lit(float(np.log(self.shares[1] / self.shares[0])))
        for rule, (p_given_bad, p_given_good) in zip(self.rules, self.chances):
            log_odds += F.get(
                F.lit(np.log(p_given_good / p_given_bad).tolist()), rule.vote + 1
            )
        return 1 / (1 + F.exp(-log_odds))


def judge_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[LabellingRule] = RULES,
    threshold: float = KEEP_THRESHOLD,
) -> DataFrame:
    """Return each row's id, statistics, ``base_failed``, ``kept``, ``probability`` and ``votes``.

    ``kept`` is true if the probability is at least ``threshold`` and the row passes the base check:
    at least 50 words, with no more than half in repeated trigrams. Null and empty texts have no
    words and fail this check. Duplicate rows are all counted and returned, ids (including nulls)
    are passed through, and other columns are ignored. Empty input returns an empty DataFrame.

    Each text is read once, without truncation. Only vote pattern counts are shuffled.
    """
    statistics = materialize(compute_text_statistics(docs, id_col, text_col))
    model = fit_label_model(statistics, rules)
    scored = statistics.withColumns(
        {
            "base_failed": F.expr(BASE_FAILURE_CONDITION),
            "probability": model.probability,
        }
    )
    return scored.select(
        "*",
        (~F.col("base_failed") & (F.col("probability") >= threshold)).alias("kept"),
        F.struct(*(rule.vote.alias(rule.name) for rule in rules)).alias("votes"),
    )


def compute_text_statistics(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and one column per ``TextStatistics`` field."""
    schema = ", ".join(f"{name} bigint" for name in TextStatistics._fields)
    statistics = docs.select(
        id_col,
        apply_elementwise(_analyse_text, schema, encode_utf8(text_col)).alias(
            "statistics"
        ),
    )
    return statistics.select(id_col, "statistics.*")


def fit_label_model(
    statistics: DataFrame, rules: Sequence[LabellingRule] = RULES
) -> LabelModel:
    """Estimate rule accuracies from their votes on all rows, without ground-truth labels.

    Rows with the same vote pattern are interchangeable, so one aggregation is reused across all EM
    iterations. Empty input returns the priors.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
    votes_df = statistics.select(
        *(rule.vote.alias(f"vote_{n}") for n, rule in enumerate(rules))
    )
    patterns = votes_df.groupBy(*votes_df.columns).count().toArrow()
    patterns = patterns.sort_by([(name, "ascending") for name in votes_df.columns])
    *votes, counts = (column.to_numpy() for column in patterns.columns)
    vote_indices = np.array(votes) + 1

    class_priors, vote_probs = _PRIOR_CLASSES, np.stack([_PRIOR_VOTES] * len(rules))
    for _ in range(_MAX_ITERATIONS):
        likelihoods = [
            rule_probs[:, indices]
            for rule_probs, indices in zip(vote_probs, vote_indices)
        ]
        joint_probs = class_priors[:, None] * np.prod(likelihoods, axis=0)
        expected_counts = counts * joint_probs / joint_probs.sum(axis=0)
        vote_counts = np.array(
            [
                [np.bincount(indices, row, 3) for row in expected_counts]
                for indices in vote_indices
            ]
        )
        prev_vote_probs, vote_probs = vote_probs, _normalise(
            vote_counts + _PRIOR_DOCUMENTS * _PRIOR_VOTES
        )
        class_priors = _normalise(
            expected_counts.sum(axis=1) + _PRIOR_DOCUMENTS * _PRIOR_CLASSES
        )
        if np.abs(vote_probs - prev_vote_probs).max() < _TOLERANCE:
            break
    return LabelModel(tuple(rules), class_priors, vote_probs)


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _analyse_text(text: bytes) -> TextStatistics:
    def count_chars(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    words = text.split()
    words_with_letters = text.translate(None, _NEITHER_LETTER_NOR_SPACE).split()
    word_counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextStatistics(
        n_words=len(words),
        word_chars=count_chars(_WORD_CHARACTERS),
        n_symbols=count_chars(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_trigram_words(words),
        n_distinct_words=len(word_counts),
        n_letterless_words=len(words) - len(words_with_letters),
        n_short_words=sum(
            n for word, n in word_counts.items() if len(word) <= 3 and word.isalpha()
        ),
        n_letters=count_chars(_LETTERS),
        n_capitals=count_chars(_CAPITALS),
        n_exclamations=text.count(b"!"),
        n_lines=len(lines),
        n_finished_lines=sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines),
    )


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    """Count the words covered by any trigram that occurs more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))
