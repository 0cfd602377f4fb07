"""Language identification by rank-order profiles.

Based on Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). A profile lists the most
frequent character n-grams of a text or a language by rank. A document is assigned the language
whose profile has the smallest out-of-place distance from its own.

N-grams of one to three characters are extracted from lowercased runs of letters, each padded with a
space at both ends. Three code points fit a bigint, so n-grams are counted exactly, without hashing.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.texts import apply_elementwise, unique_column_name, encode_utf8

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MAX_PROFILE_ROWS = 1_000_000

_CODE_POINT_BITS = 21
_CHARS_PER_CHUNK = 1 << 17
_ROWS_PER_BATCH = 256

NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """All profiles as parallel arrays of n-gram, language index and rank, sorted by n-gram."""

    languages: list[str]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: bytes, document_size: int) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum possible distance."""
        ngrams, counts = count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[
            np.argsort(-counts, kind="stable")[: min(document_size, self.size)]
        ]
        starts = np.searchsorted(self.grams, profile)
        n_matches = np.searchsorted(self.grams, profile, side="right") - starts
        doc_ranks = np.repeat(np.arange(len(profile)), n_matches)
        indices = (
            np.arange(len(doc_ranks))
            + (starts - n_matches.cumsum() + n_matches)[doc_ranks]
        )
        # An n-gram missing from a language has penalty ``size``; score matches relative to that.
        match_scores = self.size - np.abs(self.ranks[indices] - doc_ranks)
        similarity = np.bincount(
            self.owners[indices], match_scores, len(self.languages)
        )
        nearest = int(similarity.argmax())
        return self.languages[nearest], float(
            similarity[nearest] / (self.size * len(profile))
        )


def fit_language_profiles(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    size: int = LANGUAGE_PROFILE_SIZE,
) -> LanguageProfiles:
    """Rank the ``size`` most frequent n-grams per language, using the full text of every document.

    Rows with no language or no letters are ignored, and duplicate rows are counted each time. Ties
    are broken by n-gram length, then by code points. Counts are pre-aggregated in each task and
    shuffled by n-gram, so a dominant language does not cause skew. Only the profiles are collected;
    exceeding ``MAX_PROFILE_ROWS`` raises ``ValueError``, as it indicates that ``lang_col`` does not
    contain language labels.
    """
    labelled = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"),
        encode_utf8(text_col).alias("text"),
    )
    rank_window = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    ranked = (
        labelled.mapInArrow(_count_by_language, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("lang", "gram", F.row_number().over(rank_window).alias("rank"))
        .where(F.col("rank") <= size)
        .limit(MAX_PROFILE_ROWS + 1)
        .toArrow()
        .sort_by("gram")
    )
    if len(ranked) > MAX_PROFILE_ROWS:
        raise ValueError(
            f"{lang_col} has too many values for profiles of {size} n-grams each"
        )
    languages, language_indices = np.unique(
        ranked["lang"].to_numpy(), return_inverse=True
    )
    ngrams = ranked["gram"].to_numpy()
    ranks = ranked["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, language_indices, ranks, size)


def with_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_col: str = "text",
    document_size: int = DOCUMENT_PROFILE_SIZE,
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) based on each row's full text, without a shuffle.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if
    ``profiles`` is empty. Ties are broken by language name. Long texts are processed in chunks,
    duplicate rows are preserved, existing output columns are overwritten, and empty input produces
    empty output.
    """
    prediction_col = unique_column_name(docs, "language")
    prediction = apply_elementwise(
        lambda text: profiles.identify(text, document_size),
        "lang_pred string, score double",
        encode_utf8(text_col),
    )
    output_columns = {
        field: F.col(prediction_col)[field] for field in ("lang_pred", "score")
    }
    return (
        docs.withColumn(prediction_col, prediction)
        .withColumns(output_columns)
        .drop(prediction_col)
    )


def count_ngrams(text: bytes) -> NgramCounts:
    """Return the distinct n-grams of a text in ascending order, with their counts."""
    padded = f" {text.decode(errors='replace').lower()}  "
    starts = range(0, len(padded) - 2, _CHARS_PER_CHUNK)
    return _merge_counts(
        [
            _count_chunk_ngrams(padded[start : start + _CHARS_PER_CHUNK + 2])
            for start in starts
        ]
    )


def _count_chunk_ngrams(chunk: str) -> NgramCounts:
    """Count the n-grams that start before the last two characters."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
    is_letter = np.char.isalpha(code_points.view("<U1"))
    unigrams = np.where(is_letter, code_points, ord(" ")).astype(np.int64)
    bigrams = unigrams[:-2] << _CODE_POINT_BITS | unigrams[1:-1]
    trigrams = bigrams << _CODE_POINT_BITS | unigrams[2:]
    first_is_letter = is_letter[:-2]
    second_is_letter = is_letter[1:-1]
    ngrams = np.concatenate(
        [
            unigrams[:-2][first_is_letter],
            bigrams[first_is_letter | second_is_letter],
            trigrams[second_is_letter],
        ]
    )
    return np.unique(ngrams, return_counts=True)


def _merge_counts(partial_counts: list[NgramCounts]) -> NgramCounts:
    if len(partial_counts) == 1:
        return partial_counts[0]
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    unique_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
    return unique_ngrams, np.bincount(inverse_indices, counts).astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts_by_language = defaultdict(list)
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            rows = batch.slice(start, _ROWS_PER_BATCH).to_pandas()
            for language, texts in rows.groupby("lang")["text"]:
                counts_by_language[language].append(count_ngrams(b" ".join(texts)))
        for language, partial_counts in counts_by_language.items():
            ngrams, counts = _merge_counts(partial_counts)
            labels = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": labels, "gram": ngrams, "n": counts})
