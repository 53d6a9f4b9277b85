"""Language identification by rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of length one to three. A document is assigned the language
whose profile has the smallest out-of-place distance to its own. Each n-gram is packed losslessly into one integer.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.arrays import (
    all_characters,
    split_batches,
    code_points,
    find_run_starts,
)
from wardbook.llm.tables import sanitize_text, row_as_struct
from wardbook.operators.columns import quoted

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
MAX_LANGUAGES = 1000
MIN_SCORE = 0.25

_CHARACTER_BITS = 21
_BOUNDARY = ord(" ")
_WINDOW_CHARACTERS = 1 << 20
_MAX_BUFFERED_NGRAMS = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """The top ``size`` n-grams of each language, in descending order of frequency."""

    grams: Mapping[str, Sequence[int]]
    size: int


def fit_language_profiles(
    examples: DataFrame,
    size: int = LANGUAGE_PROFILE_SIZE,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageProfiles:
    """Fit language profiles from n-gram counts over the full text of every labelled row.

    Counts are pre-aggregated before the shuffle, and only the profiles, for at most ``MAX_LANGUAGES`` languages,
    are collected to the driver. Rows whose language is null or ``und``, or whose text has no letters, are ignored;
    duplicate rows are each counted. Frequency ties are broken by code point order.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, buffered_counts = _TrigramCounter(), {}
        for batch in split_batches(batches):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                batch["language"].to_pylist(), batch["text"].to_pylist(), strict=True
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                buffered_counts[language] = counter.count(
                    " ".join(texts), buffered_counts.get(language)
                )
            if (
                sum(len(counts.grams) for counts in buffered_counts.values())
                > _MAX_BUFFERED_NGRAMS
            ):
                yield from _ngram_counts_to_batches(buffered_counts)
                buffered_counts = {}
        yield from _ngram_counts_to_batches(buffered_counts)

    language = F.col(quoted(language_column)).cast("string").alias("language")
    labelled = examples.select(
        language, sanitize_text(text_column).alias("text")
    ).where(F.col("language") != UNDETERMINED)
    partial_counts = labelled.mapInArrow(
        count_ngrams, "language string, gram long, count long"
    )
    totals = partial_counts.groupBy("language", "gram").agg(
        F.sum("count").alias("count")
    )
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("count"), "gram")
    )
    top_ngrams = totals.withColumn("rank", rank).where(F.col("rank") <= size)
    profiles = top_ngrams.groupBy("language").agg(
        F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"]
    )
    profile_rows = profiles.orderBy("language").take(MAX_LANGUAGES + 1)
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {language_column} names more than {MAX_LANGUAGES} languages."
        )
    return LanguageProfiles(dict(profile_rows), size)


def predict_language(
    text: Column,
    profiles: LanguageProfiles,
    doc_profile_size: int = DOCUMENT_PROFILE_SIZE,
) -> Column:
    """Return a struct of the nearest ``language`` and its ``score``. The text must not be null."""

    @F.arrow_udf("language string, score double")
    def nearest_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TrigramCounter()
        matcher = _ProfileMatcher(profiles)
        for texts in batches:
            predictions = [
                matcher.nearest(
                    counter.count(text.as_py()).with_shorter().top(doc_profile_size)
                )
                for text in texts
            ]
            yield pa.array(
                predictions, pa.struct({"language": pa.string(), "score": pa.float64()})
            )

    return nearest_language(text)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, predicted from each row's full text, and a ``score`` from 0 to 1. Does not shuffle.

    The score is one minus the ratio of the out-of-place distance to its maximum, so it is 0 for a text that
    shares no n-gram with any profile. Ties go to the language that sorts first. The result is ``und`` with
    score 0 if the text is null or has no letters, or if there are no profiles. Duplicate rows get identical
    results, empty input returns no rows, and existing ``lang_pred`` and ``score`` columns are replaced.
    """
    prediction = predict_language(sanitize_text(text_column), profiles).alias("found")
    scored = docs.select(row_as_struct(docs, "lang_pred", "score"), prediction)
    return scored.select(
        "row.*", F.col("found.language").alias("lang_pred"), "found.score"
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows, unchanged, in one of ``languages`` (default: all fitted) that score at least ``min_score``."""
    scored = docs.select(
        row_as_struct(docs),
        predict_language(sanitize_text(text_column), profiles).alias("found"),
    )
    is_allowed = F.col("found.language").isin(
        list(profiles.grams if languages is None else languages)
    )
    return scored.where(is_allowed & (F.col("found.score") >= min_score)).select(
        "row.*"
    )


def spelled(gram: int) -> str:
    """Decode a packed n-gram to text, with a space for each word boundary."""
    points = (
        gram >> shift * _CHARACTER_BITS & (1 << _CHARACTER_BITS) - 1
        for shift in (2, 1, 0)
    )
    return "".join(chr(point) for point in points if point)


class _Tally(NamedTuple):
    """Distinct n-grams in ascending order, with their counts."""

    grams: np.ndarray
    counts: np.ndarray

    @classmethod
    def merged(
        cls, partial_counts: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> "_Tally":
        ngrams, counts = map(np.concatenate, zip(*partial_counts, strict=True))
        order = np.argsort(ngrams, kind="stable")
        starts = find_run_starts(ngrams[order])
        return cls(ngrams[order[starts]], np.add.reduceat(counts[order], starts))

    def with_shorter(self) -> "_Tally":
        """Add the unigram and bigram counts derived from these trigrams, one centered on each letter."""
        bits = _CHARACTER_BITS
        suffix_bigrams = (self.grams & (1 << 2 * bits) - 1) << bits
        is_word_start = self.grams >> 2 * bits == _BOUNDARY
        unigrams = suffix_bigrams >> 2 * bits << 2 * bits, self.counts
        word_start_bigrams = (
            self.grams[is_word_start] >> bits << bits,
            self.counts[is_word_start],
        )
        return _Tally.merged(
            [self, (suffix_bigrams, self.counts), unigrams, word_start_bigrams]
        )

    def top(self, size: int) -> np.ndarray:
        return self.grams[np.argsort(-self.counts, kind="stable")[:size]]


class _TrigramCounter:
    """Counts the lowercase trigrams centered on each letter. Non-letters are treated as word boundaries."""

    def __init__(self):
        characters = all_characters()
        self._symbols = np.where(
            np.char.isalpha(characters), np.arange(len(characters)), _BOUNDARY
        )

    def count(self, text: str, initial_counts: _Tally | None = None) -> _Tally:
        padded = f" {text.lower()}  "
        counts = initial_counts
        for start in range(0, len(padded) - 2, _WINDOW_CHARACTERS):
            symbols = self._symbols.take(
                code_points(padded[start : start + _WINDOW_CHARACTERS + 2])
            )
            trigrams = (
                symbols[:-2] << _CHARACTER_BITS | symbols[1:-1]
            ) << _CHARACTER_BITS | symbols[2:]
            window_counts = _Tally(
                *np.unique(trigrams[symbols[1:-1] != _BOUNDARY], return_counts=True)
            )
            counts = _Tally.merged([counts, window_counts]) if counts else window_counts
        return counts


class _ProfileMatcher:
    """Inverted index of the profiles, sorted by n-gram so that scoring reads only the matching postings."""

    def __init__(self, profiles: LanguageProfiles):
        self._names = sorted(profiles.grams)
        self._penalty = profiles.size
        postings = [
            (gram, language_index, rank)
            for language_index, name in enumerate(self._names)
            for rank, gram in enumerate(profiles.grams[name])
        ]
        self._grams, self._languages, self._ranks = (
            np.array(sorted(postings), np.int64).reshape(-1, 3).T.copy()
        )

    def nearest(self, ranked_ngrams: np.ndarray) -> tuple[str, float]:
        """Return the nearest language and its score.

        Each n-gram's distance is capped at the profile size, which is also the penalty for a missing n-gram.
        """
        if not len(ranked_ngrams) or not self._names:
            return UNDETERMINED, 0.0
        starts, ends = (
            np.searchsorted(self._grams, ranked_ngrams, side)
            for side in ("left", "right")
        )
        doc_ranks = np.repeat(np.arange(len(ranked_ngrams)), ends - starts)
        posting_indices = (
            np.arange(len(doc_ranks)) + (ends - np.cumsum(ends - starts))[doc_ranks]
        )
        similarities = np.maximum(
            self._penalty - np.abs(self._ranks[posting_indices] - doc_ranks), 0
        )
        totals = np.bincount(
            self._languages[posting_indices], similarities, len(self._names)
        )
        return self._names[totals.argmax()], float(
            totals.max() / (self._penalty * len(ranked_ngrams))
        )


def _ngram_counts_to_batches(
    counts_by_language: Mapping[str, _Tally],
) -> Iterator[pa.RecordBatch]:
    for language, trigram_counts in counts_by_language.items():
        ngrams, counts = trigram_counts.with_shorter()
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(ngrams)),
                "gram": ngrams,
                "count": counts,
            }
        )
