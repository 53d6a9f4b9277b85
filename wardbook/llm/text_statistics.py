"""Surface-level text features that distinguish prose from menus, spam and noise in any space-delimited language."""

import math
import operator
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa

from wardbook.llm.arrays import all_characters, code_points, chunk_slices

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "letter_share",
    "capital_share",
    "digit_share",
    "pause_share",
    "exclamation_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "repeated_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_pair_share",
    "repeated_line_share",
)

_SMALL, _CAPITAL, _DIGIT, _BLANK, _PAUSE, _EXCLAMATION, _SYMBOL = _CLASSES = range(7)
_WINDOW_CHARACTERS = 1 << 20


class TextStatisticsExtractor:
    """Extracts per-text features. Repetition excludes first occurrences, so short texts do not appear repetitive."""

    def __init__(self):
        characters = all_characters()
        class_masks = {
            _CAPITAL: np.char.isupper(characters),
            _SMALL: np.char.isalpha(characters),
            _DIGIT: np.char.isdigit(characters),
            _BLANK: np.char.isspace(characters),
            _PAUSE: np.isin(characters, list(".,;:。，、")),
            _EXCLAMATION: np.isin(characters, list("!?！？")),
        }
        self._class_of = np.select(
            list(class_masks.values()), list(class_masks), _SYMBOL
        ).astype(np.uint8)

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return one row of ``STATISTICS`` per non-null text. Texts with no words get all zeros."""
        return np.array([self._measure(text.as_py()) for text in texts]).reshape(
            len(texts), len(STATISTICS)
        )

    def _measure(self, text: str) -> list[float]:
        words = text.split()
        if not words:
            return [0.0] * len(STATISTICS)
        class_chunks = (
            self._class_of.take(code_points(text[chunk]))
            for chunk in chunk_slices(len(text), _WINDOW_CHARACTERS)
        )
        char_classes = np.concatenate(
            [[_BLANK], *class_chunks, [_BLANK]], dtype=np.uint8, casting="unsafe"
        )
        class_counts = [
            np.count_nonzero(char_classes == char_class) for char_class in _CLASSES
        ]
        num_non_whitespace = len(char_classes) - class_counts[_BLANK]
        num_letters = class_counts[_SMALL] + class_counts[_CAPITAL]
        word_starts, word_ends = (
            (np.flatnonzero(np.diff(char_classes == _BLANK)) + 1).reshape(-1, 2).T
        )
        word_counts = Counter(words)
        lines = [line for line in map(str.strip, text.splitlines()) if line]
        return [
            math.log1p(len(words)),
            math.log(num_non_whitespace / len(words)),
            math.log1p(len(words) / len(lines)),
            num_letters / num_non_whitespace,
            max(class_counts[_CAPITAL] - 1, 0) / max(num_letters, 1),
            class_counts[_DIGIT] / num_non_whitespace,
            max(class_counts[_PAUSE] - 1, 0) / num_non_whitespace,
            class_counts[_EXCLAMATION] / num_non_whitespace,
            class_counts[_SYMBOL] / num_non_whitespace,
            np.count_nonzero(word_ends - word_starts <= 3) / len(words),
            np.count_nonzero(np.minimum.reduceat(char_classes, word_starts) > _CAPITAL)
            / len(words),
            1 - len(word_counts) / len(words),
            (max(word_counts.values()) - 1) / len(words),
            sum(map(operator.eq, words, words[1:])) / len(words),
            (len(words) - 1 - len(set(map(hash, pairwise(words))))) / len(words),
            1 - len(set(lines)) / len(lines),
        ]
