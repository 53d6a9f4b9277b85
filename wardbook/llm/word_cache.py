"""Word-level caching that avoids converting the same word repeatedly.

A tokenizer spends most of its time on words it has already seen. When a text's output is the concatenation of
its words' outputs, only cache misses need to be tokenized, and Arrow can assemble the result.
"""

from collections.abc import Callable, Iterable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from wardbook.llm.arrays import Ragged

Tool = TypeVar("Tool")

# Uses about 130 MB of memory per Python worker.
MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 48

WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Wrap ``factory`` so that each Python worker caches the result for as long as it runs tasks that use it."""
    instance_cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Tool:
        if not instance_cache.value:
            instance_cache.value.append(factory())
        return instance_cache.value[0]

    return get_or_create


class WordCache:
    """Caches the output of ``convert``, which maps a list of words to one result each. Words and results are bytes."""

    def __init__(
        self,
        convert: Callable[[list[bytes]], Iterable[bytes]],
        capacity: int = MAX_CACHED_WORDS,
    ):
        self._convert = convert
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def apply(self, rows: Ragged, word_starts: np.ndarray) -> Ragged:
        """Convert each word and concatenate the results per row. ``word_starts`` are offsets into ``rows.values``."""
        is_boundary = np.zeros(len(rows.values) + 1, bool)
        is_boundary[word_starts] = is_boundary[rows.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = Ragged(rows.values, boundaries).to_binary().dictionary_encode()
        results = self._results(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        concatenated = Ragged.of_bytes(
            pa.array(results, pa.large_binary()).take(words.indices)
        )
        return Ragged(
            concatenated.values,
            concatenated.offsets[np.searchsorted(boundaries, rows.offsets)],
        )

    def _results(self, words: list[bytes]) -> list[bytes]:
        cache = self._known
        results = list(map(cache.get, words))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        # Evict the newest entries first, since words first seen later tend to be rarer.
        for _ in range(
            min(len(cache), len(cache) + len(miss_indices) - self._capacity)
        ):
            cache.popitem()
        for index, result in zip(
            miss_indices,
            self._convert([words[index] for index in miss_indices]),
            strict=True,
        ):
            results[index] = result
            if len(words[index]) <= _MAX_CACHED_WORD_BYTES:
                cache[words[index]] = result
        return results


def find_spaces_after_words(
    utf8: np.ndarray, whitespace: str = WHITESPACE
) -> np.ndarray:
    """Return the offsets of spaces whose previous two bytes rule out a preceding ``whitespace`` character."""
    is_whitespace_suffix = np.zeros((256, 256), bool)
    for char_bytes in map(str.encode, whitespace):
        is_whitespace_suffix[
            char_bytes[-2] if len(char_bytes) > 1 else slice(None), char_bytes[-1]
        ] = True
    space_offsets = np.flatnonzero(utf8[2:] == ord(" ")) + 2
    return space_offsets[
        ~is_whitespace_suffix[utf8[space_offsets - 2], utf8[space_offsets - 1]]
    ]
