"""Encode documents as token ids with any tokenizer from the ``tokenizers`` library."""

import os
import string
from array import array
from collections.abc import Callable
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardbook.llm.arrays import Ragged, chunk_slices
from wardbook.llm.word_cache import (
    MAX_CACHED_WORDS,
    WordCache,
    cache_per_worker,
    find_spaces_after_words,
)

WORDS_PER_CALL = 2048

_WORDS_PER_STRING = 256
_SEPARATOR = b" ~"
_TRAILING_PUNCTUATION = b".,;:!?\n"
# Synthetic text covering every type of word boundary used for splitting.
_PROBE_TEXT = "It's one,  two;\tthree.\n\nFour: é ſ 12 345 (six)!\n seven?... a  b ́c 日本 語 x\ny .z   "


def get_vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


class DocumentEncoder:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens, then appends ``end_id``.

    Most tokenizers never merge across word boundaries, so their output is cached in a ``WordCache``. If encoding
    a probe text word by word changes its ids, the encoder falls back to tokenizing whole texts.
    """

    def __init__(
        self, tokenizer_json: str, end_id: int, cached_words: int = MAX_CACHED_WORDS
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self.id_type = np.dtype(
            "<u2"
            if max(end_id, *self._tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )
        self._separator_ids = self._ids([_SEPARATOR])[0]
        self._cache = WordCache(self._ids_of_words, cached_words)
        probe = Ragged.of_bytes(pa.array([_PROBE_TEXT]))
        per_word_ids = self._cache.apply(probe, _find_word_starts(probe.values))
        self._keeps_words_apart = (
            per_word_ids.values.tobytes() == self._ids([_PROBE_TEXT.encode()])[0]
        )

    def encode(self, texts: pa.Array) -> Ragged:
        utf8 = Ragged.of_bytes(texts)
        if self._keeps_words_apart:
            ids = self._cache.apply(utf8, _find_word_starts(utf8.values))
        else:
            ids = Ragged.of_bytes(
                pa.array(self._ids(utf8.to_binary().to_pylist()), pa.large_binary())
            )
        return ids.view(self.id_type).suffixed(self._end_id)

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        """Return each text's token ids, serialized as bytes."""
        batches = (
            [text.decode() for text in texts[chunk]]
            for chunk in chunk_slices(len(texts), WORDS_PER_CALL)
        )
        encodings = (
            encoded
            for batch in batches
            for encoded in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        )
        return [
            array(self.id_type.char, encoding.ids).tobytes() for encoding in encodings
        ]

    def _ids_of_words(self, words: list[bytes]) -> list[bytes]:
        """Return each word's token ids. Alphabetic words are concatenated first, which halves the cost per word."""
        alpha_mask = [
            word[0] in b" \n" and word[1:].decode().isalpha() for word in words
        ]
        alpha_words = list(compress(words, alpha_mask))
        alpha_ids = (
            ids
            for chunk in chunk_slices(len(alpha_words), _WORDS_PER_STRING)
            for ids in self._ids_in_one_string(alpha_words[chunk])
        )
        other_ids = iter(
            self._ids(
                [
                    word
                    for word, is_alpha in zip(words, alpha_mask, strict=True)
                    if not is_alpha
                ]
            )
        )
        return [next(alpha_ids if is_alpha else other_ids) for is_alpha in alpha_mask]

    def _ids_in_one_string(self, words: list[bytes]) -> list[bytes]:
        """Tokenize the words as a single string, then split the ids on the separator token.

        Falls back to tokenizing each word unless the separator is a single token that appears in none of them.
        """
        [joined] = self._ids([_SEPARATOR.join(words)])
        ids = np.frombuffer(joined, self.id_type)
        split_offsets = (
            np.flatnonzero(ids == int.from_bytes(self._separator_ids, "little"))
            * ids.itemsize
        )
        if (
            len(split_offsets) != len(words) - 1
            or len(self._separator_ids) != ids.itemsize
        ):
            return self._ids(words)
        return [
            joined[start + ids.itemsize : end]
            for start, end in pairwise(
                [-ids.itemsize, *split_offsets.tolist(), len(joined)]
            )
        ]


def make_encoder_factory(
    spark: SparkSession,
    tokenizer_file: str,
    end_id: int,
    cached_words: int = MAX_CACHED_WORDS,
) -> Callable[[], DocumentEncoder]:
    """Return a factory that tasks call to get their encoder. ``tokenizer_file`` only needs to exist on the driver."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def build_encoder() -> DocumentEncoder:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return DocumentEncoder(tokenizer_json, end_id, cached_words)

    return cache_per_worker(spark, build_encoder)


def _find_word_starts(utf8: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces that follow a word and trailing punctuation that follows an ASCII letter."""
    punctuation_offsets = (
        np.flatnonzero(_build_byte_mask(_TRAILING_PUNCTUATION)[utf8[1:]]) + 1
    )
    return np.concatenate(
        [
            find_spaces_after_words(utf8),
            punctuation_offsets[
                _build_byte_mask(string.ascii_letters.encode())[
                    utf8[punctuation_offsets - 1]
                ]
            ],
        ]
    )


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
