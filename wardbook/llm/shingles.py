"""Word n-gram (shingle) sets, represented as sorted 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from wardbook.llm.arrays import Ragged, lengths_to_offsets, find_run_starts

# Odd multiplier (2^64 divided by the golden ratio) that makes the shingle hash sensitive to word order.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the distinct hashed shingles of ``shingle_size`` words for each non-null text.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_size``
    words produces a single shingle, and a text with no words produces an empty set.
    """
    return [
        _hash_shingles(word_hashes, shingle_size)
        for word_hashes in _hash_words(texts).rows()
    ]


def compute_fingerprints(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return a 128-bit hash of each shingle set as a row of two longs."""
    return np.frombuffer(
        b"".join(xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets),
        np.int64,
    ).reshape(-1, 2)


def _hash_words(texts: pa.Array) -> Ragged:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.binary())
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    word_hashes = Ragged(
        hashes[encoded.indices.to_numpy()],
        lengths_to_offsets(pc.list_value_length(word_lists).to_numpy()),
    )
    # Drop the empty strings produced by leading or trailing whitespace.
    return word_hashes.without(np.flatnonzero(pc.binary_length(words).to_numpy() == 0))


def _hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    num_shingles = max(len(word_hashes) - shingle_size + 1, min(len(word_hashes), 1))
    shingles = np.zeros(num_shingles, np.uint64)
    for offset in range(min(shingle_size, len(word_hashes))):
        shingles *= _HASH_MULTIPLIER
        shingles += word_hashes[offset : offset + num_shingles]
    sorted_shingles = np.sort(shingles.view(np.int64))
    return sorted_shingles[find_run_starts(sorted_shingles)]
