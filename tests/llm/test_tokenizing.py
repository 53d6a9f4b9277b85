"""Tests that per-word tokenization produces the same token IDs as full-text tokenization."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS
from wardbook.llm.arrays import Ragged
from wardbook.llm.queries import PACKING_VOCABULARY, RECORD_VOCABULARY
from wardbook.llm.tokenizing import DocumentEncoder, get_vocabulary_path
from wardbook.llm.word_cache import WHITESPACE, WordCache, find_spaces_after_words

FRAGMENTS = st.sampled_from(
    [*"   ab.,;!'s1é\n\nΣ́", *WHITESPACE, *filter(None, EDGE_CASE_TEXTS)]
) | st.text(max_size=2)
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=30).map("".join), min_size=1, max_size=8)


@cache
def both_ways(vocabulary: str) -> tuple[DocumentEncoder, Tokenizer]:
    tokenizer_json = Path(get_vocabulary_path(vocabulary)).read_text()
    return DocumentEncoder(tokenizer_json, end_id=1), Tokenizer.from_str(tokenizer_json)


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, RECORD_VOCABULARY])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_cached_word_encoding_matches_full_text_encoding(vocabulary, texts):
    encoder, tokenizer = both_ways(vocabulary)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts)).rows()] == expected


def test_prefix_space_tokenizer_encodes_full_text_and_supports_large_ids():
    tokenizer = Tokenizer.from_file(get_vocabulary_path(PACKING_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    encoded = DocumentEncoder(tokenizer.to_str(), end_id=70_000).encode(
        pa.array(["one, two."])
    )
    assert encoded.values.tolist() == [*tokenizer.encode("one, two.").ids, 70_000]


def test_full_cache_evicts_most_recently_added_words():
    cache_misses = []

    def to_uppercase(words: list[bytes]) -> list[bytes]:
        cache_misses.extend(words)
        return [word.upper() for word in words]

    word_cache = WordCache(to_uppercase, capacity=2)
    for text in ("aa bb bb", "aa cc", "aa bb"):
        utf8 = Ragged.of_bytes(pa.array([text, ""]))
        uppercased = word_cache.apply(utf8, find_spaces_after_words(utf8.values))
        assert uppercased.values.tobytes().decode() == text.upper() and np.array_equal(
            uppercased.offsets, utf8.offsets
        )
    assert cache_misses == [b"aa", b" bb", b" cc", b" bb"]
