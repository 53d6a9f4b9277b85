"""SentencePiece encoding and decoding with the ``tokenizers`` library, validated against SentencePiece itself."""

import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from wardbook.llm.arrays import Ragged, split_batches, chunk_slices
from wardbook.llm.piece_model import CONTROL, SPACE_MARKER, PieceModel
from wardbook.llm.tables import id_as_long, sanitize_text
from wardbook.llm.tokenizing import WORDS_PER_CALL
from wardbook.llm.word_cache import (
    MAX_CACHED_WORDS,
    WHITESPACE,
    WordCache,
    cache_per_worker,
    find_spaces_after_words,
)
from wardbook.operators.columns import quoted

THREADS = 2

# Sentinel appended to a word's cached token ids when they differ from SentencePiece's.
_MISMATCH_ID = -1


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    threads: int = THREADS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id``, ``ids``, ``n_tokens`` and two validation flags.

    ``parity`` is true if SentencePiece produces the same ids for every word, or for the full text if the model
    cannot encode words independently. ``round_trip`` is true if the ids decode to exactly the input text; it is
    expected to fail for a normalizing model or a literal marker ``▁`` in the text. Each task uses
    ``threads`` threads.

    A null text is treated as empty and has no ids. Rows are processed independently, so null ids are preserved,
    duplicate rows give duplicate results and empty input returns no rows. Other columns are ignored.
    """
    get_codec = _make_codec_factory(docs.sparkSession, model_file, threads)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, parity = get_codec().encode(batch["text"])
            checks = {
                "parity": parity,
                "round_trip": pc.equal(get_codec().decode(ids), batch["text"]),
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["id"],
                    "ids": ids.to_lists(),
                    "n_tokens": ids.lengths,
                    **checks,
                }
            )

    texts = docs.select(
        id_as_long(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    return texts.mapInArrow(
        encode_batches,
        "doc_id long, ids array<int>, n_tokens long, parity boolean, round_trip boolean",
    )


def decode_pieces(
    encoded: DataFrame,
    model_file: str,
    threads: int = THREADS,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each row's token ids and return its ``doc_id`` and ``text``.

    Null token ids, out-of-vocabulary ids and control pieces are skipped, and a null list decodes to an empty string.
    A run of byte pieces that is invalid UTF-8 gives U+FFFD per byte. Other edge cases match ``encode_pieces``.
    """
    get_codec = _make_codec_factory(encoded.sparkSession, model_file, threads)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            yield pa.record_batch(
                {
                    "doc_id": batch["id"],
                    "text": get_codec().decode(Ragged.of_lists(batch["ids"])),
                }
            )

    ids = F.coalesce(
        F.array_compact(F.col(quoted(ids_column)).try_cast("array<int>")), F.array()
    )
    return encoded.select(
        id_as_long(id_column).alias("id"), ids.alias("ids")
    ).mapInArrow(decode_batches, "doc_id long, text string")


class PieceCodec:
    """Encodes and decodes batches, caching results so each distinct word is tokenized and validated only once."""

    def __init__(self, serialized: bytes, threads: int = THREADS):
        model = PieceModel.parse(serialized)
        self._tokenizer = model.tokenizer()
        self._original = SentencePieceProcessor(
            model_proto=serialized, num_threads=threads
        )
        self._by_word = model.keeps_words_apart
        self._drops_first_marker = model.dummy_prefix or model.squeeze_spaces
        self._starts_word = np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in model.pieces]
        )
        self._is_control = np.array([piece.kind == CONTROL for piece in model.pieces])
        self._is_squeezed = np.array(
            [
                model.squeeze_spaces and piece.text == SPACE_MARKER
                for piece in model.pieces
            ]
        )
        self._encoded = WordCache(self._encode_words, MAX_CACHED_WORDS * 2 // 3)
        self._decoded = WordCache(self._decode_words, MAX_CACHED_WORDS // 3)

    def encode(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return each text's token ids and whether they match SentencePiece's output."""
        prefixed = Ragged.of_bytes(texts).prefixed(ord(" "))
        starts = prefixed.offsets
        if self._by_word:
            # Keep a trailing space with the last word; on its own it would be encoded as an empty text.
            starts = find_spaces_after_words(prefixed.values, WHITESPACE + SPACE_MARKER)
            starts = starts[~np.isin(starts, prefixed.offsets - 1, kind="table")]
        raw_ids = self._encoded.apply(prefixed, starts).view(np.int32)
        ids = raw_ids.without(np.flatnonzero(raw_ids.values == _MISMATCH_ID))
        return ids, ids.lengths == raw_ids.lengths

    def decode(self, ids: Ragged) -> pa.Array:
        is_out_of_vocab = (ids.values < 0) | (ids.values >= len(self._is_control))
        ids = ids.without(
            np.flatnonzero(
                is_out_of_vocab | self._is_control.take(ids.values, mode="clip")
            )
        )
        # Models that collapse whitespace drop standalone space markers at the start of a text.
        markers = np.flatnonzero(self._is_squeezed[ids.values])
        text_starts = ids.offsets[np.searchsorted(ids.offsets, markers, "right") - 1]
        ids = ids.without(
            markers[
                markers - text_starts
                == np.arange(len(markers)) - np.searchsorted(markers, text_starts)
            ]
        )
        is_word_start = self._starts_word[ids.values]
        texts = self._decoded.apply(
            ids.view(np.uint8), ids.values.itemsize * np.flatnonzero(is_word_start)
        )
        if self._drops_first_marker:
            non_empty_rows = np.flatnonzero(ids.lengths)
            texts = texts.without(
                texts.offsets[
                    non_empty_rows[is_word_start[ids.offsets[non_empty_rows]]]
                ]
            )
        return texts.to_binary().cast(pa.string())

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode each word after stripping its leading space, which the model's dummy prefix restores."""
        for chunk in chunk_slices(len(words), WORDS_PER_CALL):
            texts = [word[1:].decode() for word in words[chunk]]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            for ids, expected in zip(
                (encoding.ids for encoding in encodings),
                self._original.encode(texts),
                strict=True,
            ):
                yield array(
                    "i", ids if ids == expected else [*ids, _MISMATCH_ID]
                ).tobytes()

    def _decode_words(self, words: list[bytes]) -> Iterator[bytes]:
        for chunk in chunk_slices(len(words), WORDS_PER_CALL):
            yield from map(
                str.encode,
                self._tokenizer.decode_batch(
                    [array("i", word).tolist() for word in words[chunk]]
                ),
            )


def _make_codec_factory(
    spark: SparkSession, model_file: str, threads: int
) -> Callable[[], PieceCodec]:
    with open(model_file, "rb") as file:
        serialized = file.read()
    # Fail fast on the driver for an unsupported model, rather than in every task.
    PieceModel.parse(serialized)

    def build_codec() -> PieceCodec:
        os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
        return PieceCodec(serialized, threads)

    return cache_per_worker(spark, build_codec)
