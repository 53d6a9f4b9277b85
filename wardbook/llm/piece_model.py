"""Parse a SentencePiece model file and convert it to a tokenizer for the ``tokenizers`` library."""

import re
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Enum values and field numbers of SentencePiece's public ModelProto schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_ALGORITHM, _MARKER_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5

# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT, _DELIMITED = 0, 2
_FIXED_BYTES = {1: 8, 5: 4}


class UnsupportedModelError(ValueError):
    """The file is not a SentencePiece model, or the converted tokenizer would not reproduce its token ids."""


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    pieces: Sequence[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        pieces = []
        specs = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, message in _iter_protobuf_fields(serialized):
            if field_number == _PIECES:
                piece = dict(_iter_protobuf_fields(message))
                (score,) = struct.unpack("<f", piece.get(_PIECE_SCORE, bytes(4)))
                pieces.append(
                    Piece(
                        piece[_PIECE_TEXT].decode(),
                        score,
                        piece.get(_PIECE_KIND, NORMAL),
                    )
                )
            elif field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(message))
        trainer = specs[_TRAINER]
        normalizer = specs[_NORMALIZER]
        kinds = {piece.kind for piece in pieces}
        algorithm = trainer.get(_ALGORITHM, UNIGRAM)
        if not {NORMAL, UNKNOWN} <= kinds or algorithm not in (UNIGRAM, BPE):
            raise UnsupportedModelError("This is neither a unigram nor a BPE model.")
        if (
            kinds & {USER_DEFINED, UNUSED}
            or trainer.get(_MARKER_AS_SUFFIX)
            or not normalizer.get(_ESCAPE_SPACES, 1)
        ):
            raise UnsupportedModelError(
                "User-defined or unused pieces, and other marking of spaces, are not rebuilt."
            )
        return cls(
            pieces,
            algorithm,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, 1)),
        )

    @property
    def keeps_words_apart(self) -> bool:
        """Whether words can be encoded independently: each gets a space marker, and no piece spans two words."""
        spans_words = any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece.text)
            for piece in self.pieces
            if piece.kind == NORMAL
        )
        return (
            self.dummy_prefix
            and not spans_words
            and (self.squeeze_spaces or not self.character_map)
        )

    def tokenizer(self) -> Tokenizer:
        # Prefix special tokens with a space so input text never matches them: all its spaces become markers.
        tokens = [
            f" {piece.text}" if piece.kind in (UNKNOWN, CONTROL) else piece.text
            for piece in self.pieces
        ]
        unk_id = [piece.kind for piece in self.pieces].index(UNKNOWN)
        tokenizer = Tokenizer(
            self._unigram(tokens, unk_id)
            if self.algorithm == UNIGRAM
            else self._bpe(tokens, unk_id)
        )
        tokenizer.normalizer = normalizers.Sequence(list(self._normalizers()))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARKER, prepend_scheme="never", split=False
        )
        tokenizer.decoder = decoders.Sequence(
            [
                decoders.Replace(tokens[unk_id], self.unknown_surface),
                decoders.Replace(SPACE_MARKER, " "),
                decoders.ByteFallback(),
                decoders.Fuse(),
            ]
        )
        return tokenizer

    def _normalizers(self) -> Iterator[normalizers.Normalizer]:
        if self.character_map:
            yield normalizers.Precompiled(self.character_map)
        if self.dummy_prefix:
            yield normalizers.Prepend(" ")
        if self.squeeze_spaces:
            yield normalizers.Replace(Regex(" {2,}"), " ")
            yield normalizers.Replace(
                Regex(
                    rf"[ {SPACE_MARKER}]+\z" + ("" if self.dummy_prefix else r"|\A ")
                ),
                "",
            )

    def _unigram(self, tokens: list[str], unk_id: int) -> models.Unigram:
        # Byte pieces cannot be renamed, so score them below any other segmentation of their literal names.
        fallback_score = 10 * min(piece.score for piece in self.pieces) - 100
        scores = [
            piece.score if piece.kind == NORMAL else fallback_score
            for piece in self.pieces
        ]
        return models.Unigram(
            list(zip(tokens, scores, strict=True)), unk_id, self.byte_fallback
        )

    def _bpe(self, tokens: list[str], unk_id: int) -> models.BPE:
        """Build a BPE model, inferring the merges because the model file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by the merged piece's score. SentencePiece
        breaks ties, which occur for runs of spaces, by taking the leftmost pair. Preferring the longer left
        piece has the same effect.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
        return models.BPE(
            vocabulary,
            merges,
            unk_token=tokens[unk_id],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield each protobuf field's number and value: an integer for varints, raw bytes otherwise."""
    position = 0

    def read_bytes(size: int) -> bytes:
        nonlocal position
        position += size
        if position > len(message):
            raise UnsupportedModelError("The model file is cut off.")
        return message[position - size : position]

    def read_varint() -> int:
        value, shift = 0, 0
        while (byte := read_bytes(1)[0]) & 0x80:
            value = value | (byte & 0x7F) << shift
            shift = shift + 7
        return value | byte << shift

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == _VARINT:
            yield field_number, read_varint()
        elif wire_type == _DELIMITED or wire_type in _FIXED_BYTES:
            yield field_number, read_bytes(_FIXED_BYTES.get(wire_type) or read_varint())
        else:
            raise UnsupportedModelError("The model file is no protocol buffer.")
