"""Parse a SentencePiece model file and convert it to a tokenizer for the ``tokenizers`` library."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

WORD_BOUNDARY_MARKER = "▁"

# Enum values from sentencepiece_model.proto: piece types and model types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

# Protobuf field numbers to read from each message in that schema.
_MODEL_FIELDS = {1: "piece", 2: "trainer", 3: "normalizer"}
_PIECE_FIELDS = {1: "text", 2: "score", 3: "kind"}
_SETTING_FIELDS = {
    "trainer": {
        3: "algorithm",
        24: "marker_as_suffix",
        35: "byte_fallback",
        44: "unknown_surface",
    },
    "normalizer": {
        2: "character_map",
        3: "dummy_prefix",
        4: "squeeze_spaces",
        5: "escape_spaces",
    },
}


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while byte := stream.read(1):
        value = value | (byte[0] & 0x7F) << shift
        shift = shift + 7
        if byte[0] < 0x80:
            return value
    raise ValueError("not a SentencePiece model: it ends inside a number")


def _iter_fields(
    message: bytes, field_names: dict[int, str]
) -> Iterator[tuple[str, int | float | bytes]]:
    """Yield ``(name, value)`` for each field of a protobuf message that is listed in ``field_names``."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            value = _read_varint(stream)
        else:
            length = (
                _read_varint(stream) if wire_type == 2 else {1: 8, 5: 4}.get(wire_type)
            )
            if len(value := stream.read(length)) != length:
                raise ValueError(
                    "not a SentencePiece model: a field is cut short or of an unknown type"
                )
        if field_number in field_names:
            yield field_names[field_number], (
                struct.unpack("<f", value)[0] if wire_type == 5 else value
            )


class Piece(NamedTuple):
    text: str
    score: float = 0.0
    kind: int = NORMAL


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model's pieces, ordered by id, and its encoding settings. Defaults match the protobuf schema."""

    pieces: tuple[Piece, ...]
    algorithm: int = UNIGRAM
    marker_as_suffix: bool = False
    byte_fallback: bool = False
    unknown_surface: bytes = " ⁇ ".encode()
    character_map: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True
    escape_spaces: bool = True

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        pieces, settings = [], {}
        for name, message in _iter_fields(serialized, _MODEL_FIELDS):
            if name == "piece":
                piece_fields = dict(_iter_fields(message, _PIECE_FIELDS))
                pieces.append(Piece(piece_fields.pop("text").decode(), **piece_fields))
            else:
                settings.update(_iter_fields(message, _SETTING_FIELDS[name]))
        model = cls(tuple(pieces), **settings)
        if (
            not pieces
            or model.algorithm not in (UNIGRAM, BPE)
            or model.marker_as_suffix
            or not model.escape_spaces
        ):
            raise ValueError(
                "only unigram and BPE models that mark the start of a word are supported"
            )
        return model

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer. Like SentencePiece, it treats control pieces such as ``<s>`` in the input as plain text."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        normalizer_steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            normalizer_steps.append(
                normalizers.Replace(
                    Regex(rf"\A +|[ {WORD_BOUNDARY_MARKER}]+\z|(?<= ) +"), ""
                )
            )
        if self.dummy_prefix:
            normalizer_steps.append(normalizers.Prepend(WORD_BOUNDARY_MARKER))
        tokenizer.normalizer = normalizers.Sequence(
            [*normalizer_steps, normalizers.Replace(" ", WORD_BOUNDARY_MARKER)]
        )
        if splitters := self._splits():
            tokenizer.pre_tokenizer = pre_tokenizers.Sequence(splitters)
        decoder_steps = [
            decoders.Replace(WORD_BOUNDARY_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*decoder_steps, decoders.Strip(" ", left=int(self.dummy_prefix))]
        )
        return tokenizer

    def _splits(self) -> list[pre_tokenizers.PreTokenizer]:
        """Build pre-tokenizers that isolate user-defined symbols and stop literal text from matching byte piece names."""
        splitters = []
        if symbols := [
            piece.text for piece in self.pieces if piece.kind == USER_DEFINED
        ]:
            escaped = (
                "".join(rf"\x{{{ord(c):x}}}" for c in symbol)
                for symbol in sorted(symbols, key=len)[::-1]
            )
            splitters.append(pre_tokenizers.Split(Regex("|".join(escaped)), "isolated"))
        if self.byte_fallback and (symbols or self.algorithm == UNIGRAM):
            splitters.append(
                pre_tokenizers.Split(
                    Regex("<0(?=x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        return splitters

    @property
    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _names(self) -> list[str]:
        """Return the vocabulary. Pieces that must never match get a leading space, as normalised text has no spaces."""
        return [
            f" {text}" if kind in (UNKNOWN, CONTROL, UNUSED) else text
            for text, _, kind in self.pieces
        ]

    def _unigram(self) -> models.Model:
        scores = (piece.score for piece in self.pieces)
        return models.Unigram(
            list(zip(self._names(), scores)), self._unknown_id, bool(self.byte_fallback)
        )

    def _bpe(self) -> models.Model:
        """Build the BPE model. The file stores no merges, so any two pieces that form a piece merge, highest score first."""
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        candidate_merges = (
            (text[:i], text[i:]) for text in scores for i in range(1, len(text))
        )
        merges = [
            (left, right)
            for left, right in candidate_merges
            if left in scores and right in scores
        ]
        # SentencePiece breaks score ties by merging the leftmost pair, so prefer the longer left piece.
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        vocab = self._names()
        return models.BPE(
            {token: token_id for token_id, token in enumerate(vocab)},
            merges,
            unk_token=vocab[self._unknown_id],
            fuse_unk=True,
            byte_fallback=bool(self.byte_fallback),
            ignore_merges=any(piece.kind == USER_DEFINED for piece in self.pieces),
            cache_capacity=0,
        )

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to."""
        if piece.kind == BYTE:
            return bytes.fromhex(piece.text[3:5])
        return {CONTROL: b"", UNKNOWN: self.unknown_surface}.get(
            piece.kind, piece.text.replace(WORD_BOUNDARY_MARKER, " ").encode()
        )

    @property
    def words_are_independent(self) -> bool:
        """Whether a text can be encoded word by word with the same result, because nothing crosses a word boundary."""
        spans_words = any(
            WORD_BOUNDARY_MARKER in piece.text.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.pieces
        )
        return (
            self.dummy_prefix
            and not spans_words
            and (self.squeeze_spaces or not self.character_map)
        )
