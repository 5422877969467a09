"""Parse the vocabulary and normaliser settings from a SentencePiece model file."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁".encode()

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_END_PIECE = 47
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM = 1


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model with byte fallback. ``surfaces`` maps each token id to its decoded
    bytes, with the whitespace marker replaced by a space; control tokens map to empty bytes.
    """

    serialized: bytes
    surfaces: list[bytes]
    scores: np.ndarray
    kinds: np.ndarray
    end_id: int
    is_unigram: bool
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Read a model file, by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
        return cls.parse(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
        )

    @classmethod
    def parse(cls, serialized: bytes) -> Self:
        pieces = []
        specs = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, value in _iter_proto_fields(serialized):
            if field_number == _PIECES:
                pieces.append(dict(_iter_proto_fields(value)))
            elif field_number in specs:
                specs[field_number].update(_iter_proto_fields(value))
        trainer_spec = specs[_TRAINER]
        normalizer_spec = specs[_NORMALIZER]
        texts = [piece[_PIECE_TEXT] for piece in pieces]
        kinds = np.array([piece.get(_PIECE_KIND, NORMAL) for piece in pieces], np.int8)
        if np.count_nonzero(kinds == BYTE) != 256 or USER_DEFINED in kinds:
            raise ValueError(
                "The model must have byte fallback and no user-defined symbols"
            )
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError("The model must mark spaces at the start of its pieces")

        def decode_piece(text: bytes, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(text[1:-1], 16)])
            if kind == UNKNOWN:
                return trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
            return b"" if kind == CONTROL else text.replace(SPACE_MARK, b" ")

        return cls(
            serialized=serialized,
            surfaces=list(map(decode_piece, texts, kinds.tolist())),
            scores=np.array([piece.get(_PIECE_SCORE, 0.0) for piece in pieces]),
            kinds=kinds,
            end_id=texts.index(trainer_spec.get(_END_PIECE, b"</s>")),
            is_unigram=trainer_spec.get(_MODEL_TYPE, _UNIGRAM) == _UNIGRAM,
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            adds_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            squeezes_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
        )

    def with_normalizer(
        self, character_map: bytes, adds_prefix: bool, squeezes_spaces: bool
    ) -> bytes:
        """Return the serialized model with its normaliser settings overridden.

        Appending the settings is enough, because protobuf uses the last value of a scalar field.
        """
        spec = _encode_length_delimited(_CHARACTER_MAP, character_map)
        spec += bytes(
            [_DUMMY_PREFIX << 3, adds_prefix, _SQUEEZE_SPACES << 3, squeezes_spaces]
        )
        return self.serialized + _encode_length_delimited(_NORMALIZER, spec)


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        elif tag & 7 == 5:
            value = struct.unpack_from("<f", message, pos)[0]
            pos = pos + 4
        else:
            length, pos = _read_varint(message, pos) if tag & 7 == 2 else (8, pos)
            value = message[pos : pos + length]
            pos = pos + length
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _encode_length_delimited(field_number: int, payload: bytes) -> bytes:
    header = [field_number << 3 | 2]
    length = len(payload)
    while length >= 0x80:
        header.append(length & 0x7F | 0x80)
        length >>= 7
    return bytes([*header, length]) + payload
