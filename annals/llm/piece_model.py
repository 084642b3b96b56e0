"""Parser for SentencePiece model files (protobuf format)."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum

SPACE_MARK = "\u2581"

# Protobuf field numbers from the public SentencePiece model schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_SPELLING, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_UNIGRAM, _BYTE_PAIR = 1, 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    spelling: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. A piece's id is its index in ``pieces``.

    Attributes:
        byte_pair: whether scores are BPE merge priorities rather than log probabilities.
        character_map: precompiled normalisation rules; empty if there are none.
        squeeze_spaces: whether to collapse repeated spaces and trim leading and trailing ones.
        leading_space: whether to prepend a space to each text.
    """

    pieces: list[Piece]
    byte_pair: bool
    character_map: bytes
    squeeze_spaces: bool
    leading_space: bool
    unknown_surface: str


def parse_model(content: bytes) -> PieceModel:
    """Parse a unigram or BPE model. Raises ``ValueError`` if it uses an unsupported feature."""
    model = _parse_fields(content)
    trainer, normaliser = (
        _last(b"".join(model[field])) for field in (_TRAINER, _NORMALISER)
    )
    pieces = [
        Piece(
            fields[_SPELLING].decode(),
            fields.get(_SCORE, 0.0),
            PieceType(fields.get(_KIND, PieceType.NORMAL)),
        )
        for fields in map(_last, model[_PIECES])
    ]
    stripped_pieces = "".join(
        piece.spelling.lstrip(f"{SPACE_MARK}\t\r\n") for piece in pieces
    )
    piece_types = {piece.kind for piece in pieces}
    unsupported = {
        "a word or character model": trainer.get(_ALGORITHM, _UNIGRAM) > _BYTE_PAIR,
        "unmarked spaces": not normaliser.get(_MARK_SPACES, True),
        "spaces after words": trainer.get(_SPACE_AS_SUFFIX),
        "pieces across words": SPACE_MARK in stripped_pieces or "\n" in stripped_pieces,
        "user-defined or unused pieces": {PieceType.USER_DEFINED, PieceType.UNUSED}
        & piece_types,
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"unsupported SentencePiece model: {', '.join(found)}")
    return PieceModel(
        pieces,
        byte_pair=trainer.get(_ALGORITHM) == _BYTE_PAIR,
        character_map=normaliser.get(_CHARACTER_MAP, b""),
        squeeze_spaces=bool(normaliser.get(_SQUEEZE_SPACES, True)),
        leading_space=bool(normaliser.get(_LEADING_SPACE, True)),
        unknown_surface=trainer.get(_UNKNOWN_SURFACE, " \u2047 ".encode()).decode(),
    )


def _last(message: bytes) -> dict:
    return {field: values[-1] for field, values in _parse_fields(message).items()}


def _parse_fields(message: bytes) -> dict[int, list]:
    """Map each field number to its values: ints, floats, or bytes (strings and nested messages)."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        match tag & 7:
            case 0:
                value, offset = _read_varint(message, offset)
            case 2:
                size, offset = _read_varint(message, offset)
                value = message[offset : offset + size]
                offset = offset + size
            case 5:
                value = struct.unpack_from("<f", message, offset)[0]
                offset = offset + 4
            case _:
                raise ValueError("not a SentencePiece model")
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("not a SentencePiece model")
