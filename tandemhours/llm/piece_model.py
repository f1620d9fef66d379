"""Parse a SentencePiece model from its protobuf file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

SPACE_MARK = "▁"

# Protobuf field numbers for the model, and for the trainer spec's special ids and unknown surface.
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_BEGIN_ID, _END_ID, _UNKNOWN_SURFACE = 41, 42, 44

# Required model settings, as (section, field number, default value, required value).
_REQUIREMENTS = {
    "the BPE model type": (_TRAINER, 3, 1, 2),
    "spaces at the start of pieces": (_TRAINER, 24, 0, 0),
    "byte fallback": (_TRAINER, 35, 0, 1),
    "no normalisation rules": (_NORMALIZER, 2, b"", b""),
    "a dummy prefix": (_NORMALIZER, 3, 1, 1),
    "extra white space kept": (_NORMALIZER, 4, 1, 0),
    "escaped spaces": (_NORMALIZER, 5, 1, 1),
    "no denormalisation rules": (_DENORMALIZER, 2, b"", b""),
}


class PieceType(IntEnum):
    """Piece types, with values matching the protobuf enum."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Pieces with higher scores are merged first."""

    text: str
    score: float
    kind: PieceType

    @property
    def byte(self) -> int:
        """The value of a byte piece, parsed from text such as ``<0x0A>``."""
        return int(self.text[1:-1], 16)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, ordered by token id."""

    pieces: list[Piece]
    begin_id: int
    end_id: int
    unknown_surface: str


def read_piece_model(path: str | Path) -> PieceModel:
    """Read a lossless BPE model, or raise ``ValueError`` listing the unmet requirements."""
    pieces, sections = [], {}
    for field_number, value in _fields(Path(path).read_bytes()):
        message = dict(_fields(value))
        if field_number == _PIECES:
            (score,) = struct.unpack("<f", message.get(2, bytes(4)))
            pieces.append(
                Piece(
                    message[1].decode(),
                    score,
                    PieceType(message.get(3, PieceType.NORMAL)),
                )
            )
        else:
            sections[field_number] = message

    unmet_requirements = [
        name
        for name, (section, field, default, required) in _REQUIREMENTS.items()
        if sections.get(section, {}).get(field, default) != required
    ]
    if any(
        piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
    ):
        unmet_requirements.append("no user-defined or unused pieces")
    if unmet_requirements:
        raise ValueError(
            f"{path} is not supported; a model needs {', '.join(unmet_requirements)}"
        )
    trainer_spec = sections[_TRAINER]
    unknown_surface = trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode()
    return PieceModel(
        pieces,
        trainer_spec.get(_BEGIN_ID, 1),
        trainer_spec.get(_END_ID, 2),
        unknown_surface,
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            if wire_type == 2:
                size, position = _read_varint(message, position)
            else:
                size = 8 if wire_type == 1 else 4
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte, position = message[position], position + 1
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            return value, position
