"""Parser for SentencePiece model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

# The character that represents a space within a piece in the model file.
SPACE_MARK = "▁"

# Piece types and field numbers from the model's protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_END_ID = 42
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_MERGE_TYPE = 2


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry, with spaces unescaped in `text`. BPE merges are applied in descending order of `score`."""

    text: str
    score: float
    kind: int

    @property
    def byte(self) -> int:
        """The value of a byte piece, parsed from text such as <0x0A>."""
        return int(self.text[1:-1], 16)


@dataclass(frozen=True)
class PieceModel:
    """A model's vocabulary, ordered by token id, and the prefix prepended to each text (a space or an empty string)."""

    pieces: list[Piece]
    prefix: str
    end_id: int
    unknown_surface: bytes

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a BPE model with byte fallback and no text normalisation. Raise ValueError for any other model."""
        fields = list(_parse_fields(content))
        trainer, normalizer, denormalizer = (
            dict(_parse_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = [
            _piece(dict(_parse_fields(message)))
            for field_number, message in fields
            if field_number == _PIECE
        ]
        requirements = {
            "be of the merge type": trainer.get(_MODEL_TYPE) == _MERGE_TYPE,
            "fall back to bytes": trainer.get(_BYTE_FALLBACK),
            "rewrite no characters": not normalizer.get(_CHARACTER_MAP)
            and not denormalizer.get(_CHARACTER_MAP),
            "keep all spaces": not normalizer.get(_SQUEEZE_SPACES, True)
            and normalizer.get(_ESCAPE_SPACES, True),
            "put spaces before words": not trainer.get(_SPACE_AS_SUFFIX),
            "have no user-defined or unused pieces": {p.kind for p in pieces}
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"the model must {' and '.join(unmet)}")
        prefix = " " if normalizer.get(_DUMMY_PREFIX, True) else ""
        return cls(
            pieces,
            prefix,
            trainer.get(_END_ID, 2),
            trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        )


def _piece(fields: dict) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode().replace(SPACE_MARK, " "),
        score,
        fields.get(_KIND, NORMAL),
    )


def _parse_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
