"""Parse the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

from filinghouse.steps import InputError

SPACE_MARK = "▁"

# Piece types and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed by id, with ``SPACE_MARK`` replaced by spaces."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    dummy_prefix: bool
    unknown_surface: bytes

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a BPE model with byte fallback and no normalisation, or raise ``InputError``."""
        fields = list(_fields(content))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer, denormalizer = (
            dict(_fields(dict(fields).get(spec_field, b"")))
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        pieces = [entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries]
        kinds = [entry.get(_KIND, NORMAL) for entry in entries]
        normal_pieces = {piece for piece, kind in zip(pieces, kinds) if kind == NORMAL}
        requirements = {
            "be of type BPE": trainer.get(_MODEL_TYPE) == _BPE,
            "fall back to bytes": trainer.get(_BYTE_FALLBACK)
            and kinds.count(BYTE) == 256,
            "not normalise text": not normalizer.get(_CHARACTER_MAP)
            and not denormalizer.get(_CHARACTER_MAP)
            and not normalizer.get(_SQUEEZE_SPACES, True)
            and normalizer.get(_ESCAPE_SPACES, True),
            "have spaces only at the start of pieces": not trainer.get(_SPACE_AS_SUFFIX)
            and not any(" " in piece.lstrip(" ") for piece in normal_pieces),
            "have no user-defined or unused pieces": set(kinds)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "have a piece for each character of its pieces": set("".join(normal_pieces))
            <= normal_pieces,
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise InputError(f"the SentencePiece model must {' and '.join(unmet)}")
        return cls(
            pieces,
            [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries],
            kinds,
            bool(normalizer.get(_DUMMY_PREFIX, True)),
            trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        )

    def surface(self, piece_id: int) -> bytes:
        """Return the bytes that a piece id decodes to."""
        piece = self.pieces[piece_id]
        kind = self.kinds[piece_id]
        if kind == BYTE:
            return bytes([int(piece[1:-1], 16)])
        return {NORMAL: piece.encode(), UNKNOWN: self.unknown_surface, CONTROL: b""}[
            kind
        ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _varint(message, offset)
        else:
            size, offset = (
                _varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
