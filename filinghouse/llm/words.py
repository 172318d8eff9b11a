"""Vectorized tokenization and word hashing."""

import string
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

from filinghouse.llm.arrays import from_strings, mix64


def _byte_classes(punctuation: int) -> bytes:
    classes = dict.fromkeys(string.whitespace.encode(), 0)
    classes |= dict.fromkeys(string.punctuation.encode(), punctuation)
    return bytes(classes.get(byte, 1) for byte in range(256))


# Byte-to-class lookup tables. A word is a run of bytes of the same class; class 0 is a delimiter.
WHITESPACE_SPLIT_CLASSES = _byte_classes(punctuation=1)
PUNCTUATION_SPLIT_CLASSES = _byte_classes(punctuation=2)
_DROP_PUNCTUATION_CLASSES = _byte_classes(punctuation=0)

# Inclusive code point ranges for kana and CJK ideographs, which are written without spaces.
UNSPACED_SCRIPT_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)
_SINGLE_CHAR_CLASS = 2

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """Tokenized texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds the word offsets of each text.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(hashes + lengths.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes


def find_words(texts: pa.Array, class_table: bytes = WHITESPACE_SPLIT_CLASSES) -> Words:
    """Tokenize texts into words, preserving order. Null texts yield no words."""
    data, text_offsets = from_strings(texts)
    return _split_by_class(
        data,
        text_offsets,
        np.frombuffer(data.tobytes().translate(class_table), np.uint8),
    )


def find_terms(texts: pa.Array) -> Words:
    """Tokenize texts on Unicode whitespace, punctuation and symbols. Null texts yield no words.

    Each character in ``UNSPACED_SCRIPT_RANGES`` is treated as a separate word.
    """
    data, text_offsets = from_strings(texts)
    byte_classes = np.frombuffer(
        bytearray(data).translate(_DROP_PUNCTUATION_CLASSES), np.uint8
    )
    is_non_ascii = data >= 0x80
    non_ascii = data[is_non_ascii]
    code_points = np.frombuffer(
        non_ascii.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    char_classes = _character_classes().take(code_points, mode="clip")
    # Alternate the class of unspaced characters so that adjacent ones never form a run.
    char_classes[::2] += char_classes[::2] == _SINGLE_CHAR_CLASS
    byte_classes[is_non_ascii] = np.repeat(
        char_classes, np.diff(np.flatnonzero(non_ascii >= 0xC0), append=len(non_ascii))
    )
    return _split_by_class(data, text_offsets, byte_classes)


@cache
def _character_classes() -> np.ndarray:
    """Build the class lookup table by code point. The last entry covers all higher code points."""
    categories = map(
        unicodedata.category, map(chr, range(UNSPACED_SCRIPT_RANGES[-1][1] + 2))
    )
    is_word_char = (
        cat[0] not in "PSZ" and cat not in ("Cc", "Cf") for cat in categories
    )
    classes = np.fromiter(is_word_char, np.uint8)
    for first, last in UNSPACED_SCRIPT_RANGES:
        classes[first : last + 1] *= _SINGLE_CHAR_CLASS
    return classes


def _split_by_class(
    data: np.ndarray, text_offsets: np.ndarray, byte_classes: np.ndarray
) -> Words:
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[word_runs]
    return Words(
        data, starts, boundaries[word_runs + 1], np.searchsorted(starts, text_offsets)
    )
