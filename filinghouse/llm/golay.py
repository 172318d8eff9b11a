"""Fuzzy hashing with the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. Decoding a word and its 23 one-bit neighbours gives one or six codewords. Two words
within Hamming distance 2 share a neighbour, and therefore share a codeword.
"""

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
MAX_NEARBY = 6

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b1100_0111_0101


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return the indices of the codewords that each word and its neighbours decode to.

    Every row has ``MAX_NEARBY`` entries. If a word has a single codeword, its index is repeated.
    """
    return (
        words[:, None] ^ _build_correction_table()[_compute_syndromes(words)]
    ) >> _CHECK_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word modulo the generator polynomial, which is 0 for a codeword."""
    remainders = words.copy()
    for shift in reversed(range(INDEX_BITS)):
        remainders ^= (remainders >> (shift + _CHECK_BITS) & 1) * (_GENERATOR << shift)
    return remainders


@cache
def _build_correction_table() -> np.ndarray:
    """Build a lookup table from each syndrome to the XOR masks that give the nearby codewords."""
    bits = [1 << bit for bit in range(WORD_BITS)]
    errors = np.array(
        [sum(subset) for weight in range(4) for subset in combinations(bits, weight)]
    )
    error_by_syndrome = errors[np.argsort(_compute_syndromes(errors))]
    flips = np.array([0, *bits])
    masks = (
        flips
        ^ error_by_syndrome[np.arange(len(errors))[:, None] ^ _compute_syndromes(flips)]
    )
    return np.array([np.resize(np.unique(row), MAX_NEARBY) for row in masks])
