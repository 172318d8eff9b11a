"""Text encoding with the ``tokenizers`` library, using a cache to avoid re-encoding words."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from filinghouse.llm.arrays import lengths_to_bounds, from_strings, to_lists, to_strings
from filinghouse.llm.word_memo import WordCache

REMEMBERED_WORDS = 1 << 20

_WORDS_PER_CALL = 64
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_END_WHITESPACE = np.isin(np.arange(256), [0xC2, 0x9A, 0xA0, 0x80, 0x81])
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
# A text may be split before any of these characters.
_DELIMITERS = " \n,.:;!?"
_IS_DELIMITER = bytes(chr(byte) in _DELIMITERS for byte in range(256))


class TextEncoder:
    """Produces the same token ids as tokenizing whole texts, without adding special tokens.

    A plain byte-level tokenizer never merges a word with the space or punctuation after it, so
    texts are split at those points and only cache misses are tokenized. Any other tokenizer
    receives the full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_delimiters(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self.size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.size, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._memo = WordCache(REMEMBERED_WORDS, self.size - 1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        if not self._by_word:
            return self._from_library(texts)
        data, bounds = from_strings(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        delimiter_positions = np.flatnonzero(_is_delimiter(data))
        is_boundary[delimiter_positions] = _is_safe_split(data, delimiter_positions)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        ids, id_bounds = self._memo.ids_of(data, word_bounds, self._encode_words)
        return ids, id_bounds[np.searchsorted(word_bounds, bounds)]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Tokenize words in concatenated batches, then split the ids per word by byte length."""
        data, bounds = from_strings(words)
        starts = bounds[:-1]
        is_batch_start = ~_is_safe_split(data, starts) | (
            np.arange(len(starts)) % _WORDS_PER_CALL == 0
        )
        ids, _ = self._from_library(
            to_strings(data, np.append(starts[is_batch_start], len(data)))
        )
        return to_lists(
            ids, np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds)
        )

    def _from_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.cast(pa.large_string()).to_pylist()
        ]
        return np.fromiter(chain(*ids_per_text), np.int32), lengths_to_bounds(
            [len(ids) for ids in ids_per_text]
        )


def _is_delimiter(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_IS_DELIMITER), bool)


def _is_safe_split(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check whether each position holds a delimiter that cannot merge with the previous token.

    Whitespace must follow non-whitespace, and punctuation must follow an ASCII letter or digit.
    """
    current_byte, prev_byte, second_prev_byte = (
        data.take(positions - lag, mode="clip") for lag in range(3)
    )
    follows_non_whitespace = (prev_byte > 0x20) & (
        (prev_byte < 0x80) | ~_MAY_END_WHITESPACE.take(second_prev_byte)
    )
    return _is_delimiter(current_byte) & np.where(
        current_byte <= 0x20, follows_non_whitespace, _IS_ALPHANUMERIC.take(prev_byte)
    )


def _splits_at_delimiters(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            token["content"].isascii()
            and set(_DELIMITERS).isdisjoint(token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
