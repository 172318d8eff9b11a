"""SentencePiece encoding and decoding in NumPy, matching the reference library's output."""

from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinghouse.llm.arrays import (
    lengths_to_bounds,
    from_lists,
    from_strings,
    segment_sums,
    owners,
    to_lists,
    to_strings,
)
from filinghouse.llm.merge_rounds import MergeTable
from filinghouse.llm.piece_model import BYTE, CONTROL, NORMAL, SPACE_MARK, PieceModel
from filinghouse.llm.tasks import (
    Columns,
    broadcast_model,
    sanitize_text,
    with_computed_columns,
)
from filinghouse.sources.paths import read_bytes

# BPE merges run once per distinct word in a chunk, so larger chunks are more efficient.
_CHUNK_BYTES = 2 << 20
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Add each full text's token ``ids``, without BOS or EOS. Null or empty text has no tokens."""
    codec = _broadcast_codec(docs.sparkSession, model_path)

    def encode_chunk(texts: pa.Array) -> Columns:
        return [codec.value.encode(texts)]

    return with_computed_columns(
        docs, sanitize_text(), encode_chunk, "ids array<int>", _CHUNK_BYTES
    )


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode the ``ids`` column into a new ``decoded`` column.

    Null ids and control ids produce no text, and each invalid UTF-8 byte becomes U+FFFD. An
    out-of-vocabulary id raises an error.
    """
    codec = _broadcast_codec(df.sparkSession, model_path)
    ids = F.array_compact(F.col("ids").cast("array<int>"))
    return with_computed_columns(
        df, ids, lambda id_lists: [codec.value.decode(id_lists)], "decoded string"
    )


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Run ``encode`` and ``decode`` in one step to avoid transferring the ids between them."""
    codec = _broadcast_codec(docs.sparkSession, model_path)

    def round_trip_chunk(texts: pa.Array) -> Columns:
        ids = codec.value.encode(texts)
        return ids, codec.value.decode(ids)

    schema = "ids array<int>, decoded string"
    return with_computed_columns(
        docs, sanitize_text(), round_trip_chunk, schema, _CHUNK_BYTES
    )


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, model: PieceModel):
        kinds = np.array(model.kinds)
        piece_to_id = {
            model.pieces[i]: i for i in np.flatnonzero(kinds == NORMAL).tolist()
        }
        code_point_to_id = {
            ord(piece): i for piece, i in piece_to_id.items() if len(piece) == 1
        }
        surfaces = [model.surface(i) for i in range(len(kinds))]

        self._merges = MergeTable(piece_to_id, model.scores)
        self._dummy_prefix = model.dummy_prefix
        self._character_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
        self._character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        self._byte_ids = np.array(
            sorted(np.flatnonzero(kinds == BYTE), key=surfaces.__getitem__)
        )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_control = kinds == CONTROL
        self._has_prefix = (kinds == NORMAL) & [
            piece.startswith(" ") for piece in model.pieces
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, bounds = from_strings(pc.replace_substring(texts, SPACE_MARK, " "))
        if self._dummy_prefix:
            is_non_empty = np.diff(bounds) > 0
            data = np.insert(data, bounds[:-1][is_non_empty], ord(" "))
            bounds = bounds + lengths_to_bounds(is_non_empty)

        # No piece has a space after a non-space character, so merges never cross word boundaries.
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_strings(data, word_bounds))
        encoded_words = to_lists(
            *self._merges.apply(*self._first_symbols(words.dictionary))
        )
        ids, id_bounds = from_lists(encoded_words.take(words.indices))
        return to_lists(ids, id_bounds[np.searchsorted(word_bounds, bounds)])

    def decode(self, id_lists: pa.Array) -> list[str]:
        """Decode each list of token ids to text."""
        ids, bounds = from_lists(id_lists)
        surfaces = self._surfaces.take(ids)
        data, byte_offsets = from_strings(surfaces)
        texts = [
            _decode_utf8(raw)
            for raw in to_strings(data, byte_offsets[bounds]).to_pylist()
        ]

        # A control id produces no text, but a multi-byte character must not span it.
        is_control = self._is_control[ids]
        for row in np.unique(owners(bounds)[is_control]) if is_control.any() else ():
            runs = groupby(range(bounds[row], bounds[row + 1]), is_control.__getitem__)
            raw = (b"".join(surfaces[i].as_py() for i in run) for _, run in runs)
            texts[row] = "".join(map(_decode_utf8, raw))

        if self._dummy_prefix:
            rows = np.flatnonzero(np.diff(byte_offsets[bounds]))
            first_non_empty = (
                np.searchsorted(byte_offsets, byte_offsets[bounds[rows]], side="right")
                - 1
            )
            for row in rows[self._has_prefix[ids[first_non_empty]]]:
                texts[row] = texts[row][1:]
        return texts

    def _first_symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial BPE symbols: one id per known character, otherwise one per byte."""
        data, bounds = from_strings(words)
        is_lead_byte = data & 0xC0 != 0x80
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        symbols = self._character_ids.take(code_points, mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        is_unknown = symbols < 0
        symbols[is_unknown] = self._byte_ids[data[is_unknown]]
        keep_mask = is_lead_byte | is_unknown
        return symbols[keep_mask], lengths_to_bounds(
            segment_sums(keep_mask, bounds, np.int64)
        )


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _broadcast_codec(spark: SparkSession, model_path: str) -> Broadcast[PieceCodec]:
    return broadcast_model(
        spark, PieceCodec(PieceModel.parse(read_bytes(spark, model_path)))
    )
