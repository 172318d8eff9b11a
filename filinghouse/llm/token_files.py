"""Write a corpus as Huffman-coded token ids, and read it back in full or by range.

A token directory holds two Parquet tables, so Spark's commit protocol protects it from executor
failures.

``code`` defines the Huffman code by storing the code length (``bits``) of each ``token_id`` used.

``segments`` has one row per group of consecutive documents, partitioned by ``shard`` in ascending
``doc_id`` order. Its columns are ``start`` (the token offset in the corpus), ``n_tokens``,
``doc_ids``, ``doc_lengths``, ``bits`` (the codewords, most significant bit first) and
``checkpoints`` (the bit offset of every ``block_tokens``-th id). Decoding can begin at any
checkpoint.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinghouse.llm.arrays import (
    lengths_to_bounds,
    from_lists,
    from_strings,
    owners,
    concat_ranges,
    to_lists,
)
from filinghouse.llm.huffman import HuffmanCode, compute_code_lengths
from filinghouse.llm.tasks import (
    Batches,
    Columns,
    chunk_batches,
    map_partitions,
    broadcast_model,
    sum_over_partitions,
    sanitize_text,
)
from filinghouse.llm.text_encoder import TextEncoder
from filinghouse.scratch import materialize
from filinghouse.sources.paths import read_bytes

_RUN_SCHEMA = "start long, n_tokens long, doc_ids array<long>, doc_lengths array<long>"
_SEGMENT_SCHEMA = (
    f"{_RUN_SCHEMA}, block_tokens int, checkpoints array<long>, bits binary, shard int"
)

_TOKENS_PER_SEGMENT = 1 << 14


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_bits: int = 18,
    block_tokens: int = 256,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the ids to a new directory.

    Null text is treated as empty and produces only ``end_id``. Documents are sorted by ``doc_id``,
    nulls first; rows with duplicate ids are all kept and ordered by text hash. Other columns are
    ignored. Empty input produces a directory that reads back as an empty DataFrame.
    """
    spark = docs.sparkSession
    tokenizer_json = read_bytes(spark, tokenizer_path).decode()
    tokenized = materialize(_encode_in_order(docs, tokenizer_json, end_id))

    def count_tokens(counts: np.ndarray, batches: Batches) -> None:
        for chunk in chunk_batches(batches, "ids"):
            ids = np.concatenate(
                [_decompress_ids(compressed) for compressed in chunk["ids"]]
            )
            counts += np.bincount(ids, minlength=len(counts))

    vocab_size = max(TextEncoder(tokenizer_json).size, end_id + 1)
    code_lengths = compute_code_lengths(
        sum_over_partitions(tokenized.select("ids"), count_tokens, (vocab_size,)),
        max_bits,
    )
    shard_totals = sorted(tokenized.groupBy("shard").sum("n_tokens").collect())
    offsets = dict(
        zip(
            (shard for shard, _ in shard_totals),
            lengths_to_bounds([n for _, n in shard_totals]).tolist(),
        )
    )
    encoding_bc = broadcast_model(spark, (HuffmanCode(code_lengths), offsets))

    def encode_segments(batches: Batches) -> Iterator[Columns]:
        code, shard_offsets = encoding_bc.value
        for chunk in chunk_batches(batches, "ids"):
            local_starts, *metadata_cols, ids, shards = chunk.columns
            starts = local_starts.to_numpy() + [
                shard_offsets[shard] for shard in shards.to_pylist()
            ]
            bits, checkpoints = zip(
                *(
                    code.encode(_decompress_ids(compressed), block_tokens)
                    for compressed in ids
                )
            )
            yield starts, *metadata_cols, [block_tokens] * len(chunk), list(
                checkpoints
            ), list(bits), shards

    segments = map_partitions(
        tokenized, encode_segments, _SEGMENT_SCHEMA
    ).sortWithinPartitions("shard", "start")
    segments.write.partitionBy("shard").parquet(f"{path}/segments", compression="none")
    # Write the code table last: a directory without it is incomplete and cannot be read.
    used_ids = np.flatnonzero(code_lengths)
    table = pa.table(
        {
            "token_id": used_ids.astype(np.int32),
            "bits": code_lengths[used_ids].astype(np.int32),
        }
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/code")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for every document in a token directory.

    ``ids`` is a binary column of little-endian 32-bit ids, readable with ``numpy.frombuffer``.
    """
    code_bc = broadcast_model(spark, _read_huffman_code(spark, path))

    def decode_documents(batches: Batches) -> Iterator[Columns]:
        for chunk in chunk_batches(batches, "bits"):
            data, checkpoints, counts, _ = _locate_blocks(chunk)
            ids = code_bc.value.decode(data, checkpoints, counts).astype("<u4")
            doc_lengths, segment_bounds = from_lists(chunk["doc_lengths"])
            doc_bounds = lengths_to_bounds(doc_lengths)
            base_offsets = chunk["start"].to_numpy() - doc_bounds[segment_bounds[:-1]]
            packed_ids = [
                ids[start:end].tobytes()
                for start, end in zip(doc_bounds, doc_bounds[1:])
            ]
            starts = doc_bounds[:-1] + base_offsets[owners(segment_bounds)]
            yield chunk["doc_ids"].flatten(), starts, doc_lengths, packed_ids

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(_read_segments(spark, path), decode_documents, schema)


def read_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token ids at positions ``[start, end)`` as rows of ``start`` and an ``ids`` array.

    Only segments that overlap the range are read, and only overlapping blocks are decoded.
    """
    code_bc = broadcast_model(spark, _read_huffman_code(spark, path))

    def decode_range(batches: Batches) -> Iterator[Columns]:
        for chunk in chunk_batches(batches, "bits"):
            data, checkpoints, counts, block_starts = _locate_blocks(chunk)
            overlaps_range = (block_starts < end) & (block_starts + counts > start)
            block_starts = block_starts[overlaps_range]
            counts = counts[overlaps_range]
            ids = code_bc.value.decode(data, checkpoints[overlaps_range], counts)
            positions = concat_ranges(block_starts, counts)
            clipped_starts = np.maximum(block_starts, start)
            clipped_ends = np.minimum(block_starts + counts, end)
            yield clipped_starts, to_lists(
                ids[(positions >= start) & (positions < end)],
                lengths_to_bounds(clipped_ends - clipped_starts),
            )

    overlap_filter = (
        f"start < {end:d} AND start + n_tokens > {start:d} AND {start:d} < {end:d}"
    )
    segments = _read_segments(spark, path).filter(overlap_filter)
    return map_partitions(segments, decode_range, "start long, ids array<int>")


@lru_cache(maxsize=1)
def _get_encoder(tokenizer_json: str) -> TextEncoder:
    """Return one encoder per worker process, so its word cache is reused across tasks."""
    return TextEncoder(tokenizer_json)


def _encode_in_order(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Sort and tokenize documents into segments with compressed ``ids``.

    The ``start`` offset is relative to the segment's ``shard``.
    """
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer_json)

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        token_offset = 0
        for chunk in chunk_batches(batches):
            ids, bounds = _get_encoder(tokenizer_bc.value).encode(chunk["text"])
            ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(
                len(bounds)
            )
            segment_starts = np.flatnonzero(
                np.diff(bounds[:-1] // _TOKENS_PER_SEGMENT, prepend=-1)
            )
            segment_bounds = np.append(segment_starts, len(chunk))
            yield (
                token_offset + bounds[segment_starts],
                np.diff(bounds[segment_bounds]),
                to_lists(chunk["doc_id"], segment_bounds),
                to_lists(np.diff(bounds), segment_bounds),
                [
                    _compress_ids(part)
                    for part in np.split(ids, bounds[segment_starts[1:]])
                ],
            )
            token_offset += len(ids)

    sort_keys = ("doc_id", F.xxhash64("text"))
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    tokenized = map_partitions(
        sorted_texts, tokenize_partition, f"{_RUN_SCHEMA}, ids binary"
    )
    return tokenized.withColumn("shard", F.spark_partition_id())


def _compress_ids(ids: np.ndarray) -> bytes:
    """Compress the four byte planes of the ids separately, as their distributions differ widely."""
    planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
    compressor = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    parts = [
        compressor.compress(plane.tobytes()) + compressor.flush(flush_mode)
        for plane in planes
    ]
    return b"".join(parts) + compressor.flush()


def _decompress_ids(compressed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(
        zstandard.decompress(compressed.as_buffer()), np.uint8
    ).reshape(4, -1)
    return np.column_stack(list(planes)).view("<u4")[:, 0].astype(np.int64)


def _locate_blocks(segments: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the segments' bytes and each block's bit offset, token count and corpus offset."""
    data, byte_bounds = from_strings(segments["bits"])
    checkpoints, bounds = from_lists(segments["checkpoints"])
    segment_indices = owners(bounds)
    block_sizes = segments["block_tokens"].to_numpy()[segment_indices]
    local_offsets = (
        np.arange(len(checkpoints)) - bounds[segment_indices]
    ) * block_sizes
    counts = np.minimum(
        block_sizes, segments["n_tokens"].to_numpy()[segment_indices] - local_offsets
    )
    starts = segments["start"].to_numpy()[segment_indices] + local_offsets
    return data, checkpoints + 8 * byte_bounds[segment_indices], counts, starts


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/segments")


def _read_huffman_code(spark: SparkSession, path: str) -> HuffmanCode:
    table = (
        spark.read.schema("token_id int, bits int").parquet(f"{path}/code").toArrow()
    )
    token_ids = table["token_id"].to_numpy()
    code_lengths = np.zeros(token_ids.max(initial=0) + 1, np.uint8)
    code_lengths[token_ids] = table["bits"].to_numpy()
    return HuffmanCode(code_lengths)
