"""Shuffle integer tables as compressed packets, one per chunk and shard.

One Spark row per n-gram would take several times the space of the source text. With sorting and
columnar compression, each n-gram takes a few bytes. A table here is a matrix of shape
``(num_columns, num_rows)``, with the key columns first, followed by the value columns.
"""

import math
import struct
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise, starmap
from operator import itemgetter

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinghouse.llm.arrays import mix64, stable_argsort
from filinghouse.llm.tasks import Batches, Columns, map_partitions

# A sorted table, the destination shard of each row, and the packet kind.
Parcel = tuple[np.ndarray, np.ndarray, int]

SCHEMA = "shard int, kind int, packet binary"
# Splitting a chunk into more packets than this leaves too few rows in each to compress well.
MAX_DIRECT_SHARDS = 2048

_BATCH_ROWS = 1 << 16
_MAX_BUFFERED_VALUES = 1 << 22
_ROWS_PER_PACKET = 2048
_FEW = 1 << 22
# Negative values and values at or above this threshold are treated as incompressible hashes.
_HASHES = 1 << 48


def sum_by_key(table: np.ndarray, keys: int) -> np.ndarray:
    """Group by the first ``keys`` columns and sum the rest. The result is sorted by key."""
    if not table.size:
        return table
    composite_key = np.zeros(table.shape[1], np.int64)
    key_range = 1
    for column in table[:keys]:
        ranks, rank_range = _ranks(column)
        if key_range * rank_range >= 1 << 63:
            composite_key, key_range = _ranks(composite_key)
        composite_key = composite_key * rank_range + ranks
        key_range = key_range * rank_range
    order = stable_argsort(composite_key)
    group_starts = np.flatnonzero(np.diff(composite_key[order], prepend=-1))
    sums = np.add.reduceat(table[keys:].take(order, axis=1), group_starts, axis=1)
    return np.vstack([table[:keys].take(order[group_starts], axis=1), sums])


def sum_tables_by_key(tables: Iterable[np.ndarray], keys: int) -> np.ndarray:
    """Sum one or more tables by key, buffering at most twice the result size plus a constant."""
    buffer: list[np.ndarray] = []
    for table in concat_small_tables(tables):
        if (
            buffer
            and sum(part.size for part in buffer)
            >= 2 * buffer[0].size + _MAX_BUFFERED_VALUES
        ):
            buffer = [np.hstack(buffer)]
            buffer = [sum_by_key(buffer.pop(), keys)]
        buffer.append(table)
    buffer = [np.hstack(buffer)]
    return sum_by_key(buffer.pop(), keys)


def concat_small_tables(tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small tables into larger batches to amortise NumPy call overhead."""
    buffer, num_rows = [], 0
    for table in tables:
        buffer.append(table)
        num_rows += table.shape[1]
        if num_rows >= _BATCH_ROWS:
            yield np.hstack(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield np.hstack(buffer)


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Assign each key to a shard by hash partitioning."""
    return (mix64(keys) % np.uint64(num_shards)).astype(np.min_scalar_type(num_shards))


def send(table: np.ndarray, shard: np.ndarray, kind: int) -> Columns:
    """Encode a sorted table as ``SCHEMA`` rows, one packet per destination shard."""
    if not len(shard):
        return [], [], []
    row_counts = np.bincount(shard)
    shard_ids = np.flatnonzero(row_counts)
    if len(shard_ids) > 1:
        table = table.take(np.argsort(shard, kind="stable"), axis=1)
    packed = _pack(table, np.append(0, np.cumsum(row_counts[shard_ids])))
    return shard_ids.astype(np.int32), [kind] * len(shard_ids), list(packed)


def coalesce_parcels(parcels: Iterable[Parcel], num_shards: int) -> Iterator[Parcel]:
    """Coalesce parcels of the same kind to avoid many small packets as the shard count grows."""
    buffers: defaultdict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
    row_counts: Counter[int] = Counter()

    def flush(kind: int) -> Parcel:
        del row_counts[kind]
        return *map(np.hstack, zip(*buffers.pop(kind))), kind

    for table, shard, kind in parcels:
        buffers[kind].append((table, shard))
        row_counts[kind] += len(shard)
        if row_counts[kind] >= min(
            num_shards * _ROWS_PER_PACKET, _MAX_BUFFERED_VALUES // len(table)
        ):
            yield flush(kind)
    yield from map(flush, list(buffers))


def address(
    df: DataFrame, task: Callable[[Batches], Iterable[Parcel]], num_shards: int
) -> DataFrame:
    """Run ``task`` on each partition and encode its parcels as packets for their destination shards.

    Above ``MAX_DIRECT_SHARDS``, rows for a range of shards are first shuffled to a relay partition,
    which coalesces them with rows from other chunks and splits them by shard. Each stage then has
    a fan-out of about ``sqrt(num_shards)``. The relay within a range depends only on the source
    partition id, so routing is deterministic across task retries.
    """
    if num_shards <= MAX_DIRECT_SHARDS:
        return map_partitions(
            df,
            lambda batches: starmap(send, coalesce_parcels(task(batches), num_shards)),
            SCHEMA,
        )
    fanout = math.ceil(math.sqrt(num_shards))

    def route_to_relays(batches: Batches) -> Iterator[Columns]:
        relay_offset = TaskContext.get().partitionId() % fanout
        for table, shard, kind in coalesce_parcels(task(batches), fanout):
            with_shard = np.vstack([table, shard])
            yield send(
                with_shard, with_shard[-1] // fanout * fanout + relay_offset, kind
            )

    def read_relayed_parcels(batches: Batches) -> Iterator[Parcel]:
        for _, kind, tables in read_packets(batches):
            yield from (
                (with_shard[:-1], with_shard[-1], kind) for with_shard in tables
            )

    def route_to_shards(batches: Batches) -> Iterator[Columns]:
        for table, shard, kind in coalesce_parcels(
            read_relayed_parcels(batches), fanout
        ):
            order = np.argsort(table[0], kind="stable")
            yield send(table.take(order, axis=1), shard[order], kind)

    return map_partitions(
        repartition_by_shard(
            map_partitions(df, route_to_relays, SCHEMA), fanout * fanout
        ),
        route_to_shards,
        SCHEMA,
    )


def repartition_by_shard(packets: DataFrame, num_shards: int) -> DataFrame:
    """Repartition packets into one partition per shard, sorted by kind."""
    return packets.repartitionById(num_shards, F.col("shard")).sortWithinPartitions(
        "shard", "kind"
    )


def read_packets(batches: Batches) -> Iterator[tuple[int, int, Iterator[np.ndarray]]]:
    """Yield (shard, kind, tables) for each run of packets, decoded in size-limited batches."""
    packets = (
        row
        for batch in batches
        for row in zip(
            batch["shard"].to_pylist(), batch["kind"].to_pylist(), batch["packet"]
        )
    )
    for (shard, kind), run in groupby(packets, itemgetter(0, 1)):
        yield shard, kind, _unpack(packet.as_py() for _, _, packet in run)


def _ranks(column: np.ndarray) -> tuple[np.ndarray, int]:
    """Return small order-preserving codes for the values, and their exclusive upper bound."""
    low, high = int(column.min()), int(column.max())
    if high - low < _FEW:
        return column - low, high - low + 1
    if not 0 <= high < _FEW:
        ranks, distinct = pd.factorize(column, sort=True)
        return ranks, len(distinct)
    negative_idx = np.flatnonzero(column < 0)
    negative_ranks, offset = _ranks(column[negative_idx])
    ranks = column + offset
    ranks[negative_idx] = negative_ranks
    return ranks, offset + high + 1


def _pack(table: np.ndarray, bounds: np.ndarray) -> Iterator[bytes]:
    """Encode each row range as a packet: a header of sizes, raw hashes and compressed codes.

    Code 1 reads the next hash, 0 repeats the previous one, and any other code is the value plus 2.
    Each column is split into as many byte planes as it needs, least significant first. The planes
    of the first column are delta-encoded.
    """
    planes, hashes = [], []
    for column in table:
        codes, hash_idx = column + 2, np.flatnonzero(column.view(np.uint64) >= _HASHES)
        if len(hash_idx):
            is_new = np.append(True, column[1:] != column[:-1])
            is_new[bounds[:-1]] = True
            codes[hash_idx] = is_new[hash_idx]
            hash_idx = hash_idx[is_new[hash_idx]]
        hashes.append(
            (
                column[hash_idx].astype("<i8").tobytes(),
                (8 * hash_idx.searchsorted(bounds)).tolist(),
            )
        )
        width = (int(codes.max()).bit_length() + 7) // 8
        planes.append([(codes >> 8 * byte).astype(np.uint8) for byte in range(width)])

    widths = bytes(map(len, planes))
    code_bytes = np.stack([plane for column in planes for plane in column])
    base_values = code_bytes[: widths[0], bounds[:-1]]
    code_bytes[: widths[0], 1:] = np.diff(code_bytes[: widths[0]])
    code_bytes[: widths[0], bounds[:-1]] = base_values
    compressor = zstandard.ZstdCompressor(level=1)
    for packet_idx, (start, end) in enumerate(pairwise(bounds.tolist())):
        packet_hashes = [
            data[offsets[packet_idx] : offsets[packet_idx + 1]]
            for data, offsets in hashes
        ]
        header = (
            bytes([len(widths)])
            + widths
            + struct.pack(f"<{len(packet_hashes)}I", *map(len, packet_hashes))
        )
        yield b"".join(
            [
                header,
                *packet_hashes,
                compressor.compress(code_bytes[:, start:end].copy()),
            ]
        )


def _unpack(packets: Iterable[bytes]) -> Iterator[np.ndarray]:
    for widths, group in groupby(packets, lambda packet: packet[1 : 1 + packet[0]]):
        buffer, num_rows = [], 0
        for packet in group:
            hashes, offset = [], 1 + 5 * len(widths)
            for size in struct.unpack_from(f"<{len(widths)}I", packet, 1 + len(widths)):
                hashes.append(packet[offset : offset + size])
                offset += size
            code_bytes = np.frombuffer(zstandard.decompress(packet[offset:]), np.uint8)
            buffer.append((code_bytes.reshape(sum(widths), -1), *hashes))
            num_rows += len(code_bytes) // sum(widths)
            if num_rows >= _BATCH_ROWS:
                yield _decode(widths, *zip(*buffer))
                buffer, num_rows = [], 0
        if buffer:
            yield _decode(widths, *zip(*buffer))


def _decode(
    widths: bytes, parts: Sequence[np.ndarray], *hashes: Sequence[bytes]
) -> np.ndarray:
    code_bytes = np.hstack(parts)
    code_bytes[: widths[0]] = np.hstack(
        [part[: widths[0]].cumsum(1, np.uint8) for part in parts]
    )
    table = np.empty((len(widths), code_bytes.shape[1]), np.int64)
    for column, planes, column_hashes in zip(
        table, np.split(code_bytes, np.cumsum(list(widths))), hashes
    ):
        codes = planes[-1].astype(np.min_scalar_type(256 ** len(planes) - 1))
        for plane in planes[-2::-1]:
            codes <<= 8
            codes |= plane
        column[:] = codes
        column -= 2
        if data := b"".join(column_hashes):
            hash_idx = np.flatnonzero(column < 0)
            column[hash_idx] = np.frombuffer(data, "<i8")[
                np.cumsum(column[hash_idx] + 2) - 1
            ]
    return table
