"""Read and write the landing zone, which stores delivered files before they are loaded.

A file's ``object_key`` is its relative path, such as ``tax_data/2024_i_kvartal.csv``. All files are
included, regardless of name, size or age. To avoid writing a huge file in a single task, a file
written by Spark may continue in numbered parts under ``_pieces/<file id>/``.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinghouse.functions.file_names import file_id, compute_file_id
from filinghouse.functions.values import integer_divide
from filinghouse.scratch import cached, new_scratch_folder
from filinghouse.sources.paths import full_uri, make_folder, path_exists
from filinghouse.sources.raw_files import (
    FileSplit,
    list_files,
    locate,
    write_file_atomically,
)
from filinghouse.steps import InputError
from filinghouse.workers import distribute_package

LINES_PER_PIECE = 1_000_000
MIN_BLOCK_BYTES = 2 << 20
MAX_BLOCK_BYTES = 32 << 20

_PARTS_FOLDER = "_pieces"


@dataclass(frozen=True)
class Delivery:
    """A set of complete files that are loaded together, limited to one batch.

    Attributes:
        lines: The lines as object_key, line_no and line_text, plus line_bytes if read from files.
        keys: The object keys of the files, which determine the partitions to overwrite.
    """

    lines: DataFrame
    keys: list[str]


@dataclass(frozen=True)
class FilePart:
    """One physical part of a delivered file. ``modified_at`` is in microseconds."""

    uri: str
    byte_count: int
    modified_at: int


@dataclass(frozen=True)
class LandedFile:
    """Metadata of a delivered file, captured when the folder was listed."""

    object_key: str
    pieces: tuple[FilePart, ...]

    @property
    def byte_count(self) -> int:
        """The total size of all parts, in bytes."""
        return sum(part.byte_count for part in self.pieces)

    @property
    def modified_at(self) -> int:
        """The latest modification time of any part, in microseconds."""
        return max(part.modified_at for part in self.pieces)


def with_line_text(lines: DataFrame) -> DataFrame:
    """Add ``line_text``: ``line_bytes`` without the line ending. Invalid UTF-8 is preserved."""
    raw = F.col("line_bytes")
    eol_length = F.when(F.endswith(raw, F.lit(b"\r\n")), 2).when(
        F.endswith(raw, F.lit(b"\n")), 1
    )
    text = F.substring(raw, 1, F.length(raw) - eol_length.otherwise(0))
    return lines.withColumn("line_text", text.cast("string"))


def with_line_bytes(lines: DataFrame) -> DataFrame:
    """Add ``line_bytes``, if missing, by appending a line feed to ``line_text``."""
    if "line_bytes" in lines.columns:
        return lines
    return lines.withColumn(
        "line_bytes", F.concat("line_text", F.lit("\n")).cast("binary")
    )


def write_landing_files(
    lines: DataFrame, folder: str, lines_per_piece: int | None = LINES_PER_PIECE
) -> None:
    """Write numbered lines, such as those in the raw archive, to files named by object key.

    If ``lines_per_piece`` is None, files are not split and each is streamed out by a single task.
    """
    spark = lines.sparkSession
    folder = full_uri(spark, folder)
    make_folder(spark, folder)
    distribute_package(spark)

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            path_runs = pc.run_end_encode(batch["path"])
            run_ends = path_runs.run_ends.to_pylist()
            for path, start, end in zip(
                path_runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                chunk_lines = batch["line_bytes"][start:end]
                yield path, b"".join(chunk_lines.to_numpy(zero_copy_only=False))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, chunks in groupby(iter_file_chunks(batches), lambda item: item[0]):
            if {"", ".", ".."}.intersection(path.split("/")):
                raise InputError(f"not a path below the landing folder: {path}")
            write_file_atomically(
                f"{folder}/{path}",
                (chunk for _, chunk in chunks),
                f"{folder}/{_PARTS_FOLDER}",
            )
        yield from ()

    object_key = path = F.col("object_key")
    if lines_per_piece:
        part_index = integer_divide(F.col("line_no") - 1, lines_per_piece)
        part_path = F.format_string(
            f"{_PARTS_FOLDER}/%s/%019d", file_id(object_key), part_index
        )
        path = F.when(part_index > 0, part_path).otherwise(object_key)
    output_df = with_line_bytes(lines).select(
        path.alias("path"), "line_no", "line_bytes"
    )
    sorted_df = output_df.repartition("path").sortWithinPartitions("path", "line_no")
    sorted_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def scratch_landing(
    lines: DataFrame, lines_per_piece: int | None = LINES_PER_PIECE
) -> str:
    """Write the lines as files in a new scratch folder and return its path."""
    folder = new_scratch_folder(lines.sparkSession)
    write_landing_files(lines, folder, lines_per_piece)
    return folder


class LandingZone:
    """Lists and reads the files in a landing folder."""

    def __init__(
        self, spark: SparkSession, folder: str, max_block_bytes: int = MAX_BLOCK_BYTES
    ):
        if not path_exists(spark, folder):
            raise InputError(f"landing folder does not exist: {folder}")
        self.spark = spark
        self.folder = full_uri(spark, folder)
        self.max_block_bytes = max_block_bytes

    def files(self) -> list[LandedFile]:
        """List the files, sorted by object key, without opening them."""
        first_parts, extra_parts = {}, defaultdict(list)
        for path, info in sorted(list_files(self.folder).items()):
            part = FilePart(f"{self.folder}/{path}", info.size, info.mtime_ns // 1000)
            if path.startswith(f"{_PARTS_FOLDER}/"):
                extra_parts[path.split("/")[1]].append(part)
            else:
                first_parts[path] = part
        return [
            LandedFile(key, (first, *extra_parts[compute_file_id(key)]))
            for key, first in first_parts.items()
        ]

    @contextmanager
    def read(self, files: Sequence[LandedFile]) -> Iterator[Delivery]:
        """Yield the files as a delivery, caching their lines so that reuse does not reread them."""
        with cached(self.lines(files)) as lines:
            lines.write.format("noop").mode("append").save()
            # A file truncated since listing must not be loaded as a new version and remove rows.
            for file in files:
                if not all(map(_is_unchanged, file.pieces)):
                    raise FileNotFoundError(
                        f"changed since it was listed: {file.object_key}"
                    )
            yield Delivery(with_line_text(lines), [file.object_key for file in files])

    def lines(self, files: Sequence[LandedFile]) -> DataFrame:
        """Read the raw lines of the files as object_key, line_no and line_bytes.

        Large files are read in parallel, one block per task. A line's number is its position in its
        block plus the precomputed line counts of the file's preceding blocks, which avoids a sort.
        An empty file produces one row with empty ``line_bytes``.
        """
        bytes_per_core = (
            sum(file.byte_count for file in files)
            // self.spark.sparkContext.defaultParallelism
        )
        block_size = min(max(bytes_per_core, MIN_BLOCK_BYTES), self.max_block_bytes)
        blocks_by_key = {
            file.object_key: _split_into_blocks(file, block_size) for file in files
        }

        def count_lines(block: FileSplit) -> dict:
            return {
                "uri": [block.uri],
                "start": [block.start],
                "lines": [len(block.lines())],
            }

        line_counts = {}
        if non_final_blocks := [
            block for blocks in blocks_by_key.values() for block in blocks[:-1]
        ]:
            counts_df = self._map_blocks(
                non_final_blocks,
                block_size,
                count_lines,
                "uri string, start long, lines long",
            )
            line_counts = {
                (uri, start): count for uri, start, count in counts_df.collect()
            }
        block_positions = {}
        for key, blocks in blocks_by_key.items():
            first_line = 1
            for block in blocks:
                block_positions[block] = key, first_line
                first_line += line_counts.get((block.uri, block.start), 0)

        def read_numbered_lines(block: FileSplit) -> dict:
            (key, first_line), lines = block_positions[block], block.lines()
            return {
                "object_key": pa.repeat(key, len(lines)),
                "line_no": first_line + np.arange(len(lines)),
                "line_bytes": lines,
            }

        schema = "object_key string, line_no long, line_bytes binary"
        return self._map_blocks(
            list(block_positions), block_size, read_numbered_lines, schema
        )

    def _map_blocks(
        self,
        blocks: Sequence[FileSplit],
        bytes_per_task: int,
        read_block: Callable[[FileSplit], dict],
        schema: str,
    ) -> DataFrame:
        """Apply ``read_block`` to each block, in tasks of about ``bytes_per_task`` bytes."""
        tasks: list[list[FileSplit]] = [[]]
        assigned_bytes = 0
        for block in blocks:
            if assigned_bytes >= bytes_per_task:
                tasks.append([])
                assigned_bytes = 0
            tasks[-1].append(block)
            assigned_bytes += block.end - block.start

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for task_id in batch["id"].to_pylist():
                    yield from (
                        pa.record_batch(read_block(block)) for block in tasks[task_id]
                    )

        distribute_package(self.spark)
        return self.spark.range(len(tasks), numPartitions=len(tasks)).mapInArrow(
            read_partition, schema
        )


def _split_into_blocks(file: LandedFile, block_size: int) -> list[FileSplit]:
    return [
        FileSplit(part.uri, start, min(start + block_size, part.byte_count))
        for part in file.pieces
        for start in range(0, part.byte_count or 1, block_size)
    ]


def _is_unchanged(part: FilePart) -> bool:
    file_system, path = locate(part.uri)
    info = file_system.get_file_info(path)
    return info.is_file and FilePart(part.uri, info.size, info.mtime_ns // 1000) == part
