"""Read and write delivered files byte for byte inside Spark tasks.

Spark's built-in readers skip empty files and names that start with ``_`` or ``.``, and strip line
endings and byte order marks. Its writers generate their own file names. This module uses Arrow's
file systems instead, which support local storage, HDFS and the common object stores.
"""

import posixpath
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs

_NEWLINE = b"\n"
_READ_AHEAD_BYTES = 1 << 16


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified, unescaped Spark URI to an Arrow file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    file_system, root = _resolve_filesystem(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, posixpath.join(root, path)


def list_files(folder: str) -> dict[str, fs.FileInfo]:
    """List all files in a folder recursively, keyed by relative path."""
    file_system, root = locate(folder)
    entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
    return {entry.path[len(root) + 1 :]: entry for entry in entries if entry.is_file}


def write_file_atomically(uri: str, chunks: Iterable[bytes], temp_folder: str) -> None:
    """Write a file atomically via a temporary file, so that task retries are safe."""
    file_system, path = locate(uri)
    _, temp_path = locate(f"{temp_folder}/unfinished-{uuid.uuid4().hex}")
    for file_path in (path, temp_path):
        file_system.create_dir(posixpath.dirname(file_path))
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    file_system.move(temp_path, path)


@dataclass(frozen=True)
class FileSplit:
    """An input split covering the lines that begin in the byte range ``[start, end)``."""

    uri: str
    start: int
    end: int

    def lines(self) -> pa.Array:
        """Read the lines, including their line endings. An empty file produces one empty line."""
        if self.end == 0:
            return pa.array([b""])
        content = self._content()
        line_ends = (
            np.flatnonzero(np.frombuffer(content, np.uint8) == ord(_NEWLINE)) + 1
        )
        offsets = np.union1d(line_ends, [0, len(content)]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def _content(self) -> bytes:
        file_system, path = locate(self.uri)
        with file_system.open_input_file(path) as file:
            file.seek(offset := max(self.start - 1, 0))
            content = file.read(self.end - offset)
            chunks = [content.partition(_NEWLINE)[2] if self.start else content]
            while chunks[-1] and not chunks[-1].endswith(_NEWLINE):
                rest, line_ending, _ = file.read(_READ_AHEAD_BYTES).partition(_NEWLINE)
                chunks.append(rest + line_ending)
        return b"".join(chunks)


@cache
def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)
