"""Executor-side file I/O for the few formats that have no Spark source or sink."""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_BUFFER_BYTES = 2**20
_GZIP_MAGIC = b"\x1f\x8b"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, colon, remainder = path.partition(":")
    if not colon or "/" in scheme:
        raise ValueError(
            f"{path} does not name its file system, so each executor would read it differently"
        )
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(remainder, '/:@=')}"
    )


def open_input(path: str) -> io.BufferedReader:
    """Open a buffered input stream, detecting compression from the gzip magic bytes or the file extension."""
    filesystem, fs_path = _resolve_filesystem(path)
    with filesystem.open_input_file(fs_path) as file:
        compression = "gzip" if file.read(2) == _GZIP_MAGIC else "detect"
    return io.BufferedReader(
        filesystem.open_input_stream(fs_path, compression), _BUFFER_BYTES
    )


def open_seekable(path: str) -> pa.NativeFile:
    """Open a file for random access, without decompressing it."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def faults_named(path: str) -> Iterator[None]:
    """Re-raise read and parse errors as a `ValueError` that includes the file path."""
    try:
        yield
    except (ValueError, LookupError, OSError, struct.error) as error:
        raise ValueError(f"cannot read {path}: {error}") from error


@contextmanager
def create_output(path: str) -> Iterator[pa.NativeFile]:
    """Write to a unique temporary file and rename it on success, so a failed task leaves no partial file at `path`."""
    filesystem, fs_path = _resolve_filesystem(path)
    directory, _, filename = fs_path.rpartition("/")
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
    filesystem.create_dir(directory)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
