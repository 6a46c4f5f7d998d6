"""List and read files directly from executors using Arrow file systems: local, HDFS, S3, GCS and Azure.

Spark's file sources list on the driver, skip empty files, and can only read binary files in full. A *location*
is an unescaped URI, as returned by ``filesystem.qualify_path``.
"""

from __future__ import annotations

import io
import re
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 1 << 20
_LOCATION = re.compile(r"([\w+.-]+):(?://([^/]*))?(.*)", re.DOTALL)
# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_SCHEMES = {"s3a": "s3"}
_connections: dict[str, tuple[fs.FileSystem, str]] = {}


class StoreError(Exception):
    """Raised when storage access fails. Not an ``OSError``, so format readers do not mistake it for a corrupt file."""


def entries(location: str) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield the name and file info of each direct child of a folder. A file yields itself, with an empty name.

    As in Spark, names starting with a dot or an underscore are hidden. A missing folder is treated as empty.
    """
    filesystem, path = _resolve_filesystem(location)
    if (file_info := filesystem.get_file_info(path)).is_file:
        yield "", file_info
    elif file_info.type == fs.FileType.Directory:
        children = filesystem.get_file_info(fs.FileSelector(path))
        yield from (
            (entry.base_name, entry)
            for entry in children
            if not entry.base_name.startswith((".", "_"))
        )


def open_range(location: str, start: int = 0, end: int | None = None) -> BinaryIO:
    """Open a file, or its byte range ``[start, end)``, as a seekable stream with a small buffer."""
    return io.BufferedReader(_RangeReader(location, start, end), _BUFFER_BYTES)


def read_range(location: str, start: int = 0, end: int | None = None) -> bytes:
    """Read a file, or its byte range ``[start, end)``, into memory."""
    with open_range(location, start, end) as stream:
        return stream.read()


class _RangeReader(io.RawIOBase):
    def __init__(self, location: str, start: int, end: int | None) -> None:
        self._location = location
        self._start = start
        self._position = 0
        self._file = None
        with _wrap_store_errors(location):
            filesystem, path = _resolve_filesystem(location)
            self._file = filesystem.open_input_file(path)
            self._size = (
                self._file.size() if end is None else min(end, self._file.size())
            ) - start

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = max((0, self._position, self._size)[whence] + offset, 0)
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        data = self._take(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def readall(self) -> bytes:
        return self._take(self._size)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()

    def _take(self, num_bytes: int) -> bytes:
        num_bytes = min(num_bytes, self._size - self._position)
        with _wrap_store_errors(self._location):
            data = (
                self._file.read_at(num_bytes, self._start + self._position)
                if num_bytes > 0
                else b""
            )
        self._position += len(data)
        return data


@contextmanager
def _wrap_store_errors(location: str) -> Iterator[None]:
    try:
        yield
    except (OSError, ValueError) as exc:
        raise StoreError(f"Could not read {location}") from exc


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _LOCATION.fullmatch(location).groups("")
    store_uri = f"{_SCHEMES.get(scheme, scheme)}://{authority}/"
    if store_uri not in _connections:
        _connections[store_uri] = fs.FileSystem.from_uri(store_uri)
    filesystem, base_path = _connections[store_uri]
    return filesystem, base_path.rstrip("/") + path
