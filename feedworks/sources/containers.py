"""Executor-side readers for tar.gz archives and zip members. ``archives`` distributes the work and validates results.

An archive is a row with either inline ``content`` or a storage ``location``. Each reader yields rows;
if the archive is corrupt, ``run`` ends that reader's output with a ``fault`` row.
"""

from __future__ import annotations

import gzip
import io
import lzma
import re
import struct
import sys
import tarfile
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle

from feedworks.sources.stores import open_range

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Splits a member into chunks, yielding each chunk with its line or record count.
Chunker = Callable[[BinaryIO], Iterator[tuple[bytes, int]]]
# Zip central directory fields that describe a member's compressed data.
ZIP_FIELDS = ("flag_bits", "compress_type", "compress_size", "file_size", "CRC")

_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 200
_SMALL_MEMBER_BYTES = 64 << 10
# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
_CORRUPTION_ERRORS = (
    tarfile.TarError,
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
# Zip local file header: signature, flags, file name length and extra field length.
_LOCAL_HEADER = "<4s2xH18xHH"
_LOCAL_SIGNATURE = b"PK\x03\x04"
_ENCRYPTED_OR_PATCHED, _UTF8_NAME = 0x61, 0x800

_QUOTED_FIELD = re.compile(rb'(?<![^,\n])"(?:[^"]++|"")*+"?')
_RECORD_START = re.compile(rb"^(?!\r?\n|\Z)", re.MULTILINE)


def run(
    process_row: Callable[[dict], Iterator[dict]],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``process_row`` to one input row at a time and buffer its output into size-bounded batches."""
    buffered_rows, buffered_bytes = [], 0
    for input_row in (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    ):
        for row in _capture_corruption_errors(process_row(input_row)):
            buffered_rows.append(row | {"bundle": input_row["bundle"]})
            buffered_bytes += _ROW_OVERHEAD_BYTES + len(row.get("content") or "")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def tar_pieces(cut: Chunker, archive: dict) -> Iterator[dict]:
    """Read a tar.gz in chunks in one pass and verify its checksum. Any superseded members are listed in a final row."""
    names = []
    with _open(archive) as compressed, gzip.GzipFile(
        fileobj=compressed, mode="rb"
    ) as stream:
        tar_file = tarfile.TarFile(
            fileobj=stream, tarinfo=_StrictTarInfo, encoding="utf-8", errors="replace"
        )
        for entry in filter(tarfile.TarInfo.isreg, tar_file):
            names.append(entry.name)
            yield from _iter_chunks(
                cut, _open_tar_member(tar_file, entry), entry.name, len(names)
            )
        while stream.read(io.DEFAULT_BUFFER_SIZE):
            pass
    yield from _replaced_members(names)


def zip_directory(archive: dict) -> Iterator[dict]:
    """Yield a row for each file in a zip's central directory, with its byte range and its location or raw bytes."""
    with _open(archive) as compressed, zipfile.ZipFile(compressed) as zip_file:
        entries = zip_file.infolist()
        size = compressed.seek(0, io.SEEK_END)
    end_offsets = dict(
        pairwise([*sorted(entry.header_offset for entry in entries), size])
    )
    if len(end_offsets) < len(entries) or any(
        not 0 <= start < end for start, end in end_offsets.items()
    ):
        raise zipfile.BadZipFile("members overlap or lie outside the archive")
    if any(
        max(entry.file_size, entry.compress_size) > sys.maxsize for entry in entries
    ):
        raise zipfile.BadZipFile("a member has an impossible size")
    files = [entry for entry in entries if not entry.is_dir()]
    for member_no, entry in enumerate(files, start=1):
        start, end = entry.header_offset, end_offsets[entry.header_offset]
        if "location" in archive:
            source = {"location": archive["location"]}
        else:
            source = {"content": archive["content"][start:end]}
        zip_metadata = {name: getattr(entry, name) for name in ZIP_FIELDS}
        yield {
            "member": entry.filename,
            "member_no": member_no,
            "start": start,
            "end": end,
        } | source | zip_metadata
    yield from _replaced_members([entry.filename for entry in files])


def zip_pieces(cut: Chunker, member: dict) -> Iterator[dict]:
    """Decompress one ``zip_directory`` member into chunks and verify its checksum. Archive-level rows pass through."""
    if member["member"] is None:
        yield member
        return
    entry = zipfile.ZipInfo(member["member"])
    for name in ZIP_FIELDS:
        setattr(entry, name, member[name])
    with _open(member) as compressed:
        signature, flags, name_length, extra_length = struct.unpack(
            _LOCAL_HEADER, compressed.read(struct.calcsize(_LOCAL_HEADER))
        )
        local_name = zipfile.ZipInfo(
            compressed.read(name_length).decode(
                "utf-8" if flags & _UTF8_NAME else "cp437"
            )
        ).filename
        if (
            signature != _LOCAL_SIGNATURE
            or local_name != entry.filename
            or entry.flag_bits & _ENCRYPTED_OR_PATCHED
        ):
            raise zipfile.BadZipFile(
                f"{entry.filename!r} is encrypted, or its header differs from the directory"
            )
        compressed.read(extra_length)
        yield from _iter_chunks(
            cut,
            zipfile.ZipExtFile(compressed, "r", entry),
            member["member"],
            member["member_no"],
        )


def line_pieces(stream: BinaryIO, size: int | None) -> Iterator[tuple[bytes, int]]:
    """Read a member in chunks aligned to line boundaries. An empty member yields one empty chunk."""
    chunk = stream.read(size) + stream.readline()
    yield chunk, chunk.count(b"\n")
    while chunk := stream.read(size) + stream.readline():
        yield chunk, chunk.count(b"\n")


def record_pieces(stream: BinaryIO, size: int) -> Iterator[tuple[bytes, int]]:
    """Read a CSV member in chunks aligned to record boundaries. Every chunk but the last has at least one record."""
    buffer = stream.read(size) + stream.readline()
    while next_chunk := stream.read(max(size, len(buffer) // 4)) + stream.readline():
        # Mask quoted fields so that the remaining newlines are all record boundaries.
        masked = _QUOTED_FIELD.sub(lambda field: b" " * len(field[0]), buffer)
        end = masked.rfind(b"\n") + 1
        if record_count := len(_RECORD_START.findall(masked, 0, end)):
            yield buffer[:end], record_count
            buffer = buffer[end:]
        buffer += next_chunk
    yield buffer, 0


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on a corrupt header, which ``tarfile`` would treat as the end-of-archive marker (a block of zeros)."""

    @classmethod
    def fromtarfile(cls, tar_file: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(tar_file)
        except (tarfile.InvalidHeaderError, tarfile.TruncatedHeaderError) as exc:
            raise tarfile.ReadError("damaged member header") from exc


def _open_tar_member(tar_file: tarfile.TarFile, entry: tarfile.TarInfo) -> BinaryIO:
    """Open the member whose header was just read. For small members, a direct read is faster than ``extractfile``."""
    if entry.size > _SMALL_MEMBER_BYTES or entry.issparse():
        return tar_file.extractfile(entry)
    content = tar_file.fileobj.read(entry.size)
    if len(content) != entry.size:
        raise tarfile.ReadError("unexpected end of data")
    return io.BytesIO(content)


def _open(row: dict) -> BinaryIO:
    if row.get("location") is None:
        return io.BytesIO(row["content"])
    return open_range(row["location"], row.get("start", 0), row.get("end"))


def _capture_corruption_errors(rows: Iterator[dict]) -> Iterator[dict]:
    try:
        yield from rows
    except _CORRUPTION_ERRORS as exc:
        yield {"fault": f"{type(exc).__name__}: {exc}"}


def _iter_chunks(
    cut: Chunker, stream: BinaryIO, member: str, member_no: int
) -> Iterator[dict]:
    line_offset = 0
    for chunk, line_count in cut(stream):
        yield {
            "member": member,
            "member_no": member_no,
            "line_offset": line_offset,
            "content": chunk.decode(errors="replace"),
        }
        line_offset += line_count


def _replaced_members(names: list[str]) -> Iterator[dict]:
    last_index = {name: index for index, name in enumerate(names, start=1)}
    if len(last_index) < len(names):
        yield {
            "replaced": [
                index
                for index, name in enumerate(names, start=1)
                if last_index[name] != index
            ]
        }
