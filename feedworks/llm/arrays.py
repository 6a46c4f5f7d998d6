"""Vectorized helpers for processing Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BATCH_BYTES = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair from ``starts`` and ``counts``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any column differs from its previous value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_bounds(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive offsets along the first axis. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices, each with a total size below ``limit`` when its last element is excluded."""
    starts, counts = run_bounds(run_start_mask(counts_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, start + count)
        for start, count in zip(starts.tolist(), counts.tolist(), strict=True)
    )


def string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data bytes of a string or binary array."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def strings_from_buffers(
    offsets: np.ndarray, data: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Build a string or binary array from offsets and data bytes. Inverse of ``string_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type or pa.string(), len(offsets) - 1, buffers)


def list_buffers(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and flattened values of a numeric list array. Null lists are treated as empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return (
        counts_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten().to_numpy(),
    )


def lists_from_buffers(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list array from offsets and values. Inverse of ``list_buffers``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def text_slices(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` each, so task memory usage does not depend on Spark's batch size."""
    row_overhead = 64
    return slices(np.diff(string_buffers(texts)[0]) + row_overhead, target_bytes)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise retain peak allocations.

    Also switches Arrow to the system allocator used by NumPy, so the two do not retain memory in separate pools.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column. Individual texts are never split."""
    release_memory()
    yield from (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"], target_bytes)
    )
    release_memory()


def pack(values: np.ndarray) -> bytes:
    """Compress an array with zstd, first splitting it into byte planes so that small numbers compress well."""
    byte_planes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(len(values), values.itemsize)
        .T
    )
    return len(values).to_bytes(4, "little") + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def unpack(packed: bytes, dtype: np.dtype) -> np.ndarray:
    """Decompress an array serialized by ``pack``."""
    count = int.from_bytes(packed[:4], "little")
    byte_planes = np.frombuffer(
        pa.decompress(packed[4:], count * dtype.itemsize, "zstd"), np.uint8
    )
    return byte_planes.reshape(dtype.itemsize, count).T.flatten().view(dtype)
