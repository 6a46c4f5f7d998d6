"""Find positions whose content also occurs in another document, without shuffling one row per word.

A posting records that a document contains a key at a range of positions. Postings are shuffled in compressed
packs: first bucketed by key to detect duplicates, then bucketed by document. The bucket count scales with the
corpus size, so bucket size stays roughly constant. Each batch resolves its own duplicates map-side and
forwards a key for at most two documents, which prevents skew from passages that are shared by many
documents.

A batch is split into at most ``FAN_OUT`` packs so that packs stay large. When there are more buckets than
that, each pack covers a range of buckets and is split again in a further shuffle stage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from feedworks.llm.arrays import (
    lists_from_buffers,
    mix64,
    pack,
    segment_sums,
    run_bounds,
    run_start_mask,
    split_batches,
    unpack,
)
from feedworks.llm.corpus import DOC_KEY_SCHEMA

TEXT_BYTES_PER_BUCKET = 4 << 20
FAN_OUT = 256
_POSTINGS_PER_BATCH = 300_000
_BUCKETS_PER_CORE = 4
_RECORD = np.dtype(
    [
        ("key", "u8"),
        ("doc_order", "i8"),
        ("variant", "i8"),
        ("start", "i4"),
        ("length", "i4"),
    ]
)
_BUCKETED_RECORD = np.dtype([("bucket", "u4"), ("record", _RECORD)])
_PACK_SCHEMA = "bucket int, judged boolean, postings binary"


class Postings(NamedTuple):
    """Postings for a batch: row ``row`` contains ``key`` at ``length`` positions beginning at ``start``.

    ``route`` is a 64-bit hash whose upper 32 bits select the bucket. Keys are only compared within a bucket.
    """

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray | int
    key: np.ndarray
    route: np.ndarray


def find_shared_positions(
    texts: DataFrame,
    build_postings: Callable[[pa.RecordBatch], Postings],
    text_bytes: int,
) -> DataFrame:
    """Find the positions in each document whose key also occurs in another document.

    ``build_postings`` returns the postings for a batch of ``texts``. Each matching document gets one row with its
    document key, the sorted position ranges as ``starts`` and ``ends``, and their total length as ``covered``.
    """
    return _shuffle_and_match_postings(
        texts, build_postings, text_bytes, spare_first=False
    )


def find_repeated_positions(
    texts: DataFrame,
    build_postings: Callable[[pa.RecordBatch], Postings],
    text_bytes: int,
) -> DataFrame:
    """Like ``find_shared_positions``, but only for keys that also occur in a document with a smaller id."""
    return _shuffle_and_match_postings(
        texts, build_postings, text_bytes, spare_first=True
    )


def _shuffle_and_match_postings(
    texts: DataFrame,
    build_postings: Callable[[pa.RecordBatch], Postings],
    text_bytes: int,
    spare_first: bool,
) -> DataFrame:
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET), _BUCKETS_PER_CORE * num_cores
    )
    buckets_per_pack = math.ceil(num_buckets / FAN_OUT)

    def assign_buckets(hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32).astype(np.uint32) % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )

    def pack_by_document(records: np.ndarray) -> pa.RecordBatch:
        return _pack_records(
            records,
            assign_buckets(mix64(records["doc_order"] ^ records["variant"])),
            buckets_per_pack,
            judged=True,
        )

    def map_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records, routing_hashes in _batch_postings(batches, build_postings):
            bucket = assign_buckets(routing_hashes)
            is_duplicate, is_representative = _mark_duplicates(
                records, records["key"] ^ mix64(bucket), spare_first
            )
            yield _pack_records(
                records.compress(is_representative),
                bucket[is_representative],
                buckets_per_pack,
                judged=False,
            )
            yield pack_by_document(records.compress(is_duplicate & ~is_representative))

    def reduce_bucket(packs: pa.Table) -> pa.Table:
        is_resolved = packs["judged"].to_numpy()
        records = _unpack_records(packs.filter(~is_resolved))
        is_duplicate, _ = _mark_duplicates(records, records["key"].copy(), spare_first)
        return pa.table(
            pack_by_document(
                np.concatenate(
                    [
                        records.compress(is_duplicate),
                        _unpack_records(packs.filter(is_resolved)),
                    ]
                )
            )
        )

    by_key = _group_by_bucket(
        texts.mapInArrow(map_postings, _PACK_SCHEMA), buckets_per_pack
    )
    by_document = _group_by_bucket(
        by_key.applyInArrow(reduce_bucket, _PACK_SCHEMA), buckets_per_pack
    )
    return by_document.applyInArrow(
        _merge_into_runs,
        f"{DOC_KEY_SCHEMA}, starts array<int>, ends array<int>, covered int",
    )


def _group_by_bucket(packs: DataFrame, buckets_per_pack: int) -> GroupedData:
    """Group packs by bucket, recursively splitting them until each covers a single bucket."""
    if buckets_per_pack == 1:
        return packs.groupBy("bucket")
    next_buckets_per_pack = math.ceil(buckets_per_pack / FAN_OUT)

    def split_packs(group: pa.Table) -> pa.Table:
        bucketed_records = _unpack_records(group, _BUCKETED_RECORD)
        return pa.table(
            _pack_records(
                bucketed_records["record"],
                bucketed_records["bucket"],
                next_buckets_per_pack,
                group["judged"][0].as_py(),
            )
        )

    # Salt each bucket range into as many groups as it has buckets, so a group is no larger than a bucket.
    salted_groups = packs.groupBy(
        "bucket", "judged", F.pmod(F.xxhash64("postings"), buckets_per_pack)
    )
    return _group_by_bucket(
        salted_groups.applyInArrow(split_packs, _PACK_SCHEMA), next_buckets_per_pack
    )


def _batch_postings(
    batches: Iterator[pa.RecordBatch],
    build_postings: Callable[[pa.RecordBatch], Postings],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a task's posting records and their routing hashes in batches of about ``_POSTINGS_PER_BATCH``."""
    records, routing_hashes = [], []
    for batch in split_batches(batches):
        postings = build_postings(batch)
        batch_records = np.empty(len(postings.row), _RECORD)
        batch_records["key"], batch_records["start"], batch_records["length"] = (
            postings.key,
            postings.start,
            postings.length,
        )
        for name in ("doc_order", "variant"):
            batch_records[name] = batch[name].to_numpy()[postings.row]
        records.append(batch_records)
        routing_hashes.append(postings.route)
        if sum(map(len, records)) >= _POSTINGS_PER_BATCH:
            full_batch = (np.concatenate(records), np.concatenate(routing_hashes))
            records = []
            routing_hashes = []
            yield full_batch
    if records:
        yield np.concatenate(records), np.concatenate(routing_hashes)


def _mark_duplicates(
    records: np.ndarray, keys: np.ndarray, spare_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the duplicates within ``records`` and of the representatives needed to match across batches.

    A key's representatives are the records of its first document. Unless ``spare_first`` is set, they also
    include one record from another document, if there is one, to show that the key is shared.
    """
    order = np.argsort(keys)
    doc_ids = (
        records["doc_order"]
        if spare_first
        else records["doc_order"] ^ records["variant"]
    ).take(order)
    run_starts, run_lengths = run_bounds(run_start_mask(keys[order]))
    is_later_doc = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, run_starts), run_lengths
    )
    is_duplicate = is_later_doc
    is_representative = ~is_later_doc
    if not spare_first:
        other_doc_indices = np.maximum.reduceat(
            np.where(is_later_doc, np.arange(len(order)), -1), run_starts
        )
        is_duplicate = np.repeat(other_doc_indices >= 0, run_lengths)
        is_representative[other_doc_indices[other_doc_indices >= 0]] = True
    masks = np.empty((2, len(order)), bool)
    masks[0][order], masks[1][order] = is_duplicate, is_representative
    return masks[0], masks[1]


def _pack_records(
    records: np.ndarray, bucket: np.ndarray, buckets_per_pack: int, judged: bool
) -> pa.RecordBatch:
    if buckets_per_pack > 1:
        records, bucket = (
            np.rec.fromarrays([bucket, records], dtype=_BUCKETED_RECORD),
            bucket // buckets_per_pack,
        )
    order = np.argsort(bucket, kind="stable")
    records, bucket = records.take(order), bucket[order]
    run_starts, run_lengths = run_bounds(run_start_mask(bucket))
    packed = [
        pack(records[start : start + length])
        for start, length in zip(run_starts, run_lengths, strict=True)
    ]
    return pa.record_batch(
        {
            "bucket": bucket[run_starts].astype(np.int32),
            "judged": np.full(len(run_starts), judged),
            "postings": pa.array(packed, pa.binary()),
        }
    )


def _unpack_records(packs: pa.Table, dtype: np.dtype = _RECORD) -> np.ndarray:
    buffers = (
        unpack(packed, dtype).view(np.uint8) for packed in packs["postings"].to_pylist()
    )
    return np.concatenate([np.empty(0, np.uint8), *buffers]).view(dtype)


def _merge_into_runs(packs: pa.Table) -> pa.Table:
    """Merge each document's duplicate postings into contiguous position ranges."""
    records = _unpack_records(packs)
    records = records.take(
        np.lexsort((records["start"], records["variant"], records["doc_order"]))
    )
    starts = records["start"]
    ends = records["start"] + records["length"]
    is_new_document = run_start_mask(records["doc_order"], records["variant"])
    run_starts, run_lengths = run_bounds(is_new_document | (starts != np.roll(ends, 1)))
    starts = starts[run_starts]
    ends = ends[run_starts + run_lengths - 1]
    offsets = np.append(np.flatnonzero(is_new_document[run_starts]), len(run_starts))
    return pa.table(
        {
            "doc_order": records["doc_order"][is_new_document],
            "variant": records["variant"][is_new_document],
            "starts": lists_from_buffers(offsets, starts),
            "ends": lists_from_buffers(offsets, ends),
            "covered": segment_sums(ends - starts, offsets),
        }
    )
