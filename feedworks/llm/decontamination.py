"""Detect benchmark contamination in documents.

Sliding windows sized to the benchmark items move over each text one word at a time, and each window gets a 64-bit
SimHash of its word bigrams. Item fingerprints are indexed with multi-index hashing (Norouzi et al., 2012): two
fingerprints within Hamming distance ``radius`` differ by at most ``radius // 4`` bits in one of their four blocks,
so block lookups find every such pair. Each candidate is then verified by exact weighted shingle containment.

This finds all full copies, but a partial copy can fall outside any radius. Each item therefore also has anchors:
shingles whose combined weight exceeds what a match may be missing. If a text has no full copy of an item, every
window around that item's anchors is checked.

The benchmark is broadcast in shards of bounded size, so document text is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.frames import empty_frame, union_all
from feedworks.llm import arrays
from feedworks.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    Corpus,
    Workspace,
    array_or_empty,
)
from feedworks.llm.words import NgramHasher, TokenizedTexts, build_shingle_sets
from feedworks.operators.joins import splittable

SHARD_WORDS = 1_000_000
_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_WINDOWS_PER_BATCH = 1 << 14
_COMPARISONS_PER_BATCH = 1 << 20
_EPSILON = 1e-6
_ITEM_KEY = ["item_id", "variant"]
_HIT_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, item_id bigint, start bigint, end bigint, similarity double"
)
_ASCII_NON_ALNUM_TO_SPACES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_similarity: float = 0.8,
    shingle_words: int = 5,
    radius: int = 7,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items (``item_id``, ``text``) found in each text, sorted by id.

    Words are runs of letters, digits and marks, compared case-insensitively. Each leak has the ``start`` and ``end``
    of the item's best-matching window as zero-based word offsets (the earliest window on ties), and a ``similarity``:
    the fraction of the item's shingle weight contained in the window. Shingles are IDF-weighted, so wording common
    to many items contributes little. The documents are scanned once per ``shard_words`` benchmark words.
    Regardless of ``radius``, an item is found if any window of its length reaches ``min_similarity``.

    Items shorter than one shingle must match in full, and items with no words are ignored. Duplicate items
    count once, and item ids may be null. ``leaks`` is empty if the text is null or empty, or if the benchmark
    is empty. Other edge cases follow the package conventions.
    """
    if not 0 < min_similarity <= 1 or shingle_words < 1 or not 0 <= radius < 16:
        raise ValueError(
            "The similarity is above 0 and at most 1, a shingle has words, and the radius is below 16."
        )
    corpus = Corpus(docs)
    with Workspace(corpus.spark) as workspace:
        items_df = workspace.keep(
            _compute_shingle_weights(benchmark, shingle_words, workspace)
        )
        num_shards = math.ceil(
            (items_df.agg(F.sum(F.size("words"))).first()[0] or 0) / shard_words
        )
        hit_dfs = [empty_frame(corpus.spark, _HIT_SCHEMA)]
        for shard_id in range(num_shards):
            shard_items = items_df.filter(
                F.pmod(F.xxhash64(*_ITEM_KEY), num_shards) == shard_id
            ).toArrow()
            shard = _index_items(shard_items, shingle_words, radius, min_similarity)
            shard_bc = corpus.spark.sparkContext.broadcast(tuple(shard))
            hit_dfs.append(
                workspace.keep(
                    corpus.texts.mapInArrow(
                        _make_scanner(shard_bc, min_similarity), _HIT_SCHEMA
                    )
                )
            )
            shard_bc.unpersist()
        grouped_hits = union_all(hit_dfs).groupBy(*DOC_KEY, "item_id")
        best_hits_df = grouped_hits.agg(
            F.expr(
                "min_by(struct(item_id, start, end, similarity), (-similarity, start, end)) AS leak"
            )
        )
        leaks_df = best_hits_df.groupBy(*DOC_KEY).agg(
            F.sort_array(F.collect_list("leak")).alias("leaks")
        )
        return corpus.annotate(
            leaks_df, lambda result: {"leaks": array_or_empty(result.leaks)}
        )


def with_long_lines(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Return each item's ``item_id`` and ``text``, plus a row for each of its lines with at least ``min_words`` words.

    Use this to search line-filtered documents, where a question may remain without its answers. Lines shared by
    different items, such as instructions, are not evidence of contamination and are skipped. For items with
    identical text, the lines are assigned to the smallest id. Null or empty texts add no lines.
    """
    items_df = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "string(text) AS text"
    )
    lines_df = items_df.select(
        "item_id",
        F.xxhash64("text").alias("variant"),
        F.explode(F.split("text", "\n")).alias("line"),
    )
    words = F.regexp_extract_all(F.lower("line"), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)
    grouped_lines = (
        lines_df.withColumn("words", words)
        .filter(F.size("words") >= min_words)
        .groupBy("words")
    )
    distinct_lines_df = grouped_lines.agg(
        *map(
            F.expr,
            (
                "min(item_id) item_id",
                "min(line) text",
                "min(variant) = max(variant) own",
            ),
        )
    )
    return items_df.union(distinct_lines_df.filter("own").select(items_df.columns))


def split_casefolded_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize ``texts`` into case-folded runs of letters, digits and marks."""
    casefolded = pa.array([text.casefold() for text in texts.to_pylist()], pa.string())
    offsets, data = arrays.string_buffers(
        pc.replace_substring_regex(casefolded, r"[^\x00-\x7F\pL\pN\pM]", " ")
    )
    return TokenizedTexts(
        arrays.strings_from_buffers(
            offsets, data.tobytes().translate(_ASCII_NON_ALNUM_TO_SPACES)
        )
    )


def window_size(item_words: int) -> int:
    """Round an item's length down to three significant bits to limit the number of distinct window sizes."""
    dropped_bits = max(item_words.bit_length() - 3, 0)
    return item_words >> dropped_bits << dropped_bits


def window_fingerprints(
    names: np.ndarray, sizes: list[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the SimHash of every window over the hashes in ``names``, as (window size, offset, fingerprints) batches.

    A window's bit counts are the difference of two prefix sums. Several counters are packed into one integer;
    any carry from one counter into the next cancels out in the subtraction.
    """
    counter_dtype = np.min_scalar_type(max(sizes))
    for batch_start in range(0, len(names), _WINDOWS_PER_BATCH):
        batch = names[batch_start : batch_start + _WINDOWS_PER_BATCH + max(sizes) - 1]
        bit_counters = (
            np.unpackbits(batch.view(np.uint8))
            .astype(counter_dtype, copy=False)
            .view(np.uint64)
            .reshape(len(batch), -1)
        )
        prefix_sums = np.zeros((len(batch) + 1, bit_counters.shape[1]), np.uint64)
        np.cumsum(bit_counters, axis=0, out=prefix_sums[1:])
        for size in sizes:
            num_windows = min(len(batch) - size + 1, _WINDOWS_PER_BATCH)
            if num_windows > 0:
                counts = (
                    prefix_sums[size : size + num_windows] - prefix_sums[:num_windows]
                ).view(counter_dtype)
                yield size, batch_start, np.packbits(counts.ravel() > size // 2).view(
                    np.uint64
                )


def phrase_fingerprints(
    names: np.ndarray, sizes: list[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Like ``window_fingerprints``, but with word bigrams as features. A single-word window uses that word's hash.

    With unigrams, frequent words would make all prose fingerprints similar and skew them into a few index buckets.
    """
    names = names.view(np.uint64)
    if 1 in sizes:
        yield from window_fingerprints(names, [1])
    if bigram_counts := [size - 1 for size in sizes if size > 1]:
        for num_bigrams, batch_start, fingerprints in window_fingerprints(
            arrays.mix64(names[:-1]) ^ names[1:], bigram_counts
        ):
            yield num_bigrams + 1, batch_start, fingerprints


class HammingIndex(NamedTuple):
    """Multi-index hash table for finding fingerprints within a Hamming radius.

    Each fingerprint is indexed under every block value near its own, so a query needs only four lookups.
    Buckets are stored contiguously in ``entries``. ``starts`` holds each bucket's offset (-1 if it is empty),
    and ``has_next`` is false for the last entry of each bucket.
    """

    fingerprints: np.ndarray
    radius: int
    starts: np.ndarray
    has_next: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, radius: int) -> HammingIndex:
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        ).astype(np.int32)
        bucket_keys = (
            _block_keys(fingerprints).astype(np.int32)[:, None] ^ flip_masks
        ).ravel()
        order = np.argsort(bucket_keys)
        is_bucket_start = arrays.run_start_mask(bucket_keys[order])
        starts = np.full(_BLOCKS * _BLOCK_VALUES, -1, np.int32)
        starts[bucket_keys[order][is_bucket_start]] = np.flatnonzero(is_bucket_start)
        entries = (order // (_BLOCKS * len(flip_masks))).astype(np.int32)
        return cls(fingerprints, radius, starts, ~np.roll(is_bucket_start, -1), entries)

    def search(self, probes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe indices, fingerprint indices) for all pairs within the radius. Pairs may repeat."""
        starts = self.starts.take(_block_keys(probes))
        bucket_hits = np.flatnonzero(starts >= 0)
        probe_idx = bucket_hits // _BLOCKS
        cursors = starts.take(bucket_hits).astype(np.intp)
        # Scan all buckets in lockstep so that memory use stays at one cursor per lookup.
        while len(cursors):
            entry_idx = self.entries.take(cursors)
            matches = np.flatnonzero(
                np.bitwise_count(
                    probes.take(probe_idx) ^ self.fingerprints.take(entry_idx)
                )
                <= self.radius
            )
            if len(matches):
                yield probe_idx[matches], entry_idx[matches]
            active = np.flatnonzero(self.has_next.take(cursors))
            probe_idx = probe_idx.take(active)
            cursors = cursors.take(active) + 1


def _block_keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return four bucket keys per fingerprint, each encoding a block's position and value."""
    bucket_keys = fingerprints.view(np.uint16).astype(np.intp)
    for block in range(1, _BLOCKS):
        bucket_keys[block::_BLOCKS] += block * _BLOCK_VALUES
    return bucket_keys


class _BenchmarkShard(NamedTuple):
    """An indexed shard of the benchmark.

    ``by_size`` maps each window size to a Hamming index, plus the item index and word offset of each fingerprint.
    """

    ids: pa.Array
    lengths: np.ndarray
    shingle_words: int
    by_size: dict[int, tuple[tuple, np.ndarray, np.ndarray]]
    shingle_keys: np.ndarray
    shingle_shares: np.ndarray
    anchors: np.ndarray
    anchor_items: np.ndarray


def _compute_shingle_weights(
    benchmark: DataFrame, shingle_words: int, workspace: Workspace
) -> DataFrame:
    """Return each item's word hashes, its shingles and their IDF weights across all items."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            words = split_casefolded_words(batch["text"])
            offsets, shingles = build_shingle_sets(words, shingle_words)
            hashed_batch = batch.select(_ITEM_KEY).append_column(
                "words",
                arrays.lists_from_buffers(words.bounds, words.names().view("i8")),
            )
            yield hashed_batch.append_column(
                "shingles", arrays.lists_from_buffers(offsets, shingles.view("i8"))
            )

    texts_df = benchmark.selectExpr(
        "bigint(item_id) item_id", "xxhash64(string(text)) variant", "string(text) text"
    )
    schema = (
        "item_id bigint, variant bigint, words array<bigint>, shingles array<bigint>"
    )
    items_df = workspace.keep(
        texts_df.filter("text IS NOT NULL")
        .distinct()
        .mapInArrow(hash_batches, schema)
        .filter("size(words) > 0")
    )
    exploded_df = items_df.select(
        F.struct(*_ITEM_KEY).alias("item"), F.explode("shingles").alias("shingle")
    )
    weights_df = exploded_df.groupBy("shingle").agg(
        F.log1p(items_df.count() / F.count("*")).alias("weight")
    )
    grouped_weights = exploded_df.join(splittable(weights_df), "shingle").groupBy(
        "item"
    )
    item_weights_df = grouped_weights.agg(
        F.sort_array(F.collect_list(F.struct("shingle", "weight"))).alias("weighted")
    )
    joined_df = items_df.join(item_weights_df, F.struct(*_ITEM_KEY) == F.col("item"))
    return joined_df.selectExpr(
        *_ITEM_KEY,
        "words",
        "weighted.shingle AS shingles",
        "weighted.weight AS weights",
    )


def _index_items(
    items: pa.Table, shingle_words: int, radius: int, min_similarity: float
) -> _BenchmarkShard:
    word_offsets, word_hashes = arrays.list_buffers(items["words"])
    lengths = np.diff(word_offsets)
    sizes = np.array([window_size(length) for length in lengths.tolist()])
    by_size = {}
    for size in np.unique(sizes).tolist():
        # An item that is longer than its window size is indexed under each of its windows.
        item_idx = np.flatnonzero(sizes == size)
        item_hashes = word_hashes[
            arrays.concat_ranges(word_offsets[item_idx], lengths[item_idx])
        ]
        fingerprints = np.concatenate(
            [batch for _, _, batch in phrase_fingerprints(item_hashes, [size])]
        )
        window_counts = lengths[item_idx] - size + 1
        index = HammingIndex.of(
            fingerprints[
                arrays.concat_ranges(
                    arrays.counts_to_offsets(lengths[item_idx])[:-1], window_counts
                )
            ],
            radius,
        )
        by_size[size] = (
            tuple(index),
            np.repeat(item_idx, window_counts),
            arrays.concat_ranges(np.zeros_like(window_counts), window_counts),
        )

    (offsets, shingles), (_, weights) = arrays.list_buffers(
        items["shingles"]
    ), arrays.list_buffers(items["weights"])
    segment_ids = arrays.counts_to_segment_ids(np.diff(offsets))
    keys = shingles.view(np.uint64) ^ arrays.mix64(segment_ids)
    norm_weights = weights / arrays.segment_sums(weights, offsets)[segment_ids]
    order = np.argsort(keys)
    ids = items["item_id"].combine_chunks()
    anchors = _select_anchors(
        shingles.view("u8"), norm_weights, offsets, min_similarity
    )
    return _BenchmarkShard(
        ids, lengths, shingle_words, by_size, keys[order], norm_weights[order], *anchors
    )


def _select_anchors(
    shingles: np.ndarray,
    norm_weights: np.ndarray,
    offsets: np.ndarray,
    min_similarity: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Select enough of each item's highest-weighted shingles that every match must contain one.

    Return the anchor hashes in ascending order, along with their item indices.
    """
    item_idx = arrays.counts_to_segment_ids(np.diff(offsets))
    weight_order = np.lexsort((-norm_weights, item_idx))
    prefix_sums = np.cumsum(norm_weights[weight_order]) - norm_weights[weight_order]
    anchor_idx = weight_order[
        prefix_sums - prefix_sums[offsets[item_idx]] <= 1 - min_similarity + _EPSILON
    ]
    anchor_idx = anchor_idx[np.argsort(shingles[anchor_idx])]
    return shingles[anchor_idx], item_idx[anchor_idx]


def _make_scanner(
    shard_bc: Broadcast, min_similarity: float
) -> Callable[[Iterator], Iterator[pa.RecordBatch]]:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _BenchmarkShard(*shard_bc.value)
        for batch in arrays.split_batches(batches):
            words = split_casefolded_words(batch["text"])
            for (rows, item_idx, starts, ends), similarity in _score_windows(
                shard, words, min_similarity
            ):
                hits = {
                    col_name: batch[col_name].take(rows) for col_name in DOC_KEY
                } | {"item_id": shard.ids.take(item_idx)}
                hits |= {
                    "start": starts - words.bounds[rows],
                    "end": ends - words.bounds[rows],
                    "similarity": similarity,
                }
                yield pa.record_batch(hits).filter(similarity >= min_similarity)

    return scan_batches


def _score_windows(
    shard: _BenchmarkShard, words: TokenizedTexts, min_similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (row, item, start, end) windows and their similarities, including every leak's best window."""
    word_hashes = words.names()
    hasher = NgramHasher(word_hashes)
    full_matches = [np.empty((2, 0), np.int64)]
    for windows in _find_candidate_windows(shard, word_hashes, words.bounds):
        similarity = _compute_similarities(shard, hasher, *windows[1:])
        full_matches.append(windows[:2, similarity == 1])
        yield windows, similarity
    for spans in _find_anchored_spans(
        shard, hasher, words.bounds, np.concatenate(full_matches, axis=1)
    ):
        # A span's similarity is an upper bound for every window inside it.
        for span in spans.T[
            _compute_similarities(shard, hasher, *spans[1:]) >= min_similarity
        ]:
            window = _find_best_window(shard, hasher, *span.tolist())
            yield window, _compute_similarities(shard, hasher, *window[1:])


def _find_anchored_spans(
    shard: _BenchmarkShard,
    hasher: NgramHasher,
    doc_offsets: np.ndarray,
    full_matches: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield batches of (row, item, start, end) spans covering every window that contains an anchor.

    The (row, item) pairs in ``full_matches`` are skipped.
    """
    shingle_words = shard.shingle_words
    num_items = len(shard.lengths)
    shingle_starts = np.arange(len(hasher) - shingle_words + 1)
    shingles = hasher.name(shingle_starts, shingle_starts + shingle_words)
    shingle_starts = shingle_starts[
        pc.is_in(shingles, pa.array(shard.anchors)).to_numpy(zero_copy_only=False)
    ]
    lower_bounds, upper_bounds = (
        np.searchsorted(shard.anchors, shingles[shingle_starts], side)
        for side in ("left", "right")
    )
    counts = upper_bounds - lower_bounds
    for batch_slice in arrays.slices(counts, _COMPARISONS_PER_BATCH):
        positions = np.repeat(shingle_starts[batch_slice], counts[batch_slice])
        item_idx = shard.anchor_items[
            arrays.concat_ranges(lower_bounds[batch_slice], counts[batch_slice])
        ]
        rows = np.searchsorted(doc_offsets, positions, side="right") - 1
        has_full_match = np.isin(
            rows * num_items + item_idx, full_matches[0] * num_items + full_matches[1]
        )
        anchor_hits = np.array([positions, item_idx, rows])[
            :, (positions + shingle_words <= doc_offsets[rows + 1]) & ~has_full_match
        ]
        positions, item_idx, rows = anchor_hits[:, np.lexsort(anchor_hits)]
        starts = np.maximum(
            positions + shingle_words - shard.lengths[item_idx], doc_offsets[rows]
        )
        ends = np.minimum(positions + shard.lengths[item_idx], doc_offsets[rows + 1])
        run_starts, run_lengths = arrays.run_bounds(
            arrays.run_start_mask(rows, item_idx) | (starts > np.roll(ends, 1))
        )
        yield from _batch_candidates(
            [
                np.array(
                    [
                        rows[run_starts],
                        item_idx[run_starts],
                        starts[run_starts],
                        ends[run_starts + run_lengths - 1],
                    ]
                )
            ]
        )


def _find_best_window(
    shard: _BenchmarkShard,
    hasher: NgramHasher,
    row: int,
    item_idx: int,
    start: int,
    end: int,
) -> np.ndarray:
    """Return the highest-scoring window of the item's length within a span of one text, taking the earliest on ties."""
    shingle_words = shard.shingle_words
    size = min(shard.lengths[item_idx], end - start)
    positions, num_windows = (
        np.arange(end - start - shingle_words + 1),
        end - start - size + 1,
    )
    keys = hasher.name(
        start + positions, start + positions + shingle_words
    ) ^ arrays.mix64(np.array([item_idx]))
    key_idx = np.searchsorted(shard.shingle_keys, keys) % len(shard.shingle_keys)
    matches = np.array([positions, key_idx])[:, shard.shingle_keys[key_idx] == keys]
    positions, key_idx = matches[:, np.lexsort(matches)]
    # To avoid double counting, a shingle only counts in windows that exclude its previous occurrence.
    first_windows = np.maximum(
        positions + shingle_words - size,
        np.where(arrays.run_start_mask(key_idx), 0, np.roll(positions, 1) + 1),
    )
    weight_added, weight_removed = (
        np.bincount(boundary, shard.shingle_shares[key_idx], num_windows)[:num_windows]
        for boundary in (first_windows, positions + 1)
    )
    best_start = start + np.cumsum(weight_added - weight_removed).round(9).argmax()
    return np.array([[row], [item_idx], [best_start], [best_start + size]])


def _find_candidate_windows(
    shard: _BenchmarkShard, names: np.ndarray, doc_offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of (row, item, start, end) candidates by aligning the full item to each SimHash match."""
    buffer, buffered_words = [], 0
    for size, batch_start, probes in phrase_fingerprints(names, list(shard.by_size)):
        index, entry_items, entry_offsets = shard.by_size[size]
        for probe_idx, entry_idx in HammingIndex(*index).search(probes):
            rows = (
                np.searchsorted(doc_offsets, batch_start + probe_idx, side="right") - 1
            )
            item_idx = entry_items[entry_idx]
            starts = batch_start + probe_idx - entry_offsets[entry_idx]
            ends = np.minimum(starts + shard.lengths[item_idx], doc_offsets[rows + 1])
            is_within_doc = batch_start + probe_idx + size <= doc_offsets[rows + 1]
            buffer.append(
                np.array([rows, item_idx, np.maximum(starts, doc_offsets[rows]), ends])[
                    :, is_within_doc
                ]
            )
            buffered_words += size * len(probe_idx)
            if buffered_words >= _COMPARISONS_PER_BATCH:
                yield from _batch_candidates(buffer)
                buffer, buffered_words = [], 0
    if buffer:
        yield from _batch_candidates(buffer)


def _batch_candidates(candidates: list[np.ndarray]) -> Iterator[np.ndarray]:
    merged = np.concatenate(candidates, axis=1)
    merged = merged[:, np.lexsort(merged)]
    _, _, starts, ends = distinct = merged[:, arrays.run_start_mask(*merged)]
    return (
        distinct[:, batch_slice]
        for batch_slice in arrays.slices(ends - starts, _COMPARISONS_PER_BATCH)
    )


def _compute_similarities(
    shard: _BenchmarkShard,
    hasher: NgramHasher,
    item_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return the fraction of each item's shingle weight contained in the word span from ``starts`` to ``ends``."""
    shingle_sizes = np.minimum(shard.lengths[item_idx], shard.shingle_words)
    counts = np.maximum(ends - starts - shingle_sizes + 1, 0)
    span_idx = arrays.counts_to_segment_ids(counts)
    positions = arrays.concat_ranges(starts, counts)
    keys = (
        hasher.name(positions, positions + shingle_sizes[span_idx])
        ^ arrays.mix64(item_idx)[span_idx]
    )
    num_keys = len(shard.shingle_keys)
    key_idx = np.searchsorted(shard.shingle_keys, keys) % num_keys
    span_idx, key_idx = np.divmod(
        np.unique((span_idx * num_keys + key_idx)[shard.shingle_keys[key_idx] == keys]),
        num_keys,
    )
    return (
        np.bincount(span_idx, shard.shingle_shares[key_idx], len(item_idx))
        .astype(np.float64)
        .round(9)
    )
