"""Remove substrings that already appear in an earlier document, using recompression.

Recompression (Jeż, 2015) alternates between two steps. One replaces each run of equal symbols with a new symbol.
The other splits the alphabet into left and right symbols, and replaces each left-right pair. A symbol is
identified by a hash of the words it spans, so all tasks assign the same ids without a shuffle per round.

Equal substrings compress identically, except at their boundaries, where a symbol may merge with one outside.
Trimming those symbols in each round leaves a window's *core*, which depends only on the window's own words.
The leading symbols of the highest-level core that is still long enough are the window's *anchor*. Equal windows
have equal anchors, and adjacent windows often share one.

1. Shuffle the anchors. Those shared by two documents identify candidate duplicates.
2. Shuffle the candidate windows, keyed by their full hashes, to verify the duplicates.

Two different windows are treated as equal only if their 64-bit hashes collide within the same anchor bucket.
"""

from __future__ import annotations

from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm import arrays
from feedworks.llm.corpus import Corpus, Workspace, unique_column_name
from feedworks.llm.postings import (
    Postings,
    find_repeated_positions,
    find_shared_positions,
)
from feedworks.llm.words import NgramHasher, TokenizedTexts

_REMOVAL_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"


def remove_duplicate_substrings(
    docs_df: DataFrame, window_words: int = 13
) -> DataFrame:
    """Remove every window of ``window_words`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against the
    original input. Removed words and their trailing whitespace are deleted from ``text``. Adds ``n_words``,
    ``n_removed`` and ``removed``, which holds the removed word ranges as zero-based, half-open intervals.

    A null text stays null and has no words. Texts shorter than a window are unchanged, as are substrings that
    repeat only within one text or under one id. Other edge cases follow the package-level rules.
    """
    if window_words < 1:
        raise ValueError("A window has at least one word.")
    corpus = Corpus(docs_df)
    text_bytes = corpus.text_bytes()
    result_col = unique_column_name(docs_df, "cut")

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_windows_udf(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        chunks = arrays.text_slices(texts)
        return pa.concat_arrays(
            [
                _remove_windows(texts[rows], starts[rows], ends[rows], window_words)
                for rows in chunks
            ]
        )

    def build_columns(duplicates: Column) -> dict[str, Column]:
        return {
            result_col: remove_windows_udf(
                F.col("text").cast("string"), duplicates.starts, duplicates.ends
            )
        }

    with Workspace(corpus.spark) as workspace:
        candidate_positions = find_shared_positions(
            corpus.texts,
            partial(_anchor_postings, window_words=window_words),
            text_bytes,
        )
        candidate_texts = corpus.texts_of(candidate_positions, workspace)
        duplicate_positions = find_repeated_positions(
            candidate_texts,
            partial(_window_postings, window_words=window_words),
            text_bytes,
        )
        annotated_df = corpus.annotate(duplicate_positions, build_columns)
    output_cols = ("text", "n_words", "n_removed", "removed")
    return annotated_df.withColumns(
        {name: F.col(result_col)[name] for name in output_cols}
    ).drop(result_col)


def anchors(
    hasher: NgramHasher, window_starts: np.ndarray, window_words: int
) -> np.ndarray:
    """Return the anchor hash of each window, given the index of the window's first word."""
    anchor_words = max(2 * window_words // 5, 1)
    anchor_starts = window_starts.copy()
    anchor_ends = window_starts + anchor_words
    # Symbol i spans words [boundaries[i], boundaries[i + 1]). A core spans symbols [start, end).
    boundaries = np.arange(len(hasher) + 1)
    active = np.arange(len(window_starts))
    start = window_starts
    end = window_starts + window_words
    for round_index in count():
        if not len(active):
            break
        symbols = hasher.name(boundaries[:-1], boundaries[1:])
        if round_index % 2 == 0:
            keep_mask = np.append(arrays.run_start_mask(symbols), True)
            parent = np.cumsum(keep_mask) - 1
            start, end = parent[start] + 1, parent[end - 1]
        else:
            is_right = (symbols >> (round_index // 2 % 64) & 1).astype(bool)
            keep_mask = np.concatenate([[True], is_right[:-1] | ~is_right[1:], [True]])
            parent = np.cumsum(keep_mask) - 1
            start = parent[start + is_right[start]]
            end = parent[end - ~is_right[end - 1]]
        boundaries = boundaries.compress(keep_mask)
        long_enough = np.flatnonzero(
            boundaries[end] - boundaries[start] >= anchor_words
        )
        active = active[long_enough]
        start = start[long_enough]
        end = end[long_enough]
        symbol_end_by_word = np.repeat(boundaries[1:], np.diff(boundaries))
        anchor_starts[active] = core_starts = boundaries[start]
        anchor_ends[active] = symbol_end_by_word[core_starts + anchor_words - 1]
    return hasher.name(anchor_starts, anchor_ends)


def _anchor_postings(batch: pa.RecordBatch, window_words: int) -> Postings:
    """Build one posting per run of windows with the same anchor. Truncating the key can only add candidates."""
    words = TokenizedTexts(batch["text"])
    window_counts = np.maximum(words.counts - window_words + 1, 0)
    rows = arrays.counts_to_segment_ids(window_counts)
    window_starts = arrays.concat_ranges(words.bounds[:-1], window_counts)
    hashes = anchors(NgramHasher(words.names()), window_starts, window_words)
    run_starts, run_lengths = arrays.run_bounds(arrays.run_start_mask(rows, hashes))
    rows = rows[run_starts]
    hashes = hashes[run_starts]
    return Postings(
        rows,
        window_starts[run_starts] - words.bounds[rows],
        run_lengths,
        key=hashes & 0xFFFFFFFF,
        route=hashes,
    )


def _window_postings(batch: pa.RecordBatch, window_words: int) -> Postings:
    """Build one posting per window in the candidate runs, bucketed by anchor hash."""
    words = TokenizedTexts(batch["text"])
    (offsets, starts), (_, ends) = arrays.list_buffers(
        batch["starts"]
    ), arrays.list_buffers(batch["ends"])
    rows = arrays.counts_to_segment_ids(np.diff(offsets))
    window_counts = ends - starts
    word_counts = window_counts + window_words - 1
    hasher = NgramHasher(
        words.names()[arrays.concat_ranges(words.bounds[rows] + starts, word_counts)]
    )
    window_starts = arrays.concat_ranges(
        arrays.counts_to_offsets(word_counts)[:-1], window_counts
    )
    window_hashes = hasher.name(window_starts, window_starts + window_words)
    anchor_hashes = anchors(hasher, window_starts, window_words)
    return Postings(
        np.repeat(rows, window_counts),
        arrays.concat_ranges(starts, window_counts),
        1,
        key=window_hashes,
        route=anchor_hashes,
    )


def _remove_windows(
    texts: pa.Array, starts: pa.Array, ends: pa.Array, window_words: int
) -> pa.StructArray:
    """Remove the words covered by windows that start in the given ranges."""
    words = TokenizedTexts(texts.fill_null(""))
    (offsets, span_starts), (_, ends) = arrays.list_buffers(
        starts
    ), arrays.list_buffers(ends)
    rows = arrays.counts_to_segment_ids(np.diff(offsets))
    span_starts = span_starts.astype(np.int64)
    ends = ends + np.int64(window_words - 1)
    run_starts, run_lengths = arrays.run_bounds(
        arrays.run_start_mask(rows) | (span_starts > np.roll(ends, 1))
    )
    rows = rows[run_starts]
    span_starts = span_starts[run_starts]
    ends = ends[run_starts + run_lengths - 1]
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))

    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.bounds[rows] + span_starts]
    byte_ends = np.minimum(
        word_starts[words.bounds[rows] + ends], words.offsets[rows + 1]
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    deduplicated_texts = arrays.strings_from_buffers(
        words.offsets - arrays.counts_to_offsets(byte_ends - byte_starts)[offsets],
        words.data[keep_mask],
    )
    fields = {
        "text": pc.if_else(texts.is_valid(), deduplicated_texts, None),
        "n_words": words.counts,
        "n_removed": arrays.segment_sums(ends - span_starts, offsets),
        "removed": arrays.lists_from_buffers(
            offsets, pa.StructArray.from_arrays([span_starts, ends], ["start", "end"])
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
