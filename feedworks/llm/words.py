"""Tokenize batches of texts and compute 64-bit hashes of word n-grams.

Hashes depend only on content, so they are consistent across tasks without a shared dictionary.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedworks.llm.arrays import (
    mix64,
    counts_to_offsets,
    segment_sums,
    concat_ranges,
    string_buffers,
    strings_from_buffers,
)

# The polynomial hash base is odd so that it has an inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_LOW_BYTES = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return True for all bytes except ASCII whitespace (space, and tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def is_term_byte(data: np.ndarray) -> np.ndarray:
    """Return True for ASCII letters, ASCII digits and all non-ASCII bytes."""
    return (data >= 0x80) | ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``offsets[t]`` and has ``counts[t]``
    words, starting at word ``bounds[t]``. A word is a run of bytes that satisfy ``is_token_byte``.
    """

    def __init__(
        self,
        texts: pa.Array,
        is_token_byte: Callable[[np.ndarray], np.ndarray] = is_word_byte,
    ) -> None:
        self.offsets, self.data = string_buffers(texts)
        token_mask = np.concatenate([[False], is_token_byte(self.data), [False]])
        in_token = token_mask[1:]
        prev_in_token = token_mask[:-1]
        is_boundary = in_token != prev_in_token
        is_boundary[self.offsets] = True
        self.starts = np.flatnonzero(is_boundary & in_token)
        self.ends = np.flatnonzero(is_boundary & prev_in_token)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)

    def names(self) -> np.ndarray:
        """Hash every word, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

        def hash_chunks(chunk_starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining = ends - chunk_starts
            return mix64(
                mix64(uint64_view[chunk_starts] & _LOW_BYTES[np.minimum(remaining, 8)])
                + remaining.view(np.uint64)
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_words]
        ends = self.ends[long_words]
        extra_chunks = (ends - starts - 1) // 8
        chunk_starts = np.repeat(starts, extra_chunks) + 8 * concat_ranges(
            np.ones_like(extra_chunks), extra_chunks
        )
        hashes[long_words] += segment_sums(
            hash_chunks(chunk_starts, np.repeat(ends, extra_chunks)),
            counts_to_offsets(extra_chunks),
        )
        return hashes


def encode_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode terms. Return the vocabulary, the term id of each occurrence, and the term count per text.

    A term is a run of bytes that satisfy ``is_term_byte``, with ASCII letters lowercased.
    """
    terms = TokenizedTexts(pc.ascii_lower(texts), is_term_byte)
    term_strings = strings_from_buffers(
        counts_to_offsets(terms.ends - terms.starts),
        terms.data[is_term_byte(terms.data)],
    )
    encoded = term_strings.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), terms.counts


class NgramHasher:
    """Hashes any n-gram in constant time, using polynomial prefix sums of the word hashes in ``names``."""

    def __init__(self, names: np.ndarray) -> None:
        self._sums = np.zeros(len(names) + 1, np.uint64)
        np.cumsum(
            names * np.full(len(names), _HASH_BASE, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._shifts = np.full(len(names) + 1, _BASE_INVERSE, np.uint64).cumprod()

    def __len__(self) -> int:
        return len(self._sums) - 1

    def name(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each word range from ``starts`` (inclusive) to ``ends`` (exclusive)."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


def build_shingle_sets(
    words: TokenizedTexts, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the list offsets and each text's distinct shingle hashes, sorted in ascending order.

    A text shorter than ``shingle_words`` yields a single shingle of all its words. A text without words yields none.
    """
    widths = np.clip(words.counts, 1, shingle_words)
    counts = words.counts - widths + 1
    starts = concat_ranges(words.bounds[:-1], counts)
    offsets = counts_to_offsets(counts)
    shingles = NgramHasher(words.names()).name(
        starts, starts + np.repeat(widths, counts)
    )
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return np.searchsorted(unique_indices, offsets), shingles[unique_indices]
