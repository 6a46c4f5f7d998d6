"""Index a block of documents with bit-sliced Bloom signatures and exact term frequencies.

Each document has a Bloom filter of its terms. The filters are stored transposed: a *slice* holds one bit
position of all documents, so the AND of a few slices is a bitmap of the documents that may contain a term. As in
BitFunnel (Goodwin et al., 2017), documents of similar size share a filter width. As in weight-partitioned
signature files (Lee and Ren, 1996), a term is inserted once for each frequency level that it reaches,
so the filters also bound its frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedworks.llm import arrays
from feedworks.llm.words import TokenizedTexts, encode_terms

BLOCK_SCHEMA = """
    doc_orders array<bigint>, lengths array<bigint>, widths array<bigint>, slices array<binary>, vocabulary string,
    holders binary, postings binary"""
# Minimum term frequency for insertion at each level.
LEVELS = (1, 2, 4, 8)

_NUM_PROBES = 4
_MIN_BITS_PER_ENTRY = 10
_MIN_WIDTH = 1024
_DOC_FREQUENCY_DTYPE = np.dtype("<i4")
_POSTING_DTYPE = np.dtype([("gap", "<i8"), ("uses", "<i4")])


def compute_probe_positions(terms: pa.Array) -> np.ndarray:
    """Return the bit positions of ``terms`` in a maximum-width filter, indexed by (level, probe, term)."""
    seeds = arrays.mix64(np.arange(1, len(LEVELS) * _NUM_PROBES + 1)).reshape(
        len(LEVELS), _NUM_PROBES, 1
    )
    return (arrays.mix64(TokenizedTexts(terms).names() ^ seeds) >> 32).astype(np.uint32)


def build_block(doc_orders: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Index the given documents as a single row of ``BLOCK_SCHEMA``."""
    vocabulary, token_ids, lengths = encode_terms(texts)
    keys, term_freqs = np.unique(
        arrays.counts_to_segment_ids(lengths) * len(vocabulary) + token_ids,
        return_counts=True,
    )
    doc_indices, term_ids = np.divmod(keys, max(len(vocabulary), 1))
    entry_counts = np.bincount(
        doc_indices, np.searchsorted(LEVELS, term_freqs, "right"), len(texts)
    )
    widths = 4 ** np.ceil(
        np.log2(np.maximum(entry_counts * _MIN_BITS_PER_ENTRY, _MIN_WIDTH)) / 2
    ).astype(np.int64)

    probes = compute_probe_positions(vocabulary)
    slices = []
    for width in np.unique(widths).tolist():
        has_width = widths == width
        doc_columns = np.cumsum(has_width) - 1
        posting_indices = np.flatnonzero(has_width[doc_indices])
        bits = np.zeros((width, has_width.sum()), bool)
        for level, min_freq in enumerate(LEVELS):
            posting_indices = posting_indices[term_freqs[posting_indices] >= min_freq]
            bits[
                probes[level][:, term_ids[posting_indices]] & (width - 1),
                doc_columns[doc_indices[posting_indices]],
            ] = True
        slices.append(np.packbits(bits, axis=1).tobytes())

    return pa.record_batch(
        {
            "doc_orders": [doc_orders.to_numpy()],
            "lengths": [lengths],
            "widths": [widths],
            "slices": [slices],
            "vocabulary": pc.binary_join(
                arrays.lists_from_buffers(np.array([0, len(vocabulary)]), vocabulary),
                " ",
            ),
            "holders": [
                arrays.pack(np.bincount(term_ids).astype(_DOC_FREQUENCY_DTYPE))
            ],
            "postings": [
                arrays.pack(
                    np.rec.fromarrays(
                        [np.diff(keys, prepend=0), term_freqs], dtype=_POSTING_DTYPE
                    )
                )
            ],
        }
    )


class Block:
    """A view of a stored block for searching distinct query ``terms``, which are identified by their array index.

    ``row`` only needs the columns used by the methods being called.
    """

    def __init__(self, row: pa.RecordBatch, terms: pa.Array) -> None:
        self._row = row
        vocabulary = pc.split_pattern(row["vocabulary"], " ").flatten()
        self._vocabulary_size = len(vocabulary)
        self._numbers = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()

    def per_document(self, column_name: str) -> np.ndarray:
        """Return a per-document array: ``doc_orders``, ``lengths`` or ``widths``."""
        return self._row[column_name].flatten().to_numpy()

    def holders(self) -> np.ndarray:
        """Return the document frequency of each query term in this block."""
        return np.append(
            arrays.unpack(self._row["holders"][0].as_py(), _DOC_FREQUENCY_DTYPE), 0
        )[self._numbers]

    def bitmaps(self, probes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each filter width, yield its document indices and a bitmap of possible matches per term and level.

        The bits are packed and indexed by (level, document byte, term). There are no false negatives.
        """
        widths = self.per_document("widths")
        for width, packed_slices in zip(
            np.unique(widths).tolist(), self._row["slices"].flatten(), strict=True
        ):
            slices = np.frombuffer(packed_slices.as_buffer(), np.uint8).reshape(
                width, -1
            )
            candidates = np.bitwise_and.reduce(
                slices.take(probes & (width - 1), axis=0), axis=1
            )
            for level in range(1, len(LEVELS)):
                candidates[level] &= candidates[level - 1]
            yield np.flatnonzero(widths == width), np.ascontiguousarray(
                candidates.transpose(0, 2, 1)
            )

    def uses(self, doc_indices: np.ndarray, term_indices: np.ndarray) -> np.ndarray:
        """Return the exact term frequency for each (document, query term) pair in the two parallel arrays."""
        keys, term_freqs = self._postings
        term_ids = self._numbers[term_indices]
        lookup_keys = doc_indices * self._vocabulary_size + term_ids
        positions = np.searchsorted(keys, lookup_keys)
        return np.where(
            (term_ids >= 0) & (keys[positions] == lookup_keys), term_freqs[positions], 0
        )

    @cached_property
    def _postings(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted (document, term) keys and their term frequencies, terminated by a maximum-value sentinel key."""
        postings = arrays.unpack(self._row["postings"][0].as_py(), _POSTING_DTYPE)
        return np.append(np.cumsum(postings["gap"]), np.iinfo(np.int64).max), np.append(
            postings["uses"], np.int64(0)
        )
