"""Evaluate document quality using count-based heuristics and divergence from per-language distributions.

A language's *reference* consists of its character class distribution and its common word distribution, fitted
on the labelled corpus. Each document is compared with every reference by Jensen-Shannon distance, and must be
close to at least one. Evaluation requires no shuffle.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.frames import column_names
from feedworks.llm import arrays
from feedworks.llm.corpus import Workspace, limit_arrow_batches, unique_column_name
from feedworks.llm.words import NgramHasher, TokenizedTexts, is_word_byte, encode_terms

SYMBOLS = "#*$%&|<>"
# Character classes and their Unicode general categories. All other characters fall into one extra class.
CHARACTER_CLASSES = {
    "lower case": ("Ll",),
    "upper case": ("Lu", "Lt"),
    "caseless letter or mark": ("Lo", "Lm", "Mn", "Mc", "Me"),
    "number": ("Nd", "Nl", "No"),
    "white space": ("Zs", "Zl", "Zp"),
    "punctuation": ("Pc", "Pd", "Ps", "Pe", "Pi", "Pf", "Po"),
    "symbol": ("Sm", "Sc", "Sk", "So"),
}

_CATEGORY_TO_CLASS = {
    category: class_id
    for class_id, categories in enumerate(CHARACTER_CLASSES.values())
    for category in categories
}
_CLASSES = len(CHARACTER_CLASSES) + 1
# Sentinel term for a language's total term count. It cannot collide because real terms are never empty.
_ALL_TERMS = ""
# Texts exceeding this fraction of the rows count once in the references. The threshold bounds how many there are.
_FREQUENT_DUPLICATE_SHARE = 1e-5
_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    nearest_lang string, char_distance double, word_distance double, diverges boolean"""


@dataclass(frozen=True)
class Rules:
    """Quality thresholds that a document must satisfy.

    Distances use base-2 logarithms, so they range from 0 to 1. Histograms with fewer than ``min_chars`` characters
    or ``min_terms`` terms are too noisy and are skipped. Larger ones are still subject to sampling noise, so the
    squared threshold is raised by ``chance_allowance`` times the expected divergence for the sample size.
    """

    min_words: int = 10
    window_words: int = 5
    max_repeat_percent: int = 20
    max_char_distance: float = 0.16
    max_word_distance: float = 0.25
    min_chars: int = 200
    min_terms: int = 30
    chance_allowance: float = 1.5


class Histograms(NamedTuple):
    """Sparse histograms: row ``rows[i]`` has ``counts[i]`` in bin ``bins[i]``. Row ``totals`` include unlisted bins."""

    rows: np.ndarray
    bins: np.ndarray
    counts: np.ndarray
    totals: np.ndarray


class References(NamedTuple):
    """Reference histograms of character classes and common ``vocabulary`` terms, with one row per language."""

    languages: list[str]
    characters: Histograms
    vocabulary: pa.Array
    terms: Histograms


def fit_references(
    labelled_docs: DataFrame, *, common_share: float = 0.002, min_terms: int = 2000
) -> References:
    """Fit per-language references from the ``text`` and ``lang`` of all rows; no other column is read.

    A term is common in a language if its relative frequency is at least ``common_share``, which bounds the
    vocabulary size. Terms are lower-cased words without ASCII punctuation. Languages with fewer than ``min_terms``
    terms get no reference. Rows with a null text or language are dropped, and heavily duplicated texts count once.
    """
    spark = labelled_docs.sparkSession
    limit_arrow_batches(spark)
    rows = labelled_docs.selectExpr(
        "string(lang) AS lang", "make_valid_utf8(string(text)) AS text"
    ).dropna()
    with Workspace(spark) as workspace:
        rows = _deduplicate_frequent_texts(rows, workspace)
        candidates = _find_candidate_terms(rows, common_share, min_terms).toArrow()
        languages, vocabulary = (
            pc.unique(candidates[name]).sort() for name in ("lang", "term")
        )
        broadcast_lookups = spark.sparkContext.broadcast((languages, vocabulary))

        def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            languages, vocabulary = broadcast_lookups.value
            for batch in arrays.split_batches(batches):
                labels = pc.index_in(batch["lang"], languages)
                texts = batch["text"].filter(labels.is_valid())
                labels = labels.drop_null().to_numpy().astype(np.int64)
                for kind, histograms in enumerate(
                    (
                        _build_character_histograms(texts),
                        _build_term_histograms(texts, vocabulary),
                    )
                ):
                    rows = np.append(labels[histograms.rows], labels)
                    bins = np.append(histograms.bins, np.full(len(labels), -1))
                    counts = np.append(*histograms[2:])
                    yield pa.record_batch(
                        {
                            "kind": np.full(len(rows), kind),
                            "row": rows,
                            "bin": bins,
                            "count": counts,
                        }
                    )

        counts = rows.mapInArrow(
            count_bins, "kind bigint, row bigint, bin bigint, count bigint"
        )
        aggregated = counts.groupBy("kind", "bin", "row").sum("count").toArrow()
    kinds, bins, rows, counts = (
        column.to_numpy() for column in aggregated.sort_by("row").sort_by("bin").columns
    )

    def extract_histograms(kind: int, min_share: float) -> Histograms:
        totals = counts[(kinds == kind) & (bins < 0)]
        is_listed = (kinds == kind) & (bins >= 0) & (counts >= min_share * totals[rows])
        return Histograms(rows[is_listed], bins[is_listed], counts[is_listed], totals)

    return References(
        languages.to_pylist(),
        extract_histograms(0, 0),
        vocabulary,
        extract_histograms(1, common_share),
    )


def evaluate_quality(
    docs: DataFrame, references: References, rules: Rules = Rules()
) -> DataFrame:
    """Add quality metrics computed over each document's full ``text``, and a ``kept`` flag.

    Words are split on ASCII whitespace. Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (occurrences of ``SYMBOLS``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by n-grams that occur more than once in the text). ``base_failed`` is true
    if the document has too few words or too many repeated words.

    ``nearest_lang`` is the closest reference relative to its thresholds, with ties broken by name. ``char_distance``
    and ``word_distance`` are the distances to it, and ``diverges`` is true if either exceeds its threshold.
    A distance is null if the text is too short or there is no reference; if both are null, so is the language.
    A document is kept unless it fails the base rules or diverges. Null text is treated as empty, and so fails.
    Other edge cases follow the package-level rules.
    """
    limit_arrow_batches(docs.sparkSession)
    languages, characters, vocabulary, terms = references
    broadcast_references = docs.sparkSession.sparkContext.broadcast(
        (languages, tuple(characters), vocabulary, tuple(terms))
    )
    metric_names = column_names(_METRICS_SCHEMA)

    @F.arrow_udf(_METRICS_SCHEMA)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        languages, characters, vocabulary, terms = broadcast_references.value
        local_references = References(
            languages, Histograms(*characters), vocabulary, Histograms(*terms)
        )
        chunks = (texts[row_slice] for row_slice in arrays.text_slices(texts))
        chunk_metrics = (
            [
                *_compute_base_counts(chunk, rules.window_words),
                *_compute_divergence(chunk, local_references, rules),
            ]
            for chunk in chunks
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(columns, metric_names)
                for columns in chunk_metrics
            ]
        )

    metrics_col = unique_column_name(docs, "measures")
    with_metrics = docs.withColumn(
        metrics_col,
        compute_metrics(F.expr("make_valid_utf8(coalesce(string(text), ''))")),
    )
    has_failed = F.expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    flattened = with_metrics.withColumns(
        {field: F.col(metrics_col)[field] for field in metric_names}
    ).drop(metrics_col)
    return flattened.withColumns(
        {"base_failed": has_failed, "kept": ~has_failed & ~F.col("diverges")}
    )


def jensen_shannon(samples: Histograms, references: Histograms) -> np.ndarray:
    """Compute the Jensen-Shannon divergence in bits between each sample and each reference.

    Reference entries must be sorted by bin. Everything a reference does not list is pooled into one extra bin.
    A bin present on only one side contributes half its probability, so the cost scales with the shared bins.
    """

    def compute_overlap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        """Return how much a shared bin with probabilities ``p`` and ``q`` reduces the divergence."""
        p = np.maximum(p, 1e-300)
        q = np.maximum(q, 1e-300)
        return (p * np.log2((p + q) / p) + q * np.log2((p + q) / q)) / 2

    shape = len(samples.totals), len(references.totals)
    starts, ends = (
        np.searchsorted(references.bins, samples.bins, side)
        for side in ("left", "right")
    )
    sample_indices = arrays.counts_to_segment_ids(ends - starts)
    reference_indices = arrays.concat_ranges(starts, ends - starts)
    sample_probs, reference_probs = (
        hist.counts / hist.totals[hist.rows] for hist in (samples, references)
    )

    def sum_by_pair(values: np.ndarray) -> np.ndarray:
        flat_indices = (
            samples.rows[sample_indices] * shape[1] + references.rows[reference_indices]
        )
        return np.bincount(flat_indices, values, math.prod(shape)).reshape(shape)

    unlisted_overlap = compute_overlap(
        1 - sum_by_pair(sample_probs[sample_indices]),
        1 - np.bincount(references.rows, reference_probs, shape[1]),
    )
    return np.clip(
        1
        - sum_by_pair(
            compute_overlap(
                sample_probs[sample_indices], reference_probs[reference_indices]
            )
        )
        - unlisted_overlap,
        0,
        1,
    )


def _deduplicate_frequent_texts(docs: DataFrame, workspace: Workspace) -> DataFrame:
    digest = F.xxhash64("lang", "text")
    digest_counts = docs.groupBy(digest.alias("digest")).count()
    total_rows = digest_counts.agg(F.sum("count")).scalar()
    frequent_digests = F.broadcast(
        workspace.keep(
            digest_counts.where(
                F.col("count")
                > F.greatest(total_rows * _FREQUENT_DUPLICATE_SHARE, F.lit(1))
            )
        )
    )
    deduplicated = workspace.keep(
        docs.join(frequent_digests, digest == F.col("digest"), "left_semi").distinct()
    )
    return docs.join(frequent_digests, digest == F.col("digest"), "left_anti").union(
        deduplicated
    )


def _find_candidate_terms(
    docs: DataFrame, common_share: float, min_terms: int
) -> DataFrame:
    """Find a superset of the common terms (heavy hitters) of each language with at least ``min_terms`` terms.

    There are at most 2 / ``common_share`` candidates per language. Each batch emits only a term's count in excess
    of half that share, so rare terms are never shuffled. Summed over all batches, a common term's excess is at
    least the other half.
    """

    def compute_excess_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            (vocabulary, term_ids, lengths), labels = (
                encode_terms(batch["text"]),
                batch["lang"].dictionary_encode(),
            )
            histograms = _build_histograms(
                np.repeat(labels.indices.to_numpy(), lengths),
                term_ids,
                len(labels.dictionary),
            )
            excess = (
                histograms.counts
                - (histograms.totals * common_share / 2).astype(np.int64)[
                    histograms.rows
                ]
            )
            rows, bins, excess = (
                values[excess > 0]
                for values in (histograms.rows, histograms.bins, excess)
            )
            yield pa.record_batch(
                {
                    "lang": labels.dictionary.take(rows),
                    "term": vocabulary.take(bins),
                    "uses": excess,
                }
            )
            sentinel_terms = [_ALL_TERMS] * len(labels.dictionary)
            yield pa.record_batch(
                {
                    "lang": labels.dictionary,
                    "term": sentinel_terms,
                    "uses": histograms.totals,
                }
            )

    partial_counts = docs.mapInArrow(
        compute_excess_counts, "lang string, term string, uses bigint"
    )
    term_counts = Workspace(docs.sparkSession).keep(
        partial_counts.groupBy("lang", "term").agg(F.sum("uses").alias("uses"))
    )
    language_totals = term_counts.where(F.col("term") == _ALL_TERMS).select(
        "lang", F.col("uses").alias("size")
    )
    is_candidate = (F.col("size") >= max(min_terms, 1)) & (
        F.col("uses") >= F.col("size") * common_share / 2
    )
    return (
        term_counts.join(language_totals, "lang")
        .where(is_candidate)
        .select("lang", "term")
    )


def _build_histograms(rows: np.ndarray, bins: np.ndarray, row_count: int) -> Histograms:
    """Count (row, bin) pairs. Negative bins contribute only to the row totals."""
    num_bins = int(bins.max(initial=0)) + 1
    is_listed = bins >= 0
    flat_indices, counts = np.unique(
        rows[is_listed].astype(np.int64) * num_bins + bins[is_listed],
        return_counts=True,
    )
    return Histograms(
        *np.divmod(flat_indices, num_bins),
        counts,
        np.bincount(rows, minlength=row_count),
    )


def _build_term_histograms(texts: pa.Array, vocabulary: pa.Array) -> Histograms:
    batch_vocabulary, term_ids, lengths = encode_terms(texts)
    bins = pc.index_in(batch_vocabulary, vocabulary).fill_null(-1).to_numpy()
    return _build_histograms(
        arrays.counts_to_segment_ids(lengths), bins[term_ids], len(texts)
    )


def _build_character_histograms(texts: pa.Array) -> Histograms:
    code_points = np.frombuffer(
        arrays.string_buffers(texts)[1].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
    code_point_counts = np.bincount(code_points)
    class_ids = np.zeros(len(code_point_counts), np.uint8)
    for code_point in np.flatnonzero(code_point_counts).tolist():
        category = (
            "Zs" if chr(code_point).isspace() else unicodedata.category(chr(code_point))
        )
        class_ids[code_point] = _CATEGORY_TO_CLASS.get(category, _CLASSES - 1)
    counts = np.bincount(
        np.repeat(np.arange(len(texts)) * _CLASSES, lengths) + class_ids[code_points]
    )
    flat_indices = np.flatnonzero(counts)
    return Histograms(*np.divmod(flat_indices, _CLASSES), counts[flat_indices], lengths)


def _compute_base_counts(texts: pa.Array, window_words: int) -> list[np.ndarray]:
    words = TokenizedTexts(texts)

    def count_matching_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.offsets))

    def count_duplicate_lines(text: bytes) -> int:
        lines = [line for line in text.split(b"\n") if line.strip()]
        return len(lines) - len(set(lines))

    return [
        words.counts,
        pc.utf8_length(texts).to_numpy()
        - count_matching_bytes(~is_word_byte(words.data)),
        count_matching_bytes(
            np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS.encode()])
        ),
        np.array(
            [
                count_duplicate_lines(text)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ],
            np.int64,
        ),
        _count_repeated_words(words, window_words),
    ]


def _count_repeated_words(words: TokenizedTexts, window_words: int) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    ngram_counts = np.maximum(words.counts - window_words + 1, 0)
    starts = arrays.concat_ranges(words.bounds[:-1], ngram_counts)
    text_ids = arrays.counts_to_segment_ids(ngram_counts)
    hashes = (
        NgramHasher(words.names()).name(starts, starts + window_words)
        + arrays.mix64(np.arange(len(ngram_counts)))[text_ids]
    )
    sorted_hashes = np.sort(hashes)
    is_repeated = pc.is_in(
        hashes, pa.array(sorted_hashes[~arrays.run_start_mask(sorted_hashes)])
    ).to_numpy(zero_copy_only=False)
    # Each repeated n-gram contributes only the words not already covered by the previous one.
    newly_covered = np.minimum(
        np.diff(starts[is_repeated], prepend=-window_words), window_words
    )
    return np.bincount(text_ids[is_repeated], newly_covered, len(ngram_counts)).astype(
        np.int64
    )


def _compute_divergence(
    texts: pa.Array, references: References, rules: Rules
) -> list[pa.Array]:
    """Return each text's nearest language, both distances to it, and whether either exceeds its threshold."""
    if not references.languages:
        null_distances = pa.nulls(len(texts), pa.float64())
        return [
            pa.nulls(len(texts), pa.string()),
            null_distances,
            null_distances,
            pa.array(np.zeros(len(texts), bool)),
        ]
    comparisons = (
        (
            _build_character_histograms(texts),
            references.characters,
            rules.min_chars,
            rules.max_char_distance,
        ),
        (
            _build_term_histograms(texts, references.vocabulary),
            references.terms,
            rules.min_terms,
            rules.max_word_distance,
        ),
    )
    distances, threshold_ratios = [], []
    for samples, expected, min_length, max_distance in comparisons:
        lengths = samples.totals[:, None]
        num_bins = np.bincount(expected.rows, minlength=len(expected.totals))
        sampling_bias = num_bins / (8 * math.log(2) * np.maximum(lengths, 1))
        distances.append(
            np.where(
                lengths >= max(min_length, 1),
                np.sqrt(jensen_shannon(samples, expected)),
                np.nan,
            )
        )
        threshold_ratios.append(
            distances[-1]
            / np.sqrt(max_distance**2 + rules.chance_allowance * sampling_bias)
        )
    max_ratio = np.fmax(*threshold_ratios)
    nearest = np.arange(len(texts)), np.nan_to_num(max_ratio).argmin(axis=1)
    languages = pa.array(references.languages).take(
        pa.array(nearest[1], mask=np.isnan(max_ratio[nearest]))
    )
    return [
        languages,
        *(
            pa.array(distance_matrix[nearest], from_pandas=True)
            for distance_matrix in distances
        ),
        pa.array(max_ratio[nearest] > 1),
    ]
