"""Identify languages using sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded sample
using follow-the-regularised-leader (FTRL) with elastic-net penalties (McMahan et al., 2013): shards of the
sample are trained in parallel, and their optimiser states are averaged after each epoch. A held-out split of
the sample is used to calibrate the probabilities by temperature scaling.

Each language has weights only for the n-grams in its own examples. Model size therefore scales with the observed
(language, n-gram) pairs, and a rare or misspelt label adds very little.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm import arrays
from feedworks.llm.corpus import Workspace, limit_arrow_batches, unique_column_name

UNDETERMINED = "und"
FEATURE_BITS = 18
MAX_NGRAM = 3
_FEATURES = 1 << FEATURE_BITS
# Small enough that a row index and a feature index can be packed into 32 bits.
_BATCH_BYTES = 1 << 18
_CALIBRATION_STRIDE = 5
# The distinct text count is approximate, so oversample slightly before applying the limit.
_OVERSAMPLING_FACTOR = 1.2
_TEMPERATURES = np.geomspace(0.05, 20, 121)
_PREDICTION_SCHEMA = "lang_pred string, score double"


class LanguageModel(NamedTuple):
    """Sparse model in CSR layout: n-gram ``f`` has its ``weights`` and ``labels`` at ``offsets[f]:offsets[f + 1]``."""

    languages: list[str]
    idf: np.ndarray
    offsets: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def cells(
        self, features: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight indices for one text's ``features``, and the feature value for each index."""
        starts = self.offsets[features]
        counts = self.offsets[features + 1] - starts
        return arrays.concat_ranges(starts, counts), np.repeat(values, counts)

    def logits(
        self, offsets: np.ndarray, features: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Compute a logit per text and language. ``offsets`` delimits each text's ``features`` and ``values``."""
        logits = np.empty((len(offsets) - 1, len(self.languages)))
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            indices, inputs = self.cells(features[start:end], values[start:end])
            logits[row] = np.bincount(
                self.labels[indices],
                inputs * self.weights[indices],
                len(self.languages),
            )
        return logits


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``examples_per_language`` caps the sample size. ``alpha`` and ``beta`` set the per-weight learning rates.
    """

    examples_per_language: int = 4000
    epochs: int = 3
    shards: int = 8
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, linear: np.ndarray, grad_sq: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights, which minimise the accumulated linearised loss plus the penalties."""
        thresholded = np.clip(linear, -self.l1, self.l1) - linear
        return thresholded / ((self.beta + np.sqrt(grad_sq)) / self.alpha + self.l2)


def train_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of ``labelled_df``; no other column is read.

    Rows with a null language or no letters are dropped. The sample is deduplicated and selected by hash,
    so it is deterministic across runs. If there are no valid rows, the returned model has no
    languages.
    """
    limit_arrow_batches(labelled_df.sparkSession)
    valid_df = labelled_df.selectExpr("string(text) AS text", "string(lang) AS lang")
    valid_df = valid_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    language_stats = sorted(
        valid_df.groupBy("lang")
        .agg(F.count("*"), F.approx_count_distinct("text"))
        .collect()
    )
    if not language_stats:
        return LanguageModel([], *[np.empty(0)] * 4)

    languages, row_counts, distinct_counts = map(
        list, zip(*language_stats, strict=True)
    )
    idf = _compute_idf(valid_df, sum(row_counts))
    with Workspace(labelled_df.sparkSession) as workspace:
        sample = _sample_per_language(
            valid_df, languages, distinct_counts, config.examples_per_language
        )
        examples = workspace.keep(_with_features(sample, idf))
        is_holdout = F.col("number") % _CALIBRATION_STRIDE == 0
        model = _fit(examples.filter(~is_holdout), languages, idf, config)
        return model._replace(
            temperature=_fit_temperature(examples.filter(is_holdout), model)
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its calibrated probability.

    Ties are broken by ascending language name. Texts that are null or have no letters get ``und`` and 0, as do
    all texts if the model has no languages. Other edge cases follow the package-level rules.
    """
    limit_arrow_batches(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        model, texts = LanguageModel(*model_bc.value), texts.fill_null("")
        return pa.concat_arrays(
            [
                _predict(texts[rows], model)
                for rows in arrays.text_slices(texts, _BATCH_BYTES)
            ]
        )

    temp_col = unique_column_name(docs, "prediction")
    predictions = docs.withColumn(temp_col, predict(F.col("text").cast("string")))
    return predictions.withColumns(
        {field: F.col(temp_col)[field] for field in ("lang_pred", "score")}
    ).drop(temp_col)


class _NgramCounts(NamedTuple):
    """N-gram counts in CSR layout: text ``t``'s ``features`` and their counts (``uses``) start at ``offsets[t]``."""

    offsets: np.ndarray
    features: np.ndarray
    uses: np.ndarray


def _count_ngrams(texts: pa.Array) -> _NgramCounts:
    """Count the hashed n-grams of lower-cased letters and marks. All other characters are word boundaries."""
    padded = [f" {text}" + " " * MAX_NGRAM for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    code_point_counts = np.bincount(code_points)
    lowercase_lookup = np.zeros(len(code_point_counts), np.uint32)
    for code_point in np.flatnonzero(code_point_counts).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            lowercase_lookup[code_point] = ord(chr(code_point).lower()[0])
    letters = lowercase_lookup[code_points]
    row_bits = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS,
        [len(text) for text in padded],
    )

    keys = []
    hashes = np.ones(len(letters), np.uint32)
    is_letter = letters > 0
    for length in range(1, MAX_NGRAM + 1):
        size = len(letters) - length + 1
        hashes = (
            hashes[:size] ^ (hashes[:size] >> 15) ^ letters[length - 1 :]
        ) * np.uint32(0x9E3779B1)
        # An n-gram must lie within one word, but may include the boundary at either end.
        inner_masks = [
            is_letter[offset : offset + size] for offset in range(1, length - 1)
        ]
        in_word = (
            np.logical_and.reduce(inner_masks)
            if inner_masks
            else is_letter[:size] | is_letter[length - 1 :]
        )
        keys.append(
            (row_bits[:size] | (hashes >> (32 - FEATURE_BITS))).compress(in_word)
        )
    keys = np.concatenate(keys)
    keys.sort()
    starts, tf = arrays.run_bounds(arrays.run_start_mask(keys))
    keys = keys[starts].astype(np.intp)
    return _NgramCounts(
        np.searchsorted(keys, np.arange(len(padded) + 1) << FEATURE_BITS),
        keys & (_FEATURES - 1),
        tf,
    )


def _tf_idf(counts: _NgramCounts, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF values with sublinear term frequency, L2-normalised per text."""
    values = (1 + np.log(counts.uses.astype(np.float32))) * idf[counts.features]
    return values / np.repeat(
        np.sqrt(arrays.segment_sums(values * values, counts.offsets)),
        np.diff(counts.offsets),
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    predicted_labels = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        counts = _count_ngrams(texts)
        logits = model.logits(
            counts.offsets, counts.features, _tf_idf(counts, model.idf)
        )
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        predicted_labels[has_letter] = logits.argmax(axis=1)[has_letter]
        scores[has_letter] = np.exp(
            _log_softmax(logits / model.temperature).max(axis=1)
        )[has_letter]
    predicted_languages = pa.array([*model.languages, UNDETERMINED]).take(
        predicted_labels
    )
    return pa.StructArray.from_arrays(
        [predicted_languages, scores], ["lang_pred", "score"]
    )


def _compute_idf(docs: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_FEATURES, np.int64)
        for batch in arrays.split_batches(batches, _BATCH_BYTES):
            np.add.at(doc_freqs, _count_ngrams(batch["text"]).features, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, holders bigint"
    )
    features, totals = (
        partial_counts.groupBy("feature").sum("holders").toArrow().columns
    )
    doc_freqs = np.zeros(_FEATURES)
    doc_freqs[features.to_numpy()] = totals.to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_per_language(
    docs: DataFrame, languages: list[str], distinct_counts: list[int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language, with a ``label`` and a 1-based row ``number`` per label."""
    label = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    fraction = F.lit(
        [_OVERSAMPLING_FACTOR * limit / count for count in distinct_counts]
    )[label]
    sample = docs.filter(
        F.pmod(F.xxhash64("text"), 2**52) < fraction * 2**52
    ).select(label.alias("label"), "text")
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("text"))
    )
    return (
        sample.distinct()
        .withColumn("number", row_number)
        .filter(F.col("number") <= limit)
    )


def _with_features(sample: DataFrame, idf: np.ndarray) -> DataFrame:
    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, _BATCH_BYTES):
            counts = _count_ngrams(batch["text"])
            features = arrays.lists_from_buffers(
                counts.offsets, counts.features.astype(np.int32)
            )
            values = arrays.lists_from_buffers(counts.offsets, _tf_idf(counts, idf))
            yield batch.drop_columns("text").append_column(
                "features", features
            ).append_column("values", values)

    return sample.mapInArrow(
        featurise, "label int, number int, features array<int>, values array<float>"
    )


def _fit(
    examples: DataFrame, languages: list[str], idf: np.ndarray, config: TrainingConfig
) -> LanguageModel:
    observed_pairs = (
        examples.select(F.explode("features").alias("feature"), "label")
        .distinct()
        .toArrow()
    )
    features, labels = (
        column.to_numpy()
        for column in observed_pairs.sort_by("label").sort_by("feature").columns
    )
    model = LanguageModel(
        languages,
        idf,
        np.searchsorted(features, np.arange(_FEATURES + 1)),
        labels,
        np.empty(0),
    )
    state = np.zeros((2, len(labels)), np.float32)
    for epoch in range(config.epochs):
        model_state_bc = examples.sparkSession.sparkContext.broadcast(
            (tuple(model), state)
        )
        sharded_df = examples.selectExpr(
            "*",
            f"number % {config.shards} AS shard",
            f"hash(number, label, {epoch}) AS turn",
        )
        deltas = sharded_df.groupBy("shard").applyInArrow(
            _make_shard_trainer(model_state_bc, config),
            "cell bigint, leader float, squares float",
        )
        # Average each weight only over the shards that updated it, so rare n-grams are not diluted.
        indices, *means = (
            deltas.groupBy("cell").avg("leader", "squares").toArrow().columns
        )
        state[:, indices.to_numpy()] += np.array(
            [mean.to_numpy() for mean in means], np.float32
        )
        model_state_bc.unpersist()
    return model._replace(weights=config.weights(*state))


def _make_shard_trainer(
    model_state_bc: Broadcast, config: TrainingConfig
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that runs one online FTRL pass over a shard and returns its deltas to the broadcast state."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("turn", "label", "number")]
        )
        model = LanguageModel(*model_state_bc.value[0])
        initial_state = model_state_bc.value[1]
        (linear, grad_sq), updated = initial_state.copy(), np.zeros(
            len(model.labels), bool
        )
        (offsets, features), (_, values) = arrays.list_buffers(
            shard["features"]
        ), arrays.list_buffers(shard["values"])
        for label, (start, end) in zip(
            shard["label"].to_pylist(), pairwise(offsets), strict=True
        ):
            indices, inputs = model.cells(features[start:end], values[start:end])
            labels = model.labels[indices]
            old_grad_sq = grad_sq[indices]
            weights = config.weights(linear[indices], old_grad_sq)
            error = np.exp(
                _log_softmax(
                    np.bincount(labels, inputs * weights, len(model.languages))
                )
            )
            error[label] -= 1
            gradient = inputs * error[labels]
            new_grad_sq = old_grad_sq + gradient * gradient
            linear[indices] += (
                gradient
                - (np.sqrt(new_grad_sq) - np.sqrt(old_grad_sq)) / config.alpha * weights
            )
            grad_sq[indices], updated[indices] = new_grad_sq, True
        deltas = {
            "leader": (linear - initial_state[0])[updated],
            "squares": (grad_sq - initial_state[1])[updated],
        }
        return pa.table({"cell": np.flatnonzero(updated)} | deltas)

    return train_shard


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss on ``examples``, or 1 if there are none.

    The targets are smoothed with one pseudo-count per language, as in Platt scaling. Otherwise a perfectly
    classified sample would drive the temperature to zero.
    """
    if not (num_examples := examples.count()):
        return 1.0
    model_bc = examples.sparkSession.sparkContext.broadcast(tuple(model))

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays.release_memory()
        model = LanguageModel(*model_bc.value)
        losses = np.zeros(len(_TEMPERATURES))
        for batch in batches:
            logits = model.logits(
                *arrays.list_buffers(batch["features"]),
                arrays.list_buffers(batch["values"])[1],
            )
            targets = 1 + num_examples * (
                batch["label"].to_numpy()[:, None] == np.arange(len(model.languages))
            )
            losses -= [
                (targets * _log_softmax(logits / temperature)).sum()
                for temperature in _TEMPERATURES
            ]
        yield pa.record_batch({"temperature": _TEMPERATURES, "loss": losses})

    losses = (
        examples.mapInArrow(sum_losses, "temperature double, loss double")
        .groupBy("temperature")
        .sum("loss")
    )
    return min(losses.collect(), key=lambda row: (row[1], row[0]))[0]
