"""These tests use three synthetic languages that share an alphabet but differ in their syllables."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from feedworks.llm.language_id import (
    FEATURE_BITS,
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from tests.llm.support import documents, collect_results
from tests.support import make_df

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ne", "su"],
    "bb": ["ak", "ot", "mi", "ne", "us"],
    "cc": ["kö", "to", "im", "ne"],
}
TRAINING = TrainingConfig(examples_per_language=400)


def random_sentence(rng, language, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 2)))
        for _ in range(n_words)
    )


def random_examples(seed, count):
    rng = random.Random(seed)
    return [
        (random_sentence(rng, lang, rng.choice([1, 2, 20])), lang)
        for lang in rng.choices(list(SYLLABLES), k=count)
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    return make_df(
        spark,
        LABELLED_SCHEMA,
        [*random_examples(1, 2000), (None, "xx"), ("123", "yy"), ("kato", None)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, TRAINING)


def test_held_out_texts_are_identified_with_calibrated_scores(spark, model):
    held_out = random_examples(2, 1500)
    docs_df = documents(spark, enumerate(text for text, _ in held_out))
    predictions = collect_results(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score", "text"
    )
    is_correct = np.array(
        [held_out[doc_id][1] == language for doc_id, language, _, _ in predictions]
    )
    assert is_correct[[len(text) > 30 for *_, text in predictions]].all()
    assert 0.8 < is_correct.mean() < 1
    assert np.mean([score for _, _, score, _ in predictions]) == pytest.approx(
        is_correct.mean(), abs=0.05
    )


def test_model_is_sparse_and_independent_of_partitioning(labelled, model):
    assert model.languages == ["aa", "bb", "cc"]
    assert np.allclose(
        train_language_model(labelled.repartition(5), TRAINING).weights,
        model.weights,
        atol=1e-4,
    )
    high_l1_model = train_language_model(
        labelled, TrainingConfig(examples_per_language=400, epochs=1, l1=0.5)
    )
    assert (
        0
        < np.count_nonzero(high_l1_model.weights)
        < 0.7 * np.count_nonzero(model.weights)
    )


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    rng = random.Random(3)
    long_text = f"{random_sentence(rng, 'aa', 20)} {'7 ' * 10**6} {random_sentence(rng, 'cc', 50_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + \u0301 😀"),
        (4, long_text),
        (None, "AKOT US"),
        (None, "AKOT US"),
        (5, "語"),
    ]
    predictions = collect_results(
        identify_languages(documents(spark, rows), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert len(predictions) == len(rows) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    languages = {doc_id: language for doc_id, language, _ in predictions}
    assert languages.pop(5) in model.languages
    assert languages == {1: "und", 2: "und", 3: "und", 4: "cc", None: "bb"}


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("kato", "aa")], ("aa", 1.0))]
)
def test_handles_empty_or_single_example_training_set(spark, rows, expected):
    model = train_language_model(make_df(spark, LABELLED_SCHEMA, rows))
    assert collect_results(
        identify_languages(documents(spark, [(1, "mine")]), model), "lang_pred", "score"
    ) == [expected]


def hashed_ngrams(text):
    counts = Counter()
    for word in text.split():
        padded = f"\0{word}\0"
        for ngram in (
            padded[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(padded) - size + 1)
        ):
            hash_value = 1
            for char in ngram:
                hash_value = (
                    (hash_value ^ hash_value >> 15 ^ ord(char)) * 0x9E3779B1 % 2**32
                )
            counts[hash_value >> (32 - FEATURE_BITS)] += ngram != "\0"
    return +counts


def predict_probabilities(vector, weights, temperature=1):
    logits = [
        sum(
            value * weights.get((feature, label), 0)
            for feature, value in vector.items()
        )
        for label in range(3)
    ]
    exp_logits = [math.exp((logit - max(logits)) / temperature) for logit in logits]
    return [exp_logit / sum(exp_logits) for exp_logit in exp_logits]


def reference_fit(rows, config, sort_keys):
    """Fit a scalar reference model using TF-IDF, sharded follow-the-regularised-leader and temperature scaling."""
    doc_freqs = Counter(feature for text, _ in rows for feature in hashed_ngrams(text))
    vectors = {}
    for label, language in enumerate(sorted(SYLLABLES)):
        texts = {text for text, lang in rows if lang == language}
        for rank, text in enumerate(
            sorted(texts, key=lambda t: xxhash.xxh64_intdigest(t.encode(), 42) ^ 2**63),
            1,
        ):
            idf = {
                feature: 1 + math.log((1 + len(rows)) / (1 + doc_freqs[feature]))
                for feature in hashed_ngrams(text)
            }
            vector = {
                feature: (1 + math.log(tf)) * idf[feature]
                for feature, tf in hashed_ngrams(text).items()
            }
            vectors[label, rank] = {
                feature: value / math.hypot(*vector.values())
                for feature, value in vector.items()
            }

    def compute_weight(z, grad_sq_sum):
        learning_rate = config.alpha / (config.beta + math.sqrt(grad_sq_sum))
        return -math.copysign(max(abs(z) - config.l1, 0), z) / (
            1 / learning_rate + config.l2
        )

    train_examples = [example for example in vectors if example[1] % 5]
    state = {
        (feature, label): (0, 0)
        for label, rank in train_examples
        for feature in vectors[label, rank]
    }
    for epoch in range(config.epochs):
        shards = defaultdict(dict)
        for label, rank in sorted(
            train_examples, key=lambda example: (sort_keys[*example, epoch], example)
        ):
            shard, vector = shards[rank % config.shards], vectors[label, rank]
            active_state = {
                key: shard.get(key, global_sums)
                for key, global_sums in state.items()
                if key[0] in vector
            }
            predicted = predict_probabilities(
                vector,
                {key: compute_weight(*sums) for key, sums in active_state.items()},
            )
            for (feature, class_id), (z, grad_sq_sum) in active_state.items():
                gradient = vector[feature] * (predicted[class_id] - (class_id == label))
                sigma = (
                    math.sqrt(grad_sq_sum + gradient**2) - math.sqrt(grad_sq_sum)
                ) / config.alpha
                shard[feature, class_id] = (
                    z + gradient - sigma * compute_weight(z, grad_sq_sum),
                    grad_sq_sum + gradient**2,
                )
        state = {
            key: np.mean(
                [shard[key] for shard in shards.values() if key in shard], axis=0
            )
            for key in state
        }
    weights = {key: compute_weight(*state[key]) for key in sorted(state)}
    held_out = vectors.keys() - set(train_examples)

    def loss(temperature):
        scored = (
            (example[0], predict_probabilities(vectors[example], weights, temperature))
            for example in held_out
        )
        return -sum(
            len(held_out) * math.log(probs[label]) + sum(map(math.log, probs))
            for label, probs in scored
        )

    return weights, min(np.geomspace(0.05, 20, 121), key=loss)


def test_weights_and_temperature_match_reference_fit(spark):
    rows = random_examples(4, 150)
    config = TrainingConfig(epochs=2, shards=3)
    example_epochs_df = spark.range(600).selectExpr(
        "int(id % 3) AS label", "int(id div 6) AS number", "int(id div 3 % 2) AS epoch"
    )
    sort_keys = {
        row[:3]: row[3]
        for row in example_epochs_df.selectExpr(
            "*", "hash(number, label, epoch)"
        ).collect()
    }
    weights, temperature = reference_fit(rows, config, sort_keys)
    model = train_language_model(make_df(spark, LABELLED_SCHEMA, rows), config)
    features = np.repeat(np.arange(2**FEATURE_BITS), np.diff(model.offsets))
    assert list(zip(features.tolist(), model.labels.tolist(), strict=True)) == list(
        weights
    )
    assert model.weights.tolist() == pytest.approx(list(weights.values()), abs=1e-3)
    assert model.temperature == pytest.approx(temperature)


def test_accuracy_is_robust_to_heavy_duplication_and_many_labels(spark, labelled):
    duplicates_df = spark.range(1_000_000).selectExpr("'akot' AS text", "'bb' AS lang")
    noisy_labels_df = spark.range(300).selectExpr(
        "'z' || translate(id, '0123456789', 'bcdfghjlpq') AS text", "'x' || id AS lang"
    )
    model = train_language_model(
        labelled.union(duplicates_df).union(noisy_labels_df), TRAINING
    )
    rng = random.Random(5)
    held_out = [
        (random_sentence(rng, lang, 20), lang) for lang in SYLLABLES for _ in range(30)
    ]
    assert len(model.languages) == 303 and len(model.weights) < 10_000
    assert (
        identify_languages(make_df(spark, LABELLED_SCHEMA, held_out), model)
        .filter("lang != lang_pred")
        .collect()
        == []
    )


def test_language_ties_are_broken_alphabetically(spark, model):
    predictions = collect_results(
        identify_languages(documents(spark, [(1, "語")]), model), "lang_pred", "score"
    )
    assert predictions == [("aa", pytest.approx(1 / 3))]
