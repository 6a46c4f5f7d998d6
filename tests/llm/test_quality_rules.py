"""The two languages and the low-quality samples in these tests are synthetic."""

from __future__ import annotations

import math
import random
import unicodedata
from collections import Counter

import pytest

from feedworks.llm.quality_rules import (
    CHARACTER_CLASSES,
    Rules,
    fit_references,
    evaluate_quality,
)
from tests.llm.support import (
    assert_same_rows,
    documents,
    random_words,
    edge_case_rows,
    collect_results,
    words_of,
)
from tests.llm.test_lexical_search import tokenise
from tests.support import make_df

LABELLED_SCHEMA = "text string, lang string"
STOP_WORDS = {
    "aa": ["the", "of", "and", "to", "in", "is"],
    "bb": ["der", "und", "in", "für", "zu"],
}
BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def random_prose(rng, lang, length):
    words = [
        rng.choice([rng.choice(STOP_WORDS[lang]), word])
        for word in random_words(rng, length)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, length, 12)
    )


def base_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def count_character_classes(text):
    categories = (
        "Zs" if character.isspace() else unicodedata.category(character)
        for character in text
    )
    return Counter(
        next(
            (
                name
                for name, members in CHARACTER_CLASSES.items()
                if category in members
            ),
            "other",
        )
        for category in categories
    )


def jensen_shannon_distance(sample, reference, min_frequency=0):
    frequent_keys = [
        key
        for key, count in reference.items()
        if count >= min_frequency * reference.total()
    ]
    distributions = [
        [counts[key] / counts.total() for key in frequent_keys]
        for counts in (sample, reference)
    ]
    bins = zip(
        *([*probs, max(1 - sum(probs), 0)] for probs in distributions), strict=True
    )
    return math.sqrt(
        sum(
            prob * math.log2(2 * prob / sum(pair))
            for pair in bins
            for prob in pair
            if prob
        )
        / 2
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    return [
        (random_prose(rng, lang, 200), lang) for lang in STOP_WORDS for _ in range(40)
    ]


@pytest.fixture(scope="module")
def references(spark, corpus):
    ignored_rows = [
        (None, "aa"),
        ("123 456", None),
        ("too few words", "cc"),
        *[corpus[0]] * 500,
    ]
    return fit_references(
        make_df(spark, LABELLED_SCHEMA, corpus + ignored_rows).repartition(3)
    )


def test_base_counts_match_reference_implementation(spark, references):
    rng = random.Random(2)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "é😀 ",
        "\n",
        "\n",
        "<#>|",
        "\r\n",
        "\x0b",
        "\xa0",
        "\x1c",
        "a a a a\n",
        "5% & $*",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.choice([1, 6, 20, 80]))))
        for doc_id in range(300)
    ]
    long_text = random_prose(rng, "aa", 200_000)
    rows += [
        *edge_case_rows(random_prose(rng, "aa", 10), "a a a a a a"),
        (500, f"{long_text}\n{long_text[:100]}"),
    ]
    actual = collect_results(
        evaluate_quality(documents(spark, rows), references),
        "doc_id",
        *BASE_COLUMNS,
        "kept",
    )
    assert_same_rows(
        (row[:-1] for row in actual),
        ((doc_id, *base_counts(text)) for doc_id, text in rows),
    )
    assert not any(failed and kept for *_, failed, kept in actual)


def test_histogram_distances_match_reference_implementation(spark, corpus, references):
    assert references.languages == ["aa", "bb"]
    text_by_lang = {
        lang: "".join(text for text, doc_lang in corpus if doc_lang == lang)
        for lang in STOP_WORDS
    }
    rng = random.Random(3)
    samples = [
        (random_prose(rng, lang, length) + " 42 €\x00", lang)
        for lang in STOP_WORDS
        for length in (60, 300)
    ]
    quality_df = evaluate_quality(
        documents(spark, enumerate(text for text, _ in samples)), references
    )
    for doc_id, nearest_lang, char_distance, word_distance in collect_results(
        quality_df, "doc_id", "nearest_lang", "char_distance", "word_distance"
    ):
        text, lang = samples[doc_id]
        assert nearest_lang == lang
        assert char_distance == pytest.approx(
            jensen_shannon_distance(
                count_character_classes(text),
                count_character_classes(text_by_lang[lang]),
            )
        )
        assert word_distance == pytest.approx(
            jensen_shannon_distance(
                Counter(tokenise(text)), Counter(tokenise(text_by_lang[lang])), 0.002
            )
        )


def test_keeps_held_out_prose_of_any_length_and_rejects_junk(spark, references):
    rng = random.Random(4)
    clean = [
        random_prose(rng, lang, length)
        for lang in STOP_WORDS
        for length in (10, 15, 30, 60, 200, 3000)
        for _ in range(10)
    ]
    junk = [
        " ".join(str(rng.random()) for _ in range(20)),
        random_prose(rng, "aa", 100).upper(),
        " ".join("".join(rng.choices("#*$%&|<>{}", k=6)) for _ in range(30)),
        " ".join(random_words(rng, 300)),
    ]
    actual = collect_results(
        evaluate_quality(documents(spark, enumerate(clean + junk)), references),
        "text",
        "base_failed",
        "kept",
    )
    assert_same_rows(actual, [(text, False, text in clean) for text in clean + junk])


def test_skips_histogram_checks_below_minimum_sample_size(spark, references):
    docs_df = documents(spark, [(1, "1 2 3 4 5 6 7 8 9 0")])
    columns = ("nearest_lang", "char_distance", "word_distance", "kept")
    assert collect_results(evaluate_quality(docs_df, references), *columns) == [
        (None, None, None, True)
    ]
    assert collect_results(
        evaluate_quality(docs_df, references, Rules(min_chars=10)), *columns[2:]
    ) == [(None, False)]


def test_breaks_ties_by_language_name_and_uses_only_base_rules_without_references(
    spark, corpus
):
    identical_refs = fit_references(
        make_df(spark, LABELLED_SCHEMA, [(corpus[0][0], lang) for lang in "ba"]),
        min_terms=1,
    )
    docs_df = documents(spark, [(1, corpus[0][0]), (2, None)])
    assert set(
        collect_results(
            evaluate_quality(docs_df, identical_refs), "nearest_lang", "kept"
        )
    ) == {("a", True), (None, False)}
    empty_refs = fit_references(make_df(spark, LABELLED_SCHEMA, []))
    assert set(
        collect_results(evaluate_quality(docs_df, empty_refs), "nearest_lang", "kept")
    ) == {(None, True), (None, False)}
