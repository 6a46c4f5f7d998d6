from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedworks.llm.bpe import load_tokenizer
from tests.llm.support import apply_random_edits, random_words
from tests.support import make_df, write_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def document(doc_id, text, lang="xx"):
    return doc_id, text, lang, None, None if text is None else len(text)


@pytest.fixture
def story(tmp_path):
    """Return document rows that trigger every filter stage, and the directory containing their benchmark."""
    rng = random.Random(1)
    first, second, item, clean, no_lang_text, no_id_text = (
        " ".join(random_words(rng, 150)) for _ in range(6)
    )
    near_duplicate = "".join(
        word + "\n "[i % 12 > 0]
        for i, word in enumerate(apply_random_edits(rng, second.split(), 1), start=1)
    )
    texts = {
        1: first,
        2: second,
        3: None,
        4: "",
        5: "123",
        6: first,
        7: f"{first}\n{clean}",
        8: near_duplicate,
        9: f"a {item}",
    }
    rows = [
        *(document(*row) for row in texts.items()),
        *[document(10, no_lang_text, None)] * 2,
        document(None, no_id_text),
    ]
    write_rows(
        tmp_path / "benchmark.parquet", "item_id bigint, text string", [(1, item)]
    )
    write_rows(tmp_path / "documents.parquet", DOCUMENT_SCHEMA, rows)
    return rows, str(tmp_path)


def test_each_stage_drops_expected_documents_and_preserves_schema(
    spark, scratch, story
):
    rows, input_dir = story
    conflicting_columns = dict.fromkeys(
        ["score", "leaks", "is_first", "removed_lines", "row"], F.lit("clash")
    )
    docs_df, dropped_ids = (
        make_df(spark, DOCUMENT_SCHEMA, rows).withColumns(conflicting_columns),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = scratch.keep(stage(spark, docs_df, input_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids[name], docs_df = {row.doc_id for row in docs_df.collect()} - {
            row.doc_id for row in filtered_df.collect()
        }, filtered_df
    assert dropped_ids == {
        "language_id": {3, 4, 5},
        "line_dedup": {6},
        "jaccard_join": {8},
        "decontamination": {9},
    }
    assert all(
        row.n_chars == len(row.text) and "\n" not in row.text and row.score == "clash"
        for row in docs_df.collect()
    )


@pytest.mark.parametrize("question_words", [25, 8])
def test_detects_benchmark_leak_truncated_by_line_dedup(
    spark, scratch, tmp_path, question_words
):
    rng = random.Random(2)
    question, answers, prefix, clean = (
        " ".join(random_words(rng, size)) for size in (question_words, 25, 25, 25)
    )
    item = f"{question}\n{answers}"
    write_rows(
        tmp_path / "benchmark.parquet", "item_id bigint, text string", [(1, item)]
    )
    rows = [document(1, item), document(2, f"{prefix} {item}"), document(3, clean)]
    write_rows(tmp_path / "documents.parquet", DOCUMENT_SCHEMA, rows)
    docs_df = make_df(spark, DOCUMENT_SCHEMA, rows)
    deduplicated_df = scratch.keep(
        corpus_pipeline.drop_repeated_lines(spark, docs_df, str(tmp_path))
    )
    assert deduplicated_df.filter("doc_id = 2").first().text == f"{prefix} {question}"
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(
        spark, deduplicated_df, str(tmp_path)
    )
    assert [row.doc_id for row in decontaminated_df.collect()] == [3]


def test_keeps_unchanged_clean_document_sharing_id_with_leak(spark, tmp_path, story):
    rows = [document(1, story[0][0][1]), document(1, story[0][8][1])]
    write_rows(tmp_path / "documents.parquet", DOCUMENT_SCHEMA, rows)
    assert (
        corpus_pipeline.drop_benchmark_leaks(
            spark, make_df(spark, DOCUMENT_SCHEMA, rows), story[1]
        ).collect()
        == rows[:1]
    )


def test_run_encodes_remaining_documents(spark, story):
    encoded = corpus_pipeline.run(spark, story[1]).collect()
    assert sorted(row.doc_id or 0 for row in encoded) == [0, 1, 2, 7, 10, 10]
    assert all(len(row.ids) == 4 * row.n_tokens > 0 for row in encoded)


def test_drops_near_duplicate_with_lightly_edited_lines(spark, tmp_path, story):
    # The document and its near-duplicate are synthetic.
    rng = random.Random(3)
    lines = [
        random_words(rng, length)
        for length in (20, 25, 30, 40, 60, 80, 100, 50, 70, 90)
    ]
    edited_lines = [apply_random_edits(rng, words, 1) for words in lines[:7]] + lines[
        7:
    ]
    rows = [
        document(doc_id, "\n".join(map(" ".join, doc_lines)))
        for doc_id, doc_lines in ((1, lines), (2, edited_lines))
    ]
    write_rows(tmp_path / "documents.parquet", DOCUMENT_SCHEMA, rows)
    assert [row.doc_id for row in corpus_pipeline.run(spark, story[1]).collect()] == [1]


def test_long_documents_are_filtered_and_encoded_without_truncation(
    spark, tmp_path, story
):
    rng = random.Random(4)
    long_text, other_text = (" ".join(random_words(rng, 100_000)) for _ in range(2))
    contaminated = f"{other_text} {story[0][8][1]}"
    write_rows(
        tmp_path / "documents.parquet",
        DOCUMENT_SCHEMA,
        map(document, (1, 2, 3), (long_text, f"new {long_text}", contaminated)),
    )
    encoded = (
        corpus_pipeline.run(spark, story[1]).select("doc_id", "n_tokens").collect()
    )
    assert encoded == [
        (1, len(load_tokenizer().encode(long_text, add_special_tokens=False)))
    ]


def test_empty_input_returns_no_rows(spark, tmp_path, story):
    write_rows(tmp_path / "documents.parquet", DOCUMENT_SCHEMA, [])
    assert corpus_pipeline.run(spark, story[1]).collect() == []
