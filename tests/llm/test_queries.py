from __future__ import annotations

import hashlib
import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from feedworks.llm import bpe, queries
from feedworks.llm.credentials import STRONG_KINDS
from feedworks.llm.personal_data import ALWAYS_REPORTED
from tests.llm.test_credentials import expected_strong_spans
from tests.llm.test_personal_data import base_spans
from tests.support import assert_matches_sql, row_multiset

TABLES = ("documents", "pages", "embeddings", "benchmark", "conversations")
SQL_QUERIES = (
    "url_verdicts",
    "nearest_vectors",
    "substring_dedup",
    "jaccard_components",
    "lexical_search",
)
NON_SQL_QUERIES = (
    "line_dedup",
    "secret_scan",
    "personal_data",
    "bpe_round_trip",
    "benchmark_leaks",
    "language_predictions",
)
NON_SQL_QUERIES += ("conversation_repairs", "quality_verdicts")


@pytest.fixture
def folder(data_dir):
    return str(data_dir / "sf0.01")


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_sql_definition(spark, folder, name):
    connection = duckdb.connect()
    for view in TABLES:
        connection.execute(
            f"CREATE VIEW {view} AS SELECT * FROM '{folder}/{view}.parquet'"
        )
    assert_matches_sql(
        getattr(queries, name)(spark, folder), connection, queries.sql_definition(name)
    )


@pytest.mark.parametrize("name", SQL_QUERIES + NON_SQL_QUERIES)
def test_empty_input_returns_no_rows(spark, folder, tmp_path, name):
    for table_name in TABLES:
        pq.write_table(
            pq.read_schema(f"{folder}/{table_name}.parquet").empty_table(),
            tmp_path / f"{table_name}.parquet",
        )
    assert getattr(queries, name)(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("query", "kinds", "find"),
    [
        (
            queries.secret_scan,
            STRONG_KINDS,
            lambda text: sorted(expected_strong_spans(text), key=lambda span: span[0]),
        ),
        (queries.personal_data, ALWAYS_REPORTED, base_spans),
    ],
)
def test_span_reports(spark, folder, query, kinds, find):
    def expected_report(doc):
        spans = find(doc["text"])
        serialised = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
        return (
            doc["doc_id"],
            *(sum(span[1] == kind for span in spans) for kind in kinds),
            sha256(serialised.encode()),
        )

    actual = row_multiset(
        query(spark, folder), "doc_id", *(f"n_{kind}" for kind in kinds), "base_sha256"
    )
    assert actual == row_multiset(map(expected_report, table(folder, "documents")))


def test_token_digests(spark, folder):
    tokenizer = bpe.load_tokenizer()

    def expected_digests(doc):
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        return (
            doc["doc_id"],
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(decoded.encode()),
        )

    assert row_multiset(queries.bpe_round_trip(spark, folder)) == row_multiset(
        map(expected_digests, table(folder, "documents"))
    )


def test_flags_only_documents_containing_benchmark_items(spark, folder):
    items = [item["text"].casefold() for item in table(folder, "benchmark")]
    expected = [
        (doc["doc_id"], any(item in doc["text"].casefold() for item in items))
        for doc in table(folder, "documents")
    ]
    assert row_multiset(
        queries.benchmark_leaks(spark, folder), "doc_id", "contaminated"
    ) == row_multiset(expected)


def test_predicts_language_of_held_out_documents(spark, folder):
    labels = {doc["doc_id"]: doc["lang"] for doc in table(folder, "documents")}
    held_out = [
        row
        for row in queries.language_predictions(spark, folder).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )


def test_quality_verdicts_match_labels(spark, folder):
    labels = {label["doc_id"]: label["quality"] for label in table(folder, "labels")}
    verdicts = [
        row
        for row in queries.quality_verdicts(spark, folder).collect()
        if not row.base_failed
    ]
    good_kept, bad_kept = (
        [row.kept for row in verdicts if labels.get(row.doc_id) == quality]
        for quality in (1, 0)
    )
    assert sum(good_kept) >= 0.99 * len(good_kept) and sum(bad_kept) <= 0.05 * len(
        bad_kept
    )
