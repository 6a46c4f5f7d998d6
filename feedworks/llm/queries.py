"""Queries that run the corpus operators with production settings on full tables in a folder.

Large outputs are summarised as counts and SHA-256 digests, so that two runs are cheap to compare.
"""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm import bpe
from feedworks.llm.conversations import repair_conversations, build_repair_report
from feedworks.llm.credentials import STRONG_KINDS, scan_secrets
from feedworks.llm.decontamination import find_leaks
from feedworks.llm.jaccard_join import jaccard_groups
from feedworks.llm.language_id import identify_languages, train_language_model
from feedworks.llm.lexical_search import rank_documents
from feedworks.llm.line_dedup import dedup_lines
from feedworks.llm.personal_data import ALWAYS_REPORTED, RECOGNISERS, find_personal_data
from feedworks.llm.quality_rules import fit_references, evaluate_quality
from feedworks.llm.substring_dedup import remove_duplicate_substrings
from feedworks.llm.top_k import quantise, top_k
from feedworks.llm.url_filter import RULE_SCHEMA, filter_urls

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the Parquet file or folder ``<folder>/<table>.parquet``."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def sql_definition(name: str) -> str:
    """Return the equivalent DuckDB SQL for query ``name``, which must have a file in the ``sql`` directory."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report which lines were removed."""
    deduplicated_df = dedup_lines(read(spark, folder, "documents"))
    n_removed = F.size("removed_lines").cast("bigint").alias("n_removed")
    return deduplicated_df.select(
        "doc_id", "n_lines", n_removed, "removed_lines", "text"
    )


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of ``STRONG_KINDS`` secrets, plus all spans sorted by start."""
    spans = _sort_spans(F.col("secrets"), STRONG_KINDS, ("start", "kind_no"))
    spans_df = scan_secrets(read(spark, folder, "documents")).select(
        "doc_id", spans.alias("found")
    )
    return _build_span_report(spans_df, STRONG_KINDS)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document counts and a digest of email, IP, card and phone matches, plus all spans sorted by kind."""
    spans = _sort_spans(
        F.col("personal_data"),
        [recogniser.kind for recogniser in RECOGNISERS],
        ("kind_no", "start"),
    )
    spans_df = find_personal_data(read(spark, folder, "documents")).select(
        "doc_id", spans.alias("found")
    )
    return _build_span_report(
        spans_df, ALWAYS_REPORTED, F.col("found.score").alias("scores")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded_df = bpe.encode(read(spark, folder, "documents"), with_decoded=True)
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded_df.select("doc_id", "n_tokens", *digests)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, longest match in ``URL_RULES`` and verdict. Unmatched pages are allowed."""
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES)).cast(
        f"array<struct<{RULE_SCHEMA}>>"
    )
    verdicts_df = filter_urls(
        read(spark, folder, "pages"),
        spark.range(0, 1, numPartitions=1).select(F.inline(rules)),
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at an 80% Jaccard similarity threshold on five-word shingles."""
    components_df = jaccard_groups(read(spark, folder, "documents"), count_links=False)
    return components_df.select("doc_id", "n_shingles", "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 other embeddings by quantised inner product for each one whose id is divisible by 20."""
    vectors_df = read(spark, folder, "embeddings").select(
        "vec_id", quantise(F.col("embedding")).alias("vector")
    )
    return top_k(vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum similarity."""
    leaks_df = find_leaks(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )
    return leaks_df.selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(array_max(leaks.similarity), 0D) AS max_similarity",
        "leaks",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 13-word windows seen in earlier documents, and hash the remaining words."""
    normalised_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalised_text), 256).alias("kept_sha256")
    return remove_duplicate_substrings(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", digest
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, excluding the 25% ``held_out`` split from training."""
    docs_df = read(spark, folder, "documents").withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    model = train_language_model(docs_df.filter("NOT held_out"))
    return identify_languages(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    return rank_documents(
        read(spark, folder, "documents"), read(spark, folder, "benchmark"), 10
    )


def conversation_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation's errors, the minimum-cost edits that fix them, and a digest of the repaired turns."""
    return build_repair_report(
        repair_conversations(read(spark, folder, "conversations"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, filter result and distances to the nearest language in the corpus."""
    docs_df = read(spark, folder, "documents")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(docs_df, fit_references(docs_df)).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "nearest_lang",
        "char_distance",
        "word_distance",
    )


def _sort_spans(spans: Column, kinds: Sequence[str], sort_by: Sequence[str]) -> Column:
    """Sort spans by the ``sort_by`` keys: ``start`` and ``kind_no`` (index in ``kinds``, with unlisted kinds last)."""

    def add_sort_keys(span: Column) -> Column:
        kind_index = F.pmod(
            F.array_position(F.lit(list(kinds)), span["kind"]) - 1, len(kinds) + 1
        )
        sort_keys = {"start": span["start"], "kind_no": kind_index}
        return F.struct(
            *(sort_keys[name].alias(name) for name in sort_by), span.alias("span")
        )

    return F.sort_array(F.transform(spans, add_sort_keys))["span"]


def _build_span_report(
    spans_df: DataFrame, base_kinds: Sequence[str], *extra_cols: Column
) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    counts = (
        F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *counts,
        digest,
        format_spans(F.col("found")).alias("spans"),
        *extra_cols,
    )
