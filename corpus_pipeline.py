"""Convert raw documents to token ids for training.

The stages filter by language, deduplicate lines, remove near-duplicate and benchmark-contaminated documents,
and tokenize the result. Each takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory,
and processes the full output of the previous stage. All stages except the last preserve the input columns.
Empty input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.llm import bpe
from feedworks.llm.corpus import Workspace, if_small
from feedworks.llm.decontamination import find_leaks, with_long_lines
from feedworks.llm.jaccard_join import jaccard_groups
from feedworks.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from feedworks.llm.line_dedup import dedup_lines
from feedworks.llm.queries import read

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score at least ``MIN_LANGUAGE_SCORE`` for one of the languages labeled in ``lang``.

    Null texts and texts without letters are dropped. Unlabeled documents can pass the filter, but if no document
    is labeled, the model has no languages and all documents are dropped.
    """
    predictions_df = identify_languages(
        _wrap_input_rows(docs), train_language_model(docs)
    )
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return predictions_df.filter(is_confident).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified texts. Unmodified documents pass through, even if their text is null.
    """
    is_changed = F.size("removed_lines") > 0
    deduped_df = dedup_lines(_wrap_input_rows(docs)).filter(
        ~is_changed | F.col("text").rlike(r"\S")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_changed, F.length("text")).otherwise(F.col("row.n_chars")),
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at an 80% Jaccard similarity threshold and keep the smallest id in each cluster.

    Texts without words never match and are retained. Rows with the same id and text are kept or dropped together.
    """
    return (
        jaccard_groups(_wrap_input_rows(docs), count_links=False)
        .filter("is_first")
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose current or original text contains a ``benchmark`` item or one of its long lines.

    Line deduplication can leave arbitrary fragments of an item, so a modified document is also dropped if any text
    with its id in the ``documents`` table is contaminated. Documents with a null id are checked on their current
    text only. Null and empty texts are retained.
    """
    passages_df = with_long_lines(read(spark, sf_dir, "benchmark"))
    originals_df = find_leaks(
        _get_original_text_of_changed_docs(docs, read(spark, sf_dir, "documents")),
        passages_df,
    )
    contaminated_ids_df = if_small(
        Workspace(spark).keep(originals_df.filter("size(leaks) > 0").select("doc_id"))
    )
    clean_df = find_leaks(_wrap_input_rows(docs), passages_df).filter("size(leaks) = 0")
    return clean_df.join(contaminated_ids_df, "doc_id", "left_anti").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, token ``ids`` and the SHA-256 of the decoded text. Null text yields no ids."""
    encoded_df = bpe.encode(docs, with_decoded=True)
    return encoded_df.select(
        "doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    output_workspace = Workspace(spark)
    with Workspace(spark) as temp_workspace:
        for stage_number, (_, stage) in enumerate(STAGES, start=1):
            docs = (
                output_workspace if stage_number == len(STAGES) else temp_workspace
            ).keep(stage(spark, docs, sf_dir))
    return docs


def _get_original_text_of_changed_docs(
    docs: DataFrame, originals_df: DataFrame
) -> DataFrame:
    """Return the ``doc_id`` and original ``text`` of documents whose text has been modified."""
    current, original = (
        df.select("doc_id", F.xxhash64("text").alias("digest"))
        for df in (docs, originals_df)
    )
    changed_ids = Workspace(docs.sparkSession).keep(
        current.join(original, ["doc_id", "digest"], "left_anti").drop("digest")
    )
    return originals_df.select("doc_id", "text").join(
        if_small(changed_ids), "doc_id", "left_semi"
    )


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct that keeps operators from overwriting the input columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
