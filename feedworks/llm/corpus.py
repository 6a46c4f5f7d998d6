"""Shared operator utilities: document keys, intermediate storage, and joining results back to the input rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.operators.joins import broadcast_if_small, lookup_join
from feedworks.scratch import Scratch

DOC_KEY = ("doc_order", "variant")
DOC_KEY_SCHEMA = "doc_order bigint, variant bigint"
NULL_ID_ORDER = 2**63 - 1
BROADCAST_BYTES = 64 << 20

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_CODEC = "spark.sql.parquet.compression.codec"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(Scratch):
    """A scratch directory that cleans up each step's shuffle files once the step is materialized.

    Those files are never needed again, so peak disk usage is that of the largest step, not the sum of all steps.
    """

    def __init__(self, spark: SparkSession, codec: str | None = None) -> None:
        """``codec`` overrides the session's Parquet compression codec for intermediate results."""
        super().__init__(spark)
        self._settings = {_SHUFFLE_CLEANUP: "true"} | ({_CODEC: codec} if codec else {})

    def keep(self, rows: DataFrame, partition_by: str | None = None) -> DataFrame:
        original_settings = {name: self.spark.conf.get(name) for name in self._settings}
        self._configure(self._settings)
        try:
            return super().keep(rows, partition_by)
        finally:
            self._configure(original_settings)

    def _configure(self, settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            self.spark.conf.set(name, value)


class Corpus:
    """A set of documents with a unique key that is independent of partitioning.

    ``doc_order`` is the document id, with nulls sorting last. ``variant`` is 0 for unique ids, and a text hash
    that distinguishes documents with duplicate ids. ``rows`` holds the key and ``text`` of every input row,
    and ``texts`` is deduplicated to one row per document. Neither contains null text.
    """

    def __init__(self, docs: DataFrame) -> None:
        self.spark = docs.sparkSession
        limit_arrow_batches(self.spark)
        self._lasting = Workspace(self.spark)
        self._marker = unique_column_name(docs, "repeated_id")
        self._result = unique_column_name(docs, "result")
        doc_order = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_ORDER))
        text = F.coalesce(F.col("text").cast("string"), F.lit(""))

        duplicate_ids = (
            docs.groupBy(doc_order.alias(self._marker))
            .count()
            .filter("count > 1")
            .drop("count")
        )
        ids_are_unique = duplicate_ids.count() == 0
        if ids_are_unique:
            self._docs = docs
            variant = F.lit(0).cast("bigint")
        else:
            duplicate_ids = if_small(self._lasting.keep(duplicate_ids))
            self._docs = docs.join(
                duplicate_ids, doc_order == F.col(self._marker), "left"
            )
            variant = F.when(F.col(self._marker).isNull(), 0).otherwise(
                F.xxhash64(text).bitwiseOR(1)
            )
        self._key = (doc_order, variant)
        self.rows = self.texts = self._docs.select(doc_order, variant, text).toDF(
            *DOC_KEY, "text"
        )
        if not ids_are_unique:
            self.texts = self.rows.filter("variant = 0").union(
                self.rows.filter("variant != 0").distinct()
            )

    def text_bytes(self) -> int:
        """Return the total size of all texts in bytes."""
        return self.texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def texts_of(self, selected_docs: DataFrame, workspace: Scratch) -> DataFrame:
        """Join ``text`` onto ``selected_docs``, which must have at most one row per document."""
        return self.texts.join(if_small(workspace.keep(selected_docs)), list(DOC_KEY))

    def annotate(
        self,
        results: DataFrame,
        build_columns: Callable[[Column], Mapping[str, Column]],
        *,
        sparse: bool = True,
    ) -> DataFrame:
        """Add columns to the input rows from ``results``, which must have at most one row per document.

        ``build_columns`` receives each document's result as a struct, or null if it has none. The results are
        materialized eagerly, so their upstream data can be deleted afterwards. ``sparse`` results, which
        cover only some documents, are broadcast if they are small enough.
        """
        materialized = self._lasting.keep(results)
        materialized = (if_small(materialized) if sparse else materialized).select(
            F.struct("*").alias(self._result)
        )
        result, (doc_order, variant) = F.col(self._result), self._key
        joined = self._docs.join(
            materialized,
            (doc_order == result.doc_order) & (variant == result.variant),
            "left",
        )
        return joined.withColumns(dict(build_columns(result))).drop(
            self._result, self._marker
        )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Both the JVM and Python hold batches off-heap, and the default is only suitable for short rows.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def if_small(materialized: DataFrame) -> DataFrame:
    """Broadcast a materialized table if its size is at most ``BROADCAST_BYTES``. Larger tables use a shuffle join."""
    return broadcast_if_small(materialized, BROADCAST_BYTES)


def join_lookup(
    rows: DataFrame, lookup_table: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table that is unique on ``key``. Rows with hot keys are never shuffled."""
    return lookup_join(rows, lookup_table, key, how, BROADCAST_BYTES)


def doc_id(doc_order: Column) -> Column:
    """Convert ``doc_order`` back to the nullable document id."""
    return F.when(doc_order != NULL_ID_ORDER, doc_order)


def array_or_empty(array: Column) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(array, F.array())


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a helper column name that does not collide with any column of ``rows``, ignoring case."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate
