"""Rank documents for text queries by exact BM25, using an index of bit-sliced Bloom signatures.

The index is built per partition, so neither the index nor the texts are shuffled. For each block, a task sums
the bitmaps of a query's terms, weighted by each term's maximum score contribution. This gives an upper bound on
every document's score. Documents whose bound is below the task's current kth score are pruned, and the rest are
scored exactly. Each task emits only its top k per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.frames import empty_frame, union_all
from feedworks.llm import arrays
from feedworks.llm.corpus import Corpus, Workspace, doc_id
from feedworks.llm.signatures import (
    BLOCK_SCHEMA,
    LEVELS,
    Block,
    build_block,
    compute_probe_positions,
)
from feedworks.llm.words import encode_terms
from feedworks.scratch import Scratch

# Number of query terms handled per index scan. This bounds how much is collected and broadcast.
SHARD_TERMS = 250_000

_BLOCK_BYTES = 2 << 20
_BLOCK_DOCUMENTS = 2048
# Number of query terms, and of (term, document) pairs, that a task processes at once.
_BATCH_TERMS = 2048
_MAX_MATRIX_CELLS = 1 << 18
# Each block is one large row, so Parquet must check the row group size after every row.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_HIT_SCHEMA = "query bigint, doc_order bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25, so scores and ties are reproducible across machines. Defaults to k1 = 0.8 and b = 0.75.

    A score is the sum of weight times saturation over the query's terms, including repeated terms.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    FULL_SATURATION = 10**6

    def weights(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Return the inverse document frequency for each of ``doc_freqs``, scaled by 1000."""
        ratios = (
            (2 * num_docs + 2) / (2 * doc_freq + 1) for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def norms(
        self, doc_lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return each document's length normalisation factor as a percentage; 100 for average length."""
        scaled_lengths = [
            self.b_percent * length * num_docs // total_terms
            for length in doc_lengths.tolist()
        ]
        return 100 - self.b_percent + np.array(scaled_lengths, np.int64)

    def saturation(self, term_freqs: np.ndarray | int, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, which rises from 0 towards ``FULL_SATURATION``."""
        return (
            1000
            * self.FULL_SATURATION
            * term_freqs
            // np.maximum(1000 * term_freqs + self.k1_tenths * norms, 1)
        )


class SignatureIndex(NamedTuple):
    """The stored index ``blocks``, the number of ``documents`` with any terms, and their total length in ``terms``."""

    blocks: DataFrame
    documents: int
    terms: int


def rank_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, *, query_id: str = "item_id"
) -> DataFrame:
    """Build a temporary index of ``docs``, run ``search`` on it, and delete it afterwards."""
    with Workspace(docs.sparkSession) as workspace:
        return search(build_index(docs, workspace), queries, k, query_id=query_id)


def build_index(docs: DataFrame, scratch: Scratch) -> SignatureIndex:
    """Index the full ``text`` of every document. The index is valid for the lifetime of ``scratch``.

    A term is a run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lower-cased. A null
    text has no terms. Rows are deduplicated on id and text.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, _BLOCK_BYTES):
            for start in range(0, len(batch), _BLOCK_DOCUMENTS):
                yield build_block(*batch.slice(start, _BLOCK_DOCUMENTS).columns)

    path = scratch.folder("signatures")
    index_df = (
        Corpus(docs)
        .texts.select("doc_order", "text")
        .mapInArrow(build_blocks, BLOCK_SCHEMA)
    )
    index_df.write.options(**_SMALL_ROW_GROUPS).parquet(path)
    blocks = docs.sparkSession.read.schema(BLOCK_SCHEMA).parquet(path)
    lengths = blocks.select(F.explode("lengths").alias("length"))
    return SignatureIndex(
        blocks,
        *lengths.selectExpr("count_if(length > 0)", "coalesce(sum(length), 0)").first(),
    )


def search(
    index: SignatureIndex,
    queries: DataFrame,
    k: int = 10,
    *,
    query_id: str = "item_id",
    ranking: Bm25 = Bm25(),
    shard_terms: int = SHARD_TERMS,
) -> DataFrame:
    """Return up to ``k`` top-scoring documents for each query's ``text``, keeping only scores above 0.

    The result has the query id, a 1-based ``rank``, ``doc_id`` and ``score``. Ties are broken by ascending id,
    nulls last. Queries are deduplicated on id and text; different texts with the same id are ranked
    separately. A query returns no rows if its text is null or has no terms, or if the index is empty. No
    other column is read. The index is scanned roughly once per ``shard_terms`` query terms.
    """
    if k < 1:
        raise ValueError("At least one document must be asked for.")
    spark = queries.sparkSession
    with Workspace(spark) as workspace:
        deduped = queries.select(
            F.col(query_id).alias("id"), F.col("text").cast("string")
        ).distinct()
        keyed = workspace.keep(
            deduped.filter("text IS NOT NULL").withColumn(
                "query", F.monotonically_increasing_id()
            )
        )
        terms = keyed.select("query", "text").mapInArrow(
            _count_terms, "query bigint, term string, repeats bigint"
        )
        terms = workspace.keep(terms)
        num_shards = math.ceil(terms.count() / shard_terms) if index.documents else 0
        shard_hits = [empty_frame(spark, _HIT_SCHEMA)]
        for shard_id in range(num_shards):
            shard = terms.filter(
                F.pmod(F.xxhash64("query"), num_shards) == shard_id
            ).toArrow()
            shard_hits += (
                [_search_shard(index, shard, k, ranking, workspace)]
                if shard.num_rows
                else []
            )

        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "doc_order")
        )
        top_k = (
            union_all(shard_hits)
            .withColumn("rank", rank)
            .filter(F.col("rank") <= k)
            .join(keyed, "query")
        )
        result = top_k.select(
            F.col("id").alias(query_id),
            "rank",
            doc_id(F.col("doc_order")).alias("doc_id"),
            "score",
        )
        return Workspace(spark).keep(result)


class TopKAccumulator:
    """Track the running top ``k`` documents for a batch of queries.

    Query ``q`` has ``sizes[q]`` entries in ``terms``, each with its ``probes`` and a weight that includes repeats.
    ``rescored`` counts the (query, document) pairs that the upper bounds could not prune.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        terms: np.ndarray,
        probes: np.ndarray,
        weights: np.ndarray,
        k: int,
        ranking: Bm25,
    ) -> None:
        self._sizes = sizes
        self._firsts = arrays.counts_to_offsets(sizes)[:-1]
        self._terms = terms
        self._probes = probes
        self._weights = weights
        self._k = k
        self._ranking = ranking
        self._needed = np.ones(len(sizes), np.int64)
        self.queries = self.doc_orders = self.scores = np.empty(0, np.int64)
        self.rescored = 0

    def visit(self, block: Block, norms: np.ndarray) -> None:
        """Update the top k from a block, scoring the k highest bounds first to raise the pruning threshold."""
        bounds = self.upper_bounds(block, norms)
        kth_index = max(len(bounds) - self._k, 0)
        has_top_bound = bounds >= np.partition(bounds, kth_index, axis=0)[kth_index]
        for mask in (has_top_bound, ~has_top_bound):
            documents, queries = np.nonzero(mask & (bounds >= self._needed))
            self.rescored += len(queries)
            for chunk in arrays.slices(self._sizes[queries], _MAX_MATRIX_CELLS):
                scores = self._exact_scores(
                    block, norms, documents[chunk], queries[chunk]
                )
                self._admit(
                    queries[chunk],
                    block.per_document("doc_orders")[documents[chunk]],
                    scores,
                )

    def upper_bounds(self, block: Block, norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score of each (document, query) pair."""
        max_saturations = [
            self._ranking.saturation(next_level - 1, norms) for next_level in LEVELS[1:]
        ]
        gains = np.diff(
            [*max_saturations, np.full(len(norms), self._ranking.FULL_SATURATION)],
            axis=0,
            prepend=0,
        )
        bounds = np.zeros((len(norms), len(self._sizes)), np.int64)
        step = max(_MAX_MATRIX_CELLS // (8 * len(self._terms)), 1)
        for doc_indices, bitmaps in block.bitmaps(self._probes):
            for start in range(0, bitmaps.shape[1], step):
                documents = doc_indices[8 * start : 8 * (start + step)]
                for gain, bitmap in zip(gains, bitmaps, strict=True):
                    bits = np.unpackbits(
                        bitmap[start : start + step], axis=0, count=len(documents)
                    )
                    weight_sums = np.add.reduceat(
                        bits * self._weights, self._firsts, axis=1
                    )
                    bounds[documents] += gain[documents, None] * weight_sums
        return bounds

    def _exact_scores(
        self,
        block: Block,
        norms: np.ndarray,
        documents: np.ndarray,
        queries: np.ndarray,
    ) -> np.ndarray:
        sizes = self._sizes[queries]
        term_indices = arrays.concat_ranges(self._firsts[queries], sizes)
        documents = np.repeat(documents, sizes)
        saturations = self._ranking.saturation(
            block.uses(documents, self._terms[term_indices]), norms[documents]
        )
        return arrays.segment_sums(
            self._weights[term_indices] * saturations, arrays.counts_to_offsets(sizes)
        )

    def _admit(
        self, queries: np.ndarray, doc_orders: np.ndarray, scores: np.ndarray
    ) -> None:
        meets_threshold = scores >= self._needed[queries]
        pairs = (
            (self.queries, queries),
            (self.doc_orders, doc_orders),
            (self.scores, scores),
        )
        queries, doc_orders, scores = (
            np.concatenate([existing, new[meets_threshold]]) for existing, new in pairs
        )
        order = np.lexsort((doc_orders, -scores, queries))
        starts, counts = arrays.run_bounds(arrays.run_start_mask(queries[order]))
        top_k = order[arrays.concat_ranges(starts, np.minimum(counts, self._k))]
        kth = starts[counts >= self._k] + self._k - 1
        self._needed[queries[order[kth]]] = scores[order[kth]]
        self.queries, self.doc_orders, self.scores = (
            queries[top_k],
            doc_orders[top_k],
            scores[top_k],
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches):
        vocab, term_ids, lengths = encode_terms(batch["text"])
        keys, term_freqs = np.unique(
            arrays.counts_to_segment_ids(lengths) * len(vocab) + term_ids,
            return_counts=True,
        )
        query_indices, terms = np.divmod(keys, max(len(vocab), 1))
        yield pa.record_batch(
            {
                "query": batch["query"].take(query_indices),
                "term": vocab.take(terms),
                "repeats": term_freqs,
            }
        )


def _blocks(batches: Iterator[pa.RecordBatch], vocab: pa.Array) -> Iterator[Block]:
    arrays.release_memory()
    return (
        Block(batch.slice(row, 1), vocab)
        for batch in batches
        for row in range(len(batch))
    )


def _search_shard(
    index: SignatureIndex, shard: pa.Table, k: int, ranking: Bm25, scratch: Scratch
) -> DataFrame:
    """Return each task's top ``k`` documents for the queries whose term counts are in ``shard``."""
    shard = shard.sort_by("query")
    sc = scratch.spark.sparkContext
    encoded = shard["term"].combine_chunks().dictionary_encode()
    vocab_bc = sc.broadcast(encoded.dictionary)
    terms = encoded.indices.to_numpy()

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zeros = np.zeros(len(vocab_bc.value), np.int64)
        doc_freqs = sum(
            (block.holders() for block in _blocks(batches, vocab_bc.value)), zeros
        )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    counts = index.blocks.select("vocabulary", "holders").mapInArrow(
        count_doc_freqs, "term bigint, holders bigint"
    )
    matched_terms, totals = counts.groupBy("term").sum("holders").toArrow().columns
    weights = np.zeros(len(encoded.dictionary), np.int64)
    weights[matched_terms.to_numpy()] = ranking.weights(
        totals.to_numpy(), index.documents
    )
    query_terms_bc = sc.broadcast(
        (shard["query"].to_numpy(), terms, weights[terms] * shard["repeats"].to_numpy())
    )
    corpus_size = index.documents, index.terms

    def find_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (term_query_ids, terms, weights), probes = (
            query_terms_bc.value,
            compute_probe_positions(vocab_bc.value),
        )
        queries, sizes = np.unique(term_query_ids, return_counts=True)
        offsets = arrays.counts_to_offsets(sizes)
        accumulators = []
        for chunk in arrays.slices(sizes, _BATCH_TERMS):
            span = slice(offsets[chunk.start], offsets[chunk.stop])
            acc = TopKAccumulator(
                sizes[chunk],
                terms[span],
                probes.take(terms[span], axis=2),
                weights[span],
                k,
                ranking,
            )
            accumulators.append((queries[chunk], acc))
        for block in _blocks(batches, vocab_bc.value):
            norms = ranking.norms(block.per_document("lengths"), *corpus_size)
            for _, acc in accumulators:
                acc.visit(block, norms)
        for query_ids, acc in accumulators:
            yield pa.record_batch(
                {
                    "query": query_ids[acc.queries],
                    "doc_order": acc.doc_orders,
                    "score": acc.scores,
                }
            )

    hits = scratch.keep(
        index.blocks.drop("holders").mapInArrow(find_top_k, _HIT_SCHEMA)
    )
    for broadcast in (vocab_bc, query_terms_bc):
        broadcast.unpersist()
    return hits
