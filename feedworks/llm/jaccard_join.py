"""Cluster near-duplicate documents by the exact Jaccard similarity of their word shingle sets.

Similar pairs are found by the metric-space join in ``voronoi``. Unrelated texts are all at distance 1 from each
other and from every pivot, so a single region holding the whole corpus would be replicated to every cell. To
avoid this, the join's initial regions are built in three lossless steps:

1. Deduplicate identical shingle sets.
2. Prune sets that have too many unshared shingles to be similar to any other set.
3. Apply prefix filtering: similar sets must share one of their rarest shingles. The first set with such a
   shingle is the pivot of an initial region, and the other sets with that shingle are its members.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm import arrays
from feedworks.llm.components import connected_components
from feedworks.llm.corpus import DOC_KEY, Corpus, Workspace, doc_id
from feedworks.llm.postings import Postings, find_shared_positions
from feedworks.llm.voronoi import TASK_WEIGHT, JoinSettings, join_regions
from feedworks.llm.words import TokenizedTexts, build_shingle_sets
from feedworks.operators.joins import (
    HOT_ROWS,
    MAX_HOT_VALUES,
    hybrid_broadcast_join,
    splittable,
)

# Probing only the lower half of the hash range is enough to show that a set has too many unshared shingles.
_PROBE_HASH_THRESHOLD = 2**63
_DIGEST_COLUMNS = ["digest", "second_digest"]


def jaccard_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    count_links: bool = True,
    task_weight: int = TASK_WEIGHT,
) -> DataFrame:
    """Group documents into connected components by Jaccard similarity.

    Two documents are linked if their shingle sets satisfy 100 * intersection >= ``percent`` * union. Text is
    split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle is treated as a
    single shingle.

    Adds ``n_shingles``, ``component_id`` (the smallest document id in the component) and ``is_first`` (true for
    one document per component, the one with that id). With ``count_links``, also adds ``n_links``: the number
    of other documents directly linked to this one. Counting is slower for large near-duplicate clusters,
    because every link must be enumerated.

    A text that is null or has no words has no shingles and no links. A component that has only null ids
    has a null ``component_id``. Other edge cases follow the package conventions.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle has at least one word, and the percentage is from 1 to 100."
        )
    corpus = Corpus(docs)

    def build_output_columns(result: Column) -> dict[str, Column]:
        columns = {
            "n_shingles": result.size,
            "component_id": doc_id(result.component),
            "is_first": result.is_first,
        }
        return columns | ({"n_links": result.n_links} if count_links else {})

    with Workspace(corpus.spark) as workspace:
        summaries_df = workspace.keep(
            _summarize_shingle_sets(corpus.texts, shingle_words)
        )
        sets_df = workspace.keep(_deduplicate_sets(summaries_df))
        text_bytes = summaries_df.agg(F.sum("text_bytes")).first()[0] or 0
        candidates_df = corpus.texts_of(
            _find_candidate_sets(
                corpus.texts, sets_df, shingle_words, percent, text_bytes
            ),
            workspace,
        )
        members_df = _build_initial_regions(
            workspace.keep(_with_shingles(candidates_df, shingle_words)),
            percent,
            workspace,
        )
        links_df = workspace.keep(
            join_regions(
                members_df, JoinSettings(percent, count_links, task_weight), workspace
            )
        )
        return corpus.annotate(
            _map_groups_to_documents(summaries_df, sets_df, links_df, workspace),
            build_output_columns,
            sparse=False,
        )


def _compute_shingles(
    batch: pa.RecordBatch, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    offsets, data = arrays.string_buffers(batch["text"])
    return build_shingle_sets(
        TokenizedTexts(arrays.strings_from_buffers(offsets, data.tobytes().lower())),
        shingle_words,
    )


def _summarize_shingle_sets(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the ``size``, number of ``probes`` and digest of each document's shingle set."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            offsets, shingles = _compute_shingles(batch, shingle_words)
            summands = (
                (shingles < _PROBE_HASH_THRESHOLD).astype(np.int64),
                shingles,
                arrays.mix64(shingles),
            )
            sums = [
                arrays.segment_sums(values, offsets).view(np.int64)
                for values in summands
            ]
            sizes = [np.diff(arrays.string_buffers(batch["text"])[0]), np.diff(offsets)]
            yield pa.record_batch(
                [*batch.select(DOC_KEY).columns, *sizes, *sums], names=col_names
            )

    col_names = [*DOC_KEY, "text_bytes", "size", "probes", *_DIGEST_COLUMNS]
    return texts_df.mapInArrow(
        summarize_batches, ", ".join(f"{name} bigint" for name in col_names)
    )


def _deduplicate_sets(summaries_df: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with its ``first`` document, number of ``copies`` and ``set_id``."""
    grouped_sets = summaries_df.filter("size > 0").groupBy(
        *_DIGEST_COLUMNS, "size", "probes"
    )
    sets_df = grouped_sets.agg(
        F.min(F.struct(*DOC_KEY)).alias("first"), F.count("*").alias("copies")
    )
    return sets_df.withColumn("set_id", F.expr("first.doc_order ^ first.variant"))


def _find_candidate_sets(
    texts_df: DataFrame,
    sets_df: DataFrame,
    shingle_words: int,
    percent: int,
    text_bytes: int,
) -> DataFrame:
    """Filter out sets whose probes show too many unshared shingles to reach the similarity threshold."""

    def build_postings(batch: pa.RecordBatch) -> Postings:
        offsets, shingles = _compute_shingles(batch, shingle_words)
        probe_idx = np.flatnonzero(shingles < _PROBE_HASH_THRESHOLD)
        rows = arrays.counts_to_segment_ids(
            np.diff(np.searchsorted(probe_idx, offsets))
        )
        probe_hashes = shingles[probe_idx]
        return Postings(
            rows,
            probe_idx - offsets[rows],
            1,
            key=probe_hashes & 0xFFFFFFFF,
            route=probe_hashes,
        )

    shared_counts_df = find_shared_positions(
        texts_df, build_postings, text_bytes
    ).select(*DOC_KEY, "covered")
    probed_df = sets_df.select("first.*", "set_id", "copies", "size", "probes").join(
        shared_counts_df, list(DOC_KEY), "left"
    )
    candidates_df = probed_df.filter(
        f"100 * (probes - coalesce(covered, 0)) <= {100 - percent} * size"
    )
    return candidates_df.select(*DOC_KEY, "set_id", "copies")


def _with_shingles(candidates_df: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            offsets, shingles = _compute_shingles(batch, shingle_words)
            yield batch.drop_columns("text").append_column(
                "shingles", arrays.lists_from_buffers(offsets, shingles.view("i8"))
            )

    schema = "set_id bigint, copies bigint, shingles array<bigint>"
    return candidates_df.select("set_id", "copies", "text").mapInArrow(
        shingle_batches, schema
    )


def _build_initial_regions(
    sets_df: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Assign sets to regions by prefix filtering, so that every linked pair shares at least one region.

    With shingles sorted by ascending frequency, two linked sets must share a shingle in both of their prefixes.
    A set's prefix length is one more than the number of unmatched shingles that the threshold allows it.
    """
    exploded_df = sets_df.select("set_id", F.explode("shingles").alias("shingle"))
    shingle_counts_df = workspace.keep(
        exploded_df.groupBy("shingle").count().filter("count > 1")
    )
    shingles_by_frequency = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ]
    with_counts_df = hybrid_broadcast_join(
        exploded_df,
        shingle_counts_df,
        "shingle",
        _common_shingle_predicate(shingle_counts_df),
    )
    shared_shingles_df = (
        with_counts_df.repartition("set_id")
        .groupBy("set_id")
        .agg(shingles_by_frequency.alias("shingles"))
    )
    with_sizes_df = shared_shingles_df.join(
        sets_df.selectExpr("set_id", "copies", "size(shingles) AS size"), "set_id"
    )
    prefix_length = F.expr(
        f"int(size(shingles) - ({percent}L * size + 99) div 100 + 1)"
    )
    candidates_df = workspace.keep(
        with_sizes_df.withColumn("prefix", prefix_length).filter("prefix > 0")
    )

    prefixes_df = candidates_df.selectExpr(
        "set_id", "explode(slice(shingles, 1, prefix)) AS shingle"
    )
    pivots_df = prefixes_df.groupBy("shingle").agg(
        F.min("set_id").alias("pivot"), F.count("*").alias("sets")
    )
    prefix_matches_df = prefixes_df.join(
        splittable(pivots_df.filter("sets > 1").drop("sets")), "shingle"
    )
    regions_df = prefix_matches_df.groupBy("set_id").agg(
        F.sort_array(F.collect_set("pivot")).alias("pivots")
    )
    members_df = candidates_df.join(regions_df, "set_id").select(
        "*", F.posexplode("pivots").alias("place", "pivot")
    )
    assignments_df = members_df.withColumns(
        {
            "region": F.col("pivot").cast("string"),
            "earlier": F.slice("pivots", 1, "place"),
        }
    )
    return assignments_df.drop("prefix", "pivots", "place", "pivot")


def _common_shingle_predicate(shingle_counts_df: DataFrame) -> Column | None:
    """Return a predicate matching hot keys (shingles too frequent for one task), or None if there are none."""
    hot_shingles = (
        shingle_counts_df.filter(F.col("count") > HOT_ROWS)
        .orderBy(F.desc("count"), "shingle")
        .take(MAX_HOT_VALUES)
    )
    return (
        F.col("shingle").isin([row.shingle for row in hot_shingles])
        if hot_shingles
        else None
    )


def _map_groups_to_documents(
    summaries_df: DataFrame,
    sets_df: DataFrame,
    links_df: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    roots_df = connected_components(links_df.select("set_id", "root"), workspace).toDF(
        "set_id", "root"
    )
    linked_sets_df = sets_df.join(
        links_df.groupBy("set_id").agg(F.sum("n_links").alias("n_links")), "set_id"
    )
    with_roots_df = workspace.keep(
        linked_sets_df.join(roots_df, "set_id", "left").withColumn(
            "root", F.coalesce("root", "set_id")
        )
    )
    representatives_df = with_roots_df.groupBy("root").agg(
        F.min("first").alias("leader")
    )
    components_df = with_roots_df.join(splittable(representatives_df), "root").select(
        "set_id", "leader", "n_links"
    )
    duplicate_sets_df = sets_df.join(components_df, "set_id", "left").filter(
        "copies > 1 OR leader IS NOT NULL"
    )
    set_results_df = duplicate_sets_df.selectExpr(
        *_DIGEST_COLUMNS,
        "coalesce(leader, first) AS leader",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
    )
    return summaries_df.join(set_results_df, _DIGEST_COLUMNS, "left").selectExpr(
        *DOC_KEY,
        "size",
        "coalesce(leader.doc_order, doc_order) AS component",
        "coalesce(leader = struct(doc_order, variant), true) AS is_first",
        "coalesce(n_links, 0) AS n_links",
    )
