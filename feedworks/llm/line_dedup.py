"""Deduplicate near-duplicate lines across a corpus, using DataFrame operations only.

1. Lines are normalised, and exact duplicates are reduced to their first occurrence.
2. ``line_candidates`` generates candidate pairs, which are verified by edit similarity.
3. Verified pairs are clustered into connected components, and only the first line of each cluster is kept.

To avoid enumerating every pair in a large cluster, its lines are first connected through neighbouring seeds.
The SimHash block join, and a wider seed search over lines that already have candidates, then generate only
pairs that are still in different clusters. The final clusters are the components of all verified pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.evaluation import evaluate_once
from feedworks.llm.components import connected_components
from feedworks.llm.corpus import (
    DOC_KEY,
    Corpus,
    Workspace,
    if_small,
    join_lookup,
    array_or_empty,
)
from feedworks.llm.line_candidates import (
    filter_cross_group_pairs,
    find_block_pairs,
    passes_seed_extension,
    find_piece_pairs,
    find_seed_pairs,
)
from feedworks.session import get_shuffle_partitions

GROUP_ROWS = 4096
# Matches any run of spaces, punctuation, tabs, carriage returns and no-break spaces, except a single space.
_WORD_SEPARATOR = r"[\p{P}\t\r\xA0 ](?:(?<! )|(?=[\p{P}\t\r\xA0 ]))[\p{P}\t\r\xA0 ]*"
_LINE_KEY = (*DOC_KEY, "line_no")
_PAIR_KEY = ("node", "other_node")
# Above this length, additional linear-time upper bounds are tried before the full edit distance.
_LONG_LINE_CHARS = 2000
_CHUNK_CHARS = 200
_PHRASE_WORDS = 5
# Anchor length, anchor spacing, and the length above which an unanchored segment counts as fully replaced.
_ANCHOR_CHARS = 10
_ANCHOR_STEP = 24
_UNANCHORED_CHARS = 128
# When a line has many variants, the ones that match may not be adjacent, so a wider window is needed.
_EXTENDED_SEED_WINDOW = 6


def dedup_lines(
    docs: DataFrame,
    *,
    radius: int = 3,
    min_similarity: float = 0.8,
    seeds: int = 32,
    exact: bool = False,
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """Remove near-duplicate lines from ``text``, keeping the first line of each cluster.

    Text is split on line feeds. Each line is normalised to its lower-cased words, without punctuation and
    joined by single spaces. Two lines match if 1 - edit distance / longer length is at least ``min_similarity``.
    Lines are ordered by document id, then by line number. Adds ``n_lines``, the original line count, and
    ``removed_lines``, the zero-based indices of the removed lines. Buckets with more than ``group_rows``
    lines are split across tasks.

    There are no false positives, and every match whose fingerprints are within Hamming distance ``radius`` is
    found. Other matches are found using about ``seeds`` substrings per line. All of these can fail if a line has
    a typo in nearly every word; more seeds improve recall. With ``exact``, every match is found, at a cost that
    is quadratic in the number of lines.

    Lines without words are always kept. Null text stays null, and null or empty text has no lines. Different
    texts with the same id are ordered by hash. Other edge cases follow the package-level rules.
    """
    if not 0 <= radius < 32 or not 0 < min_similarity <= 1 or seeds < 1:
        raise ValueError(
            "The radius must be from 0 to 31, the similarity above 0 and at most 1, and seeds positive."
        )
    corpus = Corpus(docs)
    with Workspace(corpus.spark, codec="zstd") as workspace:
        occurrences, lines = _extract_distinct_lines(corpus.texts, workspace)

        def build_clusters(pairs: DataFrame, *known_edges: DataFrame) -> DataFrame:
            """Verify ``pairs`` and map each matched ``node`` to the ``root`` of its cluster."""
            edges = _verify_pairs(pairs, lines, min_similarity, workspace)
            components = connected_components(
                edges.union(*known_edges) if known_edges else edges, workspace
            )
            return workspace.keep(
                components.union(components.select("root", "root").distinct())
            )

        seed_pairs = workspace.keep(
            find_seed_pairs(lines, seeds, min_similarity, group_rows, workspace)
        )
        roots = build_clusters(seed_pairs)
        paired_lines = _get_paired_lines(
            seed_pairs.filter("NOT is_lone").select(*_PAIR_KEY).union(roots),
            lines,
            workspace,
        )
        extended_pairs = filter_cross_group_pairs(
            find_seed_pairs(
                paired_lines,
                seeds,
                min_similarity,
                group_rows,
                workspace,
                _EXTENDED_SEED_WINDOW,
            ),
            roots,
        )
        block_pairs = find_block_pairs(
            lines, roots, radius, min_similarity, group_rows, workspace
        )
        roots = build_clusters(
            workspace.keep(
                block_pairs.unionByName(extended_pairs, allowMissingColumns=True)
            ),
            roots,
        )
        if exact:
            roots = build_clusters(
                workspace.keep(
                    find_piece_pairs(
                        lines, roots, min_similarity, group_rows, workspace
                    )
                ),
                roots,
            )

        duplicates = join_lookup(
            occurrences, _find_first_occurrences(lines, roots, workspace), ["digest"]
        ).filter("place != first")
        by_document = duplicates.select("place.*").groupBy(*DOC_KEY)
        return corpus.annotate(
            by_document.agg(F.sort_array(F.collect_list("line_no")).alias("lines")),
            _remove_lines,
        )


def _extract_distinct_lines(
    texts: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the occurrences (``place``, ``digest``) of non-empty normalised lines, and the distinct lines."""
    normalised_text = F.regexp_replace(F.lower("text"), _WORD_SEPARATOR, " ")
    exploded = texts.select(
        *DOC_KEY, F.posexplode(F.split(normalised_text, "\n")).alias("line_no", "line")
    )
    non_empty = exploded.select(
        F.struct(*_LINE_KEY).alias("place"), F.trim("line").alias("line")
    ).filter("line != ''")
    with Workspace(workspace.spark, codec="zstd") as temp_workspace:
        occurrences = temp_workspace.keep(
            non_empty.withColumn("digest", F.xxhash64("line"))
        )
        lines = occurrences.groupBy("digest").agg(
            *map(F.expr, ("min(place) first", "count(*) copies", "min(line) line"))
        )
        return workspace.keep(occurrences.drop("line")), workspace.keep(
            lines.withColumn("node", F.monotonically_increasing_id())
        )


def _find_first_occurrences(
    lines: DataFrame, roots: DataFrame, workspace: Workspace
) -> DataFrame:
    """Map the ``digest`` of each line with exact or near duplicates to the ``first`` position in its cluster."""
    clustered = (
        lines.drop("line")
        .join(if_small(roots), "node", "left")
        .filter("copies > 1 OR root IS NOT NULL")
    )
    clustered = workspace.keep(clustered.withColumn("root", F.coalesce("root", "node")))
    first_per_cluster = workspace.keep(
        clustered.groupBy("root").agg(F.min("first").alias("first"))
    )
    return workspace.keep(
        join_lookup(
            clustered.select("digest", "root"), first_per_cluster, ["root"]
        ).drop("root")
    )


def _get_paired_lines(
    pairs: DataFrame, lines: DataFrame, workspace: Workspace
) -> DataFrame:
    paired_nodes = workspace.keep(
        pairs.select(F.explode(F.array(*_PAIR_KEY)).alias("node")).distinct()
    )
    return workspace.keep(
        lines.join(if_small(paired_nodes), "node", "left_semi").select("node", "line")
    )


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, min_similarity: float, workspace: Workspace
) -> DataFrame:
    """Return the ``pairs`` whose edit similarity is at least ``min_similarity``.

    Common leading and trailing words are trimmed first, which does not change the edit distance. Cheap
    upper bounds then resolve most pairs.
    """
    texts = _get_paired_lines(pairs, lines, workspace)
    joined = pairs.join(texts, "node").join(
        texts.toDF("other_node", "other_line"), "other_node"
    )
    joined = (
        joined.filter(passes_seed_extension(_LONG_LINE_CHARS))
        if "is_lone" in pairs.columns
        else joined
    )
    joined = joined.repartition(
        get_shuffle_partitions(workspace.spark), *_PAIR_KEY
    ).select(
        *_PAIR_KEY,
        F.expr(
            f"int(greatest(length(line), length(other_line)) * (1 - {min_similarity}D) + 1e-9) AS allowed"
        ),
        evaluate_once(
            words=F.split("line", " "), other_words=F.split("other_line", " ")
        ),
    )
    word_cols = [F.col("words"), F.col("other_words")]
    min_word_count = F.least(*map(F.size, word_cols))

    def common_prefix_length(left: Column, right: Column) -> Column:
        first_mismatch = F.array_position(
            F.zip_with(left, right, lambda a, b: a.eqNullSafe(b)), False
        )
        return F.pmod(first_mismatch - 1, min_word_count + 1).cast("int")

    # Keep one common word at each end so that spaces adjacent to a difference are counted.
    prefix_length = F.greatest(F.col("head") - 1, F.lit(0))
    suffix_length = F.greatest(
        F.least("tail", min_word_count - F.col("head")) - 1, F.lit(0)
    )
    left_words, right_words = (
        F.slice(words, prefix_length + 1, F.size(words) - prefix_length - suffix_length)
        for words in word_cols
    )
    trimmed = (
        joined.select(
            "*",
            evaluate_once(
                head=common_prefix_length(*word_cols),
                tail=common_prefix_length(*map(F.reverse, word_cols)),
            ),
        )
        .select(
            *_PAIR_KEY,
            "allowed",
            evaluate_once(words=left_words, other_words=right_words),
        )
        .select(
            "*",
            evaluate_once(
                one=F.array_join("words", " "), other=F.array_join("other_words", " ")
            ),
        )
    )
    long_line_check = f"length(one) > {_LONG_LINE_CHARS} AND ({_phrase_bound()} <= allowed OR {_chunk_bound()} <= allowed)"
    anchor_check = f"length(one) > {_UNANCHORED_CHARS} AND {_anchor_bound()} <= allowed"
    is_similar = f"{_word_bound()} <= allowed OR {long_line_check} OR {anchor_check} OR levenshtein(one, other, allowed) >= 0"
    return trimmed.filter(is_similar).select(*_PAIR_KEY)


def _sum_costs_sql(costs: str) -> str:
    return f"aggregate({costs}, 0L, (total, cost) -> total + cost)"


def _word_bound() -> str:
    """Build SQL that bounds the edit distance by replacing each word that differs at the same position."""
    return _sum_costs_sql(
        "zip_with(words, other_words, (a, b) -> if(a = b, 0, greatest(length(a), length(b)) + 1))"
    )


def _phrase_bound() -> str:
    """Build SQL that bounds the edit distance by keeping only words that start a shared n-gram, at any offset.

    The bound is null unless the shared n-grams are in the same order. The low byte of each n-gram hash encodes
    the length of its first word.
    """
    hash_template = f"xxhash64(slice({{0}}, at + 1, {_PHRASE_WORDS})) << 8 | least(length(word) + 1, 255)"
    left_hashes, right_hashes = (
        f"transform({column}, (word, at) -> {hash_template.format(column)})"
        for column in ("words", "other_words")
    )
    shared_chars = _sum_costs_sql(
        "transform(array_intersect(p.a, p.b), name -> name & 255)"
    )
    in_order = "array_intersect(p.a, p.b) = array_intersect(p.b, p.a)"
    cost = f"if({in_order}, length(one) + length(other) + 2 - 2 * {shared_chars}, NULL)"
    return f"transform(array(struct({left_hashes} AS a, {right_hashes} AS b)), p -> {cost})[0]"


def _chunk_bound() -> str:
    """Build SQL that sums the edit distances between fixed-size chunks at the same offsets."""
    chunks = ", ".join(
        f"regexp_extract_all({column}, '(?s).{{1,{_CHUNK_CHARS}}}', 0)"
        for column in ("one", "other")
    )
    return _sum_costs_sql(
        f"zip_with({chunks}, (a, b) -> levenshtein(coalesce(a, ''), coalesce(b, '')))"
    )


def _anchor_bound() -> str:
    """Build SQL that sums the edit distances between segments aligned on anchors.

    Both lines are split where an anchor from the first next occurs in the second, so the alignment follows shifts
    caused by scattered edits. The sum is an upper bound on the edit distance for any choice of split points.
    """

    def cumulative_cost_sql(left_end: str, right_end: str) -> str:
        left_length = f"{left_end} - cut.at"
        right_length = f"{right_end} - cut.other_at"
        a = f"substr(one, cut.at, {left_length})"
        b = f"substr(other, cut.other_at, {right_length})"
        max_length = f"greatest({left_length}, {right_length})"
        return f"cut.cost + if({max_length} > {_UNANCHORED_CHARS}, {max_length}, if({a} = {b}, 0, levenshtein({a}, {b})))"

    anchor_position = (
        f"locate(substr(one, place, {_ANCHOR_CHARS}), other, cut.other_at)"
    )
    next_split = f"struct(place AS at, found AS other_at, {cumulative_cost_sql('place', 'found')} AS cost)"
    return f"""aggregate(
        sequence(1, length(one) + 1, {_ANCHOR_STEP}),
        struct(1 AS at, 1 AS other_at, 0 AS cost),
        (cut, place) -> transform(array({anchor_position}), found -> if(found < cut.other_at, cut, {next_split}))[0],
        cut -> {cumulative_cost_sql("length(one) + 1", "length(other) + 1")})"""


def _remove_lines(result: Column) -> dict[str, Column]:
    text = F.col("text").cast("string")
    lines = F.split(text, "\n")

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), result.lines
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    # Bind the split lines to a lambda variable via a one-element array to avoid re-splitting for every line.
    deduplicated_text = F.transform(F.array(lines), join_retained_lines)[0]
    return {
        "text": F.when(result.isNull(), text).otherwise(deduplicated_text),
        "n_lines": F.when(text != "", F.size(lines)).otherwise(0).cast("bigint"),
        "removed_lines": array_or_empty(result.lines),
    }
