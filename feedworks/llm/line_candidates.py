"""Two strategies for generating candidate line pairs for edit distance checks, using only DataFrame operations.

*Pigeonhole blocks.* Each line gets a 64-bit SimHash of its words, which is split into blocks. Two fingerprints within
Hamming distance ``radius`` agree on all but at most ``radius`` blocks, so joining on each such block combination finds
every close pair (Manku et al., 2007). The same principle applies to text: n edits leave one of n + 1 pieces intact.

*Seeds.* Most edits change more SimHash bits than that, but leave substrings of the line intact. Each line therefore
emits short substrings (seeds) at content-defined positions. All seeds are sorted, and each is paired with its
predecessor, with which it shares the longest prefix. A match thus only needs to be long enough to be distinctive in
the corpus, and the cost is linear in the number of lines.

All functions take distinct ``lines`` with a ``node`` id and the normalised ``line``.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.frames import union_all
from feedworks.llm.corpus import Workspace, if_small
from feedworks.operators.joins import splittable, block_salted_join

_MAX_RANDOM_COLLISIONS = 64
# Masks for the lowest bit of each of eight, or two, counters packed into a 64-bit integer.
_EIGHT_COUNTS = 0x0101010101010101
_TWO_COUNTS = 0x0000000100000001
_PIECE_WORDS = 127

# Minimum line size in bytes per tier. Tiers are sorted separately so long lines do not hide matches of short ones.
_TIERS = (0, 20, 48)
# Bytes in a seed, and in its head, for each bit of log2(number of seeds in the tier).
_SEED_BYTES_PER_BIT = 0.6
_HEAD_BYTES_PER_BIT = 0.3
# Number of seeds per line that are on disk at one time.
_SEEDS_PER_STEP = 16
# Scattered edits barely shift the text, so one seed suffices if its shift is within this fraction of the maximum.
_SMALL_SHIFT = 0.25
_EXTENSION_BYTES = 40
# Each skewed seed's lines are salted in one of this many ways, so their chains of pairs overlap and connect.
_PARTITIONING_ROUNDS = 3


def fingerprints(lines: DataFrame) -> DataFrame:
    """Compute each line's ``length`` and SimHash ``fingerprint``.

    Each distinct word has one vote, so frequent words and separators do not make all long lines look similar.
    Votes are counted in chunks small enough to pack eight counters into one sum. Nearly every line is a single
    chunk. The counters are then widened to two per integer and summed across chunks for the remaining lines.
    """
    key_cols = ["node", "length"]
    word_hashes = (
        lines.selectExpr(
            "node",
            "length(line) AS length",
            "array_distinct(split(line, ' ')) AS words",
        )
        .withColumn("is_long", F.size("words") > _PIECE_WORDS)
        .select(
            *key_cols, "is_long", F.posexplode_outer("words").alias("word_no", "word")
        )
        .selectExpr(
            *key_cols,
            "is_long",
            f"word_no - word_no % {_PIECE_WORDS} AS piece",
            "xxhash64(word) AS hash",
        )
    )
    narrow = (
        f"coalesce(sum((hash >>> {bit}) & {_EIGHT_COUNTS}), 0L) AS narrow_{bit}"
        for bit in range(8)
    )
    wide = (
        f"(narrow_{bit % 8} >>> {bit // 8 * 8}) & {0xFF * _TWO_COUNTS} AS votes_{bit}"
        for bit in range(32)
    )
    counts = word_hashes.groupBy(*key_cols, "piece").agg(
        *map(F.expr, ("max(is_long) is_long", "count(*) voters", *narrow))
    )
    chunk_votes = counts.selectExpr(*key_cols, "is_long", "voters", *wide)
    sum_exprs = (
        f"coalesce(sum({name}), 0L)"
        for name in ("voters", *(f"votes_{bit}" for bit in range(32)))
    )
    line_votes = chunk_votes.filter("NOT is_long").union(
        chunk_votes.filter("is_long")
        .groupBy(*key_cols, "is_long")
        .agg(*map(F.expr, sum_exprs))
    )

    # Adding this bias to a counter sets bit 30 if and only if the count is a majority.
    bias = f"({2**30 - 1} - (voters >> 1)) * {_TWO_COUNTS} AS bias"
    fingerprint = " | ".join(
        f"((((votes_{bit} + bias) >>> 30) & {_TWO_COUNTS}) << {bit})"
        for bit in range(32)
    )
    return line_votes.selectExpr("*", bias).selectExpr(
        *key_cols, f"{fingerprint} AS fingerprint"
    )


def block_masks(radius: int, num_lines: int) -> list[int]:
    """Return bit masks such that fingerprints within Hamming distance ``radius`` match under at least one.

    More blocks give more, and wider, masks. Uses the fewest blocks that keep random collisions per line low
    for ``num_lines`` lines. The block count does not affect which pairs are found.
    """
    num_blocks = radius + 1
    while (
        num_blocks < 64
        and num_lines >> (64 * (num_blocks - radius) // num_blocks)
        > _MAX_RANDOM_COLLISIONS
    ):
        num_blocks += 1
    block_bits = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(block_bits, num_blocks - radius)
    ]


def find_block_pairs(
    lines: DataFrame,
    roots: DataFrame,
    radius: int,
    min_similarity: float,
    rows_per_task: int,
    workspace: Workspace,
) -> DataFrame:
    """Find all pairs with different ``roots``, compatible lengths and fingerprints within ``radius`` bits."""
    fingerprint_df = workspace.keep(_with_root(fingerprints(lines), roots))
    keys = (
        F.col("fingerprint").bitwiseOR(~mask)
        for mask in block_masks(radius, fingerprint_df.count())
    )
    is_close = _passes_length_filter(min_similarity) & F.expr(
        f"bit_count(one.fingerprint ^ other.fingerprint) <= {radius}"
    )
    return _find_bucket_pairs(
        fingerprint_df.withColumn("bucket", F.explode(F.array(*keys))),
        is_close,
        rows_per_task,
        workspace,
    )


def find_piece_pairs(
    lines: DataFrame,
    roots: DataFrame,
    min_similarity: float,
    rows_per_task: int,
    workspace: Workspace,
) -> DataFrame:
    """Find all pairs with different ``roots`` that share an n-gram of the length their edits must leave intact.

    There are no false negatives, but the n-grams have only about four characters, so few dissimilar pairs are pruned.
    """
    longer_lengths = f"sequence(length, int(length / {min_similarity}D + 1e-6))"
    sizes = f"transform({longer_lengths}, longer -> longer div (floor(longer * (1 - {min_similarity}D) + 1e-9) + 1))"
    with_sizes = lines.selectExpr(
        "node", "length(line) AS length", "encode(line, 'UTF-32') AS points"
    ).selectExpr("*", f"explode(array_distinct({sizes})) AS size")
    ngram_hash = "xxhash64(substring(points, int(-4 * at), int(4 * size)))"
    bucket_expr = f"explode(array_distinct(transform(sequence(size, length), at -> {ngram_hash}))) AS bucket"
    bucketed_df = _with_root(
        with_sizes.selectExpr("node", "length", bucket_expr), roots
    )
    return _find_bucket_pairs(
        workspace.keep(bucketed_df),
        _passes_length_filter(min_similarity),
        rows_per_task,
        workspace,
    )


def find_seed_pairs(
    lines: DataFrame,
    num_seeds: int,
    min_similarity: float,
    rows_per_task: int,
    workspace: Workspace,
    max_lag: int = 1,
) -> DataFrame:
    """Find line pairs with seeds within ``max_lag`` rows in sort order, at positions that their edits could align.

    Each line has about ``num_seeds`` seeds. Each pair has the positions of its ``first_seed`` and ``last_seed``, and
    ``is_lone`` is true if both belong to a single match.
    """
    tiered_df = _assign_tiers(lines, num_seeds, min_similarity)
    sample = _extract_seeds(
        tiered_df.filter(_is_sampled(rows_per_task)), num_seeds
    ).selectExpr("xxhash64(head, rest) AS bucket")
    skewed_buckets = workspace.keep(_find_skewed_buckets(sample, rows_per_task))
    skewed_buckets = None if skewed_buckets.isEmpty() else if_small(skewed_buckets)

    def pair_neighbours(seeds_df: DataFrame) -> DataFrame:
        if skewed_buckets is not None:
            salt = f"pmod(xxhash64(node, pmod(crowded, {_PARTITIONING_ROUNDS})), tasks)"
            with_skew = seeds_df.join(
                skewed_buckets, F.expr("xxhash64(head, rest) = crowded"), "left"
            )
            seeds_df = with_skew.withColumn(
                "head", F.expr(f"if(crowded IS NULL, head, hash(crowded, {salt}))")
            )
        # Break ties between equal seeds by line length, prefix length or suffix length, depending on the head.
        size, pos = _unpack_int_pair(F.col("where"))
        tiebreaker = (
            F.when(F.col("head") % 3 == 0, size)
            .when(F.col("head") % 3 == 1, pos)
            .otherwise(size - pos)
        )
        window = Window.partitionBy("head").orderBy("rest", tiebreaker, "node")
        predecessors = (
            F.struct(
                *(
                    F.lag(name, lag).over(window).alias(f"other_{name}")
                    for name in ("node", "where")
                )
            )
            for lag in range(1, max_lag + 1)
        )
        # Repartition first so that the tiebreaker, which is derived from the other columns, is not shuffled.
        repartitioned = seeds_df.select("head", "rest", "where", "node").repartition(
            "head"
        )
        pairs = repartitioned.withColumn("earlier", F.array(*predecessors)).select(
            "node", "where", F.inline("earlier")
        )
        other_size, other_pos = _unpack_int_pair(F.col("other_where"))
        shift = F.abs(pos - other_pos) + F.abs(size - pos - other_size + other_pos)
        max_shift = F.greatest(size, other_size) * (1 - min_similarity) + 1
        is_sufficient = (shift <= max_shift * _SMALL_SHIFT) | (
            F.least(size, other_size) < _TIERS[-1]
        )
        # Packing both positions into one integer allows hash aggregation. A struct would sort all matches twice.
        positions = F.when(
            F.expr("node < other_node"), _pack_int_pair(pos, other_pos)
        ).otherwise(_pack_int_pair(other_pos, pos))
        match_cols = (
            *_order_node_pair(),
            positions.alias("places"),
            is_sufficient.alias("is_enough"),
        )
        return pairs.filter(shift <= max_shift).select(*match_cols)

    num_steps = math.ceil(num_seeds / _SEEDS_PER_STEP)
    matches = union_all(
        workspace.keep(
            pair_neighbours(_extract_seeds(tiered_df, num_seeds, step, num_steps))
        )
        for step in range(num_steps)
    )
    first = _unpack_int_pair(F.min("places"))
    last = _unpack_int_pair(F.max("places"))
    candidates = matches.groupBy("node", "other_node").agg(
        F.struct(first[0].alias("at"), first[1].alias("other_at")).alias("first_seed"),
        F.struct(last[0].alias("at"), last[1].alias("other_at")).alias("last_seed"),
        # Overlapping seeds come from a single match, which may be coincidental.
        (last[0] - first[0] < 8).alias("is_lone"),
        F.bool_or("is_enough").alias("is_enough"),
    )
    return candidates.filter("is_enough OR NOT is_lone").drop("is_enough")


def filter_cross_group_pairs(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Keep the ``pairs`` that link a group to an ungrouped line or to a different group."""
    roots = if_small(roots)
    with_roots = pairs.join(roots, "node", "left").join(
        roots.toDF("other_node", "other_root"), "other_node", "left"
    )
    return with_roots.filter("NOT root <=> other_root").select(pairs.columns)


def passes_seed_extension(long_line_bytes: int) -> Column:
    """Return a predicate that rejects chance matches, where ``line`` and ``other_line`` differ next to their seeds.

    Pairs with multiple matches pass, unless the lines are long enough to produce several by chance.
    """

    def has_similar_context(seed: str) -> str:
        def extract_context(line_col: str, pos_field: str) -> str:
            left_start = f"greatest({seed}.{pos_field} - {_EXTENSION_BYTES}, 1)"
            start = f"int(if({seed}.at > {_EXTENSION_BYTES}, {left_start}, {seed}.{pos_field} + 12))"
            return f"make_valid_utf8(string(substring(binary({line_col}), {start}, {_EXTENSION_BYTES})))"

        context = extract_context("line", "at")
        other_context = extract_context("other_line", "other_at")
        return f"levenshtein({context}, {other_context}, {_EXTENSION_BYTES // 2}) >= 0"

    multi_match = f"NOT is_lone AND (octet_length(line) <= {long_line_bytes} OR {has_similar_context('last_seed')})"
    return F.expr(
        f"is_lone IS NULL OR {multi_match} OR {has_similar_context('first_seed')}"
    )


def _assign_tiers(lines: DataFrame, num_seeds: int, min_similarity: float) -> DataFrame:
    """Emit each line's ``bytes`` for its own tier and those of any longer match, with each tier's seed widths."""

    def tier_expr(size_expr: str) -> str:
        return " + ".join(f"int({size_expr} >= {min_size})" for min_size in _TIERS[1:])

    with_size = lines.selectExpr(
        "node", "octet_length(line) AS size", "binary(line) AS bytes"
    )
    tiered_df = with_size.selectExpr(
        "*",
        f"explode(sequence({tier_expr('size')}, {tier_expr(f'size / {min_similarity}D')})) AS tier",
    )
    seed_counts = dict(
        tiered_df.groupBy("tier")
        .agg(F.sum(F.least("size", F.lit(num_seeds))))
        .collect()
    )
    tier_bits = [math.log2(seed_counts.get(tier, 1)) for tier in range(len(_TIERS))]
    head_sizes = [
        max(int(bits * _HEAD_BYTES_PER_BIT), 2 + tier)
        for tier, bits in enumerate(tier_bits)
    ]
    rest_sizes = [
        max(round(bits * _SEED_BYTES_PER_BIT) - head, 8)
        for bits, head in zip(tier_bits, head_sizes, strict=True)
    ]
    return tiered_df.withColumns(
        {
            "head_bytes": F.lit(head_sizes)[F.col("tier")],
            "rest_bytes": F.lit(rest_sizes)[F.col("tier")],
        }
    )


def _extract_seeds(
    tiered_df: DataFrame, num_seeds: int, step: int = 0, num_steps: int = 1
) -> DataFrame:
    """Extract one step's seeds: the hashed ``head``, the ``rest``, and the line size and position packed in ``where``.

    A seed starts wherever the head's hash is below a threshold, so similar lines select the same positions.
    """
    with_threshold = tiered_df.withColumn(
        "limit", F.expr(f"{num_seeds << 31} div size")
    )
    positions = with_threshold.selectExpr(
        "*", "explode(sequence(1, greatest(size - head_bytes + 1, 1))) AS at"
    )
    hashed = positions.withColumn(
        "hash", F.expr("xxhash64(tier, substring(bytes, at, head_bytes))")
    )
    selected = hashed.filter(
        f"hash >>> 33 < limit AND (hash & 65535) % {num_steps} = {step}"
    )
    # Strings sort bytewise even if they are invalid UTF-8, and unlike binary values are not copied per comparison.
    rest = "string(substring(bytes, at + head_bytes, rest_bytes)) AS rest"
    location = "bigint(size) << 32 | at AS where"
    return selected.selectExpr("int(hash & 2147483647) AS head", rest, location, "node")


def _pack_int_pair(high: Column, low: Column) -> Column:
    return F.shiftleft(high, 32).bitwiseOR(low)


def _unpack_int_pair(packed: Column) -> tuple[Column, Column]:
    return F.shiftright(packed, 32), packed.bitwiseAND(2**32 - 1)


def _order_node_pair(
    left_col: str = "node", right_col: str = "other_node"
) -> list[Column]:
    return [
        F.least(left_col, right_col).alias("node"),
        F.greatest(left_col, right_col).alias("other_node"),
    ]


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(if_small(roots), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _passes_length_filter(min_similarity: float) -> Column:
    return F.expr(
        f"least(one.length, other.length) + 1e-6D >= greatest(one.length, other.length) * {min_similarity}D"
    )


def _sample_stride(rows_per_task: int) -> int:
    return max(rows_per_task // 64, 1)


def _is_sampled(rows_per_task: int) -> Column:
    return F.pmod(F.hash("node"), _sample_stride(rows_per_task)) == 0


def _find_skewed_buckets(sample: DataFrame, rows_per_task: int) -> DataFrame:
    """Find the buckets that need multiple ``tasks``. The estimate only affects where their lines are compared."""
    bucket_sizes = sample.groupBy(F.col("bucket").alias("crowded")).count()
    num_tasks = F.ceil(F.col("count") * _sample_stride(rows_per_task) / rows_per_task)
    return bucket_sizes.select("crowded", num_tasks.alias("tasks")).filter("tasks > 1")


def _find_bucket_pairs(
    bucketed_df: DataFrame, is_close: Column, rows_per_task: int, workspace: Workspace
) -> DataFrame:
    """Find all close pairs of lines that share a ``bucket`` but not a ``root``.

    In a skewed bucket, every such pair has a line outside the largest group, so only those are joined to the bucket.
    """
    skewed_buckets = workspace.keep(
        _find_skewed_buckets(
            bucketed_df.filter(_is_sampled(rows_per_task)), rows_per_task
        )
    )
    is_candidate = F.expr("one.root != other.root") & is_close
    pairs = []
    if not skewed_buckets.isEmpty():
        skewed_df = workspace.keep(
            bucketed_df.join(
                if_small(skewed_buckets), F.expr("bucket = crowded"), "left_semi"
            )
        )
        bucketed_df = bucketed_df.join(
            if_small(skewed_buckets), F.expr("bucket = crowded"), "left_anti"
        )
        group_sizes = skewed_df.groupBy("bucket", "root").count()
        largest_groups = group_sizes.groupBy("bucket").agg(
            F.expr("max(struct(count, root)).root AS largest")
        )
        minority_df = workspace.keep(
            skewed_df.join(splittable(largest_groups), "bucket").filter(
                "root != largest"
            )
        )
        join_sides = (
            df.select("bucket", F.struct("*").alias(name))
            for df, name in ((minority_df, "one"), (skewed_df, "other"))
        )
        joined_df = block_salted_join(*join_sides, ["bucket"], block_rows=rows_per_task)
        pairs.append(
            joined_df.filter(is_candidate).select(
                _order_node_pair("one.node", "other.node")
            )
        )
    # Do not rename or reorder columns here: that would stop Spark from reusing one shuffle for both join sides.
    join_condition = F.expr("one.bucket = other.bucket AND one.node < other.node")
    joined_df = bucketed_df.alias("one").join(
        bucketed_df.alias("other").hint("merge"), join_condition & is_candidate
    )
    return union_all(
        [*pairs, joined_df.select(_order_node_pair("one.node", "other.node"))]
    ).distinct()
