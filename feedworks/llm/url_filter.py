"""Match URLs against allow and block rules with a sort-merge range join, using DataFrame operations only.

With its labels reversed, a host is a prefix of all its subdomains, and all keys with a given prefix form
one interval in sort order. These intervals nest. URLs and interval endpoints are sorted together, and a sweep
line tracks the stack of open intervals. The first sweep finds the rule hosts that match each URL's host, and the
second finds the longest matching path prefix for each of them. The rule table can be as large as the URL table.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.corpus import Workspace, join_lookup, unique_column_name
from feedworks.scratch import Scratch

VERDICTS = ("allow", "block")
RULE_SCHEMA = "host string, path string, verdict string"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def filter_urls(
    pages_df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns to ``pages_df`` based on its ``url`` column.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    runs from there to a ``?`` or ``#``. A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest rule takes precedence, with ties going to the longer
    host and then to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or has no ``://`` gets an empty host and path. A null rule path is treated as empty; a rule
    without a host or a known verdict is ignored. All rows are returned, including duplicates, and empty input
    gives empty output. Other columns pass through, unless an added column of the same name overwrites them.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict is one of {VERDICTS}.")
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH, 2)
    parsed_df = pages_df.withColumns({"host": host, "path": path})
    with Workspace(pages_df.sparkSession) as workspace:
        matches_df = _select_winning_rules(
            workspace.keep(parsed_df.select("host", "path").distinct()),
            workspace.keep(_canonicalize_rules(rules_df)),
            workspace,
        )
        materialised_df = Workspace(pages_df.sparkSession).keep(matches_df)

    match_col = unique_column_name(parsed_df, "winner")
    best_match = F.col(match_col)
    lookup_df = materialised_df.select(
        "host", "path", F.struct("rule", "verdict").alias(match_col)
    )
    joined_df = join_lookup(parsed_df, lookup_df, ["host", "path"], "left").select(
        parsed_df["*"], match_col
    )
    return joined_df.withColumns(
        {
            "rule": best_match.rule,
            "verdict": F.coalesce(best_match.verdict, F.lit(default)),
        }
    ).drop(match_col)


def match_prefixes(
    points_df: DataFrame, prefixes_df: DataFrame, workspace: Scratch
) -> DataFrame:
    """Add ``stack`` to ``points_df``: the lengths of all prefixes that match each row's ``key``, in ascending order.

    All open intervals are prefixes of the current key, so their lengths identify them, and the stack is a
    bitset with one bit per length. Each interval endpoint toggles its bit. Events are range-partitioned and
    swept in parallel, with each partition starting from the bits left set by earlier ones. Only those bits and
    the distinct lengths are collected to the driver. The points' other columns break ties, so hot keys are split.
    """
    prefixes_df = prefixes_df.select("key").distinct()
    lengths = sorted(
        row[0] for row in prefixes_df.select(F.length("key")).distinct().collect()
    ) or [0]
    mask_cols = [f"bits_{index}" for index in range((len(lengths) + 63) // 64)]
    levels_df = prefixes_df.withColumn(
        "level", F.array_position(F.lit(lengths), F.length("key")).cast("int") - 1
    )
    # The byte 0xFF never occurs in UTF-8, so prefix + 0xFF sorts after every key that starts with the prefix.
    endpoints_df = levels_df.selectExpr(
        "explode(array(binary(key), binary(key) || X'FF')) AS at",
        *(
            f"if(level div 64 = {index}, 1L << level, 0L) AS {mask_col}"
            for index, mask_col in enumerate(mask_cols)
        ),
    )
    point_events_df = points_df.selectExpr(
        "binary(key) AS at",
        "struct(*) AS point",
        *(f"0L AS {mask_col}" for mask_col in mask_cols),
    )
    events_df = point_events_df.unionByName(
        endpoints_df, allowMissingColumns=True
    ).repartitionByRange("at", "point")
    # Range boundaries are sampled, so materialise the partition assignments before anything depends on them.
    partitioned_df = workspace.keep(
        events_df.withColumn("range_no", F.spark_partition_id())
    )
    partition_xors = {
        row[0]: row[1:]
        for row in partitioned_df.groupBy("range_no")
        .agg(*map(F.bit_xor, mask_cols))
        .collect()
    }

    running_window = (
        Window.partitionBy("range_no")
        .orderBy("at", "point")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    open_masks = []
    for index, mask_col in enumerate(mask_cols):
        cumulative_xors = [0]
        for partition_id in range(max(partition_xors, default=0)):
            cumulative_xors.append(
                cumulative_xors[-1]
                ^ (
                    partition_xors[partition_id][index]
                    if partition_id in partition_xors
                    else 0
                )
            )
        initial_mask = F.split(F.lit(",".join(map(str, cumulative_xors))), ",").cast(
            "array<bigint>"
        )[F.col("range_no")]
        open_masks.append(
            F.bit_xor(mask_col).over(running_window).bitwiseXOR(initial_mask)
        )
    bitsets_df = partitioned_df.select(
        "point", F.array(*open_masks).alias("bits"), F.lit(lengths).alias("lengths")
    )
    stack_expr = "filter(lengths, (length, level) -> getbit(bits[level div 64], level % 64) = 1) AS stack"
    return bitsets_df.filter("point IS NOT NULL").selectExpr("point.*", stack_expr)


def _select_winning_rules(
    urls_df: DataFrame, rules_df: DataFrame, workspace: Scratch
) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each host and path that matches a rule."""
    host_matches_df = match_prefixes(
        urls_df.withColumn("key", _host_key(F.col("host"))),
        rules_df.selectExpr("host_key AS key"),
        workspace,
    )
    rule_hosts_df = host_matches_df.select(
        "host", "path", "key", F.explode("stack").alias("length")
    )
    path_keys_df = rule_hosts_df.select(
        "host", "path", _path_key(F.left("key", "length"), F.col("path")).alias("key")
    )
    path_matches_df = match_prefixes(
        workspace.keep(path_keys_df), rules_df, workspace
    ).filter("size(stack) > 0")
    matched_rules_df = path_matches_df.selectExpr(
        "host", "path", "left(key, array_max(stack)) AS key"
    ).join(rules_df, "key")
    best_match = F.expr(
        "max(struct(length(rule) AS length, length(host_key) AS depth, rule, verdict)) AS best"
    )
    return (
        matched_rules_df.groupBy("host", "path")
        .agg(best_match)
        .select("host", "path", "best.rule", "best.verdict")
    )


def _canonicalize_rules(rules_df: DataFrame) -> DataFrame:
    """Drop invalid rules, deduplicate by host and path, and add the prefix-matching keys."""
    valid_df = rules_df.filter(
        F.col("host").rlike("^[^/]+$") & F.col("verdict").isin(*VERDICTS)
    )
    grouped_rules = valid_df.groupBy(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    host_key = _host_key(F.col("host"))
    return grouped_rules.agg(F.max("verdict").alias("verdict")).select(
        host_key.alias("host_key"),
        _path_key(host_key, F.col("path")).alias("key"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _host_key(host: Column) -> Column:
    """Convert ``example.net`` to ``net.example.``. The trailing dot prevents a prefix match with ``examples.net``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(host_key: Column, path: Column) -> Column:
    """Join the host key and path with a slash. Hosts contain no slashes, so different hosts' intervals are disjoint."""
    return F.concat(host_key, F.lit("/"), path)
