"""Find regex matches and their offsets using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.functions.evaluation import evaluate_once
from feedworks.llm.corpus import DOC_KEY


class Pattern(NamedTuple):
    """A Java ``regex`` that never matches the empty string, and a cheap prefilter ``hint`` found in every match."""

    kind: str
    regex: str
    hint: str = ""


def find_matches(
    texts: DataFrame, patterns: Sequence[Pattern], context_chars: int = 0
) -> DataFrame:
    """Return one row per leftmost, non-overlapping match of each pattern, partitioned by document.

    Each row has the document key, ``kind``, ``value``, and the ``start`` and ``end`` offsets in code points
    (zero-based, end exclusive). ``before`` and ``after`` hold up to ``context_chars`` of surrounding text,
    stopping at the adjacent match of the same kind.

    Spark has no function that returns all match offsets. They are computed as cumulative sums of the match
    lengths and the gaps between matches, which takes linear time and shuffles only the matches.
    """
    hints = list(dict.fromkeys(pattern.hint for pattern in patterns))
    with_hint_flags = texts.select(
        "*",
        evaluate_once(hinted=F.array(*(F.col("text").rlike(hint) for hint in hints))),
    )
    match_arrays = (
        F.when(
            F.col("hinted")[hints.index(hint)],
            F.regexp_extract_all("text", F.lit(regex), 0),
        )
        for _, regex, hint in patterns
    )
    extracted = with_hint_flags.select(
        *DOC_KEY, "text", evaluate_once(found=F.array(*match_arrays))
    )
    pattern_structs = (
        F.struct(
            F.lit(kind).alias("kind"),
            F.col("found")[index].alias("value"),
            F.when(
                F.array_size(F.col("found")[index]) > 0, F.split("text", regex)
            ).alias("gap"),
        )
        for index, (kind, regex, _) in enumerate(patterns)
    )
    matches_by_kind = extracted.select(
        *DOC_KEY, F.inline(F.array(*pattern_structs))
    ).filter("gap IS NOT NULL")
    matches_with_gaps = F.arrays_zip(
        "value", "gap", F.slice("gap", 2, F.size("gap")).alias("next_gap")
    )
    exploded = matches_by_kind.select(
        *DOC_KEY, "kind", F.posexplode(matches_with_gaps).alias("number", "piece")
    )
    matches = exploded.filter("piece.value IS NOT NULL").selectExpr(
        *DOC_KEY,
        "kind",
        "number",
        "piece.value AS value",
        "length(piece.gap) + length(piece.value) AS step",
        f"right(piece.gap, {context_chars}) AS before",
        f"left(piece.next_gap, {context_chars}) AS after",
    )
    cumulative_window = (
        Window.partitionBy(*DOC_KEY, "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.repartition(*DOC_KEY).withColumn(
        "end", F.sum("step").over(cumulative_window)
    )
    return with_offsets.selectExpr(
        *DOC_KEY,
        "kind",
        "end - length(value) AS start",
        "end",
        "value",
        "before",
        "after",
    )
