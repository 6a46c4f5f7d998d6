"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

Doc = tuple[int | None, str | None]

# Names that collide with the operators' internal columns, plus one that requires quoting.
CLASHING_COLUMNS = (
    "doc_order",
    "variant",
    "Result",
    "repeated_id",
    "count",
    "size",
    "cut",
    "prediction",
    "row",
    "a.b",
)


def documents(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    """Build a three-partition DataFrame with ``doc_id``, ``text`` and the ``CLASHING_COLUMNS``."""
    docs_df = make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    return docs_df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def collect_results(result_df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as tuples, asserting that the ``CLASHING_COLUMNS`` are unchanged."""
    rows = result_df.collect()
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    return [tuple(row[name] for name in columns) for row in rows]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = Counter(map(repr, actual))
    expected = Counter(map(repr, expected))
    unexpected = str(list(actual - expected))
    missing = str(list(expected - actual))
    assert actual == expected, f"surplus {unexpected:.400}, missing {missing:.400}"


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for word in random_words(rng, num_edits):
        edited_words[rng.randrange(len(edited_words))] = word
    return edited_words


def edge_case_rows(text: str, other_text: str) -> list[Doc]:
    """Return rows covering null and blank text, an exact duplicate, an ID with two texts, and null and negative IDs."""
    blank_rows = [(9001, None), (9002, ""), (9003, " \n\t ")]
    return [
        *blank_rows,
        (9004, text),
        (9004, text),
        (9005, text),
        (9005, other_text),
        (None, text),
        (None, None),
        (-7, "x"),
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_sort_key(doc_id: int | None) -> int:
    return 2**63 if doc_id is None else doc_id


def smallest_reachable(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    parents = {node: node for node in nodes}

    def find(node: Hashable) -> Hashable:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find, edge))
        parents[max_root] = min_root
    return {node: find(node) for node in parents}
