"""Detect secrets and link related credential components, using only DataFrame operations.

Some patterns indicate a secret on their own. Others, such as a username, a short password or a server address,
are common in harmless text and are only sensitive near the component that completes the credential.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.llm.corpus import DOC_KEY, Corpus, Workspace, array_or_empty
from feedworks.llm.matches import Pattern, find_matches

_ASSIGNMENT_OPERATOR = r"""["']?\x20*+[:=]\x20*+["']?"""
_BASE64 = "[A-Za-z0-9+/]"
_ASSIGNMENT = rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_ACCOUNT = r"(?i:user(?:_?name)?|login|(?:client|account|app|key)_?id)"

PATTERNS = (
    Pattern("assign", _ASSIGNMENT, "[:=]"),
    Pattern("access", "AKIA[A-Z0-9]{12,}"),
    Pattern("hex", "[0-9a-f]{32,}"),
    Pattern(
        "identifier", rf"{_ACCOUNT}{_ASSIGNMENT_OPERATOR}[A-Za-z0-9_.@-]{{3,}}", "[:=]"
    ),
    Pattern(
        "secret_key",
        rf"(?<!{_BASE64})(?=[A-Za-z]{{0,39}}[0-9+/]){_BASE64}{{40}}(?!{_BASE64})",
        "[0-9+/]",
    ),
    Pattern(
        "endpoint",
        rf"(?:[a-z]{{2,12}}://|(?i:host|server){_ASSIGNMENT_OPERATOR})[A-Za-z0-9.:@_-]*[A-Za-z0-9]",
        "[:=]",
    ),
    # A blank line, a horizontal rule or a [section] header.
    Pattern("boundary", r"\n(?:-{3,}+|\[[\w .-]++\])?[ \t\r]*+(?=\n)"),
)
MIN_SECRET_CHARS, MIN_SHORT_SECRET_CHARS = 8, 4
STRONG_KINDS = ("assign", "access", "hex")
# A bare hash next to an address is usually a checksum, so endpoints only pair with explicitly named secrets.
COMPLEMENTARY_KINDS = (
    *product(("access", "identifier"), ("assign", "hex", "short_secret", "secret_key")),
    *product(("endpoint",), ("assign", "short_secret")),
)


def scan_secrets(docs: DataFrame, reach_chars: int = 200) -> DataFrame:
    """Add a ``secrets`` column with the spans detected in ``text``, ordered by start and kind.

    Each span has ``start`` and ``end`` (zero-based code point offsets, end exclusive), ``kind`` and ``partner``.
    The partner is the nearest complementary match within ``reach_chars`` in the same scope, with ties going to
    the earlier match. Scopes are delimited by blank lines, horizontal rules and section headers.

    The kinds ``assign`` (a password, secret, token or API key set to eight or more characters), ``access`` (an
    access key id) and ``hex`` (32 or more hex digits) are always reported. ``identifier``, ``short_secret``,
    ``secret_key`` and ``endpoint`` are reported only if they have a partner. Spans of different kinds may overlap.

    Null or empty text produces no spans. Other edge cases follow the package-level rules.
    """
    if reach_chars < 1:
        raise ValueError("The reach is at least one character.")
    corpus = Corpus(docs)
    with Workspace(corpus.spark) as workspace:
        candidates = workspace.keep(_find_secret_candidates(corpus.texts))
        with_partners = candidates.join(
            _find_nearest_complements(candidates, reach_chars),
            [*DOC_KEY, "kind", "start"],
            "left",
        )
        findings = with_partners.filter(
            F.col("kind").isin(*STRONG_KINDS) | F.col("partner").isNotNull()
        )
        spans = F.sort_array(
            F.collect_list(F.struct("start", "kind", "end", "partner"))
        )
        spans_by_doc = findings.groupBy(*DOC_KEY).agg(spans.alias("spans"))
        return corpus.annotate(
            spans_by_doc, lambda result: {"secrets": array_or_empty(result.spans)}
        )


def _find_secret_candidates(texts: DataFrame) -> DataFrame:
    """Return all strong and weak candidate matches, each with its scope number."""
    value_length = F.length(F.regexp_extract("value", _ASSIGNMENT, 1))
    kind = F.when(
        (F.col("kind") != "assign") | (value_length >= MIN_SECRET_CHARS), F.col("kind")
    ).when(value_length >= MIN_SHORT_SECRET_CHARS, "short_secret")
    candidates = find_matches(texts, PATTERNS).select(
        *DOC_KEY, kind.alias("kind"), "start", "end"
    )
    scope = F.count_if(F.col("kind") == "boundary").over(
        Window.partitionBy(*DOC_KEY).orderBy("start")
    )
    return candidates.withColumn("scope", scope).filter("kind != 'boundary'")


def _find_nearest_complements(candidates: DataFrame, max_distance: int) -> DataFrame:
    """Find the nearest complementary match for each candidate.

    The range join is implemented as an equi-join on bins of ``max_distance`` characters. Matches of the same
    kind never overlap, so each bin stays small regardless of how many matches the scope contains.
    """

    def explode_bins(margin: int) -> str:
        return f"explode(sequence((start - {margin}) div {max_distance}, (end + {margin}) div {max_distance})) AS cell"

    binned_candidates = candidates.selectExpr(
        *DOC_KEY, "scope", "struct(start, kind, end) AS other", explode_bins(0)
    )
    pairs = candidates.selectExpr("*", explode_bins(max_distance)).join(
        binned_candidates, [*DOC_KEY, "scope", "cell"]
    )
    valid_kind_pairs = [
        f"{left} {right}"
        for pair in COMPLEMENTARY_KINDS
        for left, right in (pair, pair[::-1])
    ]
    distance = F.expr("greatest(other.start - end, start - other.end)")
    nearby_pairs = pairs.filter(
        F.concat_ws(" ", "kind", "other.kind").isin(valid_kind_pairs)
        & distance.between(0, max_distance)
    )
    return nearby_pairs.groupBy(*DOC_KEY, "kind", "start").agg(
        F.min(F.struct(distance, "other"))["other"].alias("partner")
    )
