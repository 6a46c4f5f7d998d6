"""All credentials, usernames and addresses in these tests are fake."""

from __future__ import annotations

import random
import re

from feedworks.llm.credentials import (
    COMPLEMENTARY_KINDS,
    PATTERNS,
    STRONG_KINDS,
    scan_secrets,
)
from tests.llm.support import (
    assert_same_rows,
    documents,
    edge_case_rows,
    collect_results,
)

ACCESS_ID = "AKIA" + "TEST" * 4
SECRET_KEY = "Made/Up+9" * 4 + "Test"


def expected_strong_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    )
    return [
        (match.start(), kind, match.end())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]


def test_strong_spans_match_reference_regex_search(spark, native_only):
    rng = random.Random(1)
    fragments = [
        "password",
        "TOKEN",
        "Api_Key",
        "ſecret",
        "secret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "AKIA",
        "Z9" * 6,
    ]
    fragments += ["0a" * 8, "f" * 15, "x-y.z", "token=", "passwd: "]
    rows = [(doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(300)]
    rows += [
        (300, "é" * 10**6 + " token=abcdefgh " * 20_000),
        *edge_case_rows("token=abcdefgh", f"😀 {ACCESS_ID}"),
    ]
    actual = collect_results(scan_secrets(documents(spark, rows)), "doc_id", "secrets")
    strong_spans = (
        (doc_id, [span[:3] for span in spans if span.kind in STRONG_KINDS])
        for doc_id, spans in actual
    )
    assert_same_rows(
        strong_spans,
        ((doc_id, sorted(expected_strong_spans(text))) for doc_id, text in rows),
    )


def test_weak_spans_require_nearby_complement_in_same_scope(spark):
    cases = {
        f"{SECRET_KEY} user=robin https://db.example.test": [
            "secret_key",
            "identifier",
        ],
        f"{ACCESS_ID}\n{SECRET_KEY}": ["access", "secret_key"],
        f"{ACCESS_ID}\n\n{SECRET_KEY}": ["access"],
        f"[one]\n{ACCESS_ID}\n[two]\n{SECRET_KEY}": ["access"],
        f"{ACCESS_ID}{' ' * 200}{SECRET_KEY}": ["access", "secret_key"],
        f"{ACCESS_ID}{' ' * 201}{SECRET_KEY}": ["access"],
        "host=db.example.test user=robin password=hunt2": [
            "endpoint",
            "identifier",
            "short_secret",
        ],
        "password=hunt2\n---\nuser=robin": [],
        "user=robin at https://example.test": [],
        f"https://example.test has the checksum {'0a' * 16}": ["hex"],
        SECRET_KEY: [],
    }
    actual = dict(
        collect_results(
            scan_secrets(documents(spark, enumerate(cases))), "text", "secrets"
        )
    )
    assert {
        text: [span.kind for span in spans] for text, spans in actual.items()
    } == cases
    partner_kinds = [
        span.partner.kind
        for span in actual["host=db.example.test user=robin password=hunt2"]
    ]
    assert partner_kinds == ["short_secret", "short_secret", "identifier"]


def expected_linked_spans(text, max_distance):
    """Link spans by brute-force pairwise comparison, yielding each with the number of partners tied for nearest."""
    matches_by_kind = {
        kind: list(re.finditer(regex, text, re.ASCII)) for kind, regex, _ in PATTERNS
    }
    boundaries = [match.start() for match in matches_by_kind.pop("boundary")]
    assignments = matches_by_kind.pop("assign")
    matches_by_kind["assign"] = [match for match in assignments if len(match[1]) >= 8]
    matches_by_kind["short_secret"] = [
        match for match in assignments if 4 <= len(match[1]) < 8
    ]
    spans = sorted(
        (match.start(), kind, match.end())
        for kind, matches in matches_by_kind.items()
        for match in matches
    )
    for start, kind, end in spans:
        partners = sorted(
            (distance, other)
            for other in spans
            if {(kind, other[1]), (other[1], kind)} & set(COMPLEMENTARY_KINDS)
            and not any(
                min(start, other[0]) < boundary <= max(start, other[0])
                for boundary in boundaries
            )
            and 0 <= (distance := max(other[0] - end, start - other[2])) <= max_distance
        )
        if partners or kind in STRONG_KINDS:
            yield (start, kind, end, partners[0][1] if partners else None), sum(
                p[0] == partners[0][0] for p in partners
            )


def test_partners_match_brute_force_and_ties_prefer_earlier_span(spark):
    rng = random.Random(2)
    fragments = [
        ACCESS_ID,
        SECRET_KEY,
        "user=robin",
        "login: kim",
        "password=hunt2",
        "token=abcdefgh",
        "secret=ab",
    ]
    fragments += [
        "0a" * 40,
        "host=db.example.test",
        "https://example.test",
        "\n\n",
        "\n[next]\n",
        "\n",
        "é" * 12,
        "é" * 28,
    ]
    texts = [" ".join(rng.choices(fragments, k=25)) for _ in range(200)]
    expected = [list(expected_linked_spans(text, 30)) for text in texts]
    assert sum(ties > 1 for spans in expected for _, ties in spans) > 50
    actual = dict(
        collect_results(
            scan_secrets(documents(spark, enumerate(texts)), reach_chars=30),
            "doc_id",
            "secrets",
        )
    )
    for doc_id, spans in enumerate(expected):
        assert actual[doc_id] == [span for span, _ in spans]
