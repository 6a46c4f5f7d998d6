"""All addresses and numbers in these tests are synthetic or published examples."""

from __future__ import annotations

import random
import re

from feedworks.llm.personal_data import (
    ALWAYS_REPORTED,
    NEGATIVE_CONTEXT,
    RECOGNISERS,
    find_personal_data,
)
from tests.llm.support import (
    assert_same_rows,
    documents,
    edge_case_rows,
    collect_results,
)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value, lengths=range(16, 20)):
    luhn_terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(digits(value)[::-1])
    )
    return len(digits(value)) in lengths and sum(luhn_terms) % 10 == 0


def base_spans(text):
    recognisers = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(digits(value)) <= 15,
        ),
    )
    return [
        (match.start(), kind, match.end())
        for kind, pattern, is_valid in recognisers
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "@",
        ".",
        ".",
        "b.c",
        "_",
        "+",
        "-",
        " ",
        "(",
        "1.",
        "255.",
        "256",
        "0" * 11,
        "😀",
        "\n",
        "+49 30",
    ]
    fragments += ["4111 1111 1111 1111", "1234", "a@b.c"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(500)
    ] + edge_case_rows("a@b.test", "é 10.0.0.1")
    actual = collect_results(
        find_personal_data(documents(spark, rows)), "doc_id", "personal_data"
    )
    actual_base = [
        (doc_id, [span[:3] for span in spans if span.kind in ALWAYS_REPORTED])
        for doc_id, spans in actual
    ]
    assert_same_rows(
        actual_base, ((doc_id, sorted(base_spans(text))) for doc_id, text in rows)
    )
    assert {kind for _, spans in actual_base for _, kind, _ in spans} == set(
        ALWAYS_REPORTED
    )


def test_detection_depends_on_checksums_and_context(spark):
    cases = {
        "4111-1111-1111-1111": [("card", 0.7)],
        "Visa: 4111-1111-1111-1111": [("card", 1.0)],
        "Visa: 4111-1111-1111-1112": [],
        "version 1.2.3.4": [("ip", 0.3)],
        "GB82 WEST 1234 5698 7654 32 is my account": [("iban", 1.0)],
        "DE89370400440532013000": [("iban", 0.7)],
        "GB83 WEST 1234 5698 7654 32": [],
        "378282246310005": [],
        "Amex 378282246310005": [("short_card", 0.6)],
        "SSN 123-45-6789": [("ssn", 0.6)],
        "SSN 666-45-6789": [],
        "call 202-555-0100": [("local_phone", 0.6)],
        f"call{' ' * 40}202-555-0100": [],
        "1 " * 300_000
        + "9" * 10**6
        + "a" * 10**6
        + " @ x@y"
        + ".z" * 100_000: [("email", 0.8)],
    }
    actual = dict(
        collect_results(
            find_personal_data(documents(spark, enumerate(cases))),
            "doc_id",
            "personal_data",
        )
    )
    assert [
        [(span.kind, span.score) for span in actual[doc_id]]
        for doc_id in sorted(actual)
    ] == list(cases.values())


def is_iban(value):
    compact = value.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def is_ssn(value):
    area, group, serial = value.split("-")
    return (
        len(group) == 2
        and 0 < int(area) < 900
        and area != "666"
        and int(group) > 0
        and int(serial) > 0
    )


def expected_scored_spans(text):
    card_pattern = r"[0-9]([ -]?[0-9]){12,}"
    hyphenated_pattern = r"(?<![\w+-])[0-9]{3}-[0-9]{2,3}-[0-9]{4}(?![\w-])"
    matchers = {
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (card_pattern, is_card),
        "short_card": (card_pattern, lambda value: is_card(value, range(13, 16))),
        "iban": (
            r"\b[A-Z]{2}[0-9]{2}( ?[A-Z0-9]{4}){2,7}( ?[A-Z0-9]{1,3})?\b",
            is_iban,
        ),
        "ssn": (hyphenated_pattern, is_ssn),
        "local_phone": (hyphenated_pattern, lambda value: len(digits(value)) == 10),
    }
    for kind, _, _, base_score, keywords in (
        recogniser for recogniser in RECOGNISERS if recogniser.kind in matchers
    ):
        matches = list(re.finditer(matchers[kind][0], text, re.ASCII))
        offsets = [
            0,
            *(offset for match in matches for offset in match.span()),
            len(text),
        ]
        gaps = [
            text[start:end]
            for start, end in zip(offsets[::2], offsets[1::2], strict=True)
        ]
        for match, before, after in zip(matches, gaps, gaps[1:], strict=False):
            context = f"{before[-40:]} {after[:40]}".lower()
            has_positive, has_negative = (
                bool(re.search(rf"\b({pattern})\b", context))
                for pattern in (keywords, NEGATIVE_CONTEXT)
            )
            score = round(min(base_score + 0.3 * (has_positive - has_negative), 1), 2)
            if matchers[kind][1](match[0]) and (
                kind in ALWAYS_REPORTED or score >= 0.5
            ):
                yield match.start(), kind, match.end(), score


def test_checksums_and_scores_match_reference_implementation(spark):
    rng = random.Random(2)

    def random_digits(count):
        return "".join(rng.choices("0123456789", k=count))

    def random_fragment():
        account = rng.choice(
            [
                random_digits(18),
                random_digits(8),
                f" TEST {random_digits(4)} {random_digits(4)} {random_digits(2)}",
            ]
        )
        ibans = [f"XX{check_digits:02d}{account}" for check_digits in range(100)]
        hyphenated = f"{rng.choice(['000', '666', random_digits(3), random_digits(3)])}-{random_digits(rng.choice([2, 3]))}-{random_digits(4)}"
        candidates = [
            max(ibans, key=is_iban),
            rng.choice(ibans),
            random_digits(rng.randint(12, 20)),
            hyphenated,
            "10.0.0.1",
        ]
        return rng.choice(
            [
                *candidates,
                *rng.sample(
                    [
                        "Visa",
                        "bank",
                        "SSN",
                        "call",
                        "serial",
                        "host",
                        "x" * 30,
                        "cards",
                    ],
                    4,
                ),
            ]
        )

    texts = [", ".join(random_fragment() for _ in range(20)) for _ in range(300)]
    actual = dict(
        collect_results(
            find_personal_data(documents(spark, enumerate(texts))),
            "doc_id",
            "personal_data",
        )
    )
    assert actual == {
        doc_id: sorted(expected_scored_spans(text)) for doc_id, text in enumerate(texts)
    }
    assert len({span.kind for spans in actual.values() for span in spans}) == 6
