"""Detect personal data (PII): regexes find candidates, validators confirm them, and context adjusts the score."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.llm.corpus import DOC_KEY, Corpus, array_or_empty
from feedworks.llm.matches import Pattern, find_matches

# Validators are SQL predicates over a match's value and digits columns.
_LUHN_CHECK = """aggregate(
    transform(reverse(split(digits, '')), (digit, place) -> int(digit) << (place % 2)),
    0, (total, term) -> total + if(term > 9, term - 9, term)) % 10 = 0"""
_MOD_97_CHECK = """aggregate(
    transform(split(replace(substring(value, 5) || left(value, 4), ' '), ''), symbol -> int(conv(symbol, 36, 10))),
    0, (rest, number) -> (rest * if(number > 9, 100, 10) + number) % 97) = 1"""
_OCTET_CHECK = (
    "forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int), 256) <= 255)"
)
_SSN_CHECK = "NOT value RLIKE '^(000|666|9)|-00-|-0000'"

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_DIGIT = "[0-9]"


class Recogniser(NamedTuple):
    """Detection rule for one kind of personal data: candidate ``pattern``, validator, base score and context words."""

    kind: str
    pattern: str
    is_valid: str
    score: float
    context: str


# Quantifiers are possessive and only match from the start of a run, so long runs take linear time and constant stack.
PATTERNS = (
    Pattern(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Pattern("dotted", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _DIGIT),
    Pattern("digits", r"[0-9](?:[\x20-]?[0-9]){12,}+", _DIGIT),
    Pattern("dialled", r"\+[0-9][\x20().0-9-]+[0-9]", _DIGIT),
    Pattern(
        "account",
        r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        _DIGIT,
    ),
    Pattern(
        "grouped", r"[0-9](?<![\w+-][0-9])[0-9]{2}-[0-9]{2,3}-[0-9]{4}(?![\w-])", _DIGIT
    ),
)
_CARD_WORDS = "card|credit|debit|visa|mastercard|amex|payment"
_PHONE_WORDS = "phone|telephone|tel|call|mobile|fax"
RECOGNISERS = (
    Recogniser("email", "email", "true", 0.8, "e-?mail|mail|contact|write"),
    Recogniser("ip", "dotted", _OCTET_CHECK, 0.6, "ip|address|host|client|server"),
    Recogniser(
        "card",
        "digits",
        f"length(digits) BETWEEN 16 AND 19 AND {_LUHN_CHECK}",
        0.7,
        _CARD_WORDS,
    ),
    Recogniser(
        "phone", "dialled", "length(digits) BETWEEN 8 AND 15", 0.6, _PHONE_WORDS
    ),
    Recogniser(
        "iban",
        "account",
        f"length(replace(value, ' ')) >= 15 AND {_MOD_97_CHECK}",
        0.7,
        "iban|bank|account",
    ),
    Recogniser(
        "short_card",
        "digits",
        f"length(digits) BETWEEN 13 AND 15 AND {_LUHN_CHECK}",
        0.3,
        _CARD_WORDS,
    ),
    Recogniser(
        "ssn",
        "grouped",
        f"length(digits) = 9 AND {_SSN_CHECK}",
        0.3,
        "ssn|social security",
    ),
    Recogniser("local_phone", "grouped", "length(digits) = 10", 0.3, _PHONE_WORDS),
)
ALWAYS_REPORTED = ("email", "ip", "card", "phone")
# Context words that suggest a number is not personal data.
NEGATIVE_CONTEXT = "version|build|release|isbn|serial|tracking|sku"
CONTEXT_SCORE_DELTA = 0.3


def find_personal_data(
    docs: DataFrame, *, min_score: float = 0.5, context_chars: int = 40
) -> DataFrame:
    """Add a ``personal_data`` column with the spans detected in ``text``, ordered by start and kind.

    Each span has ``start`` and ``end`` (code points, zero-based, end exclusive), ``kind`` and ``score``. A
    candidate that fails validation is dropped, and its substrings are not retried. The base score increases by
    ``CONTEXT_SCORE_DELTA`` if one of the kind's context words is within ``context_chars``, and decreases by the
    same amount for a ``NEGATIVE_CONTEXT`` word. Kinds in ``ALWAYS_REPORTED`` are reported regardless of score;
    the others must reach ``min_score``. Spans of different kinds may overlap.

    Null or empty text has no spans. Other edge cases follow the package-level rules.
    """
    corpus = Corpus(docs)
    candidates = find_matches(corpus.texts, PATTERNS, context_chars).withColumns(
        {
            "digits": F.regexp_replace("value", "[^0-9]", ""),
            "context": F.concat_ws(" ", "before", "after"),
        }
    )
    scored = candidates.select(
        *DOC_KEY,
        "start",
        "end",
        F.inline(F.array(F.coalesce(*map(_validate_candidate, RECOGNISERS)))),
    )
    detections = scored.filter(
        F.col("kind").isin(*ALWAYS_REPORTED) | (F.col("score") >= min_score)
    )
    spans = F.sort_array(F.collect_list(F.struct("start", "kind", "end", "score")))
    spans_by_document = detections.groupBy(*DOC_KEY).agg(spans.alias("spans"))
    return corpus.annotate(
        spans_by_document,
        lambda result: {"personal_data": array_or_empty(result.spans)},
    )


def _validate_candidate(recogniser: Recogniser) -> Column:
    """Return a candidate's kind and score if the recogniser accepts it, otherwise null."""

    def context_contains(keywords: str) -> Column:
        return F.col("context").rlike(rf"(?i)\b(?:{keywords})\b").cast("int")

    score = recogniser.score + CONTEXT_SCORE_DELTA * (
        context_contains(recogniser.context) - context_contains(NEGATIVE_CONTEXT)
    )
    detection = F.struct(
        F.lit(recogniser.kind).alias("kind"),
        F.round(F.least(score, F.lit(1.0)), 2).alias("score"),
    )
    return F.when(
        F.col("kind") == recogniser.pattern,
        F.when(F.expr(recogniser.is_valid), detection),
    )
