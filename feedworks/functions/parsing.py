"""Strict parsers that return null unless the input exactly matches the expected format. They never raise.

Spark's built-in casts accept padding, partial dates and values like ``yes``. In a delivered file these
indicate a malformed record, so the format is validated before casting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedworks.functions.text import matches_fully

_YEAR = "(?!0000)[0-9]{4}"
_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_LEAP_YEAR = (
    "[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:0[48]|[2468][048]|[13579][26])00"
)
_NON_LEAP_MONTH_DAY = "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"


def parse_bigint(text: Column) -> Column:
    """Parse a signed 64-bit integer."""
    return F.when(matches_fully(text, "[+-]?[0-9]+"), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Parse a double in decimal notation."""
    return F.when(
        matches_fully(text, r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"),
        text.try_cast("double"),
    )


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` as a boolean."""
    return F.when(text.isin("true", "false"), text == "true")


def parse_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return F.when(matches_fully(text, _DATE), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format as ``timestamp_ntz``."""
    return F.when(
        matches_fully(text, f"{_DATE} {_TIME}"), text.try_cast("timestamp_ntz")
    )


def is_compact_date(text: Column) -> Column:
    """Return true for a valid ``yyyyMMdd`` date. Uses a regex to avoid a cast's expensive exception per invalid row."""
    return matches_fully(text, f"{_YEAR}(?:{_NON_LEAP_MONTH_DAY})|(?:{_LEAP_YEAR})0229")


def parse_compact_date(text: Column) -> Column:
    """Parse a valid date in ``yyyyMMdd`` format."""
    return F.when(is_compact_date(text), _to_iso_date(text).try_cast("date"))


def parse_compact_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyyMMddHHmmss`` format as ``timestamp_ntz``."""
    time_str = F.concat_ws(
        ":", text.substr(9, 2), text.substr(11, 2), text.substr(13, 2)
    )
    timestamp_str = F.concat_ws(" ", _to_iso_date(text), time_str)
    return F.when(
        matches_fully(text, _YEAR + "[0-9]{10}"),
        timestamp_str.try_cast("timestamp_ntz"),
    )


def _to_iso_date(digits: Column) -> Column:
    return F.concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )


# Parser for each field type supported in delimited files.
PARSERS: dict[str, Callable[[Column], Column]] = {
    "bigint": parse_bigint,
    "double": parse_double,
    "boolean": parse_boolean,
    "date": parse_date,
    "timestamp": parse_timestamp,
    "string": lambda text: text,
}
