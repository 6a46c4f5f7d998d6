"""Column expressions for strings."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property.
_SPACES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _SPACES))


def trim_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    # Fast path: trimming this many characters is slow, and nearly all text starts and ends with printable ASCII.
    is_trimmed = text.between("!", "~") & text.substr(-1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def normalize_code(text: Column) -> Column:
    """Trim and uppercase a manually entered code."""
    return F.upper(trim_space(text))


def matches_fully(text: Column, pattern: str) -> Column:
    """Return true if all of ``text`` matches ``pattern``. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_lines(text: Column) -> Column:
    """Split on LF or CRLF. A trailing newline produces an empty last element."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def count_line_ends(text: Column) -> Column:
    """Count the LF characters in ``text``."""
    return F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit("\n"), F.lit(""))
    )


def split_fields(line: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping empty fields."""
    return F.split(line, re.escape(delimiter))


def field_at(fields: Column, index: int) -> Column:
    """Return the field at a zero-based index, or null if it is empty or missing."""
    return F.nullif(F.get(fields, index), F.lit(""))


def join_fields(fields: Iterable[str | Column], delimiter: str) -> Column:
    """Concatenate fields with ``delimiter``, replacing nulls with empty strings to preserve field positions."""
    return F.concat_ws(delimiter, *(F.coalesce(field, F.lit("")) for field in fields))


def base_name(path: Column) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def to_yn_flag(condition: Column) -> Column:
    """Return ``'Y'`` if ``condition`` is true, and ``'N'`` if it is false or null."""
    return F.when(condition, "Y").otherwise("N")


def translate_value(
    value: Column, mapping: Mapping[str, str] | Mapping[str, int]
) -> Column:
    """Look up ``value`` in a small constant mapping, returning null if it is not found."""
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), value
    )
