"""Helpers that control where and how often an expression is evaluated."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(**columns: Column) -> Column:
    """Wrap named columns for a ``select`` so each is evaluated once per row, regardless of downstream use.

    The optimizer inlines a regular column's expression into every filter that references it, which
    repeats expensive splits and regex matches. Generator output is never inlined.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all ``columns`` are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
