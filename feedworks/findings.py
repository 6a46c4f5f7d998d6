"""Data quality findings: job warnings and errors, recorded for operators as rows rather than log messages."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An error means a day, bundle, file or extract was blocked. Warnings do not stop processing.
ERROR = "error"
WARNING = "warning"
INFO = "info"

FINDING_SCHEMA = "check_name string, severity string, subject string, detail string, occurrences bigint"


class Check(NamedTuple):
    """A row-level check that emits a finding for ``subject`` when ``fires`` is true. Strings are literal values."""

    name: str | Column
    severity: str | Column
    fires: Column
    subject: Column
    detail: str | Column
    occurrences: int | Column = 1

    def columns(self) -> list[Column]:
        """Return the finding's columns, matching ``FINDING_SCHEMA``."""
        return [
            F.lit(self.name).alias("check_name"),
            F.lit(self.severity).alias("severity"),
            self.subject.cast("string").alias("subject"),
            F.lit(self.detail).alias("detail"),
            F.lit(self.occurrences).cast("bigint").alias("occurrences"),
        ]


def run_checks(df: DataFrame, *checks: Check) -> DataFrame:
    """Run all ``checks`` in a single pass over ``df`` and return the findings."""
    check_results = F.array(
        *(F.when(check.fires, F.struct(*check.columns())) for check in checks)
    )
    return df.select(F.inline(check_results)).filter(F.col("check_name").isNotNull())


def as_findings(
    df: DataFrame,
    name: str | Column,
    severity: str | Column,
    *,
    subject: Column,
    detail: str | Column,
    occurrences: int | Column = 1,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert each row of ``df`` to a finding, passing through the columns in ``keep``."""
    return df.select(
        *Check(name, severity, F.lit(True), subject, detail, occurrences).columns(),
        *keep,
    )


def bad_line_findings(bad_lines_df: DataFrame, file_name: Column) -> DataFrame:
    """Return one warning per file and ``fault``, with the number of quarantined lines."""
    counts_df = bad_lines_df.groupBy(file_name.alias("file"), "fault").count()
    return as_findings(
        counts_df,
        "bad_lines",
        WARNING,
        subject=F.col("file"),
        detail=F.col("fault"),
        occurrences=F.col("count"),
    )
