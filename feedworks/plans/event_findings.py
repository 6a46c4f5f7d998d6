"""Data quality findings reported by the event load."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks.findings import ERROR, WARNING, Check, as_findings, run_checks
from feedworks.frames import union_all, values_frame
from feedworks.operators import manifests, quality
from feedworks.operators.facts import CITY_COLUMNS

_NEW_PAGE_CHECK = "new_unmapped_page"


def check_manifests(
    parsed_manifests: DataFrame, listed_files: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Report invalid manifest names, plus superseded, late, missing or unreadable deliveries for ``days``."""
    name = F.col("manifest_name")
    day = F.col("transaction_dt")
    path = F.col("file_path")
    load_manifests = parsed_manifests.filter(day.isNull() | day.isin(days))
    days_late = F.datediff(F.col("arrived_ts").cast("date"), day)
    manifest_findings = run_checks(
        manifests.flag_duplicates(load_manifests),
        Check(
            "bad_manifest_name",
            WARNING,
            day.isNull(),
            name,
            "the name cannot be read, so the file is ignored",
        ),
        Check(
            "superseded_manifest",
            WARNING,
            F.col("duplicate_manifest_ind") == "Y",
            name,
            "the hour was resent",
        ),
        Check(
            "late_manifest",
            WARNING,
            days_late > 1,
            name,
            F.format_string("arrived after %d days", days_late),
        ),
    )
    file_findings = run_checks(
        listed_files,
        Check(
            "unreadable_manifest", WARNING, path.isNull(), name, "names no data file"
        ),
        Check(
            "missing_data_file",
            WARNING,
            path.isNotNull() & ~F.col("present"),
            path,
            F.concat(F.lit("in "), name),
        ),
    )
    delivered_hours = manifests.summarize_delivered_hours(load_manifests)
    missing_hour_findings = run_checks(
        delivered_hours,
        Check(
            "short_day",
            WARNING,
            F.col("missing") != "",
            day,
            F.concat(F.lit("lacks "), "missing"),
        ),
    )
    return union_all([manifest_findings, file_findings, missing_hour_findings])


def check_staged_days(
    staged_days: DataFrame,
    days: Sequence[date],
    loaded_days: Sequence[date],
    prior_audit: DataFrame,
) -> DataFrame:
    """Report days that are empty, restated, have duplicate keys, or have a missing or mismatched control total.

    A day is restated if it appears in ``prior_audit``. A load with no ``days`` is also reported.
    """
    day = F.col("transaction_dt")
    control_total = F.col("outside_impression_count")
    impressions = F.col("impressions")
    previously_loaded = prior_audit.select(
        "transaction_dt", F.lit(True).alias("was_loaded")
    ).distinct()
    mismatch_detail = F.format_string(
        "the ad servers count %d impressions and the fact %d",
        control_total,
        impressions,
    )
    staged_findings = run_checks(
        staged_days.join(previously_loaded, "transaction_dt", "left"),
        Check(
            "restated_day",
            WARNING,
            F.col("was_loaded"),
            day,
            "earlier rows were archived and replaced",
        ),
        Check(
            "no_control_total",
            WARNING,
            ~F.col("has_report"),
            day,
            "no ad server has reported this day",
        ),
        Check(
            "impression_mismatch",
            WARNING,
            F.col("has_report") & (control_total != impressions),
            day,
            mismatch_detail,
        ),
        Check(
            "duplicate_fact_rows",
            WARNING,
            F.col("duplicate_rows") > 0,
            day,
            "keys repeat",
            F.col("duplicate_rows"),
        ),
    )
    spark = staged_days.sparkSession
    subject = F.col("subject")
    not_loaded_findings = as_findings(
        values_frame(spark, set(days) - set(loaded_days), "subject", "date"),
        "day_not_loaded",
        ERROR,
        subject=subject,
        detail="a feed has no data file, or no event is usable",
    )
    idle_runs = values_frame(
        spark, [] if days else [manifests.MANIFEST_FOLDER], "subject", "string"
    )
    return union_all(
        [staged_findings, not_loaded_findings, nothing_ready(idle_runs, subject)]
    )


def report_refused_days(spark: SparkSession, days: Collection[date]) -> DataFrame:
    """Report days that could not be rebuilt because previously loaded deliveries are missing."""
    refused_days = values_frame(spark, days, "subject", "date")
    detail = "manifests that the day was built from have left the landing store; restore them with their files"
    return as_findings(
        refused_days, "deliveries_lost", ERROR, subject=F.col("subject"), detail=detail
    )


def nothing_ready(idle_runs: DataFrame, subject: Column) -> DataFrame:
    """Return one finding for each run that had no date ready to load."""
    return as_findings(
        idle_runs,
        "nothing_ready",
        WARNING,
        subject=subject,
        detail="no date is ready to load",
    )


def report_quarantined_rows(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Report quarantined row counts, grouped by tag for unknown tags and otherwise by fault and delivery date."""
    day = F.col("delivery_dt").cast("string")
    unknown_tag = F.when(
        F.col("fault") == quality.UNKNOWN_TAG, F.col("tag_id").cast("string")
    )
    detail = F.concat(F.lit(" without "), "missing_column")
    faults = events.select(
        "fault", F.coalesce(unknown_tag, day), F.concat_ws("", F.lit("events"), detail)
    ).union(labels.select("fault", day, F.concat_ws("", F.lit("labels"), detail)))
    fault_counts = (
        faults.toDF("fault", "subject", "detail")
        .groupBy("fault", "subject", "detail")
        .count()
    )
    return as_findings(
        fault_counts,
        F.col("fault"),
        WARNING,
        subject=F.col("subject"),
        detail=F.col("detail"),
        occurrences=F.col("count"),
    )


def check_fact_rows(fact_rows: DataFrame, prior_findings: DataFrame) -> DataFrame:
    """Report routes with city names instead of codes, and unmapped pages not already in ``prior_findings``."""
    city_findings = as_findings(
        quality.find_overlong_cities(fact_rows),
        "overlong_city_code",
        WARNING,
        subject=F.format_string("%s to %s", *CITY_COLUMNS.values()),
        detail="a city name came in place of a code",
        occurrences=F.col("fact_rows"),
    )
    reported_pages = prior_findings.filter(
        F.col("check_name") == _NEW_PAGE_CHECK
    ).select(F.col("subject").alias("page_cd"))
    page_findings = as_findings(
        quality.find_new_unmapped_pages(fact_rows).join(
            reported_pages, "page_cd", "left_anti"
        ),
        _NEW_PAGE_CHECK,
        WARNING,
        subject=F.col("page_cd"),
        detail=F.concat(
            F.lit("has no action; first seen on "),
            F.col("transaction_dt").cast("string"),
        ),
        occurrences=F.col("fact_rows"),
    )
    return city_findings.unionByName(page_findings)
