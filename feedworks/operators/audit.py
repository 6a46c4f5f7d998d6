"""Audit each fact table load and reconcile it with the ad servers' control totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedworks.operators.ordering import collect_distinct_dates
from feedworks.sources.delimited import parse_plain

AUDIT_METRICS = (
    "outside_impression_count",
    "stage_impression_count",
    "target_impression_count",
    "stage_rows_loaded_count",
    "target_rows_loaded_count",
    "rows_removed_count",
    "rows_duplicated_count",
    "row_count_diff_stg_to_tgt",
)

_REPORT_MEMBER = "totals.csv"
_REPORT_COLUMNS = {"day": "date", "imps": "bigint", "clicks": "string"}


def sum_reported_impressions(reports: DataFrame) -> DataFrame:
    """Sum the impressions in the ad servers' report files by day."""
    lines = parse_plain(
        reports.filter(F.col("member") == _REPORT_MEMBER), _REPORT_COLUMNS
    ).rows
    return (
        lines.dropna(subset=["day", "imps"])
        .groupBy(F.col("day").alias("transaction_dt"))
        .agg(
            F.sum("imps").alias("outside_impression_count"),
            F.count("*").alias("report_lines"),
        )
    )


def with_control_totals(days: DataFrame, reports: DataFrame | None) -> DataFrame:
    """Add each day's reported impression count. Days without a report get 0 and ``has_report`` set to false."""
    count_cols = ["outside_impression_count", "report_lines"]
    if reports is None:
        with_totals = days.withColumns(
            dict.fromkeys(count_cols, F.lit(0).cast("bigint"))
        )
    else:
        with_totals = days.join(
            sum_reported_impressions(reports), "transaction_dt", "left"
        ).fillna(0, count_cols)
    return with_totals.withColumn("has_report", F.col("report_lines") > 0)


def build_audit_rows(
    staged_days: DataFrame, loaded_rows: DataFrame, replaced_rows: DataFrame
) -> DataFrame:
    """Build one audit row per day with a load's staged, loaded and replaced counts.

    ``staged_days`` is the output of ``quality.count_duplicate_keys`` on the staged rows, with control totals added.
    """
    target_counts = loaded_rows.groupBy("transaction_dt").agg(
        F.sum("impressions").alias("target_impression_count"),
        F.count("*").alias("target_rows_loaded_count"),
    )
    removed_counts = replaced_rows.groupBy("transaction_dt").agg(
        F.count("*").alias("rows_removed_count")
    )
    stage_renames = {
        "impressions": "stage_impression_count",
        "fact_rows": "stage_rows_loaded_count",
        "duplicate_rows": "rows_duplicated_count",
    }
    return (
        staged_days.withColumnsRenamed(stage_renames)
        .join(target_counts, "transaction_dt", "left")
        .fillna(0, ["target_impression_count", "target_rows_loaded_count"])
        .join(removed_counts, "transaction_dt", "left")
        .withColumn(
            "row_count_diff_stg_to_tgt",
            F.col("stage_rows_loaded_count") - F.col("target_rows_loaded_count"),
        )
        .select("transaction_dt", *AUDIT_METRICS)
    )


def get_latest_audit(audit: DataFrame) -> DataFrame:
    """Return the audit row for each day's most recent load."""
    row_num = F.row_number().over(
        Window.partitionBy("transaction_dt").orderBy(F.desc("load_id"))
    )
    return audit.withColumn("age", row_num).filter(F.col("age") == 1).drop("age")


def reconciliation(audit: DataFrame, days_back: Sequence[int] = (0, 1, 7)) -> DataFrame:
    """Compare reported and loaded impressions at each ``days_back`` offset from every audited day.

    The status is 'SUCCESS' if the counts match on the report date itself. Unaudited comparison days show zeros.
    """
    daily_counts = get_latest_audit(audit).select(
        F.col("transaction_dt").alias("compared_dt"),
        F.col("outside_impression_count").alias("outside_impressions"),
        F.col("target_impression_count").alias("loaded_impressions"),
        (F.col("outside_impression_count") - F.col("target_impression_count")).alias(
            "difference"
        ),
        F.lit(True).alias("has_audit"),
    )
    reports = daily_counts.select(
        F.col("compared_dt").alias("report_dt"),
        F.explode(F.lit(list(days_back))).alias("days_back"),
        F.when(F.col("difference") == 0, "SUCCESS")
        .otherwise("WARNING")
        .alias("status"),
    )
    return (
        reports.withColumn("compared_dt", F.date_sub("report_dt", "days_back"))
        .join(daily_counts, "compared_dt", "left")
        .fillna(0)
        .fillna(False)
        .select("report_dt", "days_back", *daily_counts.columns, "status")
    )


def find_restatement_diffs(archive: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the (date, campaign, agency) groups whose measures differ between the archived and current rows.

    Reads only the restated dates of the fact table. Both sides are summed in one aggregation to avoid a join.
    """
    restated = fact.filter(
        F.col("transaction_dt").isin(
            sorted(collect_distinct_dates(archive, "transaction_dt"))
        )
    )
    group_cols = ("transaction_dt", "campaign_id", "pcc")
    measures = ("impressions", "clicks")
    old, new = (df.select(*group_cols, *measures) for df in (archive, restated))
    combined = old.withColumn("side", F.lit("old")).union(
        new.withColumn("side", F.lit("new"))
    )
    change_expr = "CASE WHEN every(side = 'new') THEN 'added' WHEN every(side = 'old') THEN 'removed' ELSE 'changed' END"
    sum_exprs = (
        f"sum(if(side = '{side}', {name}, 0)) AS {side}_{name}"
        for name in measures
        for side in ("old", "new")
    )
    compared = combined.groupBy(*group_cols).agg(
        F.expr(change_expr).alias("change"), *map(F.expr, sum_exprs)
    )
    return compared.filter(
        "old_impressions != new_impressions OR old_clicks != new_clicks"
    )
