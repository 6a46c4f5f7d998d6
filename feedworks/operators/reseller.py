"""Daily reseller extract of impressions by agency and campaign, with quality gates and audit logging."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.frames import union_all
from feedworks.functions.parsing import parse_timestamp
from feedworks.functions.times import at_time, is_open, timestamp_literal
from feedworks.operators.facts import sum_measure_exprs
from feedworks.operators.joins import splittable, block_salted_join
from feedworks.operators.ordering import scalar_max
from feedworks.sources.delimited import parse_plain

# The extract runs this many days after the transaction date, at this local time.
EXTRACT_DELAY_DAYS = 2
RUN_TIME = time(3, 0)
RUN_ZONE = "America/Chicago"
FILE_PREFIX = "PCC_IMPRESSIONS_"

FRESHNESS_DAYS = 2
AUDIT_RETENTION_DAYS = 90

_CAMPAIGN_DETAILS = ("campaign_name", "insertion_order_name", "owning_advertiser_cd")
_AGENCY_DETAILS = ("agency_name", "country_cd")
EXTRACT_COLUMNS = (
    "transaction_dt",
    "pcc",
    "campaign_id",
    *_CAMPAIGN_DETAILS,
    *_AGENCY_DETAILS,
    "impressions",
    "clicks",
    "file_name",
)


def get_reseller_campaigns(
    orders: DataFrame, campaigns: DataFrame, reseller: str
) -> DataFrame:
    """Return the current campaigns under the reseller's current insertion orders.

    If ``orders`` has a ``source_cd`` column, it is included in the join key.
    """
    join_keys = [
        name for name in ("source_cd", "insertion_order_cd") if name in orders.columns
    ]
    current_orders = orders.filter(
        is_open(F.col("discontinue_ts")) & (F.col("reseller_name") == reseller)
    ).select(
        *join_keys,
        F.coalesce("insertion_order_name", F.lit("")).alias("insertion_order_name"),
        "owning_advertiser_cd",
        "reseller_name",
    )
    current_campaigns = campaigns.filter(is_open(F.col("discontinue_ts"))).select(
        *join_keys, "campaign_id", "campaign_name"
    )
    return (
        block_salted_join(
            current_orders.distinct(), current_campaigns.distinct(), join_keys
        )
        .drop(*join_keys)
        .distinct()
    )


def flag_reseller_campaigns(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add ``affects_reseller``, true when a row's ``campaign_id`` is in the ``get_reseller_campaigns`` output."""
    reseller_campaign_ids = campaigns.select(
        "campaign_id", F.lit(True).alias("is_own")
    ).distinct()
    affects_reseller = F.isnotnull("is_own").alias("affects_reseller")
    return df.join(splittable(reseller_campaign_ids), "campaign_id", "left").select(
        *df.columns, affects_reseller
    )


def parse_agency_profiles(members: DataFrame) -> DataFrame:
    """The lines of the ``profiles.csv`` files. An ``ingest_ts`` that is no real time becomes null."""
    schema = dict.fromkeys(("agency_cd", *_AGENCY_DETAILS, "ingest_ts"), "string")
    profiles = parse_plain(
        members.filter(F.col("member") == "profiles.csv"), schema
    ).rows
    return profiles.select(*schema).withColumn(
        "ingest_ts", parse_timestamp(F.col("ingest_ts"))
    )


def build_agency_directory(agency_master: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each agency's name and country from its latest master row, filling nulls from its latest profile."""

    def pack_details(df: DataFrame, load_ts_column: str, struct_name: str) -> DataFrame:
        return df.select(
            "agency_cd",
            F.struct(F.col(load_ts_column).alias("loaded"), *_AGENCY_DETAILS).alias(
                struct_name
            ),
        )

    combined = pack_details(agency_master, "record_load_ts", "master").unionByName(
        pack_details(profiles, "ingest_ts", "profile"), allowMissingColumns=True
    )
    latest_records = (
        combined.dropna(subset="agency_cd")
        .groupBy("agency_cd")
        .agg(F.max("master").alias("master"), F.max("profile").alias("profile"))
    )
    found_in = (
        F.when(F.isnull("profile"), "master")
        .when(F.isnull("master"), "profile")
        .otherwise("both")
    )
    details = (
        F.coalesce(f"master.{name}", f"profile.{name}").alias(name)
        for name in _AGENCY_DETAILS
    )
    return latest_records.select("agency_cd", *details, found_in.alias("found_in"))


def check_freshness(
    sources: Mapping[str, DataFrame], runs: DataFrame, days: int = FRESHNESS_DAYS
) -> DataFrame:
    """Count each source's rows loaded in the ``days`` days ending on each ``run_dt`` in ``runs``.

    Each source is a single-column DataFrame of load timestamps. The status is 'warning' if it has no recent rows.
    """
    source_counts = []
    for source_name, load_times in sources.items():
        daily_counts = (
            load_times.toDF("loaded")
            .groupBy(F.col("loaded").cast("date").alias("day"))
            .count()
        )
        covered_run_dates = F.explode(
            F.sequence("day", F.date_add("day", days - 1))
        ).alias("run_dt")
        run_counts = daily_counts.select(covered_run_dates, "count").join(
            runs, "run_dt", "left_semi"
        )
        source_counts.append(
            run_counts.unionByName(runs.withColumn("count", F.lit(0))).withColumn(
                "source_name", F.lit(source_name)
            )
        )
    recent_counts = (
        union_all(source_counts)
        .groupBy("run_dt", "source_name")
        .agg(F.sum("count").alias("recent_rows"))
    )
    return recent_counts.withColumn(
        "status", F.when(F.col("recent_rows") == 0, "warning").otherwise("ok")
    )


def check_agency_source_freshness(
    agency_master: DataFrame, profiles: DataFrame, runs: DataFrame
) -> DataFrame:
    """Run ``check_freshness`` on both sources of the agency directory."""
    return check_freshness(
        {
            "master": agency_master.select("record_load_ts"),
            "profiles": profiles.select("ingest_ts"),
        },
        runs,
    )


def aggregate_agency_totals(fact: DataFrame) -> DataFrame:
    """Aggregate the fact table by date, agency and campaign, with each group's row count as ``fact_rows``."""
    return fact.groupBy("transaction_dt", "pcc", "campaign_id").agg(
        *sum_measure_exprs(), F.count("*").alias("fact_rows")
    )


def _deduplicate_campaigns(campaigns: DataFrame) -> DataFrame:
    return splittable(
        campaigns.groupBy("campaign_id").agg(
            F.max(F.struct(*_CAMPAIGN_DETAILS)).alias("campaign")
        )
    )


def _run_date() -> Column:
    return F.date_add("transaction_dt", EXTRACT_DELAY_DAYS)


def build_reseller_totals(agency_totals: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Filter ``agency_totals`` to the reseller's campaigns, adding campaign details and the extract's ``file_name``."""
    run_date_str = F.replace(_run_date().cast("string"), F.lit("-"), F.lit(""))
    file_name = F.concat(F.lit(FILE_PREFIX), run_date_str, F.lit(f"-{RUN_TIME:%H%M}"))
    return agency_totals.join(_deduplicate_campaigns(campaigns), "campaign_id").select(
        "transaction_dt",
        "pcc",
        "campaign_id",
        "campaign.*",
        "impressions",
        "clicks",
        file_name.alias("file_name"),
    )


def extract_rows(reseller_totals: DataFrame, agency_directory: DataFrame) -> DataFrame:
    """Enrich ``reseller_totals`` with agency name and country, and select the extract columns in order."""
    agencies = agency_directory.select(
        F.col("agency_cd").alias("pcc"), *_AGENCY_DETAILS
    )
    return reseller_totals.join(splittable(agencies), "pcc", "left").select(
        *EXTRACT_COLUMNS
    )


def extract_gates(
    days: DataFrame, agency_totals: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return the extract's quality gate status for each date in ``days``: 'send', 'not_loaded' or 'empty_extract'."""
    daily_counts = (
        agency_totals.join(_deduplicate_campaigns(campaigns), "campaign_id", "left")
        .groupBy("transaction_dt")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.count("campaign").alias("extract_rows"),
        )
    )
    status = F.when(F.col("fact_rows") == 0, "not_loaded").when(
        F.col("extract_rows") == 0, "empty_extract"
    )
    return (
        days.join(daily_counts, "transaction_dt", "left")
        .fillna(0)
        .withColumn("verdict", status.otherwise("send"))
    )


def build_audit_entries(reseller_totals: DataFrame, reseller: str) -> DataFrame:
    """Build one audit row per extract in ``reseller_totals``, with its totals and UTC run time."""
    job_run_ts = F.convert_timezone(
        F.lit(RUN_ZONE), F.lit("UTC"), at_time(_run_date(), RUN_TIME)
    )
    extract_totals = reseller_totals.groupBy("transaction_dt", "file_name").agg(
        F.count("*").alias("row_count"), *sum_measure_exprs()
    )
    return extract_totals.withColumns(
        {"reseller_name": F.lit(reseller), "job_run_ts": job_run_ts}
    ).drop("transaction_dt")


def is_expired_audit(as_of: date, days: int = AUDIT_RETENTION_DAYS) -> Column:
    """Return true for audit rows older than ``days`` days. Rows at the cutoff or with a null timestamp are retained."""
    return F.col("job_run_ts") < timestamp_literal(as_of - timedelta(days))


def mark_latest(audit: DataFrame) -> DataFrame:
    """Add ``is_latest``, true for every row with the table's maximum ``job_run_ts``."""
    return audit.withColumn(
        "is_latest",
        (F.col("job_run_ts") == scalar_max(audit, "job_run_ts")).eqNullSafe(True),
    )
