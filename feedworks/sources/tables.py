"""Schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EVENT_SCHEMA = """
    auction_id_64 bigint, date_time bigint, is_imp bigint, publisher_id bigint, site_id bigint,
    tag_id bigint, insertion_order_id bigint, line_item_id bigint, creative_id bigint, is_click bigint,
    file_path string"""
LABEL_SCHEMA = (
    "auction_id_64 bigint, date_time bigint, key string, value string, file_path string"
)
RULE_SCHEMA = """
    file_id bigint, line_id bigint, customer_id bigint, region_cd string, country_cd string,
    agency_cd string, vendor_type_cd string, vendor_cd string, action_cd string, file_name string,
    load_ts timestamp_ntz"""

SCHEMAS = {
    "ad_events": EVENT_SCHEMA,
    "auction_labels": LABEL_SCHEMA,
    "placements": "placement_id bigint, publisher_name string, page_cd string, position string",
    "landing_files": "path string, arrived_ts timestamp_ntz, content string",
    "bundle_files": "file_name string, arrived_ts timestamp_ntz, content binary",
    "staged_files": "bundle string, member string, member_no int, kind string, content string",
    "campaign_history": """
        source_cd string, campaign_id bigint, campaign_name string, insertion_order_cd string,
        effective_ts timestamp_ntz, discontinue_ts timestamp_ntz""",
    "order_history": """
        insertion_order_cd string, insertion_order_name string, owning_advertiser_cd string,
        reseller_name string, effective_ts timestamp_ntz, discontinue_ts timestamp_ntz""",
    "agency_master": """
        agency_cd string, snapshot_dt date, customer_id bigint, customer_name string, agency_name string,
        country_cd string, region_cd string, record_load_ts timestamp_ntz""",
    "optin_rules": RULE_SCHEMA,
    "shop_requests": """
        request_id bigint, shop_dttm timestamp_ntz, agency_cd string, origin string, destination string,
        is_robotic boolean, travel_dt date""",
    "shop_responses": """
        request_id bigint, shop_dttm timestamp_ntz, carrier_cd string, fare decimal(18,2),
        feature_codes array<string>""",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the Parquet files that arrive in the folder ``<folder>/<name>.parquet``."""
    return spark.readStream.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def staged_members(staged_files_df: DataFrame, kind: str) -> DataFrame:
    """Return the already extracted files of the given kind, using the member schema of ``sources.archives``."""
    line_offset = F.lit(0).cast("bigint").alias("line_offset")
    return staged_files_df.filter(F.col("kind") == kind).select(
        "bundle", "member", "member_no", line_offset, "content"
    )


def read_staged(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read the ``staged_files`` table and return its ``staged_members`` of the given kind."""
    return staged_members(read_table(spark, folder, "staged_files"), kind)
