"""Readers for the manually maintained lookup files in the landing store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedworks.sources.delimited import parse_plain


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


# Column names and types for each ``lookups/<name>.csv`` file, in file order.
LOOKUP_COLUMNS = {
    "page_actions": _string_columns("page_cd", "action_cd"),
    "city_fixes": _string_columns("city_value", "city_cd"),
    "carrier_config": {
        "carrier_cd": "string",
        "included_robotic_flag": "boolean",
        "send_data_start_dt": "date",
        "send_data_end_dt": "date",
        "mi_flag": "boolean",
        "request_extract_ind": "boolean",
        "response_extract_ind": "boolean",
        "load_ts": "timestamp",
    },
    "carrier_markets": _string_columns("carrier_cd", "origin", "destination"),
    "excluded_agencies": _string_columns("agency_cd"),
    "group_prefixes": _string_columns("groupprefix", "groupname"),
    "subgroup_prefixes": _string_columns("subgroupprefix", "subgroup"),
    "fare_categories": _string_columns("group_subgroup", "category_set"),
    "fare_features": _string_columns(
        "feature_code",
        "feature_name",
        "chargeable",
        "list_price",
        "display_rank",
        "valid_from",
    ),
    "country_regions": _string_columns("country_cd", "region_cd", "country_name"),
}


def lookup_path(name: str) -> str:
    """Return the path of a lookup file within the landing store."""
    return f"lookups/{name}.csv"


def read_landing_file(landing_df: DataFrame, path: str) -> DataFrame:
    """Return the ``content`` of one landing file, or an empty DataFrame if the file is missing."""
    return landing_df.filter(F.col("path") == path).select("content")


def read_lookup(landing_df: DataFrame, name: str) -> DataFrame:
    """Return a lookup's valid rows, including duplicates, or an empty DataFrame if the file is missing."""
    return parse_plain(
        read_landing_file(landing_df, lookup_path(name)), LOOKUP_COLUMNS[name]
    ).rows
