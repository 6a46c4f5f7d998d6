"""The eight ad server dimensions and the common schema used to process them.

This *keyed* schema has the columns ``source_cd``, ``dimension``, ``business_key`` and ``attributes``. The
last two hold fields concatenated with the snapshot delimiter, so one query plan handles every dimension.
Fields cannot contain the delimiter, so the named columns can always be recovered.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.functions.text import (
    field_at,
    join_fields,
    split_fields,
    translate_value,
)

DELIMITER = "|^"
ROW_KEY = ("source_cd", "dimension", "business_key")


@dataclass(frozen=True)
class Dimension:
    """A dimension's fields and history settings.

    ``member`` is the snapshot file that supplies its rows directly. If ``repairable`` is set, rows closed
    by a single incomplete snapshot are reopened. If ``expires`` is set, closed rows are purged.
    """

    name: str
    member: str | None
    key: tuple[str, ...]
    attributes: tuple[str, ...] = ()
    repairable: bool = True
    expires: bool = False

    @property
    def fields(self) -> tuple[str, ...]:
        """All fields in file order."""
        return self.key + self.attributes

    def field(self, name: str) -> Column:
        """Extract a field from a keyed row of this dimension. Empty fields become null."""
        column, field_names = (
            ("business_key", self.key)
            if name in self.key
            else ("attributes", self.attributes)
        )
        return field_at(split_fields(F.col(column), DELIMITER), field_names.index(name))

    def rows_of(self, keyed: DataFrame) -> DataFrame:
        """Filter keyed rows to this dimension."""
        return keyed.filter(F.col("dimension") == self.name)

    def to_named(self, keyed: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Return this dimension's rows with ``source_cd``, one column per field, and ``extra_cols``."""
        return self.rows_of(keyed).select(
            "source_cd",
            *(self.field(name).alias(name) for name in self.fields),
            *extra_cols,
        )

    def to_keyed(self, df: DataFrame) -> DataFrame:
        """Convert to the keyed schema (the inverse of ``to_named``). Non-field columns pass through."""
        return df.select(
            "source_cd",
            F.lit(self.name).alias("dimension"),
            join_fields(self.key, DELIMITER).alias("business_key"),
            join_fields(self.attributes, DELIMITER).alias("attributes"),
            *(name for name in df.columns if name not in ("source_cd", *self.fields)),
        )


ADVERTISER = Dimension(
    "advertiser",
    "Advertiser.txt",
    key=("advertiser_cd",),
    attributes=("advertiser_name", "category_cd"),
)
CAMPAIGN = Dimension(
    "campaign",
    "Campaign.txt",
    key=("campaign_id",),
    attributes=("campaign_cd", "campaign_name", "insertion_order_cd"),
)
CATEGORIES = Dimension(
    "categories",
    "AllCategories.txt",
    key=("category_cd",),
    attributes=("category_name", "created", "modified"),
    repairable=False,
    expires=True,
)
CREATIVE = Dimension(
    "creative",
    None,
    key=("creative_id", "campaign_cd", "site_cd", "page_cd", "position_cd"),
    attributes=("creative_name", "click_url"),
)
INSERTION_ORDER = Dimension(
    "insertion_order",
    "InsertionOrder.txt",
    key=("insertion_order_cd",),
    attributes=("insertion_order_name", "owning_advertiser_cd", "reseller_name"),
)
DIMENSIONS = (
    ADVERTISER,
    CAMPAIGN,
    Dimension(
        "campaign_targeting",
        "CampaignTargeting.txt",
        key=(
            "campaign_cd",
            "targeting_type",
            "targeting_variable_cd",
            "targeting_value",
            "targeting_operator",
        ),
    ),
    CATEGORIES,
    CREATIVE,
    INSERTION_ORDER,
    Dimension(
        "searchterm_targeting_vars",
        "SearchtermTargetingVars.txt",
        key=("targeting_variable_cd",),
        attributes=("description",),
        expires=True,
    ),
    Dimension(
        "site",
        "Site.txt",
        key=("site_cd",),
        attributes=("site_name", "domain"),
        repairable=False,
        expires=True,
    ),
)


def build_key_and_attributes(dimension: Column, fields: Column) -> list[Column]:
    """Build ``business_key`` and ``attributes`` from a line's fields, based on the line's dimension."""
    key_size = translate_value(
        dimension, {dim.name: len(dim.key) for dim in DIMENSIONS}
    )
    attribute_count = translate_value(
        dimension, {dim.name: len(dim.attributes) for dim in DIMENSIONS}
    )
    return [
        F.array_join(F.slice(fields, 1, key_size), DELIMITER).alias("business_key"),
        F.array_join(F.slice(fields, key_size + 1, attribute_count), DELIMITER).alias(
            "attributes"
        ),
    ]
