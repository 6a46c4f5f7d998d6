"""Map an offer's feature codes to branded fare categories.

A code's first two characters identify its group and the next two its subgroup. Each ``<group>_<subgroup>``
can belong to multiple category sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedworks.operators.joins import broadcast_if_small


class FareCategories:
    """Looks up category sets for feature codes, and merges the sets of multiple codes into one sorted list.

    The sets in this manually maintained lookup are indexed and encoded as a bitmask of as many 64-bit words
    as needed, so Spark can merge them with hash aggregation.
    ``merged_text`` is the aggregate expression that returns a group's sets as a comma-separated string.
    """

    merged_text: Column

    def __init__(
        self,
        group_prefixes: DataFrame,
        subgroup_prefixes: DataFrame,
        fare_categories: DataFrame,
    ) -> None:
        categories = fare_categories.dropna().distinct()
        matched = (
            _split_keys(categories)
            .join(group_prefixes.dropna().distinct(), "groupname")
            .join(subgroup_prefixes.dropna().distinct(), "subgroup")
        )
        set_names = sorted(
            row.category_set
            for row in categories.select("category_set").distinct().collect()
        )
        bit_index = (
            F.array_position(
                F.lit(set_names).cast("array<string>"), F.col("category_set")
            ).cast("int")
            - 1
        )
        mask_exprs = (
            f"bit_or(if(number div 64 = {word}, 1L << number, 0L))"
            for word in range(len(set_names) // 64 + 1)
        )
        by_prefix = matched.withColumn("number", bit_index).groupBy(
            "groupprefix", "subgroupprefix"
        )
        self._by_prefix = broadcast_if_small(
            by_prefix.agg(F.array(*map(F.expr, mask_exprs)).alias("sets"))
        )
        is_present = (
            F.expr(f"getbit(bit_or(sets[{bit // 64}]), {bit % 64}) = 1")
            for bit in range(len(set_names))
        )
        self.merged_text = F.concat_ws(",", *map(F.when, is_present, set_names))

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the ``sets`` bitmask for each row's feature ``code``, or null if the code has no match."""
        prefixes = {
            "groupprefix": F.col("code").substr(1, 2),
            "subgroupprefix": F.col("code").substr(3, 2),
        }
        return df.withColumns(prefixes).join(self._by_prefix, list(prefixes), "left")


def _split_keys(categories: DataFrame) -> DataFrame:
    """Split each ``group_subgroup`` into its two names, to avoid a cross join of groups and subgroups.

    Either name may contain underscores, so one candidate row is emitted per underscore.
    """
    key = F.col("group_subgroup")
    splits = categories.filter(key.contains("_")).withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.regexp_count(key, F.lit("_"))))
    )
    group = F.expr("substring_index(group_subgroup, '_', cut)")
    return splits.select(
        group.alias("groupname"),
        F.substr(key, F.length(group) + 2).alias("subgroup"),
        "category_set",
    )
