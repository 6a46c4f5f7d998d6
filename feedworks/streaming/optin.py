"""Streaming job that updates each agency's vendor list as rule lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedworks.operators import optin
from feedworks.scratch import Scratch
from feedworks.sinks.tables import Table
from feedworks.streaming import runner

AGENCY_BUCKETS = 8


class ContinuousVendorList(runner.StreamJob):
    """Maintains the current vendor list for the agencies in a single daily ``master`` snapshot.

    Streaming state holds the latest rule per target and vendor, so it is bounded by the size of the rule log,
    and only those latest rules are expanded to agencies. Stored decisions are resolved by rule ID and retain
    deletes as tombstones, so a late-arriving older rule has no effect. Each batch rewrites only the ``buckets``
    containing affected agencies.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        master: DataFrame,
        buckets: int = AGENCY_BUCKETS,
    ) -> None:
        partitioning = {"bucket": f"pmod(hash(customer_id, agency_cd), {buckets})"}
        self.master = master
        self.table = Table(spark, f"{root}/list", optin.LIST_SCHEMA, partitioning)
        self.decisions = Table(
            spark,
            f"{root}/decisions",
            f"{optin.LIST_SCHEMA}, action_cd string",
            partitioning,
        )
        super().__init__(spark, root)

    def start(
        self, rule_lines_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of rule lines."""
        return runner.start(
            optin.get_latest_target_rules(rule_lines_df),
            self.apply_batch,
            self.root,
            mode="update",
            every=every,
        )

    def _store(self, rows: DataFrame, batch_id: int, scratch: Scratch) -> DataFrame:
        return scratch.keep(
            optin.resolve_effective_rules(scratch.keep(rows), self.master)
        )

    def _apply(self, rows: DataFrame, batch_id: int, scratch: Scratch) -> None:
        buckets = self.decisions.partitions_of(rows)
        decisions_df = optin.get_latest_rule(
            self.decisions.read(buckets).unionByName(rows), optin.LIST_KEY
        )
        self.decisions.replace(decisions_df, buckets)
        self.table.replace(
            optin.get_added_vendors(self.decisions.read(buckets)), buckets
        )
