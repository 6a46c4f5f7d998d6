"""The applied details table, partitioned so that I/O scales with the number of changed agencies.

Agencies are hashed into buckets shared by all customers. Each bucket has one partition for its initial load and a
fixed number of slots that runs insert into round-robin. An insert therefore rewrites at most one slot, a delete
rewrites only the partitions containing its rows, and the directory count stays bounded however many runs there are.
Within a partition, sorted files and Bloom filters enable data skipping when looking up a few agencies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedworks import filesystem
from feedworks.operators.optin import AGENCY_KEY, DETAIL_KEY, DETAIL_SCHEMA
from feedworks.sinks.tables import TableChange, Table

AGENCY_BUCKETS = 32
INSERT_SLOTS = 30
# Maximum number of agencies in a pushed-down IN filter. Above this, rows are filtered by the join alone.
MAX_NAMED_AGENCIES = 5000


class AppliedDetailsTable(Table):
    """A table with one row per rule and covered agency.

    The number of ``buckets`` cannot change once the table has data. It should be well above the number of
    agencies that close or move per day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str = DETAIL_SCHEMA,
        buckets: int = AGENCY_BUCKETS,
    ) -> None:
        partition_exprs = {
            "bucket": f"pmod(hash(customer_id, agency_cd), {buckets})",
            "slot": "0",
        }
        super().__init__(
            spark, path, schema, partition_exprs, lookup_column="agency_cd"
        )
        self._buckets = buckets

    def scan_for(self, agencies: DataFrame) -> DataFrame:
        """Return a superset of the rows for ``agencies``, including partition columns."""
        if not filesystem.exists(self.spark, self.path):
            return self.read([], placed=True)
        lookup_keys = (
            self._placed(agencies)
            .select("bucket", "agency_cd")
            .distinct()
            .take(MAX_NAMED_AGENCIES + 1)
        )
        if len(lookup_keys) > MAX_NAMED_AGENCIES:
            return self.read(placed=True)
        bucket_rows = self.read({(row.bucket,) for row in lookup_keys}, placed=True)
        return bucket_rows.filter(
            F.col("agency_cd").isin({row.agency_cd for row in lookup_keys})
        )

    def of_agencies(self, agencies: DataFrame) -> DataFrame:
        """Return the detail rows for ``agencies``."""
        return (
            self.scan_for(agencies)
            .join(agencies, list(AGENCY_KEY), "left_semi")
            .drop(*self.partition_by)
        )

    def changed(
        self, deletes: DataFrame, inserts: DataFrame, run_number: int
    ) -> TableChange:
        """Build a change that applies ``deletes`` and then ``inserts``. Safe to repeat within a run."""
        key = list(DETAIL_KEY)
        slot = run_number % INSERT_SLOTS + 1
        new_rows = self._placed(inserts.withColumn("slot", F.lit(slot)))
        slot_exists = any(
            filesystem.exists(self.spark, self.folder((bucket, slot)))
            for bucket in range(self._buckets)
        )
        insert_partitions = self.partitions_of(new_rows) if slot_exists else []
        delete_partitions = self.partitions_of(
            self.scan_for(deletes).join(deletes, key, "left_semi")
        )
        partitions = {*delete_partitions, *insert_partitions}
        keys_to_remove = (
            deletes.select(key).union(inserts.select(key))
            if insert_partitions
            else deletes.select(key)
        )
        unchanged_rows = self.read(partitions, placed=True).join(
            keys_to_remove, key, "left_anti"
        )
        return TableChange(
            self,
            unchanged_rows.union(new_rows.select(unchanged_rows.columns)),
            partitions,
        )
