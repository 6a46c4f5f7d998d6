"""Check physical plan properties that determine behavior at scale but are not apparent on small inputs."""

from __future__ import annotations

import re

import pytest

from feedworks.queries import deliveries, dimensions, events, insights, optin, shopping
from tests.support import configured


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query) -> str:
        query(spark, str(data_dir / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    # Disable automatic broadcast joins to get the plans Spark would use for large tables.
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield explain


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query",
    [
        deliveries.manifest_data_files,
        events.impression_gap_breakdown,
        dimensions.history_repair,
        dimensions.history_integrity_check,
        dimensions.campaign_order_timeline,
        optin.rule_reference_errors,
        optin.rule_effect_audit,
        shopping.market_carrier_position,
        shopping.shopping_match_audit,
        insights.campaign_asof_delivery,
        insights.campaign_reach_approx,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_avoids_cross_joins_python_udfs_and_single_partition_shuffles(
    plan_of, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|MapInArrow|SinglePartition",
        plan_of(query),
    )


def test_fact_scans_each_feed_once_with_path_filter_pushdown(plan_of):
    scans = re.findall(
        r"Location: .*/(ad_events|auction_labels)\.parquet\]\nPushedFilters: (.*)",
        plan_of(events.due_fact),
    )
    assert sorted(table for table, _ in scans) == ["ad_events", "auction_labels"]
    assert all("GreaterThanOrEqual(file_path" in filters for _, filters in scans)


def test_snapshot_ledger_does_not_read_archive_contents(plan_of):
    assert "ReadSchema: struct<file_name:string>" in plan_of(dimensions.snapshot_ledger)


def test_offers_are_scanned_once_and_merged_by_hash_aggregation(plan_of):
    plan = plan_of(shopping.shopping_response_feed)
    assert plan.count("shop_responses.parquet") == 1
    assert (
        count_nodes(plan, "ObjectHashAggregate")
        == count_nodes(plan, "SortAggregate")
        == 0
    )
