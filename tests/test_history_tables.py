"""Tests for the physical plan and file layout of a second replay, which determine its cost on large histories."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO
from unittest import mock

import pytest

from feedworks.operators.snapshots import parse_bundle_names
from feedworks.sinks.tables import write_together
from feedworks.streaming import dimensions
from tests.stories import DAYS, scenario_snapshot
from tests.support import data_files, make_members_df, snapshot_name


@pytest.fixture(scope="module")
def replayed(spark, tmp_path_factory):
    """Run two replays and return the output folder and the second replay's physical plan for each table written."""
    folder = tmp_path_factory.mktemp("replayed")
    plans = {}

    def explain_and_write(*changes):
        for change in changes:
            with redirect_stdout(StringIO()) as plan:
                change.rows.explain()
            plans[change.table.name] = plan.getvalue()
        write_together(*changes)

    job = dimensions.ContinuousHistory(spark, str(folder))
    with mock.patch.object(dimensions, "write_together", explain_and_write):
        for batch_id in range(2):
            bundles = {
                snapshot_name(source, DAYS[batch_id]): scenario_snapshot(batch_id)
                for source in "STUV"
            }
            job.apply_batch(
                parse_bundle_names(make_members_df(spark, bundles)), batch_id
            )
    return folder, plans


def test_writer_coalesces_existing_partitions_before_join(replayed):
    _, plans = replayed
    plan_nodes = re.findall(r"Join |Coalesce |FileScan ", plans["campaign"])
    assert plan_nodes[: plan_nodes.index("FileScan ")][-2:] == ["Join ", "Coalesce "]


def test_working_copy_write_tasks_do_not_exceed_bucket_count(replayed):
    folder, _ = replayed
    assert 0 < len(data_files(folder / "history" / "prior_versions")) <= 2 * 2
