"""History built in a single window pass must match history built by applying snapshots sequentially."""

from __future__ import annotations

import pytest

from feedworks.frames import format_timestamp_columns
from feedworks.operators import history, snapshots
from tests.stories import (
    DAYS,
    SCENARIOS,
    apply_snapshots_sequentially,
    scenario_snapshot,
)
from tests.support import row_multiset, make_members_df, snapshot_name


@pytest.fixture
def rows(spark, scratch):
    members = make_members_df(
        spark,
        {
            snapshot_name("S", day): scenario_snapshot(index)
            for index, day in enumerate(DAYS)
        },
    )
    accepted = scratch.keep(
        snapshots.get_accepted_snapshots(snapshots.validate_bundles(members))
    )
    return scratch.keep(snapshots.snapshot_rows(members, accepted))


@pytest.mark.parametrize("repair", [False, True])
def test_versions_match_sequential_loads_for_all_scenarios(rows, repair):
    trace = history.trace_versions(rows, repair=repair)
    actual = row_multiset(
        format_timestamp_columns(history.versions(trace).drop(*history.LINEAGE_COLUMNS))
    )
    reopened = row_multiset(
        format_timestamp_columns(history.get_reopened_versions(trace))
    )
    assert (actual, reopened) == apply_snapshots_sequentially(
        range(len(DAYS)), ("advertiser",) if repair else ()
    )


def test_applying_changes_reproduces_every_snapshot(rows):
    changes = (
        history.detect_snapshot_changes(rows).filter("dimension = 'site'").collect()
    )
    state = {}
    for index, day in enumerate(DAYS):
        for change in (
            change
            for change in changes
            if change.stamp == int(f"202403{day:02d}040000")
        ):
            assert (
                state.pop(change.business_key, None)
                == change.old_attributes
                != change.new_attributes
            )
            if change.change != "delete":
                state[change.business_key] = change.new_attributes
        assert state == {
            scenario: f"{scenario[index]}|^x"
            for scenario in SCENARIOS
            if scenario[index] != "-"
        }
