"""Snapshots covering every key lifecycle, and the expected SCD Type 2 history from applying them sequentially."""

from __future__ import annotations

from datetime import datetime
from itertools import product

from tests.support import OPEN_END_TS, row_multiset, snapshot

DAYS = (8, 9, 10, 12, 13)
# One key per possible sequence of daily states: absent ('-'), 'a' or 'b'. The key itself encodes the sequence.
SCENARIOS = ["".join(states) for states in product("-ab", repeat=len(DAYS))]


def scenario_snapshot(day_index: int) -> dict[str, str]:
    lines = [
        f"{scenario},{scenario[day_index]},x"
        for scenario in SCENARIOS
        if scenario[day_index] != "-"
    ]
    return snapshot(Advertiser=lines, Site=lines)


def expected_key_history(primed, states, repair):
    """Apply (timestamp, attributes) ``states`` to one key; return its (attributes, start, end) versions and reopenings."""
    versions = [list(version) for version in primed]
    just_deleted = []
    reopened = []
    for snapshot_ts, attributes in states:
        effective_ts = str(datetime.strptime(str(snapshot_ts), "%Y%m%d%H%M%S"))
        is_present = attributes is not None
        for version in just_deleted if is_present and repair else ():
            reopened.append((snapshot_ts, *version[1:]))
            version[2] = OPEN_END_TS
        open_versions = [version for version in versions if version[2] >= OPEN_END_TS]
        just_deleted = [] if is_present else open_versions
        for version in open_versions:
            if version[0] != attributes:
                version[2] = effective_ts
        if is_present and all(version[0] != attributes for version in open_versions):
            versions.append([attributes, effective_ts, OPEN_END_TS])
    return versions, reopened


def apply_snapshots_sequentially(day_indices, repairable=("advertiser",), primed=()):
    """Return the versions and reopenings for source S after applying the snapshots at ``day_indices`` in ``DAYS``.

    Every key starts with the ``primed`` versions.
    """
    versions, reopened = [], []
    for dimension, scenario in product(("advertiser", "site"), SCENARIOS):
        timestamps = [int(f"202403{DAYS[i]:02d}040000") for i in day_indices]
        attributes = [
            None if scenario[i] == "-" else f"{scenario[i]}|^x" for i in day_indices
        ]
        key_versions, key_reopened = expected_key_history(
            primed, zip(timestamps, attributes, strict=True), dimension in repairable
        )
        versions += [("S", dimension, scenario, *version) for version in key_versions]
        reopened += [
            ("S", dimension, scenario, *reopening) for reopening in key_reopened
        ]
    return row_multiset(versions), row_multiset(reopened)
