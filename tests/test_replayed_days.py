"""Compare queries that span multiple runs with a sequential replay of those runs on the sample tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from feedworks.operators.rule_files import RULE_COLUMNS
from feedworks.queries import RUN_DATE
from feedworks.queries.definitions import sql_definition
from feedworks.queries.dimensions import RUN_TIMES, dimension_late_snapshot
from feedworks.queries.optin import optin_daily_cycle
from tests.stories import expected_key_history
from tests.support import (
    OPEN_END_TS,
    row_multiset,
    march,
    connect_duckdb,
    unpack_in_python,
    write_tables,
)


@pytest.fixture
def folder(data_dir):
    return data_dir / "sf0.01"


def table(folder, name):
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def stated(conn, definition_name, columns="*"):
    return conn.execute(
        f"SELECT {columns} FROM ({sql_definition(definition_name)})"
    ).fetchall()


def test_late_snapshot_history_matches_sequential_replay(spark, folder, tmp_path):
    sample_conn = connect_duckdb(folder)
    initial_history = defaultdict(set)
    aligned_starts = {
        (source, key, old_start): new_start
        for source, key, old_start, _, new_start, _ in stated(
            sample_conn, "creative_effective_alignment"
        )
    }
    for source, dimension, key, attributes, start, end in stated(
        sample_conn, "dimension_history_load"
    ):
        needs_alignment = dimension == "creative" and end >= OPEN_END_TS
        initial_history[source, dimension, key].add(
            (
                attributes,
                aligned_starts[source, key, start] if needs_alignment else start,
                end,
            )
        )

    applied_snapshots = {}
    expected = set()
    all_members = list(unpack_in_python(folder, ".tar.gz"))
    for run_ts, retention_cutoff in zip(
        RUN_TIMES, ("2021-02-19", "2021-02-23", "2021-02-28"), strict=True
    ):
        file_names = {
            file["file_name"]
            for file in table(folder, "bundle_files")
            if file["arrived_ts"] < run_ts
        }
        members = [
            member
            for member in all_members
            if {member[0], f"{member[0]}.tag"} <= file_names
        ]
        members += [
            (name, "placeholder", 0, "")
            for name in {name.removesuffix(".tag") for name in file_names}
        ]
        staged_files = [(*member[:3], "snapshot", member[3]) for member in members]
        run_conn = connect_duckdb(
            write_tables(tmp_path / str(run_ts.day), staged_files=staged_files)
        )
        snapshots = defaultdict(dict)
        first_rejected_ts = {}
        for source, snapshot_ts, status in sorted(
            stated(run_conn, "snapshot_validation", "source_cd, stamp, verdict")
        ):
            if status == "accepted":
                snapshots[source][snapshot_ts] = {}
            elif status == "rejected":
                first_rejected_ts.setdefault(source, snapshot_ts)
        for source, snapshot_ts, dimension, key, attributes in stated(
            run_conn, "snapshot_rows"
        ):
            snapshots[source][snapshot_ts][source, dimension, key] = attributes
        for source, accepted_snapshots in snapshots.items():
            if (
                first_rejected_ts.get(source, 10**14) // 10**6
                > max(applied_snapshots.get(source, [0])) // 10**6
            ):
                applied_snapshots[source] = accepted_snapshots

        for key in {
            *initial_history,
            *(
                key
                for source_snapshots in applied_snapshots.values()
                for rows in source_snapshots.values()
                for key in rows
            ),
        }:
            states = [
                (snapshot_ts, rows.get(key))
                for snapshot_ts, rows in applied_snapshots.get(key[0], {}).items()
            ]
            versions, _ = expected_key_history(
                initial_history[key],
                states,
                repair=key[1] not in ("site", "categories"),
            )
            has_retention = key[1] in (
                "site",
                "categories",
                "searchterm_targeting_vars",
            )
            expected |= {
                (run_ts.date(), *key, *version)
                for version in versions
                if not has_retention or version[2] >= retention_cutoff
            }
    assert row_multiset(dimension_late_snapshot(spark, str(folder))) == row_multiset(
        expected
    )


def test_optin_daily_cycle_matches_sequential_replay(spark, folder, tmp_path):
    arrival_dates = {
        file["file_name"]: file["arrived_ts"].date()
        for file in table(folder, "bundle_files")
    }
    pending_files, rule_log = list(unpack_in_python(folder, ".zip")), table(
        folder, "optin_rules"
    )
    static_files = [
        row for row in table(folder, "staged_files") if row["kind"] == "static"
    ]
    master_by_date = defaultdict(list)
    open_periods = {}
    periods = []
    for agency in table(folder, "agency_master"):
        # The SQL definitions read only the agency master snapshot for one fixed date.
        master_by_date[agency["snapshot_dt"]].append(agency | {"snapshot_dt": RUN_DATE})

    for day, master_rows in sorted(master_by_date.items()):
        ready_files = [
            file
            for file in pending_files
            if max(
                arrival_dates[file[0]], arrival_dates.get(f"{file[0]}.done", date.max)
            )
            <= day
        ]
        pending_files = [file for file in pending_files if file not in ready_files]
        staged_files = static_files + [
            (*file[:3], "rules", file[3]) for file in ready_files
        ]
        pre_load_conn = connect_duckdb(
            write_tables(
                tmp_path / f"{day}",
                staged_files=staged_files,
                agency_master=master_rows,
                optin_rules=rule_log,
            )
        )
        customer_id_sql = "SELECT min(customer_id) FROM agency_master WHERE customer_name = split_part(bundle, '_', 2)"
        rule_log += pre_load_conn.execute(
            f"""SELECT file_id, line_id, coalesce(({customer_id_sql}), 0), {", ".join(RULE_COLUMNS)}, file_name, ?
                FROM ({sql_definition("stage_rule_lines")})
                JOIN ({sql_definition("rule_file_verdicts")}) USING (bundle, member)
                WHERE verdict = 'accepted'""",
            [march(day.day)],
        ).fetchall()

        post_load_conn = connect_duckdb(
            write_tables(
                tmp_path / f"{day} after",
                agency_master=master_rows,
                optin_rules=rule_log,
            )
        )
        current_listings = {
            row[:4]: row[4:] for row in stated(post_load_conn, "last_action_wins")
        }
        blocked_customers = {
            agency[0]
            for agency, vendor_count in Counter(
                key[:2] for key in current_listings
            ).items()
            if vendor_count > 200
        }
        for key in open_periods.keys() - current_listings.keys():
            open_periods.pop(key)[5] = day
        for key in current_listings.keys() - open_periods.keys():
            open_periods[key] = [*key, day, None, *current_listings[key], None]
            periods.append(open_periods[key])
        for period in open_periods.values():
            period[8] = period[8] or (None if period[0] in blocked_customers else day)
    assert row_multiset(optin_daily_cycle(spark, str(folder))) == row_multiset(periods)
