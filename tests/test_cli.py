from __future__ import annotations

from datetime import date

import pytest

from feedworks.cli import main
from feedworks.plans import daily
from feedworks.plans.event_load import FactStore
from feedworks.queries.definitions import sql_definition
from feedworks.queries.operations import run_findings_report
from feedworks.sources.feeds import EVENTS
from feedworks.streaming.events import DayCompleteness
from tests.support import (
    assert_matches_sql,
    row_multiset,
    make_manifest,
    march,
    pack_tar,
    snapshot,
    snapshot_name,
    connect_duckdb,
    stopped_before,
    write_rows,
    write_tables,
)
from tests.test_event_load import build_inputs, write_landing_folder


def test_daily_jobs_run_and_report_findings_after_initial_load(
    spark, data_dir, warehouse, capsys
):
    input_dir = str(data_dir / "sf0.01")
    path_args = ["--input", input_dir, "--output", warehouse]
    date_args = ["--run-date", "2024-03-14"]
    main(["onboard-shopping", *path_args], spark)
    for command in ("load-static-tables", "prime-dimensions", "prime-extract-audit"):
        main([command, *path_args, *date_args], spark)
    main(
        [
            "daily",
            *path_args,
            *date_args,
            "--reseller",
            "Velmora Media",
            "--since",
            "2024-03-02",
        ],
        spark,
    )
    main(["findings", "--output", warehouse, *date_args], spark)

    connection = connect_duckdb(input_dir)
    assert_matches_sql(
        FactStore(spark, warehouse).read_fact(),
        connection,
        sql_definition("event_load"),
    )
    assert_matches_sql(
        daily.ShoppingStore(spark, warehouse).extract_log.read(),
        connection,
        sql_definition("shopping_feed"),
    )
    findings = daily.build_findings_report(
        spark, warehouse, date(2024, 3, 14)
    ).collect()
    assert {finding.job for finding in findings} == set(daily.JOBS)
    assert all(None not in finding for finding in findings)
    queries_by_check = {
        "bad_manifest_name": ("manifest_ledger", "feed IS NULL"),
        "late_manifest": ("late_manifests", "true"),
        "not_loaded": (
            "extract_gates",
            "verdict = 'not_loaded' AND transaction_dt <= '2024-03-12'",
        ),
        "stale_agency_source": (
            "upstream_freshness",
            "status = 'warning' AND run_dt <= '2024-03-14'",
        ),
        "day_not_ready": ("shopping_ready_days", "NOT is_ready"),
    }
    for check_name, (query_name, condition) in queries_by_check.items():
        [(expected_count,)] = connection.execute(
            f"SELECT count(*) FROM ({sql_definition(query_name)}) WHERE {condition}"
        ).fetchall()
        assert (
            sum(finding.check_name == check_name for finding in findings)
            == expected_count
            > 0
        ), check_name
    assert "too_many_vendors" in capsys.readouterr().out


def test_job_failure_is_raised_and_reported(spark, tmp_path, warehouse):
    missing_dir = str(tmp_path / "no tables")
    with pytest.raises(daily.JobFailedError, match="PATH_NOT_FOUND"):
        daily.DailyRun(
            daily.Sources(spark, missing_dir), warehouse, date(2024, 3, 14), []
        ).run_all()
    skipped_jobs = ("optin_load", "reseller_extract")
    assert row_multiset(
        run_findings_report(spark, missing_dir), "job", "check_name"
    ) == row_multiset(
        (job, "job_skipped" if job in skipped_jobs else "job_failed")
        for job in daily.JOBS
    )


def test_extract_includes_snapshot_campaign_after_retry(spark, tmp_path, warehouse):
    landing = write_landing_folder(build_inputs(spark), tmp_path)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    members = snapshot(
        Campaign=["1,C,Spring,IO", "01,C,Bad id,IO"],
        InsertionOrder=["IO,Order,ADV,Acme"],
    )
    (inbox / snapshot_name("S", 8)).write_bytes(pack_tar(members))
    (inbox / f"{snapshot_name('S', 8)}.tag").touch()
    path_options = {
        "input": write_tables(tmp_path / "tables", placements=[(1, "s", "p", "t")]),
        "output": warehouse,
    }
    options = path_options | {
        "landing": landing,
        "inbox": inbox,
        "run-date": "2024-03-05",
        "reseller": "Acme",
    }
    command = ["daily-ads", *(f"--{name}={value}" for name, value in options.items())]

    def count_errors_by_check():
        return row_multiset(
            daily.build_findings_report(spark, warehouse, date(2024, 3, 5)).filter(
                "severity = 'error'"
            ),
            "check_name",
        )

    with stopped_before("snapshot_members"):
        main(command, spark)
    assert count_errors_by_check() == row_multiset(
        [("day_not_loaded",), ("job_failed",), ("job_skipped",)]
    )
    main(command, spark)
    assert set(count_errors_by_check()) == {("day_not_loaded",), ("not_loaded",)}
    sent_df = daily.ResellerStore(spark, warehouse, "Acme").sent_rows.read()
    assert row_multiset(
        sent_df, "transaction_dt", "campaign_name", "impressions"
    ) == row_multiset(
        [(date(2024, 3, 1), "Spring", 1), (date(2024, 3, 2), "Spring", 3)]
    )


@pytest.mark.parametrize("command", ["optin-load", "optin-refresh"])
def test_optin_jobs_require_agency_master_for_run_date(
    spark, data_dir, warehouse, command
):
    with pytest.raises(LookupError, match="agency master"):
        main(
            [
                command,
                "--input",
                str(data_dir / "sf0.001"),
                "--output",
                warehouse,
                "--run-date",
                "2030-01-01",
            ],
            spark,
        )


def test_stream_processes_new_files_since_last_run(spark, tmp_path, warehouse):
    for day in (1, 2):
        write_rows(
            tmp_path / "landing_files.parquet" / f"{day}.parquet",
            "landing_files",
            [make_manifest(EVENTS.name, march(day))],
        )
        main(
            [
                "stream",
                "--job",
                "days",
                "--input",
                str(tmp_path),
                "--output",
                warehouse,
                "--run-date",
                "2024-03-02",
            ],
            spark,
        )
    completeness_df = DayCompleteness(spark, f"{warehouse}/streams/days").table.read()
    assert row_multiset(completeness_df) == row_multiset(
        [(date(2024, 3, 1), 1, "short"), (date(2024, 3, 2), 1, "open")]
    )


def test_named_query_is_written_as_parquet(spark, data_dir, warehouse):
    input_dir = data_dir / "sf0.001"
    main(
        [
            "query",
            "--name",
            "shopping.fare_index",
            "--input",
            str(input_dir),
            "--output",
            warehouse,
        ],
        spark,
    )
    result_df = spark.read.parquet(f"{warehouse}/queries/shopping.fare_index")
    assert_matches_sql(
        result_df, connect_duckdb(input_dir), sql_definition("fare_index")
    )


def test_rejects_invalid_date_before_starting_spark():
    with pytest.raises(SystemExit):
        main(["purge-history", "--output", "unused", "--run-date", "2024-02-30"])
