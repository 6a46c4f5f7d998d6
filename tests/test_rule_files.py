"""Tests for rule file validation. The invalid files in this module are synthetic."""

from __future__ import annotations

from feedworks.operators import rule_files
from feedworks.queries.definitions import sql_definition
from feedworks.queries.optin import rule_error_report
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import (
    RULE_HEADER,
    assert_matches_sql,
    row_multiset,
    make_members_df,
    connect_duckdb,
    text,
    write_tables,
)


def collect_format_errors(spark, *lines):
    records_df = rule_files.read_records(
        make_members_df(spark, {"b": {"AB12_20240301.csv": text(*lines)}})
    )
    return row_multiset(
        rule_files.format_errors(records_df), "line_id", "field_no", "error_cd"
    )


def test_parses_owner_and_type_from_file_name(spark):
    cases = {
        "AB12_20240101.csv": ("valid", "AB12", "A"),
        "lists/ab12_20241939_GDS.CSV": ("valid", "ab12", "G"),
        "AB12_20240101_07.csv": ("valid", "AB12", "Q"),
        "AB12_20240101_gds.csv": ("bad_name", None, None),
        "AB12_20242001.csv": ("bad_name", None, None),
        "AB12_20240101.csv.bak": ("bad_type", None, None),
    }
    validated_df = rule_files.validate_file_names(
        make_members_df(spark, {"b": dict.fromkeys(cases, "")})
    )
    assert row_multiset(
        validated_df, "member", "name_status", "owner_cd", "file_type"
    ) == row_multiset((name, *expected) for name, expected in cases.items())


def test_reports_every_row_error_with_field_number(spark):
    cases = {
        ' eur ,"**",**\t,AIR,X1,a': [],
        "EUR,FR,,AIR,X1,A": [(3, "blank"), (3, "length")],
        "EUR;FR;AB12;AIR;X1;A": [(0, "field_count"), (0, "delimiter"), (1, "length")],
        "E_R,F1,ÄB12,AIRS,,X": [
            (1, "pattern"),
            (2, "pattern"),
            (3, "pattern"),
            (4, "length"),
            (5, "blank"),
            (6, "pattern"),
        ],
        'EUR,FR,AB12,"A\nR","X,",A,extra': [
            (0, "field_count"),
            (4, "pattern"),
            (5, "pattern"),
        ],
        "  ": [(0, "field_count"), (1, "blank")],
    }
    expected = [
        (line_id, *error)
        for line_id, errors in enumerate(cases.values(), start=1)
        for error in errors
    ]
    assert collect_format_errors(spark, "", RULE_HEADER, "", *cases) == row_multiset(
        expected
    )


def test_header_validation_ignores_only_case_and_padding(spark):
    assert not collect_format_errors(spark, RULE_HEADER.lower().replace(",", " , "))
    assert collect_format_errors(
        spark, "\N{BYTE ORDER MARK}" + RULE_HEADER
    ) == row_multiset([(0, 1, "header_name")])
    assert collect_format_errors(spark, "REGION_CODE,AGENCY_CODE") == row_multiset(
        [(0, 0, "field_count"), (0, 2, "header_name")]
    )
    assert collect_format_errors(spark, RULE_HEADER.replace(",", ";")) == row_multiset(
        [(0, 0, "field_count"), (0, 0, "delimiter"), (0, 1, "header_name")]
    )


def test_error_report_has_message_for_every_rejection(spark, tmp_path):
    folder = write_tables(tmp_path, **EdgeCaseTableGenerator(4).tables())
    report_df = rule_error_report(spark, folder)
    all_errors_sql = f"""
        FROM ({sql_definition("rule_row_errors")})
        UNION ALL SELECT bundle, member, 0, field_no, error_cd FROM ({sql_definition("rule_header_errors")})
        UNION ALL SELECT bundle, member, line_id, NULL, error_cd FROM ({sql_definition("rule_reference_errors")})
        UNION ALL SELECT bundle, member, NULL, NULL, verdict FROM ({sql_definition("rule_file_verdicts")})
        WHERE coalesce(data_rows, 0) = 0"""
    assert_matches_sql(
        report_df.drop("message"), connect_duckdb(folder), all_errors_sql
    )
    assert report_df.filter("message IS NULL").isEmpty()
    action_errors_df = report_df.filter("field_no = 6 AND line_id > 0")
    assert set(row_multiset(action_errors_df, "message")) == {
        ("ACTION_CODE must be A or D.",)
    }
