from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from feedworks.plans import event_load
from feedworks.plans.event_load import EventInputs, FactStore, backfill, load_events
from feedworks.plans.fact_repair import correct_city_codes
from feedworks.sources.feeds import EVENTS, LABELS, AvroFeeds, TableFeeds
from feedworks.sources.files import AVRO_FORMAT, read_landing_folder
from tests.support import (
    row_multiset,
    data_files,
    make_event,
    make_df,
    label,
    make_manifest,
    march,
    make_members_df,
    stopped_before,
    stopped_inside,
    text,
)

ONE, TWO, THREE, FOUR, LATER = (date(2024, 3, day) for day in (1, 2, 3, 4, 9))

# Four days with one hour of data each. Day two's events are redelivered on 8 March, and day three has no labels.
FILES = {
    "e1": (EVENTS, 1),
    "l1": (LABELS, 1),
    "e2": (EVENTS, 2),
    "l2": (LABELS, 2),
    "e3": (EVENTS, 3),
    "e4": (EVENTS, 4),
    "l4": (LABELS, 4),
}
LANDING = [
    *(
        make_manifest(feed.name, march(day), [name, name, "absent"])
        for name, (feed, day) in FILES.items()
    ),
    *((f"feeds/{name}", march(day), "") for name, (_, day) in FILES.items()),
    make_manifest(EVENTS.name, march(2), ["resent"], version=2, arrived=march(8)),
    ("feeds/resent", march(8), ""),
]
EVENT_ROWS = [
    *(make_event(day, march(day), f"feeds/e{day}") for day in (1, 2, 3, 4)),
    make_event(5, march(1), "feeds/e2"),
    make_event(6, march(1), "feeds/e1", tag_id=99),
    make_event(7, march(1), "feeds/e1", creative_id=None),
    make_event(8, march(1), "feeds/unlisted"),
    *[make_event(2, march(2), "feeds/resent")] * 3,
]
LABEL_ROWS = [
    label(1, march(1), "ecy", "Zürich", "feeds/l1"),
    label(1, march(1), "aac", "old", "feeds/l1"),
    label(1, march(1), "pcc", "other day", "feeds/l2"),
    label(2, march(2), "pdt", "20240231", "feeds/l2"),
]


def build_inputs(spark) -> EventInputs:
    feeds = TableFeeds(
        make_df(spark, "ad_events", EVENT_ROWS),
        make_df(spark, "auction_labels", LABEL_ROWS),
    )
    reports = make_members_df(
        spark, {"report": {"totals.csv": text("day,imps,clicks", "2024-03-01,2,0")}}
    )
    return EventInputs(
        make_df(spark, "landing_files", LANDING),
        feeds,
        make_df(spark, "placements", [(1, "s", "p", "t")]),
        reports,
    )


@pytest.fixture(scope="module")
def inputs(spark):
    return build_inputs(spark)


@pytest.fixture
def store(spark, inputs, warehouse):
    """Return the fact store after the 4 March load."""
    fact_store = FactStore(spark, warehouse)
    assert load_events(inputs.as_of(march(4, 13)), fact_store, FOUR) == [ONE, TWO]
    return fact_store


def totals(store):
    return row_multiset(store.read_fact(), "transaction_dt", "impressions", "load_dt")


def test_load_writes_due_days_and_records_excluded_data(store):
    assert totals(store) == row_multiset([(ONE, 1, FOUR), (TWO, 1, FOUR)])
    assert row_multiset(store.read_fact(), "pcc") == row_multiset([(None,), (None,)])
    assert row_multiset(
        store.event_quarantine.read(), "auction_id_64", "fault", "missing_column"
    ) == row_multiset(
        [
            (5, "held_back", None),
            (6, "unknown_tag", None),
            (7, "incomplete", "creative_id"),
        ]
    )
    assert row_multiset(
        store.audit.read(), "transaction_dt", "outside_impression_count"
    ) == row_multiset([(ONE, 2), (TWO, 0)])
    assert set(
        row_multiset(store.ledger.read(), "transaction_dt", "processed_flag")
    ) == {
        (ONE, "Y"),
        (TWO, "Y"),
        (THREE, "N"),
        (FOUR, "N"),
    }
    assert set(row_multiset(store.findings.read(), "check_name", "subject")) == {
        *(("short_day", str(day)) for day in (ONE, TWO, THREE)),
        ("missing_data_file", "feeds/absent"),
        ("day_not_loaded", str(THREE)),
        ("held_back", str(TWO)),
        ("incomplete", str(ONE)),
        ("unknown_tag", "99"),
        ("bad_travel_date", str(TWO)),
        ("overlong_city_code", "Zürich to old"),
        ("new_unmapped_page", "P"),
        ("impression_mismatch", str(ONE)),
        ("no_control_total", str(TWO)),
    }


def assert_day_two_restated(store):
    assert totals(store) == row_multiset([(ONE, 1, FOUR), (TWO, 3, LATER)])
    assert row_multiset(
        store.archive.read(),
        "transaction_dt",
        "impressions",
        "original_load_dt",
        "load_ts",
    ) == row_multiset([(TWO, 1, FOUR, march(9, 13))])
    assert row_multiset(
        store.audit.read(),
        "transaction_dt",
        "target_impression_count",
        "rows_removed_count",
    ) == row_multiset([(ONE, 1, None), (TWO, 1, None), (TWO, 3, 1)])
    assert row_multiset(
        store.day_control.read(), "transaction_dt", "historical_file_flag"
    ) == row_multiset([(ONE, "N"), (TWO, "Y")])
    assert row_multiset(
        store.reconciliation.read().filter("days_back = 1"),
        "load_dt",
        "report_dt",
        "difference",
    ) == row_multiset([(FOUR, ONE, 0), (FOUR, TWO, 1), (LATER, TWO, 1)])
    finding_counts = row_multiset(store.findings.read(), "check_name")
    assert [
        finding_counts[name,]
        for name in ("new_unmapped_page", "restated_day", "late_manifest")
    ] == [1, 1, 1]


def test_redelivery_overwrites_only_its_partition_and_is_idempotent(inputs, store):
    day_one_files = [
        data_files(table.folder([ONE]))
        for table in (store.fact, store.ledger, store.day_control)
    ]
    assert load_events(inputs, store, LATER) == [TWO]
    assert load_events(inputs, store, LATER) == []
    assert_day_two_restated(store)
    assert [
        data_files(table.folder([ONE]))
        for table in (store.fact, store.ledger, store.day_control)
    ] == day_one_files


def test_restatement_recovers_from_failure_before_each_write(inputs, store):
    for table in (
        "fact_archive",
        "daily_fact",
        "load_audit",
        "day_control",
        "manifest_ledger",
        "loads",
    ):
        with stopped_before(table):
            load_events(inputs, store, LATER)
    with stopped_inside(store.ledger):
        load_events(inputs, store, LATER)
    load_events(inputs, store, LATER)
    assert_day_two_restated(store)


def test_backfill_between_failure_and_retry_preserves_archived_rows(inputs, store):
    with stopped_before("manifest_ledger"):
        load_events(inputs, store, LATER)
    backfill(inputs, store, LATER, [ONE])
    load_events(inputs, store, LATER)
    assert totals(store) == row_multiset([(ONE, 1, LATER), (TWO, 3, LATER)])
    first_load = store.archive.read().filter(f"original_load_dt = '{FOUR}'")
    assert row_multiset(first_load, "transaction_dt", "impressions") == row_multiset(
        [(ONE, 1), (TWO, 1)]
    )


def test_day_is_not_restated_when_earlier_deliveries_are_missing(inputs, store):
    label_manifest_path = make_manifest(LABELS.name, march(2))[0]
    other_hour_manifest = make_df(
        store.spark, "landing_files", [make_manifest(LABELS.name, march(2, 5), ["l2"])]
    )
    incomplete_landing = inputs.landing.filter(
        inputs.landing.path != label_manifest_path
    ).union(other_hour_manifest)
    assert load_events(replace(inputs, landing=incomplete_landing), store, LATER) == []
    assert row_multiset(
        store.findings.read().filter("check_name = 'deliveries_lost'"), "subject"
    ) == row_multiset([(str(TWO),)])
    assert load_events(inputs, store, LATER) == [TWO]


def test_backfill_loads_only_requested_days_including_latest(inputs, store):
    assert backfill(inputs, store, LATER, [FOUR, THREE, ONE]) == [ONE, FOUR]
    assert totals(store) == row_multiset(
        [(ONE, 1, LATER), (TWO, 1, FOUR), (FOUR, 1, LATER)]
    )
    assert row_multiset(store.archive.read(), "transaction_dt") == row_multiset(
        [(ONE,)]
    )


def test_city_fixes_never_chain_and_skip_ambiguous_values(spark, store):
    rows = [
        ("ZÜRICH", "ZRH"),
        ("ZÜRICH", "ZRH"),
        ("ZÜRICH", None),
        ("ZRH", "XXX"),
        ("OLD", "AAA"),
        ("OLD", "BBB"),
    ]
    fixes = make_df(spark, "city_value string, city_cd string", rows)
    assert correct_city_codes(store, fixes, LATER) == [ONE]
    assert correct_city_codes(store, fixes, LATER) == []
    assert row_multiset(
        store.read_fact(),
        "kv_ecy_start_city_value",
        "segment_start_city_cd",
        "segment_end_city_cd",
    ) == row_multiset([("Zürich", "ZRH", "OLD"), (None, None, None)])
    assert row_multiset(
        store.findings.read().filter("check_name = 'ambiguous_city_fix'"), "subject"
    ) == row_multiset([("OLD",)])


def test_city_fix_recovers_from_interrupted_overwrite_without_data_loss(spark, store):
    fixes = make_df(spark, "city_value string, city_cd string", [("ZÜRICH", "ZRH")])
    with stopped_inside(store.fact):
        correct_city_codes(store, fixes, LATER)
    correct_city_codes(store, fixes, LATER)
    assert row_multiset(
        store.read_fact(), "transaction_dt", "segment_start_city_cd"
    ) == row_multiset([(ONE, "ZRH"), (TWO, None)])


def test_long_backfill_is_split_into_multiple_loads(
    spark, inputs, warehouse, monkeypatch
):
    monkeypatch.setattr(event_load, "DAYS_PER_LOAD", 1)
    store = FactStore(spark, warehouse)
    assert backfill(inputs, store, LATER, [TWO, ONE]) == [ONE, TWO]
    assert row_multiset(
        store.audit.read(), "load_id", "transaction_dt"
    ) == row_multiset([(1, ONE), (2, TWO)])


def write_landing_folder(inputs, tmp_path):
    root = tmp_path / "landing zone"
    for folder in ("manifests", "feeds"):
        (root / folder).mkdir(parents=True)
    # Synthetic non-Avro file that would fail the load if it were opened.
    (root / "feeds" / "unlisted").write_text("not Avro")
    for index, (path, _, content) in enumerate(LANDING):
        if path.startswith("manifests/"):
            (root / path).write_text(content)
        else:
            feed_df = (
                inputs.feeds.labels
                if path.startswith("feeds/l")
                else inputs.feeds.events
            )
            file_df = feed_df.filter(feed_df.file_path == path).drop("file_path")
            file_df.coalesce(1).write.format(AVRO_FORMAT).save(
                str(tmp_path / str(index))
            )
            (root / path).write_bytes(
                data_files(tmp_path / str(index)).pop().read_bytes()
            )
    return root


def test_load_from_landing_folder_reads_only_files_in_manifests(
    spark, inputs, tmp_path, warehouse
):
    root = write_landing_folder(inputs, tmp_path)
    (root / "feeds" / "other day").mkdir()
    (root / "feeds" / "other day" / "file").write_text("never listed")
    store = FactStore(spark, warehouse)
    landing = read_landing_folder(spark, str(root))
    feeds = AvroFeeds(spark, str(root))
    load_events(EventInputs(landing, feeds, inputs.placements), store, LATER)
    assert totals(store) == row_multiset([(ONE, 1, LATER), (TWO, 3, LATER)])
    assert row_multiset(store.read_fact(), "segment_start_city_cd") == row_multiset(
        [("ZÜRICH",), (None,)]
    )
    listed_files = make_df(spark, "file_path string", [("feeds/e1",)])
    assert not any(
        "other" in file.path
        for file in feeds.with_data_files(landing, listed_files).collect()
    )
    assert all(
        file.endswith(".parquet")
        for file in feeds.read(EVENTS, listed_files).inputFiles()
    )
