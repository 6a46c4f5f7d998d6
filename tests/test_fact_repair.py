from __future__ import annotations

import pytest

from feedworks.operators.joins import update_from
from feedworks.plans.event_load import FactStore, load_events
from feedworks.plans.fact_repair import repair_lookups, update_fact
from tests.support import row_multiset, data_files, make_df, march, stopped_before
from tests.test_event_load import FOUR, LATER, ONE, TWO, build_inputs


def test_update_from_assigns_nulls_skips_null_keys_and_rejects_conflicts(spark):
    target = make_df(
        spark,
        "k int, v string, other int",
        [(1, "a", 1), (1, "b", 2), (2, "c", 3), (3, "d", 4), (None, "e", 5)],
    )
    source = make_df(
        spark,
        "k int, v string",
        [(1, "a"), (1, "a"), (2, None), (None, "x"), (None, "y"), (9, "z")],
    )
    assert row_multiset(update_from(target, source, ["k"], ["v"])) == row_multiset(
        [
            (1, "a", 1, False),
            (1, "a", 2, True),
            (2, None, 3, True),
            (3, "d", 4, False),
            (None, "e", 5, False),
        ]
    )
    with pytest.raises(ValueError, match="different values"):
        update_from(target, target, ["k"], ["v"])


def test_repair_reloads_days_with_unmatched_events_and_updates_other_days(
    spark, warehouse
):
    inputs = build_inputs(spark)
    store = FactStore(spark, warehouse)
    load_events(inputs.as_of(march(4, 13)), store, FOUR)
    placements = make_df(
        spark, "placements", [(99, "s", "new", "t"), (1, "known", "already", "t")]
    )
    lookup_additions = placements, make_df(
        spark, "page_cd string, action_cd string", [("P", "BUY")]
    )

    def read_fact_rows():
        return row_multiset(
            store.read_fact(),
            "transaction_dt",
            "page_cd",
            "action_cd",
            "impressions",
            "load_dt",
        )

    with stopped_before("loads"):
        repair_lookups(inputs, store, *lookup_additions, LATER)
    assert repair_lookups(inputs, store, *lookup_additions, LATER) == ([ONE], [TWO])
    day_one_rows = [(ONE, "P", "BUY", 1, LATER), (ONE, "NEW", "OTH", 1, LATER)]
    assert read_fact_rows() == row_multiset([*day_one_rows, (TWO, "P", "BUY", 1, FOUR)])
    assert row_multiset(
        store.archive.read(), "transaction_dt", "action_cd"
    ) == row_multiset([(ONE, "OTH"), (TWO, "OTH")])
    assert row_multiset(
        store.audit.read(), "load_id", "transaction_dt"
    ) == row_multiset([(1, ONE), (1, TWO), (2, ONE)])

    files_before_rerun = data_files(store.fact.path)
    assert repair_lookups(inputs, store, *lookup_additions, LATER) == ([], [])
    assert data_files(store.fact.path) == files_before_rerun
    assert load_events(inputs, store, LATER) == [TWO]
    assert read_fact_rows() == row_multiset(
        [*day_one_rows, (TWO, "P", "BUY", 3, LATER)]
    )

    site_updates = make_df(
        spark, "page_cd string, site_cd string", [("NEW", "renamed")]
    )
    assert update_fact(store, site_updates, ["page_cd"], ["site_cd"], LATER) == [ONE]
    assert row_multiset(store.read_fact(), "site_cd") == row_multiset(
        zip(["s", "s", "renamed"])
    )
