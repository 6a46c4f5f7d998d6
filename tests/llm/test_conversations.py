"""All chat turns in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby, pairwise, product

import pytest

from feedworks.llm import conversations
from feedworks.llm.conversations import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
)
from feedworks.llm.edit_lattice import CLOSE, END, START, Costs, Lattice
from tests.llm.support import assert_same_rows
from tests.support import make_df

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SOUND = re.compile("(s?(ua)+)?")
BEGINNING = re.compile("s?(ua)*u?")


def candidate_edits(role, text, fault, costs):
    yield "D", costs.delete, ()
    if fault in (None, "truncated"):
        penalty = costs.truncated * bool(fault)
        yield "K", penalty, ((role, text),)
        yield from (
            ("R", costs.rerole + penalty, ((new_role, text),))
            for new_role in ("user", "assistant")
        )


def min_cost_repair(rows, costs=Costs(), exhaustive=False):
    """Return the minimum-cost repair of (role, text, fault) rows by enumerating edits.

    Unless ``exhaustive`` is set, prune to the best candidate per role sequence at each step.
    """
    inserts = [
        ("I" * count, count * costs.insert, tuple((role, "") for role in roles))
        for count in range(3)
        for roles in product(("user", "assistant"), repeat=count)
    ]
    repairs = [(0, "", (), "")]
    for choices in [
        inserts,
        *(
            edits
            for row in rows
            for edits in (list(candidate_edits(*row, costs)), inserts)
        ),
    ]:
        extended = (
            (
                cost + edit_cost,
                audit + edit,
                turns + added,
                roles + "".join(role[:1] or "?" for role, _ in added),
            )
            for cost, audit, turns, roles in repairs
            for edit, edit_cost, added in choices
        )
        repairs = sorted(
            (repair for repair in extended if BEGINNING.fullmatch(repair[3])),
            reverse=True,
        )
        repairs = (
            repairs
            if exhaustive
            else list({repair[3]: repair for repair in repairs}.values())
        )
    return min(repair[:3] for repair in repairs if SOUND.fullmatch(repair[3]))


def expected_report(rows):
    normalised = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    normalised.sort(
        key=lambda row: (str(row[0]), row[1] is not None, row[1] or 0, *row[2:])
    )
    for conv_id, conv_rows in groupby(normalised, lambda row: row[0]):
        _, turns, roles, texts = zip(*conv_rows, strict=True)
        messages = list(zip(roles, texts, strict=True))
        faults = []
        for i, text in enumerate(texts):
            last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            flags = {
                "blank": not last_char,
                "duplicate": messages[i] in messages[:i],
                "truncated": last_char not in ".!?",
            }
            faults.append(next(filter(flags.get, flags), None))
        cost, audit, repaired = min_cost_repair(zip(roles, texts, faults, strict=True))
        turn_numbers = set(turns) - {None}
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        n_invalid_transitions = sum(
            prev[:1] + curr[:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(roles)
        )
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        yield conv_id, n_gaps, *map(
            faults.count, conversations.FAULTS
        ), n_invalid_transitions, cost, audit, digest


def random_dirty_rows(rng, conv_id, count):
    roles = ["user", "assistant"] * 4 + ["system", "tool", "usér", "User", "", None]
    texts = ["Again.", "cut off", "Why? \n", " \t", "", None, "no end\xa0", "語!"]
    for _ in range(count):
        text = rng.choice([rng.choice(texts), f"Line {rng.random()}."])
        yield conv_id, rng.choice([None, *range(-1, 2 * count)]), rng.choice(
            roles
        ), text


@pytest.mark.parametrize(
    "costs",
    [Costs(), Costs(1, 1, 1, 0), Costs(rerole=9, delete=7, insert=1, truncated=2)],
)
def test_search_finds_min_cost_repair_with_lexicographic_tie_break(costs):
    lattice, rng = Lattice(costs), random.Random(1)
    short_sequences = (
        steps for length in range(4) for steps in product("suaoUA-", repeat=length)
    )
    for steps in [
        *short_sequences,
        *(rng.choices("suuaaoSUAO-", k=rng.randint(4, 14)) for _ in range(150)),
    ]:
        rows = [
            (
                step.lower(),
                "",
                "blank" if step == "-" else "truncated" if step.isupper() else None,
            )
            for step in steps
        ]
        path = lattice.cheapest_path([*steps, CLOSE], START, END)
        actual = sum(edge.cost for edge in path), "".join(edge.label for edge in path)
        assert (
            actual == min_cost_repair(rows, costs, exhaustive=len(steps) < 4)[:2]
        ), steps


@pytest.mark.parametrize("segment_rows", [256, 4])
def test_report_matches_brute_force_regardless_of_segment_size(spark, segment_rows):
    rng = random.Random(2)
    rows = [
        row
        for conv_id in [None, *range(120)]
        for row in random_dirty_rows(rng, conv_id, rng.choice([1, 2, 3, 6, 9]))
    ]
    rows += [
        *random_dirty_rows(rng, -1, 70),
        *[(200, None, "user", "Same.")] * 9,
        *[(201, 1, None, None)] * 5,
        *rows[:40],
    ]
    rows += [
        (202, 0, "user", "long " * 300_000 + "end?"),
        (202, 5, "assistant", "Yes."),
    ]
    name_collision_df = (
        make_df(spark, TURN_SCHEMA, rows)
        .repartition(3)
        .selectExpr("*", "1 AS rows", "2 AS cost", "3 AS conversation")
    )
    segments_df = repair_conversations(name_collision_df, segment_rows=segment_rows)
    assert_same_rows(
        map(tuple, build_repair_report(segments_df).collect()), expected_report(rows)
    )


def test_repaired_turns_alternate_and_segments_split_on_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SEGMENT_BYTES", 25)
    messages = [
        ("system", "Be brief."),
        ("user", "Hello?"),
        ("user", "Hello?"),
        ("user", "Hi."),
        ("user", "Bye."),
    ]
    segments_df = repair_conversations(
        make_df(
            spark, TURN_SCHEMA, [(1, turn, *row) for turn, row in enumerate(messages)]
        )
    )
    assert [row.audit for row in segments_df.orderBy("segment_no").collect()] == [
        "KK",
        "DIK",
        "R",
    ]
    turns = (
        get_repaired_turns(segments_df)
        .orderBy("segment_no", "place")
        .select("role", "text")
        .collect()
    )
    assert list(map(tuple, turns)) == [
        *messages[:2],
        ("assistant", ""),
        messages[3],
        ("assistant", "Bye."),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        build_repair_report(
            repair_conversations(make_df(spark, TURN_SCHEMA, []))
        ).collect()
        == []
    )
