from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedworks.llm import arrays, postings
from feedworks.llm.components import connected_components
from feedworks.llm.substring_dedup import remove_duplicate_substrings
from feedworks.llm.words import TokenizedTexts, build_shingle_sets
from tests.llm.support import documents, random_words, smallest_reachable, words_of
from tests.support import row_multiset, make_df

TEXTS = st.lists(st.text("ab \n\té\x00\x1f\xa0語", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_token_ids_map_one_to_one_to_words(texts):
    tokenized = TokenizedTexts(pa.array(["left out", *texts])[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert tokenized.counts.tolist() == [len(words_of(text)) for text in texts]
    token_ids = tokenized.names().tolist()
    assert (
        len(set(zip(token_ids, expected, strict=True)))
        == len(set(token_ids))
        == len(set(expected))
    )


@settings(deadline=None)
@given(TEXTS)
def test_shingle_set_sizes_match_reference(texts):
    offsets, _ = build_shingle_sets(TokenizedTexts(pa.array(texts, pa.string())), 2)
    expected_sets = (
        {tuple(words[i : i + 2]) for i in range(max(len(words) - 1, 1))} - {()}
        for words in map(words_of, texts)
    )
    assert np.diff(offsets).tolist() == list(map(len, expected_sets))


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_packing_round_trips(numbers):
    values = np.array(numbers, np.int64)
    assert arrays.unpack(arrays.pack(values), values.dtype).tolist() == numbers


@pytest.mark.parametrize("edges_per_task", [50, 1000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, scratch, edges_per_task
):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((150, leaf) for leaf in range(100, 200)),
        (500, 500),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    roots = smallest_reachable({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges), scratch, edges_per_task
    )
    assert sorted(result_df.collect()) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_packed_postings_stay_compact_with_many_buckets():
    records = np.zeros(300_000, postings._RECORD)
    n_buckets = 250_000
    records["key"], records["start"] = (
        arrays.mix64(np.arange(len(records))),
        np.arange(len(records)) % 500,
    )
    packed = postings._pack_records(
        records,
        records["key"] % n_buckets,
        n_buckets // postings.FAN_OUT + 1,
        judged=False,
    )
    assert len(packed) <= postings.FAN_OUT and packed.nbytes < 12 * len(records)


def test_multi_stage_postings_shuffle_finds_same_duplicates(spark, monkeypatch):
    monkeypatch.setattr(postings, "FAN_OUT", 3)
    rng = random.Random(2)
    passages = [random_words(rng, 20 + i) for i in range(5)]
    rows = [
        (doc_id, " ".join([f"own{doc_id}", *passages[doc_id % 5]]))
        for doc_id in range(60)
    ]
    expected = ((doc_id, (20 + doc_id % 5) * (doc_id >= 5)) for doc_id in range(60))
    assert row_multiset(
        remove_duplicate_substrings(documents(spark, rows)), "doc_id", "n_removed"
    ) == row_multiset(expected)
