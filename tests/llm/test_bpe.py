from __future__ import annotations

import os
import random
import struct

import pytest

from feedworks.llm import bpe
from tests.llm.support import assert_same_rows, documents, random_words, edge_case_rows
from tests.support import make_df


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("frequent_words", [0, 40, 100_000])
def test_token_ids_and_decoded_text_match_reference_tokenizer(spark, frequent_words):
    rng = random.Random(1)
    fragments = [
        "the",
        "It's",
        "'ll",
        "e",
        "\u0301",
        "ΟΔΟΣ",
        "İ",
        "語",
        "😀",
        "12",
        ".",
        ",",
        "...",
        "<|endoftext|>",
    ]
    fragments += [
        "<|ENDOFTEXT|>",
        " ",
        " ",
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\x00",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=30))) for doc_id in range(200)]
    rows += [
        (200, " ".join(random_words(rng, 500) * 200)),
        (201, "ab" * 20_000),
        *edge_case_rows("One, two.", "zwölf"),
    ]
    tokenizer = bpe.load_tokenizer()
    expected_encodings = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]

    actual = bpe.encode(
        documents(spark, rows), with_decoded=True, frequent_words=frequent_words
    ).collect()
    assert_same_rows(
        ((row.doc_id, row.n_tokens, bytes(row.ids), row.decoded) for row in actual),
        (
            (
                doc_id,
                len(ids),
                pack_token_ids(ids),
                tokenizer.decode(ids, skip_special_tokens=False),
            )
            for doc_id, ids in expected_encodings
        ),
    )


def test_decodes_packed_token_ids(spark):
    ids = bpe.load_tokenizer().encode("Hello world", add_special_tokens=False).ids
    encoded_df = make_df(
        spark, "ids binary", [(pack_token_ids([*ids, 10**9, 49407]),), (None,), (b"",)]
    )
    assert [row.decoded for row in bpe.decode(encoded_df).collect()] == [
        "hello</w> world</w> <|endoftext|>",
        "",
        "",
    ]


def test_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="each word by itself"):
        bpe.load_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
