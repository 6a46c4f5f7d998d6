"""Byte-pair encoding (BPE) using a lookup table of distinct words.

1. Split the texts into words and count them. Each distinct word is encoded once.
2. Join the token ids back by word position. A bounded table of the most frequent words is broadcast,
   which also keeps hot keys out of the shuffle. Only the remaining words need a shuffle join.
3. To decode, look up the token ids in the broadcast vocabulary.

Token ids are stored in a binary column as little-endian uint32 values, the format training data loaders read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedworks.llm import arrays
from feedworks.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA, Corpus, Workspace, doc_id
from feedworks.llm.words import TokenizedTexts, is_word_byte

DEFAULT_TOKENIZER = "word_bpe_49k.json"
FREQUENT_WORDS = 1 << 19
_FREQUENT_WORD_BYTES = 32
_BATCH_BYTES = 4 << 20
_MAX_BUFFERED_COUNTS = 3 << 18
_WORDS_PER_RESULT_BATCH = 200_000
_ID, _RANK = np.dtype("<u4"), np.dtype("<i4")


def encode(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    with_decoded: bool = False,
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Tokenize each row without adding special tokens, returning ``doc_id``, ``n_tokens`` and ``ids``.

    ``tokenizer_file`` is a Hugging Face tokenizers file and defaults to ``DEFAULT_TOKENIZER`` in
    ``TOKENIZER_DIR``. The tokenizer must mark word endings and drop whitespace; its truncation and padding
    settings are ignored. ``with_decoded`` adds a ``decoded`` column in the same pass. ``frequent_words`` caps
    the number of broadcast words and only affects performance.

    Null or empty text produces no tokens. Rows with a null or duplicate ``doc_id`` are each encoded from their
    own text. Other columns are dropped, and empty input returns an empty DataFrame.
    """
    corpus = Corpus(docs)
    tokenizer = load_tokenizer(tokenizer_file)
    sc = corpus.spark.sparkContext
    with Workspace(corpus.spark) as workspace:
        word_table = workspace.keep(build_word_table(corpus.texts, tokenizer))
        frequent_bc = sc.broadcast(_collect_frequent_words(word_table, frequent_words))
        rare_words = _extract_rare_words(corpus.texts, frequent_bc).join(
            word_table.select("word", "ids"), "word"
        )
        ordered_ids = F.sort_array(F.collect_list(F.struct("position", "ids")))["ids"]
        rare_ids = Workspace(corpus.spark).keep(
            rare_words.repartition(*DOC_KEY)
            .groupBy(*DOC_KEY)
            .agg(ordered_ids.alias("rare"))
        )
    decode_table_bc = sc.broadcast(_build_decode_table(tokenizer))
    pa.default_memory_pool().release_unused()

    def assemble_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.slices(
                batch["n_words"].to_numpy(), _WORDS_PER_RESULT_BATCH
            ):
                ids = _assemble_token_ids(batch[row_slice], frequent_bc.value["ids"])
                n_tokens = pc.divide(
                    pc.binary_length(ids).cast(pa.int64()), _ID.itemsize
                )
                decoded = (
                    {"decoded": _decode_token_ids(ids, decode_table_bc.value)}
                    if with_decoded
                    else {}
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "n_tokens": n_tokens,
                        "ids": ids,
                        **decoded,
                    }
                )
        arrays.release_memory()

    # A broadcast join would run both Python steps in one task, doubling the Python workers per executor.
    joined = _encode_word_ranks(corpus.rows, frequent_bc).join(
        rare_ids.hint("merge"), list(DOC_KEY), "left"
    )
    inputs = joined.select(
        doc_id(F.col("doc_order")).alias("doc_id"), "n_words", "ranks", "rare"
    )
    return inputs.mapInArrow(
        assemble_batches,
        "doc_id bigint, n_tokens bigint, ids binary"
        + ", decoded string" * with_decoded,
    )


def decode(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column of space-separated tokens.

    The output matches the tokenizer's own decoding with special tokens kept. Null ``ids`` decode to an empty
    string, and out-of-vocabulary ids are skipped. Other columns pass through.
    """
    decode_table_bc = encoded.sparkSession.sparkContext.broadcast(
        _build_decode_table(load_tokenizer(tokenizer_file))
    )

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        ids = ids.fill_null(b"")
        return pa.concat_arrays(
            [
                _decode_token_ids(ids[row_slice], decode_table_bc.value)
                for row_slice in arrays.text_slices(ids)
            ]
        )

    return encoded.withColumn("decoded", decode_udf("ids"))


def load_tokenizer(tokenizer_file: str | None = None) -> Tokenizer:
    """Load a tokenizer and validate that encoding word by word matches encoding the full text."""
    tokenizer = Tokenizer.from_file(
        str(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoding, *word_encodings = tokenizer.encode_batch(
        [" One,  two\n3", "One", ",", "two", "3"], add_special_tokens=False
    )
    if tokenizer.decoder is not None or text_encoding.ids != [
        token_id for encoding in word_encodings for token_id in encoding.ids
    ]:
        raise ValueError(
            "The tokenizer must encode each word by itself, drop white space and have no decoder."
        )
    return tokenizer


def build_word_table(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``word`` in ``texts`` with its frequency (``uses``) and token ``ids``."""
    tokenizer_json_bc = texts.sparkSession.sparkContext.broadcast(tokenizer.to_str())

    def add_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Tokenizer.from_str(tokenizer_json_bc.value)
        # Disable the word cache: the words are distinct, and the cache would outlive the model in the worker.
        if hasattr(encoder.model, "_resize_cache"):
            encoder.model._resize_cache(0)
        for batch in batches:
            encodings = encoder.encode_batch_fast(
                batch["word"].to_pylist(), add_special_tokens=False
            )
            offsets, ids = arrays.list_buffers(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
                )
            )
            yield batch.append_column("ids", _pack_token_ids(offsets, ids))

    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word string, uses bigint"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    return word_counts.mapInArrow(add_token_ids, "word string, uses bigint, ids binary")


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split ``texts`` only where the tokenizer would also split, and return the offsets and words.

    Splits occur at whitespace, and between a letter in a-z and a period or comma that ends the word.
    """
    offsets, words = zip(
        *(_split_slice(texts[row_slice]) for row_slice in arrays.text_slices(texts)),
        strict=True,
    )
    return arrays.counts_to_offsets(
        np.concatenate([np.diff(slice_offsets) for slice_offsets in offsets])
    ), pa.concat_arrays(words)


def _split_slice(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    words = TokenizedTexts(texts)
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[np.maximum(words.ends - 2, words.starts)]
    needs_split = (
        ((last_byte == ord(".")) | (last_byte == ord(",")))
        & (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
    )
    split_offsets = arrays.counts_to_offsets(needs_split + 1)
    lengths = np.ones(split_offsets[-1], np.int64)
    lengths[split_offsets[:-1]] = words.ends - words.starts - needs_split
    return split_offsets[words.bounds], arrays.strings_from_buffers(
        arrays.counts_to_offsets(lengths), words.data[is_word_byte(words.data)]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts for a partition, flushing at about ``_MAX_BUFFERED_COUNTS`` buffered entries."""
    buffer: list[pa.StructArray] = []

    def flush_counts() -> pa.RecordBatch:
        counts = pa.concat_arrays(buffer)
        buffer.clear()
        words = counts.field("values").dictionary_encode()
        frequencies = np.bincount(
            words.indices, counts.field("counts"), len(words.dictionary)
        )
        return pa.record_batch(
            {"word": words.dictionary, "uses": frequencies.astype(np.int64)}
        )

    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        buffer.append(split_words(batch["text"])[1].value_counts())
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            yield flush_counts()
    if buffer:
        yield flush_counts()


def _collect_frequent_words(word_table: DataFrame, limit: int) -> dict[str, pa.Array]:
    """Collect up to ``limit`` short words and their ids, most frequent first. A frequency histogram sets the cutoff."""
    short_words = word_table.filter(
        F.octet_length("word") <= _FREQUENT_WORD_BYTES
    ).withColumn("band", F.floor(8 * F.log2("uses")))
    buckets = []
    for bucket, word_count in sorted(
        short_words.groupBy("band").count().collect(), reverse=True
    ):
        if (limit := limit - word_count) >= 0:
            buckets.append(bucket)
    top_words = (
        short_words.filter(F.col("band").isin(buckets))
        .toArrow()
        .sort_by([("uses", "descending")])
    )
    return {name: top_words[name].combine_chunks() for name in ("word", "ids")}


def _lookup_word_ranks(
    batches: Iterator[pa.RecordBatch], frequent_bc: Broadcast
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.Array, np.ndarray]]:
    """Yield the keys, word offsets, words and frequency ranks of each sub-batch. Ranks start at 1; rare words get 0."""
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        offsets, words = split_words(batch["text"])
        ranks = (
            pc.index_in(words, frequent_bc.value["word"]).fill_null(-1).to_numpy() + 1
        )
        yield batch.select(DOC_KEY), offsets, words, ranks.astype(_RANK, copy=False)


def _extract_rare_words(texts: DataFrame, frequent_bc: Broadcast) -> DataFrame:
    """Return one row per occurrence of a word that is not in the broadcast table."""

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for keys, offsets, words, ranks in _lookup_word_ranks(batches, frequent_bc):
            rare_indices = np.flatnonzero(ranks == 0)
            row_indices = np.searchsorted(offsets, rare_indices, side="right") - 1
            positions = pa.array(rare_indices - offsets[row_indices], pa.int32())
            yield keys.take(row_indices).append_column(
                "position", positions
            ).append_column("word", words.take(rare_indices))

    return texts.mapInArrow(
        extract_occurrences, f"{DOC_KEY_SCHEMA}, position int, word string"
    )


def _encode_word_ranks(texts: DataFrame, frequent_bc: Broadcast) -> DataFrame:
    """Encode each text as packed word ranks, which reduces its shuffle size to a third."""

    def pack_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, offsets, _, ranks in _lookup_word_ranks(batches, frequent_bc):
            packed = pa.array(
                map(arrays.pack, np.split(ranks, offsets[1:-1])), pa.binary()
            )
            yield keys.append_column(
                "n_words", pa.array(np.diff(offsets))
            ).append_column("ranks", packed)

    return texts.mapInArrow(
        pack_ranks, f"{DOC_KEY_SCHEMA}, n_words bigint, ranks binary"
    )


def _assemble_token_ids(batch: pa.RecordBatch, frequent_ids: pa.Array) -> pa.Array:
    """Concatenate each text's token ids. A positive rank selects a frequent word; 0 selects the next rare word."""
    ranks = np.concatenate(
        [arrays.unpack(packed, _RANK) for packed in batch["ranks"].to_pylist()]
    )
    rare_ids = batch["rare"].flatten().cast(frequent_ids.type)
    indices = ranks - 1
    indices[ranks == 0] = len(frequent_ids) + np.arange(len(rare_ids))
    offsets, data = arrays.string_buffers(
        pa.concat_arrays([frequent_ids, rare_ids]).take(indices)
    )
    return arrays.strings_from_buffers(
        offsets[arrays.counts_to_offsets(batch["n_words"].to_numpy())],
        data,
        pa.binary(),
    )


def _pack_token_ids(offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
    return arrays.strings_from_buffers(
        offsets * _ID.itemsize, ids.astype(_ID), pa.binary()
    )


def _build_decode_table(tokenizer: Tokenizer) -> pa.Array:
    """Map each id to its token plus a trailing space. Unused ids and a final sentinel entry are empty strings."""
    id_to_token = {
        token_id: f"{token} " for token, token_id in tokenizer.get_vocab().items()
    }
    return pa.array(
        [id_to_token.get(token_id, "") for token_id in range(max(id_to_token) + 2)]
    )


def _decode_token_ids(ids: pa.Array, decode_table: pa.Array) -> pa.Array:
    byte_offsets, data = arrays.string_buffers(ids)
    offsets, text = arrays.string_buffers(
        decode_table.take(np.minimum(data.view(_ID), len(decode_table) - 1))
    )
    return pc.ascii_rtrim(
        arrays.strings_from_buffers(offsets[byte_offsets // _ID.itemsize], text), " "
    )
