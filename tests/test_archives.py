"""Tests for unpacking archives. The corrupt archives and invalid bytes are synthetic."""

from __future__ import annotations

import gzip
import io
import random
import re
import tarfile
import tracemalloc
from functools import partial
from unittest import mock

import pytest
from pyspark.sql import functions as F

from feedworks.queries.dimensions import tar_lines
from feedworks.queries.optin import zip_lines
from feedworks.sources import archives, containers, stores
from feedworks.sources.files import read_bundle_folder
from tests.support import row_multiset, make_df, pack_tar, pack_zip, unpack_in_python

FORMATS = pytest.mark.parametrize(
    ("suffix", "pack", "unpack"),
    [
        (".tar.gz", pack_tar, archives.unpack_tars),
        (".zip", pack_zip, archives.unpack_zips),
    ],
)


def bundles(spark, files):
    return make_df(spark, "file_name string, content binary", files.items())


@FORMATS
def test_splits_members_into_numbered_lines(spark, suffix, pack, unpack):
    members = [
        ("a", "old"),
        ("in/", ""),
        ("in/b", b"\xef\xbb\xbfx\r\n\n\xffy\r"),
        ("empty", ""),
        ("a", "new\n"),
    ]
    unpacked_df = unpack(
        bundles(spark, {f"one{suffix}": pack(members), f"one{suffix}.done": b""})
    )
    assert row_multiset(
        archives.member_lines(archives.readable_members(unpacked_df)).drop("bundle")
    ) == row_multiset(
        [
            ("in/b", 1, 1, "\N{BYTE ORDER MARK}x", True),
            ("in/b", 1, 2, "", True),
            ("in/b", 1, 3, "\N{REPLACEMENT CHARACTER}y\r", False),
            ("empty", 2, 0, None, False),
            ("a", 3, 1, "new", True),
        ]
    )


@FORMATS
def test_chunking_preserves_member_lines(spark, suffix, pack, unpack):
    bundles_df = bundles(
        spark,
        {
            f"one{suffix}": pack(
                {"a": "".join(f"{'é' * n}\r\n" for n in range(40)) + "end"}
            )
        },
    )
    chunked_df = unpack(bundles_df, piece_bytes=7)
    unchunked_df = unpack(bundles_df, piece_bytes=None)
    assert chunked_df.count() > 30
    assert unchunked_df.count() == 1
    assert row_multiset(archives.member_lines(chunked_df)) == row_multiset(
        archives.member_lines(unchunked_df)
    )


@FORMATS
def test_truncated_archive_yields_finding_and_no_members(spark, suffix, pack, unpack):
    archive_bytes = pack({"first": "a\n" * 50, "second": "b\n" * 50})
    truncated_files = {
        f"cut{size}{suffix}": archive_bytes[:size] for size in range(len(archive_bytes))
    }
    unpacked_df = unpack(
        bundles(spark, truncated_files | {f"whole{suffix}": archive_bytes})
    )
    assert row_multiset(
        archives.readable_members(unpacked_df), "bundle"
    ) == row_multiset([(f"whole{suffix}",)] * 2)
    assert row_multiset(
        archives.unreadable_archives(unpacked_df), "subject"
    ) == row_multiset((name,) for name in truncated_files)


@FORMATS
def test_bit_flips_do_not_fail_job_or_corrupt_text(spark, suffix, pack, unpack):
    archive_bytes = pack({"first": "a\n" * 50, "second": "b\n" * 50})
    corrupt_files = {
        f"{offset}-{mask}{suffix}": archive_bytes[:offset]
        + bytes([archive_bytes[offset] ^ mask])
        + archive_bytes[offset + 1 :]
        for offset in range(len(archive_bytes))
        for mask in (0x01, 0x0C, 0xFF)
    }
    contents = row_multiset(
        archives.readable_members(unpack(bundles(spark, corrupt_files))), "content"
    )
    assert set(contents) == {("a\n" * 50,), ("b\n" * 50,)}


@FORMATS
def test_unpacking_from_storage_matches_inline_content(
    spark, tmp_path, suffix, pack, unpack
):
    archive_bytes = pack(
        [("a", "old"), *((f"in/{i}", "line\n" * i) for i in range(20)), ("a", "new")]
    )
    files = {
        f"a b{suffix}": archive_bytes,
        f"cut{suffix}": archive_bytes[:-9],
        f"empty{suffix}": b"",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    assert row_multiset(
        unpack(read_bundle_folder(spark, str(tmp_path)), 20)
    ) == row_multiset(unpack(bundles(spark, files), 20))


def test_storage_error_is_not_treated_as_corruption(spark, tmp_path):
    missing_file_df = make_df(
        spark,
        "file_name string, location string",
        [("a.zip", f"file:{tmp_path}/a.zip")],
    )
    with pytest.raises(Exception, match="StoreError"):
        archives.unpack_zips(missing_file_df)


def test_single_zip_is_unpacked_by_multiple_tasks(spark, tmp_path):
    (tmp_path / "one.zip").write_bytes(
        pack_zip({f"{member_no}.csv": f"{member_no}\n" for member_no in range(1, 41)})
    )
    zip_directory = archives.list_zip_members(read_bundle_folder(spark, str(tmp_path)))
    chunks_df = archives.read_zip_chunks(
        zip_directory, partial(containers.line_pieces, size=None)
    )
    rows = chunks_df.select("member_no", "content", F.spark_partition_id()).collect()
    assert row_multiset(row[:2] for row in rows) == row_multiset(
        (member_no, f"{member_no}\n") for member_no in range(1, 41)
    )
    assert len({row[2] for row in rows}) > 4


def test_tar_is_streamed_in_one_pass_with_bounded_memory(tmp_path):
    content = random.Random(1).randbytes(12 << 20).hex("\n", 40)
    archive_size = (tmp_path / "large.tar.gz").write_bytes(
        pack_tar({"a": content, "b": "end"})
    )
    original_take = stores._RangeReader._take
    read_sizes = []

    def take_and_record_size(stream, count):
        read_sizes.append(len(data := original_take(stream, count)))
        return data

    chunker = partial(containers.line_pieces, size=archives.CHUNK_BYTES)
    chunks = containers.tar_pieces(
        chunker, {"location": f"file:{tmp_path}/large.tar.gz"}
    )
    tracemalloc.start()
    with mock.patch.object(stores._RangeReader, "_take", take_and_record_size):
        char_count = sum(len(chunk["content"]) for chunk in chunks)
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (char_count, sum(read_sizes)) == (len(content) + 3, archive_size)
    assert peak_memory < archive_size / 3


def test_corrupt_tar_header_in_valid_gzip_is_unreadable(spark):
    tar_bytes = gzip.decompress(pack_tar({"first": "a", "second": "b"}))
    corrupt_archive = gzip.compress(tar_bytes[:1024] + b"?" * 512 + tar_bytes[1536:])
    assert archives.readable_members(
        archives.unpack_tars(bundles(spark, {"one.tar.gz": corrupt_archive}))
    ).isEmpty()


@pytest.mark.parametrize(
    ("query", "suffix"), [(tar_lines, ".tar.gz"), (zip_lines, ".zip")]
)
def test_sample_archives_match_python_reference(spark, data_dir, query, suffix):
    expected = []
    for *member_key, content in unpack_in_python(data_dir / "sf0.01", suffix):
        lines = [
            re.sub(r"\r?\n", "", line) for line in io.StringIO(content, newline="\n")
        ]
        expected += [
            (*member_key, *line)
            for line in list(enumerate(lines, start=1)) or [(0, None)]
        ]
    assert row_multiset(
        query(spark, str(data_dir / "sf0.01")).drop("terminated")
    ) == row_multiset(expected)


def test_only_large_tar_members_use_extractfile_and_truncated_small_member_raises():
    members = {
        "empty": "",
        "small": "a\nb" * 200,
        "large": "line\n" * 20_000,
        "last": "z",
    }
    archive_bytes = pack_tar(members)
    chunker = partial(containers.line_pieces, size=None)
    original_extractfile = tarfile.TarFile.extractfile
    with mock.patch.object(
        tarfile.TarFile, "extractfile", autospec=True, side_effect=original_extractfile
    ) as extractfile_spy:
        assert {
            row["member"]: row["content"]
            for row in containers.tar_pieces(chunker, {"content": archive_bytes})
        } == members
    assert [call.args[1].name for call in extractfile_spy.call_args_list] == ["large"]
    with pytest.raises(tarfile.ReadError, match="unexpected end of data"):
        list(
            containers.tar_pieces(
                chunker,
                {"content": gzip.compress(gzip.decompress(archive_bytes)[:1100])},
            )
        )
