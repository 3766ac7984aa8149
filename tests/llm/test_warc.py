"""Tests for WARC I/O. All pages and archives are synthetic, and some are deliberately corrupted."""

import gzip
import io
import random

import pytest

from tallywatch.llm.tables import PAGES
from tallywatch.llm.warc import read_warc, resolve_revisits, write_warc
from tallywatch.llm.warc.members import GZIP_MAGIC, read_members_in_range
from tests.helpers import to_multiset, make_df, rows
from tests.llm.corpus import generate_text, with_conflicting_columns


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNote: one\r\n two\r\nContent-Length: %d"
    )
    return gzip.compress(header % len(block) + b"\r\n\r\n" + block + b"\r\n\r\n", level)


def read_in_splits(data: bytes, split_size: int) -> list:
    ranges = [
        (start, min(start + split_size, len(data)))
        for start in range(0, len(data), split_size)
    ]
    archive = io.BytesIO(data)
    return [
        member
        for byte_range in ranges
        for member in read_members_in_range(archive, len(data), *byte_range)
    ]


@pytest.mark.parametrize("split", [1, 2, 7, 100, 10**6])
def test_reads_each_record_exactly_once_with_nested_archives(split):
    nested_archive = make_gzip_member(b"inner one") + make_gzip_member(b"inner two")
    blocks = [
        b"",
        b"plain",
        GZIP_MAGIC * 20,
        gzip.compress(b"no record"),
        nested_archive,
        b"last",
        nested_archive,
    ]
    members = read_in_splits(
        b"".join(make_gzip_member(block, level=0) for block in blocks), split
    )
    assert [member.block for member in members] == blocks
    assert members[0].headers["note"] == "one two"


def test_large_nested_archive_is_read_as_payload():
    rng = random.Random(3)
    nested_archive = b"".join(
        make_gzip_member(rng.randbytes(3_000)) for _ in range(100)
    )
    blocks = [
        rng.randbytes(100_000),
        nested_archive,
        *[rng.randbytes(9_000) for _ in range(30)],
    ]
    members = read_in_splits(
        b"".join(make_gzip_member(block, level=0) for block in blocks), 20_000
    )
    assert [member.block for member in members] == blocks


@pytest.mark.parametrize("split", [1, 50, 10**6])
def test_reports_corruption_once_and_preserves_valid_records(split):
    wrong_checksum = make_gzip_member(b"flipped", level=0).replace(
        b"flipped", b"flopped"
    )
    wrong_length = gzip.compress(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort\r\n\r\n")
    parts = [
        b"junk",
        make_gzip_member(b"a"),
        wrong_checksum,
        make_gzip_member(b"b"),
        wrong_length,
        make_gzip_member(b"c"),
    ]
    parts.append(make_gzip_member(b"cut off")[:-9])
    members = read_in_splits(b"".join(parts), split)
    assert [member.end - member.offset for member in members] == list(map(len, parts))
    assert [member.block for member in members if member.headers] == [b"a", b"b", b"c"]


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = generate_text(random.Random(4), 300_000)
    pages = [
        *[
            (1, "http://a.example/", large_html),
            (3, None, large_html),
            (2, "http://b.example/", large_html),
        ],
        *[
            (4, "http://c.example/", small_html),
            (5, "http://d.example/a b\r\nWARC-Type: x", small_html),
        ],
        *[(6, "", None), (7, "http://e.example/", ""), (8, None, "\r\n\r\nWARC/1.1")],
        *[(9, "http://g.example/", long_html)] * 2,
        (None, "http://h.example/", long_html),
    ]
    output_dir = str(tmp_path / "two words")
    assert (
        write_warc(
            with_conflicting_columns(make_df(PAGES, pages)).repartition(3), output_dir
        )
        == 11
    )

    records_df = resolve_revisits(
        read_warc(spark, output_dir, 50_000), ["headers", "payload"]
    )
    actual_df = records_df.selectExpr(
        "cast(headers['page-id'] AS long)",
        "cast(coalesce(original.payload, payload) AS string)",
        "cast(original.headers['page-id'] AS long) AS refers_to",
    )
    revisits = {1: 3, 2: 3, None: 9}
    expected = [
        (page_id, html or "", revisits.get(page_id)) for page_id, _, html in pages
    ]
    assert sorted(rows(actual_df), key=str) == sorted(expected, key=str)
    assert to_multiset(records_df.where("record_type = 'revisit'"), "payload") == {
        (b"",): 3
    }
    urls = {url for url, in rows(records_df, "url")}
    assert {"about:blank", "http://d.example/a%20b%0D%0AWARC-Type:%20x"} <= urls
    unsplit_df = read_warc(spark, output_dir)
    assert to_multiset(unsplit_df, "path", "offset", "length") == to_multiset(
        records_df, "path", "offset", "length"
    )
    archives = list((tmp_path / "two words").iterdir())
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1") for path in archives
    )


def test_writes_empty_input_and_refuses_to_overwrite(spark, tmp_path):
    output_dir = str(tmp_path / "empty")
    assert write_warc(make_df(PAGES, []), output_dir) == 0
    assert read_warc(spark, output_dir).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(make_df(PAGES, []), output_dir)


def test_reads_third_party_and_corrupt_files_as_rows(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(make_gzip_member(b"a\r\n\r\nb") + b"junk")
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    actual = to_multiset(
        read_warc(spark, str(tmp_path), 10), "damaged", "record_type", "payload"
    )
    assert actual == {(False, "resource", b"a\r\n\r\nb"): 1, (True, None, None): 1}
