"""Tests for reading and writing WARC archives. All pages and URLs are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import shutil
import zlib
from pathlib import Path

import pytest

from tests.llm.corpus import create_dataframe, generate_prose, with_conflicting_columns
from tests.support import collect_sorted_rows, settings
from tipsight import InputError
from tipsight.llm import queries
from tipsight.llm.warc import (
    ArchiveSettings,
    read_archives,
    read_manifest,
    write_archives,
)

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_FILE_SETTINGS = ArchiveSettings(file_bytes=6_000, min_ranges=4)


def sha1(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def read_archive_bytes(folder) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(Path(folder).glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (i, f"https://example.org/{i % 7}", generate_prose(i if i % 3 else 0))
        for i in range(150)
    ]
    return create_dataframe(spark, rows, PAGES_SCHEMA)


@pytest.fixture(scope="module")
def written(pages, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("with space"))
    write_archives(pages, folder, SMALL_FILE_SETTINGS)
    return folder


def test_files_roll_over_by_size_in_sorted_order_and_match_manifest(spark, written):
    files = read_archive_bytes(written)
    assert (
        len(files) > 8
        and max(map(len, files.values())) <= SMALL_FILE_SETTINGS.file_bytes
    )
    assert {name[:11] for name in files} == {f"pages-0000{i}" for i in range(4)}
    expected_manifest = [
        (name, len(data), sha256(data)) for name, data in files.items()
    ]
    assert (
        collect_sorted_rows(read_manifest(spark, written), "file", "bytes", "sha256")
        == expected_manifest
    )
    assert not list(Path(written).glob(".*.open"))
    keys = [
        row[1:]
        for row in collect_sorted_rows(
            read_archives(spark, written), "file", "url", "page_id"
        )
    ]
    assert len(keys) == 150 and keys == sorted(keys)


def test_every_record_is_a_gzip_member_with_correct_length_and_digest(written):
    remaining = b"".join(read_archive_bytes(written).values())
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        header, _, body = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block = body[:-4]
        assert (version, body[-4:]) == ("WARC/1.1", b"\r\n\r\n")
        assert int(fields["Content-Length"]) == len(block)
        assert fields["WARC-Block-Digest"] == f"sha1:{sha1(block.decode())}"
        remaining = decompressor.unused_data


def test_revisit_records_refer_to_response_with_largest_page_id(spark, written):
    records = {row.page_id: row for row in read_archives(spark, written).collect()}
    for page_id, row in records.items():
        html = generate_prose(page_id if page_id % 3 else 0)
        assert (row.payload_bytes, row.payload_digest) == (len(html), sha1(html))
        if page_id % 3 or page_id == 147:
            assert (row.record_type, row.refers_to) == ("response", None)
            assert row.payload == html.encode()
        else:
            assert (row.record_type, row.refers_to, row.payload) == (
                "revisit",
                147,
                None,
            )
            assert row.refers_to_record == records[147].record_id


def test_uncommitted_output_is_unreadable_and_rerun_is_byte_identical(
    spark, pages, written, tmp_path
):
    (tmp_path / "pages-00000-00000.warc.gz").write_bytes(
        b"left by a run that was stopped"
    )
    with pytest.raises(InputError, match="no committed"):
        read_archives(spark, str(tmp_path))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        write_archives(pages.repartition(5), str(tmp_path), SMALL_FILE_SETTINGS)
    assert read_archive_bytes(tmp_path) == read_archive_bytes(written)
    with pytest.raises(InputError, match="already holds"):
        write_archives(pages, str(tmp_path))


@pytest.mark.parametrize("damage", ["flip", "cut", "readdress"])
def test_detects_corrupted_archive(spark, written, tmp_path, damage):
    folder = shutil.copytree(written, tmp_path / "copy")
    archive_path = min(folder.glob("*.warc.gz"))
    uncompressed = gzip.decompress(archive_path.read_bytes())
    # The archive is deliberately corrupted for the test.
    corrupted_variants = {
        "flip": uncompressed.replace(b"200 OK", b"200 KO"),
        "cut": uncompressed[: uncompressed.rindex(b"WARC/1.1")],
        "readdress": uncompressed.replace(b"example.org", b"example.net"),
    }
    archive_path.write_bytes(gzip.compress(corrupted_variants[damage]))
    with pytest.raises(Exception, match="damaged"):
        read_archives(spark, str(folder)).collect()


def test_edge_case_pages_round_trip(spark, output):
    embedded_warc = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    long_html = generate_prose(1, 60_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "https://example.org/a b\r\nWARC-Type: é", embedded_warc),
        (4, "https://example.org/twice", "twice"),
        (4, "https://example.org/twice", "twice"),
        (4, "https://example.org/twice", long_html),
        (None, None, "twice"),
        (None, None, "alone"),
        (0, "https://example.org/zero", "zero"),
        (-1, "https://example.org/minus", "zero"),
    ]
    pages = with_conflicting_columns(
        create_dataframe(spark, rows, PAGES_SCHEMA),
        "payload",
        "range",
        "content",
        "original",
    )
    write_archives(pages, output, SMALL_FILE_SETTINGS)
    records = read_archives(spark, output).collect()
    actual = [
        (r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in records
    ]
    expected = [
        (1, sha1(""), "revisit", 2),
        (2, sha1(""), "response", None),
        (3, sha1(embedded_warc), "response", None),
        (4, sha1("twice"), "response", None),
        (4, sha1("twice"), "revisit", 4),
        (4, sha1(long_html), "response", None),
        (None, sha1("twice"), "revisit", 4),
        (None, sha1("alone"), "response", None),
        (0, sha1("zero"), "response", None),
        (-1, sha1("zero"), "revisit", 0),
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert len({r.record_id for r in records}) == len(rows)
    escaped_url = "https://example.org/a%20b%0D%0AWARC-Type:%20%C3%A9"
    assert {"about:blank", escaped_url} < {r.url for r in records}


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, output):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "b", "x"), (3, "c", "xy"), (4, "d", "xy")]
    write_archives(
        create_dataframe(spark, rows, PAGES_SCHEMA),
        output,
        ArchiveSettings(min_revisit_bytes=2),
    )
    revisits = read_archives(spark, output).filter("record_type = 'revisit'")
    assert collect_sorted_rows(revisits, "page_id") == [(3,)]


def test_empty_input_writes_empty_manifest(spark, output):
    assert (
        write_archives(create_dataframe(spark, [], PAGES_SCHEMA), output).collect()
        == []
    )
    assert read_archives(spark, output).collect() == []


def test_sample_pages_round_trip(spark, medium_folder, sample_table):
    pages = sample_table("pages").sort_by("page_id").to_pylist()
    expected = [
        (page["page_id"], len(page["html"].encode()), sha1(page["html"]))
        for page in pages
    ]
    records = queries.warc_round_trip(spark, medium_folder)
    assert (
        collect_sorted_rows(records, "page_id", "payload_bytes", "payload_digest")
        == expected
    )
