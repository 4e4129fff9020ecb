"""Tests that WARC archives round-trip every page, deduplicate payloads, and are readable without Spark."""

import base64
import datetime
import hashlib
import zlib
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from cartage.llm.warc import (
    build_deduplicated_records,
    read_archives,
    resolve_revisits,
    write_archives,
)
from cartage.runtime import materialize
from tests.llm.support import with_colliding_columns
from tests.support import collect_dicts, create_df

# A synthetic payload that mimics a WARC record boundary.
FORGED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\x00é😀"
)
PAGES = [
    *(
        (number, f"https://example.org/{number}", "<p>often</p>")
        for number in range(400, 100, -1)
    ),
    (None, "https://example.org/nameless", "<p>often</p>"),
    (1, "https://example.org/forged", FORGED_WARC_RECORD),
    (2, None, None),
    (3, "https://example.org/é", ""),
    *[(4, "https://example.org/again", "twice")] * 2,
    (5, "https://example.org/b", "tie"),
    (5, "https://example.org/a", "tie"),
    (6, "https://example.org/long", "0123456789" * 1_700_000),
]


def create_pages_df(spark, rows):
    return with_colliding_columns(
        create_df(spark, "page_id bigint, url string, html string", rows),
        "payload",
        "capture",
        "record_type",
    )


def write_warc_archive(spark, rows, folder, **options) -> str:
    write_archives(
        build_deduplicated_records(
            create_pages_df(spark, rows),
            datetime.datetime(2026, 1, 2, tzinfo=datetime.UTC),
            **options,
        ),
        str(folder),
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "archives"
    write_warc_archive(spark, PAGES, path)
    return path


@pytest.fixture(scope="module")
def records(spark, folder):
    return collect_dicts(
        resolve_revisits(materialize(read_archives(spark, str(folder))))
    )


def test_round_trip_preserves_all_pages(records):
    assert Counter(
        (row["page_id"], row["url"], row["payload"].decode()) for row in records
    ) == Counter((page_id, url, html or "") for page_id, url, html in PAGES)
    assert all(
        row["payload_digest"]
        == base64.b32encode(hashlib.sha1(row["payload"]).digest()).decode()
        for row in records
    )


def test_revisits_refer_to_first_capture(records):
    records_by_id = {row["record_id"]: row for row in records}
    responses = {
        (row["page_id"], (row["url"] or "").rpartition("/")[2])
        for row in records
        if row["record_type"] == "response"
    }
    assert len(records_by_id) == len(PAGES) and responses == {
        (1, "forged"),
        (2, ""),
        (4, "again"),
        (5, "a"),
        (6, "long"),
        (101, "101"),
    }
    for row in records:
        if row["record_type"] == "revisit":
            original = records_by_id[row["refers_to_id"]]
            assert (original["record_type"], original["payload"]) == (
                "response",
                row["payload"],
            )
            assert (row["refers_to"], row["refers_to_url"]) == (
                original["page_id"],
                original["url"],
            )
            assert row["refers_to_date"] == "2026-01-02T00:00:00Z"


def test_files_have_one_gzip_member_per_record_and_deduplicated_payloads(folder):
    members = []
    for file in folder.glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    # The only record larger than 16 MiB is followed by an empty gzip member.
    members.remove(b"")
    assert len(members) == len(PAGES) and all(
        member.startswith(b"WARC/1.1\r\n") for member in members
    )
    assert sum(b"<p>often</p>" in member for member in members) == 1


def test_small_payloads_skip_deduplication_and_urls_cannot_inject_headers(
    spark, tmp_path
):
    rows = [
        (1, "a\r\nWARC-Page-ID: 9", "abc"),
        (2, "b", "abc"),
        (2, "b", "abc"),
        (3, "c", "abcd"),
        (4, "d", "abcd"),
    ]
    actual = collect_dicts(
        read_archives(
            spark, write_warc_archive(spark, rows, tmp_path / "archives", min_bytes=4)
        ).orderBy("page_id")
    )
    assert [row["record_type"] for row in actual] == ["response"] * 4 + ["revisit"]
    assert (actual[0]["page_id"], actual[0]["url"]) == (1, "a%0D%0AWARC-Page-ID: 9")


def test_reads_third_party_archives_and_rejects_corrupt_records(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    orphan_revisit = b"WARC/1.0\r\nwarc-type: revisit\r\nWARC-Payload-Digest: sha1:ABC\r\ncontent-length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(warcinfo + orphan_revisit)
    (row,) = collect_dicts(resolve_revisits(read_archives(spark, str(tmp_path))))
    assert (row["payload_digest"], row["payload"], row["refers_to"]) == (
        "ABC",
        None,
        None,
    )
    (tmp_path / "cut.warc").write_bytes(warcinfo[:-5])
    with pytest.raises(PySparkException, match="damaged record"):
        read_archives(spark, str(tmp_path)).count()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        collect_dicts(
            resolve_revisits(
                read_archives(
                    spark, write_warc_archive(spark, [], tmp_path / "archives")
                )
            )
        )
        == []
    )
