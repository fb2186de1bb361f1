"""Tests for writing, deduplicating and reading WARC archives. All pages are synthetic."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from firmfold.llm import frames, queries, warc
from tests.llm.corpus import make_pages, add_conflicting_columns
from tests.support import collect_sorted_rows

RECORD_LIKE_TEXT = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00" * 40
ROWS = [
    (1, "http://a.test/é x\r\nInjected: 1", "é" * 500),
    (9, None, "é" * 500),
    (4, "", "é" * 500),
    (2, "http://b.test/", "x" * 999),
    (3, "http://b.test/", "x" * 999),
    (5, None, None),
    (6, None, ""),
    (7, "http://c.test/", RECORD_LIKE_TEXT),
    (7, "http://c.test/", RECORD_LIKE_TEXT),
    (None, "http://d.test/", RECORD_LIKE_TEXT),
    (8, "http://e.test/", "long " * 3_500_000),
]


def read_gzip_members(archive_dir: str) -> list[bytes]:
    """Return the decompressed content of every non-empty gzip member in a directory's archives."""
    members = []
    for archive in Path(archive_dir).glob("*.warc.gz"):
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    return [member for member in members if member]


@pytest.mark.parametrize("broadcast_bytes", [frames.MAX_BROADCAST_BYTES, -1])
def test_revisits_refer_to_highest_page_id_and_payloads_round_trip(
    spark, output, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    warc.write_archives(
        warc.deduplicate(warc.build_response_records(make_pages(spark, ROWS))),
        output,
        records_per_archive=2,
    )
    records = warc.resolve_revisits(warc.read_archives(spark, output)).collect()
    assert {
        (row.page_id, row.refers_to) for row in records if row.record_type == "revisit"
    } == {(1, 9), (4, 9), (None, 7)}
    payloads = {page_id: (html or "").encode() for page_id, _, html in ROWS}
    assert len(records) == len(ROWS)
    for row in records:
        expected = payloads[row.page_id]
        assert (row.payload == expected, row.payload_bytes, row.payload_digest) == (
            True,
            len(expected),
            hashlib.sha1(expected).hexdigest(),
        )


def test_each_record_is_a_gzip_member_with_headers_matching_its_block(spark, output):
    warc.write_archives(
        warc.deduplicate(warc.build_response_records(make_pages(spark, ROWS[:3]))),
        output,
    )
    records = {}
    for member in read_gzip_members(output):
        header, _, body = member.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block = body.removesuffix(b"\r\n\r\n")
        assert (
            version == "WARC/1.1"
            and int(fields["Content-Length"]) == len(block) == len(body) - 4
        )
        assert (
            fields["WARC-Block-Digest"]
            == f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"
        )
        records[fields["Page-Id"]] = fields | {"block": block}
    revisit, response = records["1"], records["9"]
    assert (
        revisit["WARC-Refers-To"] == response["WARC-Record-ID"]
        and revisit["WARC-Profile"] == warc.REVISIT_PROFILE
    )
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"]
    assert revisit["block"] + "é".encode() * 500 == response["block"]
    assert revisit["WARC-Target-URI"] == "http://a.test/%C3%A9%20x%0D%0AInjected:%201"
    assert len({record["WARC-Record-ID"] for record in records.values()}) == 3


def test_existing_revisits_are_repointed_when_their_response_becomes_a_revisit(
    spark, output
):
    warc.write_archives(
        warc.deduplicate(warc.build_response_records(make_pages(spark, ROWS[:3]))),
        output,
    )
    new_records_df = warc.build_response_records(
        make_pages(spark, [(20, "http://f.test/", "é" * 500)])
    )
    merged_df = warc.deduplicate(
        warc.read_archives(spark, output)
        .drop("payload_bytes")
        .unionByName(new_records_df)
    )
    assert collect_sorted_rows(
        warc.resolve_revisits(merged_df), "page_id", "refers_to"
    ) == [(1, 20), (4, 20), (9, 20), (20, None)]


def test_reads_third_party_archives_and_rejects_corrupt_ones(spark, tmp_path):
    def make_record(record_type: str, block: bytes, fields: str = "") -> bytes:
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
        return header.encode() + block + b"\r\n\r\n"

    archive = (
        make_record("warcinfo", b"software: none")
        + make_record(
            "response",
            b"HTTP/1.1 200 OK\r\n\r\nhello",
            "WARC-Record-ID: <urn:1>\r\nNote: a\r\n folded\r\n",
        )
        + make_record(
            "revisit",
            b"",
            f"WARC-Payload-Digest: sha1:{hashlib.sha1(b'hello').hexdigest()}\r\n",
        )
        + make_record("revisit", b"", f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n")
    )
    (tmp_path / "plain.warc").write_bytes(archive)
    assert collect_sorted_rows(
        warc.resolve_revisits(warc.read_archives(spark, str(tmp_path))),
        "record_type",
        "payload",
        "resolved",
    ) == [
        ("response", b"hello", True),
        ("revisit", None, False),
        ("revisit", b"hello", True),
    ]
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(archive)[:-20])
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_reads_all_records_when_write_is_interrupted_during_rename(spark, output):
    warc.write_archives(
        warc.build_response_records(make_pages(spark, ROWS[:9])),
        output,
        records_per_archive=2,
        rename=False,
    )
    first_part, *other_parts = Path(output).glob("part-*")
    first_part.rename(first_part.with_suffix(".warc.gz"))
    assert other_parts and warc.read_archives(spark, output).count() == 9


def test_resolve_revisits_preserves_extra_columns_with_conflicting_names(spark):
    records_df = add_conflicting_columns(
        warc.deduplicate(warc.build_response_records(make_pages(spark, ROWS[:3])))
    )
    records_df = records_df.withColumns(
        dict.fromkeys(
            ["_route", "_named", "_original", "digest", "Resolved"], F.lit("own")
        )
    )
    actual = collect_sorted_rows(
        warc.resolve_revisits(records_df),
        "page_id",
        "refers_to",
        "resolved",
        "_route",
        "digest",
        "payload",
    )
    assert actual == [
        (page_id, refers_to, True, "own", "own", ROWS[0][2].encode())
        for page_id, refers_to in [(1, 9), (4, 9), (9, None)]
    ]


def test_archived_pages_matches_python_reference_on_edge_case_rows(spark, tmp_path):
    make_pages(spark, ROWS[:9]).write.parquet(f"{tmp_path}/pages.parquet")
    expected = []
    for page_id, _, html in ROWS[:9]:
        payload = (html or "").encode()
        canonical_id = (
            max(other_id for other_id, _, other_html in ROWS[:9] if other_html == html)
            if len(payload) >= 1000
            else page_id
        )
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert collect_sorted_rows(queries.archived_pages(spark, str(tmp_path))) == sorted(
        expected
    )
