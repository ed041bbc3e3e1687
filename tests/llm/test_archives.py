"""Tests for WARC reading, writing and deduplication. All pages and corrupt archives here are synthetic."""

import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime

import pytest

from lakeload.llm import queries
from lakeload.llm.revisits import (
    deduplicate_captures,
    deduplicate_archives,
    pages_to_captures,
    resolve_revisits,
)
from lakeload.llm.warc import read_archives, write_archives
from lakeload.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_matches_sql, to_multiset

NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
WARC_LIKE_PAYLOAD = (
    "\ufeff\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + "\x00\r" * 60 + "\r\n"
)
PAGES = [
    *((100 + index, None, html) for index, html in enumerate(EDGE_CASE_TEXTS * 2)),
    *(
        (page_id, f"https://site.invalid/{page_id}", WARC_LIKE_PAYLOAD)
        for page_id in (10, 9, -3, -3, None)
    ),
    *(
        (page_id, "https://site.invalid/\r\nWARC-Type: revisit", "é" * 50)
        for page_id in (21, 20)
    ),
    *((page_id, "", "é" * 49 + "x") for page_id in (30, 31)),
]


def make_pages_df(spark, rows):
    return create_small_df(spark, rows, "page_id bigint, url string, html string")


def round_trip_archives(spark, rows, archive_dir, **options):
    captures_df = with_conflicting_columns(
        pages_to_captures(make_pages_df(spark, rows), NOON),
        "original",
        "record_id",
        "payload_digest",
    )
    write_archives(deduplicate_captures(captures_df), str(archive_dir), **options)
    return read_archives(spark, str(archive_dir))


def iter_gzip_members(archive_dir):
    for path in archive_dir.glob("*.warc.gz"):
        data = path.read_bytes()
        while data:
            decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
            yield decompressor.decompress(data)
            assert decompressor.eof
            data = decompressor.unused_data


def make_external_warc_record(record_type, record_id, digest, payload=b""):
    block = b"HTTP/1.0 200 OK\r\n\r\n" + payload
    fields = f"warc-type:{record_type}\r\nWARC-Record-ID: <urn:x:{record_id}>\r\nWARC-Target-URI: http://site.invalid/{record_id}"
    fields += (
        f"\r\nWARC-Payload-Digest: sha1:{digest}\r\ncontent-type: application/http"
    )
    return (
        f"WARC/1.0\r\n{fields}\r\ncontent-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.archived_pages(spark, sample), queries.ARCHIVED_PAGES_SQL, sample
    )


@pytest.mark.usefixtures("many_ranges")
@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_edge_case_pages_match_reference_sql(spark, tmp_path, rows):
    with_conflicting_columns(
        make_pages_df(spark, rows), "payload", "date"
    ).write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_sql(
        queries.archived_pages(spark, str(tmp_path)),
        queries.ARCHIVED_PAGES_SQL,
        str(tmp_path),
    )


def test_deduplicated_payloads_round_trip_losslessly(spark, tmp_path, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [*PAGES, (40, "https://site.invalid/long", "long " * 3_500_000)]
    records_df = round_trip_archives(
        spark, rows, tmp_path / "out [1]", records_per_file=3
    )
    actual = resolve_revisits(records_df).select("page_id", "payload").collect()
    assert to_multiset(
        (page_id, bytes(payload)) for page_id, payload in actual
    ) == to_multiset((page_id, (html or "").encode()) for page_id, _, html in rows)
    assert (
        b"".join(iter_gzip_members(tmp_path / "out [1]")).count(
            WARC_LIKE_PAYLOAD.encode()
        )
        == 1
    )


def test_each_record_is_a_gzip_member_with_valid_headers(spark, tmp_path):
    round_trip_archives(spark, PAGES, tmp_path / "out")
    headers_by_id = {}
    for member in iter_gzip_members(tmp_path / "out"):
        header, _, block = member.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"], len(fields)) == (
            "WARC/1.1",
            "2024-05-01T12:00:00Z",
            len(lines),
        )
        assert int(fields["Content-Length"]) == len(block)
        assert (
            fields["WARC-Block-Digest"] == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
        headers_by_id[fields["WARC-Record-ID"]] = fields
    revisits = [
        fields for fields in headers_by_id.values() if fields["WARC-Type"] == "revisit"
    ]
    assert (len(headers_by_id), len(revisits)) == (len(PAGES), 5)
    for fields in revisits:
        original = headers_by_id[fields["WARC-Refers-To"]]
        assert (original["WARC-Type"], original["WARC-Payload-Digest"]) == (
            "response",
            fields["WARC-Payload-Digest"],
        )
        assert original["WARC-Target-URI"] == fields["WARC-Refers-To-Target-URI"]


def test_external_archives_are_resolved_and_deduplicated_across_files(spark, tmp_path):
    payload = random.Random(0).randbytes(200_000)
    records_a = [
        make_external_warc_record("request", 0, "-"),
        make_external_warc_record("response", 2, "A", payload),
    ]
    records_b = [
        make_external_warc_record("revisit", 1, "A"),
        make_external_warc_record("response", 3, "A", payload),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(
        gzip.compress(b"\r\n\r\n\r\n".join(records_a))
    )
    (tmp_path / "in/b.warc.gz").write_bytes(
        b"".join(
            map(
                gzip.compress,
                [*records_b, make_external_warc_record("revisit", 4, "B")],
            )
        )
    )
    deduplicate_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    actual = resolve_revisits(read_archives(spark, f"{tmp_path}/out")).collect()
    assert {row.url[-1]: (row.record_type, row.payload) for row in actual} == {
        "1": ("response", payload),
        "2": ("revisit", payload),
        "3": ("revisit", payload),
        "4": ("revisit", None),
    }


@pytest.mark.parametrize(
    "damage",
    [lambda data: data[:-9], lambda data: data.replace(b"OK", b"OKAY"), bytes.lower],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, damage):
    (tmp_path / "bad.warc.gz").write_bytes(
        gzip.compress(
            damage(make_external_warc_record("response", 1, "A", b"some payload"))
        )
    )
    with pytest.raises(Exception, match="bad.warc.gz"):
        read_archives(spark, str(tmp_path)).collect()


def test_write_fails_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        round_trip_archives(spark, PAGES, tmp_path)
