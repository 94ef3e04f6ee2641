"""Byte-exact round-trip tests for the content-addressed WARC archive."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from quayside.llm import queries, warc
from quayside.llm.queries_sql import WARC_ROUND_TRIP_SQL
from tests.llm.samples import to_multiset
from tests.support import assert_matches_sql

CAPTURED_AT = datetime(2024, 5, 1, 12, tzinfo=UTC)
PAGE_COLUMNS = "page_id long, url string, html string"

# Synthetic pages, including a URL that attempts header injection and a body that resembles a WARC record.
PAGES = [
    (1, "https://a.example/", "<p>same</p>"),
    (9, "https://b.example/", "<p>same</p>"),
    (5, None, "<p>same</p>"),
    (None, "https://c.example/", "<p>same</p>"),
    (
        2,
        "https://d.example/\r\nWARC-Type: revisit",
        "é東京\x00\r\n\r\nWARC/1.1\r\nPage-ID: 77\r\n\r\n",
    ),
    (3, "", None),
    (4, "https://e.example/é", ""),
    (6, "https://f.example/", "long " * 500_000),
    (7, "https://g.example/", "twice"),
    (7, "https://g.example/", "twice"),
    *(
        (page_id, f"https://hot.example/{page_id}", "hot")
        for page_id in range(100, 200)
    ),
]


def reference_report(pages) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    max_page_ids = {
        payload: page_id
        for page_id, payload in sorted(pair for pair in payloads if pair[0] is not None)
    }
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if page_id == max_page_ids[payload]
            else ("revisit", max_page_ids[payload])
        )
        for page_id, payload in payloads
    ]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> warc.WarcArchive:
    warc_archive = warc.WarcArchive(spark, str(tmp_path_factory.mktemp("archive")))
    warc_archive.write_pages(
        spark.createDataFrame(PAGES, PAGE_COLUMNS), CAPTURED_AT, min_revisit_bytes=1
    )
    return warc_archive


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_query_reports_every_page(spark, tmp_path, pages):
    extra_cols = {
        name: lit(name) for name in ("address", "page", "payload", "head", "n_rows")
    }
    spark.createDataFrame(pages, PAGE_COLUMNS).withColumns(extra_cols).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert to_multiset(queries.warc_round_trip(spark, str(tmp_path))) == to_multiset(
        reference_report(pages)
    )


def test_query_matches_references_on_sample_data(spark, sample_dir):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    result = queries.warc_round_trip(spark, sample_dir)
    assert to_multiset(result) == to_multiset(reference_report(pages))
    assert_matches_sql(result, sample_dir, WARC_ROUND_TRIP_SQL)


def test_payloads_are_deduplicated(archive):
    payloads = {(html or "").encode() for _, _, html in PAGES}
    assert to_multiset(archive.payloads()) == to_multiset(
        (hashlib.sha256(payload).hexdigest(), payload) for payload in payloads
    )


def test_records_are_well_formed_and_revisits_reference_responses(archive):
    parsed = []
    for (record,) in archive.records().select(warc.record_bytes()).collect():
        header, _, rest = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (
            version == "WARC/1.1"
            and len(fields) == len(lines)
            and fields["WARC-Date"] == "2024-05-01T12:00:00Z"
        )
        assert rest[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert uuid.UUID(fields["WARC-Record-ID"].strip("<>")).version == 8
        parsed.append(fields)
    responses = {
        fields["WARC-Record-ID"]: fields
        for fields in parsed
        if fields["WARC-Type"] == "response"
    }
    assert {fields["Page-ID"] for fields in responses.values()} == {
        "9",
        "2",
        "3",
        "4",
        "6",
        "7",
        "199",
    }
    for revisit in (fields for fields in parsed if fields["WARC-Type"] == "revisit"):
        response = responses[revisit["WARC-Refers-To"]]
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
        assert response["WARC-Target-URI"] == revisit["WARC-Refers-To-Target-URI"]


def test_records_round_trip_through_warc_files(spark, archive, tmp_path):
    warc.write_warc_files(archive.records(), str(tmp_path / "files"))
    reloaded = warc.read_warc_files(spark, str(tmp_path / "files"))
    assert to_multiset(reloaded.select(warc.record_bytes())) == to_multiset(
        archive.records().select(warc.record_bytes())
    )


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    def make_record(header: bytes, block: bytes) -> bytes:
        return b"WARC/1.0\r\n%b\r\ncontent-length:  %d\r\n\r\n%b\r\n\r\n" % (
            header,
            len(block),
            block,
        )

    content_type = b"Content-Type: application/http; msgtype=response"
    payload = bytes(range(256))
    records = [
        make_record(
            b"WARC-Type: warcinfo\r\nX-Odd:   \xff\xfe",
            b"software: made up for the test",
        ),
        make_record(content_type, b"HTTP/1.0 200 OK\r\n\r\n" + payload),
        make_record(
            content_type, b"HTTP/1.1 404 Not Found\r\nServer: x\r\n\r\n" + payload
        ),
        make_record(b"WARC-Type: metadata", b""),
    ]
    (tmp_path / "in.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    warc_archive = warc.WarcArchive(spark, str(tmp_path / "archive"))
    warc_archive.write_records(
        warc.read_warc_files(spark, str(tmp_path / "in.warc.gz"))
    )
    assert warc_archive.payloads().count() == 3
    warc.write_warc_files(
        warc_archive.records(), str(tmp_path / "out"), compression="none"
    )
    written = b"".join(file.read_bytes() for file in tmp_path.glob("out/part-*"))
    assert sorted(re.split(rb"(?=WARC/1\.0)", written)[1:]) == sorted(records)


def test_truncated_file_raises(spark, tmp_path):
    # Deliberately truncated: the block is shorter than its Content-Length.
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nshort")
    with pytest.raises(Exception, match="cut short"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("n_kept", [None, 1], ids=["altered", "lost"])
def test_corrupt_or_missing_payload_raises(spark, archive, tmp_path, n_kept):
    archive.headers().write.parquet(str(tmp_path / "headers"))
    payloads = archive.payloads().toArrow()
    # Deliberately drop or overwrite payloads to simulate corruption.
    corrupted = (
        payloads[:n_kept]
        if n_kept
        else payloads.set_column(1, "payload", pa.array([b"x"] * len(payloads)))
    )
    pq.write_table(corrupted, tmp_path / "payloads")
    with pytest.raises(Exception, match="lost or altered"):
        warc.WarcArchive(spark, str(tmp_path)).records().collect()
