"""A content-addressed archive of WARC 1.1 records.

An archive is a directory with two Parquet tables. `payloads` stores deduplicated payloads, keyed by
their SHA-256 content address. `headers` stores each record's raw header bytes and its payload's
address. Joining the two reconstructs the original records byte for byte.

Records are represented as rows of `head` (the WARC and HTTP headers), `payload` and `embedded`. A
revisit record references its payload without containing it, so its `embedded` flag is false.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    format_string,
    length,
    lit,
    lpad,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    to_json,
    translate,
    when,
)

from quayside.llm.batches import SLICE_BYTES
from quayside.llm.tables import low_resource_config, hold, to_utf8_bytes
from quayside.operators.keyed import find_hot_keys, join_salted

_RECORD_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _to_base32(sha1: Column) -> Column:
    chunks = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(concat(*chunks), _SPARK_DIGITS, _BASE32_DIGITS)


def payload_digest(payload: Column) -> Column:
    """Return the payload's Base32-encoded SHA-1 digest, as used in WARC headers."""
    return _to_base32(F.sha1(payload))


def extract_header_field(head: Column, name: str) -> Column:
    """Return the value of the first header called `name`, or null."""
    return nullif(
        regexp_extract(
            head.cast("string"), rf"(?i)\r\n{re.escape(name)}: *([^\r]*)", 1
        ),
        lit(""),
    )


def _payload_identity_columns(payload: Column) -> list[Column]:
    """Return the payload's content address, plus its SHA-1 and length for collision detection."""
    return [
        sha2(payload, 256).alias("address"),
        F.sha1(payload).alias("sha1"),
        length(payload).alias("n_bytes"),
    ]


def _aggregate_with_collision_check(
    metadata_df: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute `n_rows` and `aggregates` per address, failing on a hash collision."""
    payloads_match = (F.min("sha1") == F.max("sha1")) & (
        F.min("n_bytes") == F.max("n_bytes")
    )
    collision_error = raise_error(
        concat(lit("Different payloads have the SHA-256 "), "address")
    )
    n_rows = when(payloads_match, count("*")).otherwise(collision_error)
    return hold(metadata_df.groupBy("address").agg(n_rows.alias("n_rows"), *aggregates))


def _record_id(page: Column, address: Column) -> Column:
    """Derive a deterministic UUIDv8 from the page, so that a retried task writes the same record."""
    digest = sha2(concat(to_json(page), address), 256)
    return regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    """Percent-encode URL characters that would break a header line."""
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def _build_record_headers(captured_at: datetime) -> Column:
    """Build the record headers for `page`: a response if `embedded`, otherwise a revisit of `original`."""
    page = col("page")
    original = when(~col("embedded"), col("original"))
    address = col("address")
    date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http_head = format_string(_HTTP_HEAD, "n_bytes")
    fields = {
        "WARC-Type": expr("if(embedded, 'response', 'revisit')"),
        "WARC-Record-ID": _record_id(page, address),
        "WARC-Date": date,
        "WARC-Target-URI": page.uri,
        "WARC-Payload-Digest": concat(lit("sha1:"), _to_base32(col("sha1"))),
        "WARC-Profile": when(~col("embedded"), _REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(original, address),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": when(~col("embedded"), date),
        "Page-ID": page.id,
        "Refers-To-Page-ID": original.id,
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_head) + expr("if(embedded, n_bytes, 0)"),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_head).cast("binary")


class WarcArchive:
    """A write-once archive in the directory `path`. It is complete once its headers table is written."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._headers = f"{path}/headers"
        self._payloads = f"{path}/payloads"

    def write_pages(
        self, pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
    ) -> None:
        """Write one record per row of `pages` (`page_id`, `url`, `html`), with the HTML as its payload.

        Among pages sharing a payload of at least `min_revisit_bytes`, the highest `page_id` becomes the
        response record and the rest become revisit records. Null IDs sort lowest, ties go to the greater
        URL, and duplicate rows produce identical records. Null HTML becomes an empty payload, and a
        null URL becomes about:blank.
        """
        payload = to_utf8_bytes("html")
        page = struct(col("page_id").alias("id"), _target_uri(col("url")).alias("uri"))
        metadata_df = hold(
            pages.select(page.alias("page"), *_payload_identity_columns(payload))
        )
        originals_df = _aggregate_with_collision_check(
            metadata_df, F.max("page").alias("original")
        )
        flagged_df = join_salted(
            metadata_df, originals_df, "address", "page"
        ).withColumn(
            "embedded",
            (col("page") == col("original")) | (col("n_bytes") < min_revisit_bytes),
        )
        self._write(
            flagged_df.withColumn("head", _build_record_headers(captured_at)),
            pages.select(payload.alias("payload")),
        )

    def write_records(self, records: DataFrame) -> None:
        """Write existing records unchanged, such as the output of `read_warc_files`."""
        metadata_df = hold(
            records.select(
                "head", "embedded", *_payload_identity_columns(col("payload"))
            )
        )
        _aggregate_with_collision_check(metadata_df)
        self._write(metadata_df, records.select("payload"))

    def _write(self, headers: DataFrame, payloads: DataFrame) -> None:
        # Map-side deduplication means each payload is shuffled at most once per task.
        deduped_df = payloads.select(
            sha2("payload", 256).alias("address"), "payload"
        ).dropDuplicates(["address"])
        with low_resource_config(self._spark):
            deduped_df.write.parquet(self._payloads, compression="zstd")
            headers.select("address", "head", "embedded").write.parquet(
                self._headers, compression="zstd"
            )

    def headers(self) -> DataFrame:
        return self._spark.read.schema(
            "address string, head binary, embedded boolean"
        ).parquet(self._headers)

    def payloads(self) -> DataFrame:
        return self._spark.read.schema("address string, payload binary").parquet(
            self._payloads
        )

    def records(self) -> DataFrame:
        """(`head`, `payload`, `embedded`) of every record. Reading a lost or altered payload fails."""
        headers = self.headers()
        ref_counts = hold(headers.groupBy("address").agg(count("*").alias("n_rows")))
        joined = join_salted(
            headers,
            self.payloads(),
            "address",
            "head",
            "left",
            find_hot_keys(ref_counts, "address"),
        )
        integrity_error = raise_error(
            concat(lit("The archive has lost or altered the payload "), "address")
        )
        payload = when(
            sha2("payload", 256) == col("address"), col("payload")
        ).otherwise(integrity_error)
        return joined.select("head", payload.alias("payload"), "embedded")


def _headers_and_payload() -> Column:
    return when(col("embedded"), concat("head", "payload")).otherwise(col("head"))


def record_bytes() -> Column:
    """Serialize a complete record as it appears in a WARC file."""
    return concat(_headers_and_payload(), lit(_RECORD_END.encode()))


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write `records` to a new directory as standard WARC files, one per task, with Spark's part-file names."""
    records.select(_headers_and_payload().cast("string")).write.text(
        path, compression=compression, lineSep=_RECORD_END
    )


def _split_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    terminator = _RECORD_END.encode()
    while head := stream.readline():
        while not head.endswith(terminator) and (line := stream.readline()):
            head += line
        length_match = re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)
        if not head.startswith(b"WARC/") or not length_match:
            raise ValueError(f"Not a WARC record: {head[:80]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(terminator)) != terminator:
            raise ValueError(f"A WARC record is cut short: {head[:200]!r}")
        if re.search(rb"(?i)\r\ncontent-type: *application/http", head):
            http_head, separator, block = block.partition(terminator)
            head += http_head + separator
        yield head, block


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files, failing on a corrupt file.

    Each file is read in full by a single task. References are not resolved, so revisit records have
    an empty payload.
    """
    schema = pa.schema({"head": pa.binary(), "payload": pa.binary()})

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for head, payload in _split_records(content.as_py()):
                records.append({"head": head, "payload": payload})
                buffered_bytes += len(head) + len(payload)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    files_df = spark.read.format("binaryFile").load(path).select("content")
    return files_df.mapInArrow(parse_files, "head binary, payload binary").withColumn(
        "embedded", lit(True)
    )
