"""Predefined queries that run the corpus operators on a directory of tables. Each takes (spark, data_dir).

For large operator outputs, such as token ids, the query returns the size and digest instead.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad, sha2

from quayside.llm import (
    bpe,
    corpus,
    decontamination,
    main_text,
    quality,
    sharding,
    simhash,
    substrings,
    surrogates,
    token_counts,
    warc,
)
from quayside.llm.tables import to_utf8_bytes
from quayside.scratch import ScratchDir


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    docs = corpus.read(spark, data_dir, "documents")
    return bpe.encode_documents(docs, corpus.codec(), packed=True, decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and best match."""
    items = decontamination.split_into_continuations(
        corpus.read(spark, data_dir, "benchmark")
    )
    return decontamination.contamination_report(
        corpus.read(spark, data_dir, "documents"), items
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read back each record's page id, payload size, digest, type and revisit target."""
    archive = warc.WarcArchive(spark, ScratchDir(spark, "archive").path)
    archive.write_pages(
        corpus.read(spark, data_dir, "pages"), captured_at=datetime.now(UTC)
    )
    header = col("head")
    return archive.records().select(
        warc.extract_header_field(header, "Page-ID").cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        warc.payload_digest(col("payload")).alias("payload_digest"),
        warc.extract_header_field(header, "WARC-Type").alias("record_type"),
        warc.extract_header_field(header, "Refers-To-Page-ID")
        .cast("long")
        .alias("refers_to"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum `doc_id` among its near duplicates."""
    groups = simhash.near_duplicate_groups(corpus.read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's record size, text CRC-32, shard and slot.

    The balancing strategy (`law`) is "rows": shards have equal row counts. Adding a shard reassigns
    most rows, so `grown_shard` is null.
    """
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, corpus.N_SHARDS).select(
        "doc_id",
        (
            length(to_utf8_bytes("text")).cast("long") + corpus.RECORD_OVERHEAD_BYTES
        ).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    docs = corpus.read(spark, data_dir, "documents")
    return token_counts.count_tokens(
        docs, corpus.get_tokenizer_path(corpus.SENTENCEPIECE_MODEL)
    ).select(
        "doc_id",
        length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > corpus.CONTEXT_TOKENS).alias("over_limit"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the extractor on synthetic pages, then return each input page's URL, main text and text length."""
    model = main_text.train_extractor(main_text.generate_synthetic_pages(spark))
    return main_text.extract_main_text(
        corpus.read(spark, data_dir, "pages"), model
    ).select("page_id", "url", "text", length("text").cast("long").alias("n_chars"))


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, fixed-rule result, robust distance and `kept` flag."""
    return quality.evaluate_quality(corpus.read(spark, data_dir, "documents"))


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, plus the number and kinds of entities found."""
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(
        docs, corpus.get_surrogate_secret(), report=True
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents. Return total and removed word counts and the remaining text's SHA-256."""
    return substrings.remove_repeated_passages(
        corpus.read(spark, data_dir, "documents")
    ).select("doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256"))
