"""Tests for the corpus pipeline, using synthetic documents that exercise every stage."""

from __future__ import annotations

import hashlib
import re

import corpus_pipeline
from quayside.llm import bpe, corpus
from tests.llm.samples import documents, generate_text

ITEM = generate_text(999, 30)


def write_tables(spark, docs, output_dir) -> str:
    docs.write.parquet(str(output_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, ITEM), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(output_dir / "benchmark.parquet"))
    return str(output_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean = [generate_text(seed, 60 + 7 * seed) for seed in range(80)]
    low_quality = [
        None,
        "too short",
        "buy now " * 50,
        generate_text(200, 90).replace(" ", "$$$ "),
    ]
    duplicates = [clean[3], clean[70].lower(), clean[5].replace(" ", "\t")]
    pii_text = f"{generate_text(202, 90)} someone@example.org"
    texts = [
        *clean,
        pii_text,
        *low_quality,
        *duplicates,
        f"{generate_text(201, 90)} {ITEM}",
    ]
    result_df = corpus_pipeline.run(
        spark, write_tables(spark, documents(spark, texts), tmp_path)
    )
    decoded = dict(bpe.decode_documents(result_df, corpus.codec()).collect())
    assert all(
        hashlib.sha256(decoded[row.doc_id]).hexdigest() == row.decoded_sha256
        for row in result_df.collect()
    )
    assert re.fullmatch(
        rf"{generate_text(202, 90)} (?!someone)\w{{7}}@\w{{7}}\.org",
        decoded.pop(80).decode(),
    )
    assert decoded == {doc_id: text.encode() for doc_id, text in enumerate(clean)}


def test_stages_handle_edge_cases_and_preserve_schema_until_tokenization(
    spark, odd_docs, tmp_path
):
    data_dir = write_tables(spark, odd_docs, tmp_path)
    docs = corpus.read(spark, data_dir, "documents")
    *filtered_dfs, tokens_df = (
        stage(spark, docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs.dtypes and df.collect() for df in filtered_dfs)
    assert tokens_df.count() == docs.count()


def test_empty_corpus_returns_no_rows(spark, empty_docs, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, empty_docs, tmp_path)
    ).isEmpty()
