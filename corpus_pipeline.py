"""Training corpus pipeline: quality filtering, deduplication, decontamination, PII replacement and tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes the
full output of the previous stage. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from quayside.llm import bpe, corpus, decontamination, quality, simhash, surrogates
from quayside.llm.tables import low_resource_config
from quayside.scratch import ScratchDir, clearing_scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules (e.g. null or empty text) or are outliers in their group."""
    return quality.drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest `doc_id` in each group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    benchmark_items = decontamination.split_into_continuations(
        corpus.read(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark_items)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates and update `n_chars` where the text changed. No rows are dropped."""
    return surrogates.replace_personal_data(
        docs, corpus.get_surrogate_secret(), length_column="n_chars"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `n_tokens`, `token_ids` and the SHA-256 of the decoded bytes for each document."""
    encoded_df = bpe.encode_documents(docs, corpus.codec(), decode=True)
    return encoded_df.select(
        "doc_id", "n_tokens", "token_ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_surrogates", replace_personal_data),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next stage completes.
    """
    docs = corpus.read(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = ScratchDir(spark, name)
        with clearing_scratch(), low_resource_config(spark):
            docs = stage_dir.hold(stage(spark, docs, sf_dir))
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs
