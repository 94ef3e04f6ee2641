"""Input tables and settings for the built-in corpus pipelines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.bpe import BytePairCodec

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory` (default: $TOKENIZER_DIR). Only the driver reads it."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def codec() -> BytePairCodec:
    return BytePairCodec.from_file(get_tokenizer_path(RANK_FILE))


def get_surrogate_secret() -> str:
    """Return $QUAYSIDE_SURROGATE_KEY. The fallback key is public, so it allows dictionary attacks on surrogates."""
    return os.environ.get("QUAYSIDE_SURROGATE_KEY", "for trial runs only")
