from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.llm.samples import DOCUMENT_COLUMNS, EDGE_CASE_ROWS

# Names that collide with the operators' intermediate and output columns.
_CLASHING_NAMES = """key rank count n_rows salt fingerprint leader keeper unwanted place position size verdict
                     pool kind value words n_words kept text_hash pattern pieces Shard""".split()


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir) -> DataFrame:
    return spark.read.parquet(f"{sample_dir}/documents.parquet")


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    """Return edge-case rows with extra columns covering name collisions, special characters and a map type."""
    extra_columns = {name: lit(name) for name in _CLASHING_NAMES} | {
        "a.b c": create_map(lit(1), lit(2))
    }
    return (
        spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_COLUMNS)
        .coalesce(3)
        .withColumns(extra_columns)
    )


@pytest.fixture(scope="session")
def empty_docs(spark) -> DataFrame:
    return spark.createDataFrame([], DOCUMENT_COLUMNS).limit(0)


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def docs(request) -> DataFrame:
    return request.getfixturevalue(f"{request.param}_docs")
