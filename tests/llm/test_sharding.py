"""Tests for shuffling rows into shards with a Feistel permutation."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from quayside.llm import queries
from quayside.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    add_row_numbers,
    write_shards,
)
from tests.llm.samples import to_multiset
from tests.support import get_executed_plan


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 101, 2501])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=size)
    permuted_df = spark.range(size).withColumn("place", permutation.apply(col("id")))
    rows = permuted_df.withColumn("back", permutation.invert(col("place"))).collect()
    assert sorted(row.place for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_positions_are_uncorrelated_across_adjacent_ids_and_seeds(spark):
    positions = (FeistelPermutation(5000, seed).apply(col("id")) for seed in (0, 1))
    ids, first, second = np.array(
        spark.range(5000).select("id", *positions).collect()
    ).T
    for x, y in ((ids, first), (first, second), (first[1:], first[:-1])):
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.05


def test_row_numbers_follow_order_of_non_uniform_keys(spark):
    keys = [-(2**63), *range(500), *(2**power for power in range(10, 62))]
    numbered_df, n_rows = add_row_numbers(
        spark.createDataFrame(zip(keys), "doc_id long").repartition(5), "number"
    )
    assert n_rows == len(keys)
    assert to_multiset(numbered_df) == to_multiset(
        (key, row_number) for row_number, key in enumerate(keys)
    )


def test_skewed_key_is_split_across_partitions(spark):
    skewed_df = spark.range(4000).selectExpr("if(id % 2 = 0, 1001, id) AS doc_id", "id")
    numbered_df, _ = add_row_numbers(skewed_df, "number")
    rows = sorted(
        numbered_df.select(
            "number", "doc_id", spark_partition_id().alias("task")
        ).collect()
    )
    assert [row.number for row in rows] == list(range(4000))
    assert [row.doc_id for row in rows] == sorted(row.doc_id for row in rows)
    assert max(np.bincount([row.task for row in rows])) < 1100
    assert (
        get_executed_plan(add_row_numbers(skewed_df, "number")[0]).count("Exchange")
        == 1
    )


def test_assigns_unique_contiguous_slots(docs):
    sharded_df = assign_shards(docs, 7)
    assert sorted(row.slot * 7 + row.shard for row in sharded_df.collect()) == list(
        range(docs.count())
    )
    assert to_multiset(sharded_df.select("doc_id", "text")) == to_multiset(
        docs.select("doc_id", "text")
    )
    assert {name.lower() for name in sharded_df.columns} == {
        "shard",
        "slot",
        *map(str.lower, docs.columns),
    }


def test_assignment_is_independent_of_partitioning(docs):
    first_df, second_df = (
        assign_shards(df, 3, seed=5) for df in (docs.coalesce(1), docs.repartition(6))
    )
    assert to_multiset(
        first_df.select("doc_id", "text", "shard", "slot")
    ) == to_multiset(second_df.select("doc_id", "text", "shard", "slot"))


def test_shard_files_are_sorted_by_slot(sample_docs, tmp_path):
    write_shards(
        assign_shards(sample_docs, 4), str(tmp_path / "shards"), slots_per_file=100
    )
    for shard in range(4):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/part=*/*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(250))


def test_query_returns_document_metadata_without_python_udfs(
    spark, sample_dir, sample_docs
):
    result_df = queries.shuffled_shards(spark, sample_dir)
    texts = ((row.doc_id, row.text.encode()) for row in sample_docs.collect())
    expected = (
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    )
    assert to_multiset(result_df.drop("shard", "slot")) == to_multiset(expected)
    assert to_multiset(result_df.select("shard", "slot")) == to_multiset(
        (i % 40, i // 40) for i in range(1000)
    )
    assert "Python" not in get_executed_plan(result_df)
