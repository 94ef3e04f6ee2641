"""Tests for quality filtering: counts versus pure Python, estimates versus NumPy, predictions versus labels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from quayside.llm import mcd, queries
from quayside.llm.quality import drop_low_quality, evaluate_quality
from tests.llm.samples import (
    DOCUMENT_COLUMNS,
    to_multiset,
    documents,
    generate_text,
    words,
)
from tests.support import get_executed_plan


def plain_counts(row) -> tuple:
    tokens = words(row.text)
    lines = [line for line in (row.text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in row.text or "")
    failed = len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens)
    return (
        row.doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_counts_match_python_reference(docs):
    results = evaluate_quality(docs).collect()
    assert to_multiset(row[:7] for row in results) == to_multiset(
        map(plain_counts, docs.collect())
    )
    assert all(
        row.kept is not None and not (row.kept and row.base_failed) for row in results
    )


def test_fixed_rules_at_threshold_boundaries(spark):
    texts = [
        generate_text(1, 9),
        generate_text(1, 10),
        "a a a a a a",
        "x\n\n \nx\n x\nx\r\n \n",
    ]
    texts += [
        f"a b c d e {generate_text(2, n_words)} a b c d e" for n_words in (39, 40)
    ]
    docs = documents(spark, texts)
    results = sorted(row[:7] for row in evaluate_quality(docs).collect())
    assert results == sorted(map(plain_counts, docs.collect()))
    assert [row[-1] for row in results] == [True, False, True, True, True, False]


def test_chi_square_quantiles_match_reference_values():
    actual = [
        mcd.chi_square_quantile(*case) for case in ((0.95, 1), (0.5, 3), (0.975, 6))
    ]
    assert actual == pytest.approx([3.841, 2.366, 14.449], abs=1e-3)


@pytest.mark.parametrize("max_broadcast", [mcd.MAX_BROADCAST_ESTIMATES, 0])
def test_mcd_estimate_is_robust_to_one_third_outliers(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(mcd, "MAX_BROADCAST_ESTIMATES", max_broadcast)
    rng = np.random.default_rng(0)
    inliers = rng.multivariate_normal([100, -50], [[900, 810], [810, 900]], 2000)
    # Multivariate outliers: each coordinate is within the normal range, but the combination is not.
    values = np.vstack((inliers, rng.normal([150, -100], 12, (1000, 2))))
    rows = [(i, 7, *point) for i, point in enumerate(values.tolist())]
    points_df = spark.createDataFrame(rows, ["id", "pool", "x", "y"])
    scored = (
        mcd.fit(points_df, ["x", "y"]).with_distance(points_df).orderBy("id").collect()
    )
    centred = values - inliers.mean(axis=0)
    expected = np.einsum(
        "ij,jk,ik->i", centred, np.linalg.inv(np.cov(inliers.T) + np.eye(2)), centred
    )
    assert np.sqrt([row.distance for row in scored]) == pytest.approx(
        np.sqrt(expected), rel=0.06, abs=0.05
    )


def test_detects_outliers_per_language_and_source(spark):
    def generate_table_text(seed: int) -> str:
        return " | ".join(words(generate_text(seed, 80)))

    rows = [
        *((generate_text(seed, 80), "en", "news") for seed in range(150)),
        *((generate_table_text(seed), "en", "tables") for seed in range(60)),
        (generate_table_text(900), "en", "news"),
        (generate_text(901, 80).upper(), "en", "news"),
        (generate_table_text(902), "en", "a small source"),
        (generate_table_text(903), None, None),
        (generate_text(904, 80), "en", "a small source"),
        (generate_text(905, 80), None, None),
    ]
    docs = spark.createDataFrame(
        [(doc_id, *row, 0) for doc_id, row in enumerate(rows)], DOCUMENT_COLUMNS
    )
    retained_ids = {row.doc_id for row in drop_low_quality(docs).collect()}
    assert set(range(len(rows))) - retained_ids == {210, 211, 212, 213}


def test_low_quality_duplicates_do_not_bias_baseline(spark):
    texts = [generate_text(seed, 80) for seed in range(60)] + [
        generate_text(99, 80).replace(" ", "### ")
    ] * 300
    docs = documents(spark, texts).withColumn(
        "source", expr("if(doc_id < 260, 'mostly copies', 'only copies')")
    )
    assert sorted(row.doc_id for row in drop_low_quality(docs).collect()) == list(
        range(60)
    )


def test_filter_matches_evaluation_and_preserves_columns(odd_docs):
    filtered_df = drop_low_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        evaluate_quality(odd_docs).filter("kept").select("doc_id")
    )


def test_predictions_match_held_out_labels(spark, sample_dir):
    predictions_df = queries.quality_outliers(spark, sample_dir)
    labelled_df = predictions_df.join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[0] < 0.03 and pass_rates[1] > 0.95
    assert labelled_df.filter("quality = 1 AND NOT base_failed AND NOT kept").isEmpty()
    assert "Python" not in get_executed_plan(predictions_df)
