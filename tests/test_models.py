"""Tests for the upload time and issue type models, using synthetic data with known patterns."""

from __future__ import annotations

import math
import random
import statistics

from quayside.reports import models
from quayside.reports.models import predict_upload_seconds, suggest_types
from quayside.session import create_local_df
from tests.support import assert_rows

ATTEMPT_COLUMNS = "size_bytes bigint, source_rows bigint, staged boolean, write_mode string, upload_seconds double"
EXAMPLE_COLUMNS = "project_key string, summary string, type_name string"


def attempts(seed: int, n_attempts: int) -> list[tuple]:
    """Generate upload attempts at 5 MB/s, plus a startup overhead that is higher for staged writes."""
    rng, rows = random.Random(seed), []
    for _ in range(n_attempts):
        size = int(10 ** rng.uniform(3, 10))
        staged = rng.random() < 0.5
        rows.append(
            (
                size,
                rng.choice([size // 100, None]),
                staged,
                "overwrite",
                (9 if staged else 2) + size / 5e6,
            )
        )
    return rows


def test_upload_time_predictions_are_accurate_despite_invalid_training_rows(spark):
    invalid_rows = [
        (1000, 10, False, "append", seconds)
        for seconds in (None, 0.0, -1.0, math.nan, math.inf)
    ]
    train_df = create_local_df(spark, attempts(1, 500) + invalid_rows, ATTEMPT_COLUMNS)
    edge_cases = [
        (None, None, True, "unknown", None),
        (0, -1, False, "ignore", None),
        (2**63 - 1, 0, True, "append", None),
    ]
    predictions = predict_upload_seconds(
        train_df, create_local_df(spark, attempts(2, 100) + edge_cases, ATTEMPT_COLUMNS)
    ).collect()
    assert all(0 < row.predicted_seconds < math.inf for row in predictions)
    errors = [
        abs(math.log(row.predicted_seconds / row.upload_seconds))
        for row in predictions
        if row.upload_seconds
    ]
    assert len(errors) == 100 and statistics.mean(errors) < 0.1


def test_upload_time_prediction_is_null_without_labeled_data(spark):
    unlabeled_df = create_local_df(
        spark, [(1000, 10, False, "append", None)], ATTEMPT_COLUMNS
    )
    assert_rows(
        predict_upload_seconds(unlabeled_df, unlabeled_df).select("predicted_seconds"),
        [(None,)],
    )


def issues(spark, *rows):
    return create_local_df(
        spark, rows, "jira string, project_key string, summary string"
    )


def test_type_suggestion_uses_summary_then_project_then_majority_class(spark):
    train_rows = (
        [("A", "printer crash", "Bug")] * 30
        + [("A", "order paper", "Task")] * 20
        + [("B", None, "Wish")] * 20
    )
    test_rows = [
        ("1", "A", "Please ORDER ink!"),
        ("2", "A", "crash"),
        ("3", "B", ""),
        ("4", "C", None),
        ("5", "C", "🚧"),
    ]
    suggestions_df = suggest_types(
        create_local_df(spark, train_rows, EXAMPLE_COLUMNS), issues(spark, *test_rows)
    )
    assert_rows(
        suggestions_df.drop("project_key"),
        zip("12345", ["Task", "Bug", "Wish", "Bug", "Bug"]),
    )


def test_type_suggestion_is_null_without_training_data(spark):
    suggestions_df = suggest_types(
        create_local_df(spark, [], EXAMPLE_COLUMNS), issues(spark, ("1", "A", "crash"))
    )
    assert_rows(suggestions_df, [("1", "A", None)])


def test_majority_class_fallback_avoids_skewed_join_key(spark, monkeypatch):
    joined_terms = []
    original_join = models.join_lookup

    def capture_joined_terms(df, lookup_df, keys):
        if keys == ["term"]:
            joined_terms.extend(row.term for row in df.collect())
        return original_join(df, lookup_df, keys)

    monkeypatch.setattr(models, "join_lookup", capture_joined_terms)
    train_rows = [("A", "crash", "Bug")] * 40 + [("A", "plan", "Task")] * 30
    train_df = create_local_df(spark, train_rows, EXAMPLE_COLUMNS)
    test_df = create_local_df(
        spark,
        [("B", "unheard"), ("C", None), ("D", "plan")],
        "project_key string, summary string",
    )
    assert_rows(
        suggest_types(train_df, test_df), [("B", "Bug"), ("C", "Bug"), ("D", "Task")]
    )
    assert len(joined_terms) == len(set(joined_terms)) == 5
