"""Two small models trained on warehouse data: upload time regression and issue type classification."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    struct,
)

from quayside.operators.keyed import join_lookup
from quayside.scratch import materialize

# Upload time is a fixed overhead plus a per-byte cost, which is nonlinear on a log-log scale.
# These are the knots of the piecewise linear fit, as base-10 exponents.
_BENDS = {"size_bytes": (0, 5, 6, 7, 8, 9), "source_rows": (0, 3, 4, 5, 6, 7)}

# Pseudocount added to each term, distributed across issue types by their priors.
_SMOOTHING = 10

# Sentinel term added to every example, so its counts equal the number of examples per issue type.
_COMMON_TERM = ""


def _with_upload_features(attempts: DataFrame) -> DataFrame:
    terms = ["1", "write_mode = 'append'", "write_mode = 'ignore'"]
    for name, knots in _BENDS.items():
        terms.append(f"coalesce({name}, 0) <= 0")
        terms += [f"greatest(log10(greatest({name}, 1)) - {knot}, 0)" for knot in knots]
    # Fit separate coefficients for staged and direct writes.
    features = [
        f"if({condition}, double({term}), 0)"
        for condition in ("staged", "NOT staged")
        for term in terms
    ]
    return attempts.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(features)})"))
    )


def predict_upload_seconds(history_df: DataFrame, planned_df: DataFrame) -> DataFrame:
    """Add `predicted_seconds` to `planned_df` based on size, row count, write mode and staging.

    The prediction is null if no attempt in `history_df` has a valid `upload_seconds`.
    """
    valid_df = history_df.filter(
        "upload_seconds > 0 AND upload_seconds < double('infinity')"
    )
    if valid_df.isEmpty():
        return planned_df.withColumn("predicted_seconds", lit(None).cast("double"))
    training_df = _with_upload_features(valid_df).withColumn(
        "label", log("upload_seconds")
    )
    model = LinearRegression(regParam=0.003, solver="normal").fit(training_df)
    predictions = model.transform(_with_upload_features(planned_df))
    return predictions.selectExpr(
        *planned_df.columns,
        "exp(least(greatest(prediction, -700), 700)) AS predicted_seconds",
    )


def _terms(*extra_terms: str) -> Column:
    """Explode an issue into classifier terms: its distinct summary words, its project and any `extra_terms`."""
    words = regexp_extract_all(
        lower(coalesce("summary", lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    other_terms = array(concat(lit("project "), "project_key"), *map(lit, extra_terms))
    return explode(array_union(words, other_terms)).alias("term")


def _compute_term_weights(counts: DataFrame) -> DataFrame:
    """Build a naive Bayes model as a table of (`term`, `suggested_type`, `weight`, `prior`).

    Each term's counts are smoothed towards the class priors. Unseen (term, type) pairs therefore
    have a weight of exactly zero and need no row.
    """
    weight_sql = f"log1p(n / {_SMOOTHING} / share) AS weight"
    type_counts = counts.filter(col("term") == _COMMON_TERM)
    priors = type_counts.select(
        "type_name", (col("n") / type_counts.agg(F.sum("n")).scalar()).alias("share")
    )
    return join_lookup(
        counts.filter(col("term") != _COMMON_TERM), priors, ["type_name"]
    ).selectExpr(
        "term", "type_name AS suggested_type", weight_sql, "ln(share) AS prior"
    )


def suggest_types(examples: DataFrame, issues: DataFrame) -> DataFrame:
    """Predict a `suggested_type` for distinct `issues` from `summary` and `project_key`, dropping `summary`.

    `examples` must have those two columns and a `type_name` label. If it is empty, suggestions are null.
    The model remains a DataFrame, so the vocabulary size needs no limit.
    """
    labeled_terms = examples.select(_terms(_COMMON_TERM), "type_name")
    counts = materialize(
        labeled_terms.groupBy("term", "type_name").agg(count("*").alias("n"))
    )
    # The most frequent type is a candidate even without a matching term, so add it after the join.
    majority_type, neg_log_prior = (
        counts.filter(col("term") == _COMMON_TERM)
        .selectExpr(
            "min_by(type_name, (-n, type_name))", "round(-ln(max(n) / sum(n)), 9)"
        )
        .first()
    )
    fallback = struct(
        lit(neg_log_prior).alias("surprise"), lit(majority_type).alias("suggested_type")
    )
    issue_columns = [name for name in issues.columns if name != "summary"]
    return (
        join_lookup(
            issues.select(*issue_columns, _terms()),
            _compute_term_weights(counts),
            ["term"],
        )
        .groupBy(*issue_columns, "suggested_type")
        .agg(expr("round(-sum(weight) - max(prior), 9) AS surprise"))
        .groupBy(*issue_columns)
        .agg(expr("min(nvl2(surprise, (surprise, suggested_type), NULL)) AS best"))
        .select(
            *issue_columns,
            least("best", fallback)["suggested_type"].alias("suggested_type"),
        )
    )
