"""Quality filtering with built-in DataFrame functions: two fixed rules, then robust multivariate outlier detection.

Each document has six transformed statistics. Their centre and covariance are estimated per language
and source by minimum covariance determinant, which is robust as long as low-quality documents make up
less than half of a group. A document is rejected if its Mahalanobis distance from the centre is too large.

Texts are read once and never shuffled. All texts that pass the fixed rules are used for fitting, but
are deduplicated first: many copies have zero variance and would be selected as the tightest half.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_replace,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quayside.llm import mcd
from quayside.llm.tables import content_hash, hold, let, row_key, anti_join_by_row_key
from quayside.operators.keyed import find_hot_keys, join_salted

_SPACE = r"\x20\x09-\x0D"
_REPEAT_WINDOW = 5

# Pools are keyed by a hash of language and source, or of language alone. This ID is for the corpus-wide pool.
_CORPUS_POOL_ID = "0L"

# Per statistic: a SQL expression transformed to have roughly normal noise, and its smallest meaningful spread.
_STATISTICS = {
    "word_length": ("ln((1 + n_letters) / n_words)", 0.08),
    "variety": ("ln(n_distinct_words) / ln(1 + n_words)", 0.025),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.03),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.06),
    "punctuation": ("sqrt(n_punctuation / word_chars)", 0.05),
    "repeated_lines": ("n_dup_lines / n_lines", 0.1),
}


@dataclass(frozen=True)
class QualitySettings:
    """Quality filter thresholds. `outlier_level` is the expected rejection rate for normally distributed data.

    Statistics of short texts are noisy: their variance is assumed to be twice the baseline at
    `noisy_words` words. A (language, source) group with fewer than `min_group_size` distinct texts falls
    back to the estimate for its language, or for the whole corpus if the language is also too small.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    outlier_level: float = 1e-5
    noisy_words: int = 10
    min_group_size: int = 50


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_REPEAT_WINDOW)]

    def to_struct(ngram_hash: Column, start: Column) -> Column:
        return struct(
            ngram_hash,
            concat_ws(" ", *get_ngram(start)).alias("text"),
            start.alias("at"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.text == get(sorted_ngrams, i - 1).text) | (
                ngram.text == get(sorted_ngrams, i + 1).text
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(_REPEAT_WINDOW)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        exact_count = let(
            let(sort_array(transform(hashes, to_struct)), find_duplicate_starts),
            count_covered_words,
        )
        # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
        return when(
            F.size(array_distinct(hashes)) < F.size(hashes), exact_count
        ).otherwise(0)

    hashes = transform(
        sequence(lit(0), F.size(words) - _REPEAT_WINDOW),
        lambda start: xxhash64(*get_ngram(start)),
    )
    return when(
        F.size(words) > _REPEAT_WINDOW, let(hashes, count_from_hashes)
    ).otherwise(0)


def _compute_text_counts(text: Column) -> Column:
    """Generate one row of counts for a non-null text."""

    def compute_counts(words: Column, lines: Column) -> Column:
        def to_struct(word_chars: Column, non_letter_chars: Column) -> Column:
            counts = {
                "n_words": F.size(words),
                "word_chars": word_chars,
                "n_symbols": regexp_count(non_letter_chars, lit("[#*$%&|<>]")),
                "n_dup_lines": F.size(lines) - F.size(array_distinct(lines)),
                "n_repeat_words": _count_repeated_words(words),
                "n_lines": F.size(lines),
                "n_distinct_words": F.size(array_distinct(words)),
                "n_letters": word_chars - length(non_letter_chars),
                "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
                "n_punctuation": regexp_count(non_letter_chars, lit(r"\P{N}")),
            }
            return struct(
                *(count.cast("long").alias(name) for name, count in counts.items())
            )

        non_letters = regexp_replace(text, rf"[\p{{L}}{_SPACE}\p{{M}}]+", "")
        return let(
            length(concat_ws("", words)),
            lambda size: let(non_letters, lambda chars: to_struct(size, chars)),
        )

    words = array_remove(split(text, f"[{_SPACE}]+"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    return inline(zip_with(array(words), array(lines), compute_counts))


def _build_pools_and_points(
    doc_stats: DataFrame, min_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the `pool` used to score each `cohort` (language and source), and the pools' deduplicated points.

    A cohort with fewer than `min_size` distinct texts falls back to its language, then to the whole corpus.
    """
    columns = (
        "text_hash AS id",
        f"explode(array(cohort, language, {_CORPUS_POOL_ID})) AS pool",
        *_STATISTICS,
    )
    memberships = hold(
        doc_stats.filter("NOT base_failed").selectExpr(*columns).distinct()
    )
    pool_sizes = hold(memberships.groupBy("pool").agg(F.count("*").alias("n_rows")))
    cohorts = hold(
        doc_stats.groupBy("cohort", "language").agg(F.count("*").alias("n_rows"))
    )
    hot_keys = find_hot_keys(pool_sizes, "pool")
    for level in ("cohort", "language"):
        large_pools = pool_sizes.filter(col("n_rows") >= min_size).selectExpr(
            f"pool AS {level}", f"pool AS large_{level}"
        )
        cohorts = join_salted(cohorts, large_pools, level, "cohort", "left", hot_keys)
    pools = hold(
        cohorts.selectExpr(
            "cohort",
            "n_rows",
            f"coalesce(large_cohort, large_language, {_CORPUS_POOL_ID}) AS pool",
        )
    )
    return pools, hold(
        join_salted(
            memberships, pools.select("pool").distinct(), "pool", "id", hot=hot_keys
        )
    )


def _evaluate_documents(
    docs: DataFrame, row_id: Column, settings: QualitySettings
) -> DataFrame:
    counts = docs.select(
        row_id.alias("id"),
        content_hash(["lang", "source"]).alias("cohort"),
        content_hash(["lang"]).alias("language"),
        xxhash64("text").alias("text_hash"),
        _compute_text_counts(coalesce(col("text").cast("string"), lit(""))),
    )
    too_short = f"n_words < {max(1, settings.min_words)}"
    base_failed_expr = f"{too_short} OR 100 * n_repeat_words > {settings.max_repeat_percent} * n_words AS base_failed"
    feature_exprs = (
        f"if(base_failed, NULL, ({expr}) / {scale}D) AS {name}"
        for name, (expr, scale) in _STATISTICS.items()
    )
    doc_stats = hold(counts.selectExpr("*", base_failed_expr, *feature_exprs))
    pools, points = _build_pools_and_points(doc_stats, settings.min_group_size)
    estimates = mcd.fit(points, list(_STATISTICS))
    scored = estimates.with_distance(
        join_salted(doc_stats, pools, "cohort", "id").drop("n_rows")
    )
    cutoff = (
        mcd.chi_square_quantile(1 - settings.outlier_level, len(_STATISTICS)) ** 0.5
    )
    distance = sqrt(
        col("distance") / (1 + settings.noisy_words / nullif("n_words", lit(0)))
    )
    is_kept = ~col("base_failed") & (col("distance") <= cutoff)
    return scored.withColumn("distance", F.round(distance, 3)).withColumn(
        "kept", is_kept
    )


def evaluate_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return text counts and a `kept` flag for each row of `docs` (`doc_id`, `text`, `lang`, `source`).

    Words are split on ASCII whitespace, and null text has no words. `word_chars` counts their code
    points, `n_symbols` the characters #*$%&|<>, `n_dup_lines` the non-blank lines that duplicate an earlier
    line, and `n_repeat_words` the words covered by 5-grams that occur more than once.

    `base_failed` flags rows with too few words or too much repetition. They have a null `distance` and are
    not kept. A null language or source forms its own group, and duplicate rows get identical results.
    """
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = _evaluate_documents(docs, col("doc_id"), settings)
    return evaluated.select(
        col("id").alias("doc_id"), *count_cols, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all their original columns."""
    return anti_join_by_row_key(
        docs,
        _evaluate_documents(docs, row_key(docs.columns), settings)
        .filter("NOT kept")
        .select("id"),
    )
