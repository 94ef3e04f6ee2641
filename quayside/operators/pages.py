"""Validate paginated search responses and extract their issues.

A *scan* requests consecutive result pages by offset (`start_at`). A page is *readable* if its
body is JSON with an `issues` array, regardless of HTTP status. A scan ends at the lowest
offset where that array is empty; later pages are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    expr,
    from_json,
    isnull,
    posexplode,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    zip_with,
)

from quayside.functions.json_text import may_contain_member
from quayside.functions.json_values import (
    elements_at,
    integer_at,
    is_object,
    array_length_at,
    string_at,
)
from quayside.operators.columns import with_columns_computed_once
from quayside.operators.keyed import (
    join_lookup,
    join_per_key,
    join_salted,
    latest_per_key,
)
from quayside.operators.parsing import with_json_object
from quayside.operators.records import rejection_reason, with_issue_identity
from quayside.operators.sequence import add_sequence_columns
from quayside.scratch import materialize

_BEFORE_END = "end_at IS NULL OR start_at < end_at"


def with_page_summary(pages_df: DataFrame) -> DataFrame:
    """Add each page's issue `keys` (one per element), their count `n_issues`, and the reported `total`.

    `keys` and `n_issues` are null for unreadable pages. `body` is set to null for all other pages.
    """
    page = col("_page")
    elements = try_variant_get(page, "$.issues", "array<struct<key variant>>")
    keys = transform(elements, lambda element: string_at(element["key"]))
    return (
        with_columns_computed_once(
            with_json_object(pages_df, "body", "_page"),
            keys=keys,
            total=integer_at(page, "$.total"),
        )
        .withColumns(
            {"n_issues": array_size("keys"), "body": when(isnull("keys"), col("body"))}
        )
        .drop("_page")
    )


def unreadable_pages(summary_df: DataFrame) -> DataFrame:
    """Return the unreadable pages in the output of `with_page_summary`, with their original columns."""
    return summary_df.filter("n_issues IS NULL").drop("keys", "total", "n_issues")


def unpack_pages(pages_df: DataFrame) -> DataFrame:
    """Explode pages into validated records (see `records.validate_records`), one per element of `issues`.

    `fetch_id` is the page id and `position` is the array index. An unreadable page produces one
    rejected record with a null position and the page body as its payload.
    """
    # Variants sort object keys, so extract each record's text from the raw body instead.
    elements = zip_with(
        elements_at(col("_page"), "$.issues"),
        from_json("body", "issues array<string>")["issues"],
        lambda record, text: struct(
            record.alias("record"),
            when(is_object(record), text).otherwise(to_json(record)).alias("text"),
        ),
    )
    # Drop the body before exploding the array to avoid copying it to every output row.
    page_columns = [name for name in pages_df.columns if name != "body"]
    exploded_df = (
        with_columns_computed_once(
            with_json_object(pages_df, "body", "_page"), _elements=elements
        )
        .selectExpr(
            *page_columns,
            "_elements",
            "_elements IS NULL AS _unreadable",
            "if(_unreadable, body, NULL) AS _body",
        )
        .selectExpr(
            *page_columns,
            "_unreadable",
            "_body",
            "posexplode_outer(_elements) AS (position, _element)",
        )
        .filter("position IS NOT NULL OR _unreadable")
        .selectExpr(
            *page_columns,
            "page_id AS fetch_id",
            "position",
            "_element.record",
            "nvl(_element.text, _body) AS payload",
        )
    )
    reason = when(isnull("position"), "unreadable_page").otherwise(rejection_reason())
    return with_issue_identity(exploded_df).withColumn("reason", reason)


def _find_scan_ends(summary_df: DataFrame) -> DataFrame:
    return (
        summary_df.filter("n_issues = 0")
        .groupBy("scan_id")
        .agg(F.min("start_at").alias("end_at"))
    )


def pages_before_end(pages_df: DataFrame) -> DataFrame:
    """Return all pages before their scan's end offset, including retried and unreadable pages."""
    end_candidates_df = pages_df.filter(
        may_contain_member(col("body"), "issues", r"\[\s*+\]")
    )
    return (
        join_lookup(
            pages_df, _find_scan_ends(with_page_summary(end_candidates_df)), ["scan_id"]
        )
        .filter(_BEFORE_END)
        .drop("end_at")
    )


def _latest_readable_pages(summary_df: DataFrame, *columns: str) -> DataFrame:
    """Return the most recently fetched readable page for each offset before a scan's end."""
    readable_df = summary_df.filter("n_issues > 0").select(
        "scan_id", "start_at", "page_id", *columns
    )
    before_end_df = join_per_key(
        readable_df, _find_scan_ends(summary_df), ["scan_id"], "left"
    ).filter(_BEFORE_END)
    return latest_per_key(before_end_df, ["scan_id", "start_at"], ["page_id"])


def _flag_skips_and_duplicates(summary_df: DataFrame) -> DataFrame:
    """Return one row per page that must be skipped (`passed_over`) or has duplicate keys (`sightings`).

    `sightings` maps each duplicate's position to the key's count in the scan, or to 0 if the key occurs again later.
    """
    latest_pages_df = materialize(_latest_readable_pages(summary_df, "keys"))
    skipped_df = summary_df.filter("n_issues > 0").join(
        latest_pages_df, "page_id", "left_anti"
    )
    keys_df = latest_pages_df.selectExpr(
        "* EXCEPT (keys)", "posexplode(keys) AS (position, key)"
    ).filter("key IS NOT NULL")
    issues_df = keys_df.selectExpr(
        "(scan_id, key) AS issue", "(start_at, position, page_id) AS at"
    )
    issue_counts_df = issues_df.groupBy("issue").agg(
        count("*").alias("n_rows"), F.max("at").alias("last")
    )
    duplicates_df = (
        join_salted(
            issues_df, materialize(issue_counts_df.filter("n_rows > 1")), "issue", "at"
        )
        .groupBy("at.page_id")
        .agg(
            expr(
                "map_from_entries(collect_list((at.position, if(at = last, n_rows, 0)))) AS sightings"
            )
        )
    )
    return skipped_df.selectExpr("page_id", "true AS passed_over").unionByName(
        duplicates_df, allowMissingColumns=True
    )


def scan_issues(pages_df: DataFrame, summary_df: DataFrame) -> DataFrame:
    """Deduplicate each scan's issues by key, keeping the last occurrence and its count `times_seen`.

    Only the latest readable page at each offset before the scan's end is used. Duplicates are detected
    from the keys in `summary_df`, so no payloads are shuffled if few pages contain duplicates.
    """
    flagged_df = pages_df.join(
        materialize(_flag_skips_and_duplicates(summary_df)), "page_id", "left"
    ).filter("passed_over IS NULL")
    record = col("record")
    return (
        unpack_pages(flagged_df)
        .withColumn(
            "times_seen", expr("coalesce(try_element_at(sightings, position), 1)")
        )
        .filter("jira IS NOT NULL AND times_seen > 0")
        .select(
            "scan_id",
            col("jira").alias("issue_key"),
            "project_key",
            "start_at",
            "position",
            string_at(record, "$.id").alias("issue_id"),
            string_at(record, "$.fields.updated").alias("updated_text"),
            array_length_at(record, "$.changelog.histories").alias("n_histories"),
            "payload",
            "times_seen",
        )
    )


def audit_scans(pages_df: DataFrame) -> DataFrame:
    """Return one row per scan, marked `complete` if it ended and its distinct key count matches the reported total."""
    summary_df = materialize(
        with_page_summary(pages_df).select(
            "page_id", "scan_id", "start_at", "n_issues", "total", "keys"
        )
    )
    response_stats_df = summary_df.groupBy("scan_id").agg(
        expr("count_if(n_issues IS NULL) AS n_unreadable"),
        expr("max(total) FILTER (WHERE n_issues IS NOT NULL) AS announced"),
        expr("count_if(n_issues = 0) > 0 AS ended"),
    )
    received_counts_df = (
        _latest_readable_pages(summary_df, "keys")
        .select("scan_id", posexplode("keys").alias("position", "key"))
        .groupBy("scan_id")
        .agg(
            expr("count_if(position = 0) AS n_pages"),
            count("*").alias("n_received"),
            count_distinct("key").alias("n_keys"),
        )
    )
    count_columns = ["n_pages", "n_received", "n_keys"]
    complete_sql = "ended AND n_keys <=> announced AS complete"
    audit_df = response_stats_df.join(received_counts_df, "scan_id", "left").fillna(
        0, count_columns
    )
    return audit_df.selectExpr(
        "scan_id", "n_unreadable", *count_columns, "announced", "ended", complete_sql
    )


def find_missing_ranges(pages_df: DataFrame) -> DataFrame:
    """Return the offset ranges missing from the latest readable pages: `scan_id`, `start_at` and `n_missing`.

    Refetching these ranges avoids repeating the whole scan. A scan's upper bound is its end offset
    or its largest reported total, whichever is lower. If it has neither, `n_missing` is null for
    its last range.
    """
    summary_df = materialize(
        with_page_summary(pages_df).select(
            "page_id", "scan_id", "start_at", "n_issues", "total"
        )
    )
    upper_bound_sql = "least(min(start_at) FILTER (WHERE n_issues = 0), max(total) FILTER (WHERE n_issues IS NOT NULL)) AS reach"
    scans_df = summary_df.groupBy("scan_id").agg(expr(upper_bound_sql))
    received_offsets_df = (
        join_per_key(
            _latest_readable_pages(summary_df, "n_issues"), scans_df, ["scan_id"]
        )
        .selectExpr(
            "scan_id",
            "reach",
            "explode(sequence(bigint(start_at), start_at - 1L + n_issues)) AS offset",
        )
        .filter("reach IS NULL OR offset < reach")
    )
    # With a sentinel at each end of a scan, every gap appears as consecutive offsets that differ by more than one.
    bounds_df = scans_df.selectExpr(
        "scan_id", "reach", "explode(array_compact(array(-1, reach))) AS offset"
    )
    return (
        add_sequence_columns(
            received_offsets_df.union(bounds_df).distinct(), ["scan_id"], ["offset"]
        )
        .filter("if(next IS NULL, reach IS NULL, next.offset > offset + 1)")
        .selectExpr(
            "scan_id", "offset + 1 AS start_at", "next.offset - offset - 1 AS n_missing"
        )
    )
