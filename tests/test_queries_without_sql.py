"""Tests for queries without reference SQL, using brute-force results, error tolerances or held-out accuracy."""

from __future__ import annotations

import json
import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pyarrow.types as arrow_types

from quayside.queries import (
    copy_log,
    issue_analytics,
    issue_checks,
    issue_loads,
    issue_records,
    replication,
    table_checks,
)
from quayside.queries.shared_sql import LATEST_VERSIONS_CTE, VERSIONS_CTE
from quayside.queries.streams_sql import STREAM_ISSUE_UPSERT_SQL
from tests import brute_force
from tests.brute_force import read_feed_objects, member, walk_json
from tests.support import (
    assert_rows,
    make_lookup_tables,
    make_feed,
    record,
    run_sql,
    read_table_rows,
)


def read_table_schema(data_dir, table):
    return pq.read_schema(f"{data_dir}/{table}.parquet")


def test_replicate_schema_reports_every_listed_table(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "source_tables"):
        name = row["table_name"]
        if (row["source_name"], row["table_schema"]) != (
            "civic",
            "registry",
        ) or name == "audit_trail":
            continue
        if name in ("permits", "fee_entries", "offices"):
            schema = read_table_schema(data_dir, name)
            n_floats = sum(map(arrow_types.is_decimal, schema.types))
            expected.append(
                (
                    name,
                    "ok",
                    len(read_table_rows(data_dir, name)),
                    ",".join(schema.names),
                    n_floats,
                    None,
                )
            )
        else:
            expected.append((name, "failed", None, None, None, True))
    report_df = replication.replicate_schema(spark, data_dir)
    assert_rows(
        report_df.withColumn("error_text", report_df.error_text != ""), expected
    )


def test_size_based_repartition_is_balanced_and_preserves_row_count(spark, data_dir):
    feed = read_table_rows(data_dir, "issue_feed")
    size = sum(len((row["payload"] or "").encode()) for row in feed)
    partition_bytes = size // 5 + 1
    partitions = sorted(
        replication.size_based_repartition(spark, data_dir, partition_bytes).collect()
    )
    assert [partition[:2] for partition in partitions] == [
        (i, size) for i in range(math.ceil(size / partition_bytes))
    ]
    assert sum(partition.n_rows for partition in partitions) == len(feed)
    assert all(
        abs(partition.n_rows - len(feed) / len(partitions)) <= 2
        for partition in partitions
    )


def test_range_scan_reads_each_row_once_in_ordered_partitions(spark, data_dir):
    scanned_df = replication.source_range_scan(spark, data_dir)
    expected = run_sql(
        data_dir, "SELECT * EXCLUDE (voucher), hex(voucher) FROM fee_entries"
    ).fetchall()
    assert_rows(scanned_df.drop("piece"), expected)
    assignments = (
        scanned_df.select("permit_id", "piece")
        .distinct()
        .orderBy("permit_id")
        .collect()
    )
    assert len(assignments) == len({row.permit_id for row in assignments})
    assert all(0 <= low.piece <= high.piece <= 7 for low, high in pairwise(assignments))
    assert len(assignments) < 16 or len({row.piece for row in assignments}) > 1


def test_scan_bounds_are_balanced_and_exact(spark, data_dir):
    keys = [row["permit_id"] for row in read_table_rows(data_dir, "permits")]
    ranges = sorted(table_checks.balanced_scan_bounds(spark, data_dir).collect())
    assert [key_range.range_no for key_range in ranges] == list(
        range(min(16, len(keys)))
    )
    assert all(low.high_id < high.low_id for low, high in pairwise(ranges))
    assert sum(key_range.n_rows for key_range in ranges) == len(keys)
    for key_range in ranges:
        assert key_range.n_rows == sum(
            key_range.low_id <= key <= key_range.high_id for key in keys
        )
        assert abs(key_range.n_rows - len(keys) / 16) <= len(keys) / 100 + 2


def test_column_profile_is_within_five_percent(spark, data_dir):
    profile = {
        row[:2]: row
        for row in table_checks.approx_column_profile(spark, data_dir).collect()
    }
    for table in ("permits", "fee_entries"):
        rows = read_table_rows(data_dir, table)
        for name in set(read_table_schema(data_dir, table).names) - {
            "seal",
            "instalments",
            "attrs",
            "voucher",
        }:
            values = [row[name] for row in rows]
            actual = profile.pop((table, name))
            n_distinct = len(set(values) - {None})
            assert (actual.n_rows, actual.n_nulls) == (len(rows), values.count(None))
            assert abs(actual.approx_distinct - n_distinct) <= n_distinct * 0.05
    assert not profile


def nearest_float(value: Decimal) -> Fraction:
    approx = np.float32(float(value))
    candidates = (
        approx,
        np.nextafter(approx, np.float32("inf")),
        np.nextafter(approx, np.float32("-inf")),
    )
    nearest = min(
        candidates,
        key=lambda x: (
            abs(Fraction(float(x)) - Fraction(value)),
            x.view(np.uint32) % 2,
        ),
    )
    return Fraction(float(nearest))


def test_precision_audit_matches_exact_arithmetic(spark, data_dir):
    expected = []
    for table in ("permits", "fee_entries", "offices"):
        for field in filter(
            lambda field: arrow_types.is_decimal(field.type),
            read_table_schema(data_dir, table),
        ):
            values = [
                row[field.name].copy_abs()
                for row in read_table_rows(data_dir, table)
                if row[field.name] is not None
            ]
            pairs, factor = [
                (Fraction(value), nearest_float(value)) for value in values
            ], 10**field.type.scale
            n_altered = sum(
                math.floor(approx * factor + Fraction(1, 2)) != exact * factor
                for exact, approx in pairs
            )
            max_error = max(
                (float(abs(approx - exact)) for exact, approx in pairs), default=None
            )
            expected.append((table, field.name, len(values), n_altered, max_error))
    assert_rows(table_checks.decimal_precision_audit(spark, data_dir), expected)


def test_field_catalog_sanitizes_every_name(spark, sample_dir):
    names = {
        row["id"]: brute_force.sanitize_name(row["name"])
        for row in read_table_rows(sample_dir, "tracker_fields")
    }
    name_counts = Counter(map(str.lower, names.values()))
    expected = [
        (field_id, name, name_counts[name.lower()]) for field_id, name in names.items()
    ]
    assert_rows(issue_records.field_catalog(spark, sample_dir), expected)


def test_field_catalog_counts_name_collisions_after_sanitization(spark, tmp_path):
    names = {"a": "Réf. 1", "b": "REF/ 1", "c": "", "d": "€", "e": "2e ﬁche"}
    pq.write_table(
        pa.table({"id": list(names), "name": list(names.values())}),
        tmp_path / "tracker_fields.parquet",
    )
    expected = [
        ("a", "Ref__1", 2),
        ("b", "REF__1", 2),
        ("c", "_", 2),
        ("d", "_", 2),
        ("e", "_2e_fiche", 1),
    ]
    assert_rows(issue_records.field_catalog(spark, str(tmp_path)), expected)


def test_accents_are_stripped_from_summaries(spark, data_dir):
    summaries = {
        row["row_id"]: row["intitule"]
        for row in read_table_rows(data_dir, "stored_issues")
    }
    stripped = {
        row_id: text and brute_force.plain(text) for row_id, text in summaries.items()
    }
    expected = [
        (row_id, text, text != summaries[row_id]) for row_id, text in stripped.items()
    ]
    assert_rows(issue_records.strip_accents(spark, data_dir), expected)


def test_nested_timestamps_are_converted_to_utc(spark, data_dir):
    expected = [
        (row["fetch_id"], ".".join(map(str, path)), value)
        for row, document in read_feed_objects(data_dir)
        for path, value in walk_json(brute_force.with_utc_times(document))
        if isinstance(value, str) and re.match(r"\d{4}-\d\d-\d\d", value, re.ASCII)
    ]
    assert_rows(issue_records.nested_timestamps_to_utc(spark, data_dir), expected)


def test_empty_object_fields_become_null(spark, data_dir):
    rows = issue_records.null_empty_structs(spark, data_dir).collect()
    actual = {
        fetch_id: (json.loads(cleaned), *counts) for fetch_id, cleaned, *counts in rows
    }
    expected = {}
    for row, document in read_feed_objects(data_dir):
        cleaned = brute_force.with_null_members(document)
        n_before, n_after = (
            sum(value == {} for _, value in walk_json(doc))
            for doc in (document, cleaned)
        )
        n_null = sum(
            value is None and isinstance(path[-1], str)
            for path, value in walk_json(cleaned)
        )
        expected[row["fetch_id"]] = cleaned, n_before - n_after, n_null, n_after
    assert actual == expected


def test_stringify_lists_flattens_arrays_to_strings(spark, data_dir):
    def iter_leaf_strings(value):
        for path, leaf in walk_json(value):
            if all(isinstance(segment, int) for segment in path) and not (
                isinstance(leaf, list) and leaf
            ):
                text = (
                    json.dumps(leaf, separators=(",", ":"))
                    if isinstance(leaf, dict)
                    else f"{leaf}"
                )
                yield "" if leaf == [] else text

    expected = [
        (
            row["fetch_id"],
            name,
            ", ".join(iter_leaf_strings(member(document, "fields", name))),
        )
        for row, document in read_feed_objects(data_dir)
        for name in ("labels", "customfield_10005")
        if isinstance(member(document, "fields", name), list)
    ]
    assert_rows(issue_records.stringify_lists(spark, data_dir), expected)


def test_schema_inference_assigns_type_to_every_json_path(spark, data_dir):
    dtype_map = {
        "dict": "struct",
        "list": "array",
        "bool": "boolean",
        "int": "bigint",
        "float": "double",
        "str": "string",
    }
    dtypes_by_path = defaultdict(list)
    for _, document in read_feed_objects(data_dir):
        if isinstance(
            type_name := member(document, "fields", "issuetype", "name"), str
        ):
            for path, value in walk_json(document["fields"]):
                if path and value is not None and value != {}:
                    json_path = "".join(
                        "[]" if isinstance(segment, int) else f".{segment}"
                        for segment in path
                    )[1:]
                    dtype = (
                        "timestamp"
                        if brute_force.is_local_time(value)
                        else dtype_map[type(value).__name__]
                    )
                    dtypes_by_path[type_name, json_path].append(dtype)
    expected = []
    for key, dtypes in dtypes_by_path.items():
        distinct = sorted(set(dtypes))
        column_type = (
            dtypes[0]
            if len(distinct) == 1
            else "double" if distinct == ["bigint", "double"] else "string"
        )
        expected.append((*key, len(dtypes), ",".join(distinct), column_type))
    assert_rows(issue_checks.issue_schema_inference(spark, data_dir), expected)


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    statement = f"""
        WITH {VERSIONS_CTE} SELECT project_key, list(lag ORDER BY lag)
        FROM (SELECT project_key, (epoch_us(min(fetched_at)) - epoch_us(updated)) / 1e6 AS lag
              FROM versions GROUP BY project_key, jira, updated)
        GROUP BY project_key
    """
    expected = dict(run_sql(data_dir, statement).fetchall())
    for actual in issue_checks.sync_lag_percentiles(spark, data_dir).collect():
        lags = expected.pop(actual.project_key)
        assert (actual.n_updates, actual.max_lag) == (len(lags), lags[-1])
        for quantile, estimate in (
            (0.5, actual.p50),
            (0.9, actual.p90),
            (0.99, actual.p99),
        ):
            min_rank = max(1, math.floor((quantile - 0.005) * len(lags)))
            max_rank = min(len(lags), math.ceil((quantile + 0.005) * len(lags) + 1))
            assert lags[min_rank - 1] <= estimate <= lags[max_rank - 1]
    assert not expected


def test_per_type_schema_load_preserves_issue_counts(spark, data_dir):
    key_stats_df = issue_loads.per_type_schema_load(spark, data_dir).filter(
        "column_name = 'jira'"
    )
    expected = run_sql(
        data_dir,
        f"SELECT project_key, count(*) FROM ({STREAM_ISSUE_UPSERT_SQL}) GROUP BY ALL",
    )
    assert_rows(
        key_stats_df.groupBy("project_key").sum("n_values"), expected.fetchall()
    )


def test_column_types_are_inferred_per_table(spark, tmp_path):
    sizes = [("Bug", 1), ("Bug", None), ("Task", "big"), ("Epic", 1), ("Epic", [2])]
    feed_df = make_feed(
        spark,
        *(
            record(f"T-{n}", type_name, size=size)
            for n, (type_name, size) in enumerate(sizes)
        ),
        None,
    )
    for name, df in zip(
        ("issue_feed", "tracker_fields", "issue_types"),
        (feed_df, *make_lookup_tables(spark)),
    ):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    size_stats_df = issue_loads.per_type_schema_load(spark, str(tmp_path)).filter(
        "column_name = 'size'"
    )
    expected = [
        ("Bug", "bigint", 2, 1),
        ("Task", "string", 1, 1),
        ("Epic", "variant", 2, 2),
    ]
    assert_rows(size_stats_df.drop("project_key", "column_name"), expected)


def test_upload_time_model_outperforms_median_baseline(spark, data_dir):
    log = {row["attempt_id"]: row for row in read_table_rows(data_dir, "copy_log")}
    test_ids = {
        key for key, row in log.items() if row["started_at"] >= datetime(2024, 5, 15)
    }
    seconds = {
        key: row["upload_seconds"]
        for key, row in log.items()
        if 0 < (row["upload_seconds"] or 0) < math.inf
    }
    predictions = copy_log.copy_time_model(spark, data_dir).collect()
    assert sorted(row.attempt_id for row in predictions) == sorted(test_ids)
    assert all(0 < row.predicted_seconds < math.inf for row in predictions)
    if len(train_ids := seconds.keys() - test_ids) >= 500:
        median = statistics.median(seconds[key] for key in train_ids)
        held_out = [
            (pred, seconds[attempt_id])
            for attempt_id, _, pred in predictions
            if attempt_id in seconds
        ]
        error = sum(abs(math.log(pred / actual)) for pred, actual in held_out)
        assert error <= 0.3 * sum(
            abs(math.log(median / actual)) for _, actual in held_out
        )


def test_type_suggestions_outperform_majority_class_baseline(spark, data_dir):
    suggestions_df = issue_analytics.issue_type_suggestion(spark, data_dir)
    new_issues_sql = f"""
        WITH {LATEST_VERSIONS_CTE} SELECT project_key, jira, type_name FROM newest ANTI JOIN stored_issues USING (project_key, jira)
    """
    assert_rows(
        suggestions_df.drop("suggested_type"),
        run_sql(data_dir, new_issues_sql).fetchall(),
    )
    type_counts = Counter(
        row["type_name"] for row in read_table_rows(data_dir, "stored_issues")
    )
    rows = suggestions_df.collect()
    assert all(row.suggested_type in type_counts for row in rows)
    if type_counts.total() >= 500:
        held_out = [row for row in rows if row.actual_type in type_counts]
        accuracy = statistics.mean(
            row.suggested_type == row.actual_type for row in held_out
        )
        assert (
            accuracy
            >= statistics.mean(
                row.actual_type == type_counts.most_common(1)[0][0] for row in held_out
            )
            + 0.1
        )
