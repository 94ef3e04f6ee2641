"""Individual steps of an issue load: validating, parsing, filtering and reshaping landed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, inline, transform

from quayside.functions import json_text, names
from quayside.functions.json_values import (
    boolean_at,
    child_count,
    elements_at,
    integer_at,
    kind,
    number_at,
    string_at,
    text_if_string,
    timestamp_at,
)
from quayside.functions.json_walk import find_strings_starting_with
from quayside.functions.times import TRACKER_OFFSET, to_utc_text
from quayside.operators import dictionaries, members
from quayside.operators.columns import with_columns_computed_once
from quayside.operators.keyed import with_name_collision_count
from quayside.operators.pages import audit_scans, find_missing_ranges
from quayside.operators.records import (
    parse_json_payloads,
    get_latest_versions,
    deduplicate_fetches,
    build_version_history,
)
from quayside.operators.schemas import get_variant_field
from quayside.plans.landing import land_scans, load_json_records, quarantine_records
from quayside.queries.site import (
    EXCLUDED_TYPES,
    get_top_projects,
    create_temp_dataset,
    read_feed,
    read_fetches,
    read_pages,
)
from quayside.sources.folder import read_table

EXCLUDED_COLUMNS = ("Description", "Suivi_temporel", "etat", "summary")
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

_ISSUE_COLUMNS = ["project_key", "jira", "type_name", "updated"]


def paged_issue_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each scan's issues once, handling retries, duplicates and pages past the end of the results.

    Returns one row per scan and key, describing its last occurrence. A `times_seen` greater than one
    indicates that issues shifted between pages during the scan.
    """
    dataset = create_temp_dataset(spark)
    landing_table = dataset.table("scan_issues")
    land_scans(
        read_pages(spark, data_dir), landing_table, dataset.table("unreadable_pages")
    )
    return landing_table.read().select(
        "scan_id",
        "issue_key",
        "times_seen",
        "start_at",
        "position",
        "issue_id",
        "updated_text",
        "n_histories",
    )


def page_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit scans for completeness, reporting skipped issues, duplicates and unfinished pagination.

    Returns one row per scan. A scan is `complete` if it reached an empty page and its distinct key count
    matches `announced`, the total reported by the tracker.
    """
    return audit_scans(read_pages(spark, data_dir))


def page_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges to refetch for each scan because of failed or short pages."""
    return find_missing_ranges(read_pages(spark, data_dir))


def json_infer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed with an inferred schema and read selected fields back as typed columns.

    Returns one row per fetch of a JSON object with an issue key. A field that is missing or has an
    unexpected type is read as null; the table retains the original value.
    """
    dataset = create_temp_dataset(spark)
    table = dataset.table("records")
    load_json_records(
        read_fetches(spark, data_dir), table, dataset.table("other_payloads")
    )
    df = table.read()

    def get_field(*path: str) -> Column:
        return get_variant_field(df.schema, "record", "fields", *path)

    return df.select(
        "fetch_id",
        string_at(get_variant_field(df.schema, "record", "key")).alias("issue_key"),
        timestamp_at(get_field("created")).alias("created"),
        number_at(get_field("customfield_10001")).alias("cost"),
        boolean_at(get_field("customfield_10008")).alias("validated"),
        integer_at(get_field("timetracking", "timeSpentSeconds")).alias(
            "seconds_spent"
        ),
        string_at(get_field("customfield_10004", "child", "value")).alias("sub_sector"),
        transform(
            elements_at(get_field("labels")), lambda label: string_at(label)
        ).alias("labels"),
    )


def issue_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that cannot be loaded and return them with their rejection reasons.

    Returns one row per rejected fetch. The `reason` is the first match among no_payload, not_json,
    no_key, bad_updated, no_type and unlisted_type. Accepted records are written to a separate
    table.
    """
    dataset = create_temp_dataset(spark)
    quarantine_table = dataset.table("quarantine")
    issue_types = read_table(spark, data_dir, "issue_types")
    quarantine_records(
        read_feed(spark, data_dir),
        issue_types,
        dataset.table("accepted"),
        quarantine_table,
    )
    return quarantine_table.read().select(
        "fetch_id", "project_key", "fetched_at", "reason", "n_copies"
    )


def issue_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a history table (SCD Type 2) with every version of each issue and its validity period.

    Returns one row per issue and update time, valid until the next update. Unlike the type tables,
    this table supports point-in-time queries.
    """
    table = create_temp_dataset(spark).table("issue_history")
    table.overwrite(build_version_history(read_feed(spark, data_dir)))
    return table.read()


def field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracker field's column name and the number of fields that share it."""
    return with_name_collision_count(
        dictionaries.map_fields_to_columns(
            read_table(spark, data_dir, "tracker_fields")
        ),
        "column_name",
    )


def type_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each issue type's table name and the number of types in its project that share it."""
    table_mapping = dictionaries.map_types_to_tables(
        read_table(spark, data_dir, "issue_types")
    )
    return with_name_collision_count(table_mapping, "table_name", ["project_key"])


def project_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each issue in the most active project."""
    feed = read_table(spark, data_dir, "issue_feed")
    return get_latest_versions(
        dictionaries.filter_by_projects(feed, get_top_projects(feed))
    ).select(*_ISSUE_COLUMNS)


def type_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues whose current type is Anomalie."""
    issues = get_latest_versions(read_feed(spark, data_dir))
    return dictionaries.filter_by_type(issues, "Anomalie").select(*_ISSUE_COLUMNS)


def exclude_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues whose current type is not excluded."""
    issues = get_latest_versions(read_feed(spark, data_dir))
    return dictionaries.filter_out_types(issues, EXCLUDED_TYPES).select(*_ISSUE_COLUMNS)


def flatten_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record's envelope and describe the resulting top-level fields.

    Returns one row per fetch and field, with its JSON type (`kind`), its `text_value` if it is a string,
    and its `n_children` if it is an array or object.
    """
    flattened_df = members.flatten_envelope(read_fetches(spark, data_dir))
    value = col("value")
    return flattened_df.select(
        "fetch_id", explode("flat").alias("member_name", "value")
    ).select(
        "fetch_id",
        "member_name",
        kind(value).alias("kind"),
        text_if_string(value).alias("text_value"),
        child_count(value).alias("n_children"),
    )


def _read_named_fields(
    spark: SparkSession, data_dir: str, exclude: tuple[str, ...] = ()
) -> DataFrame:
    named_fields = members.resolve_field_columns(
        read_fetches(spark, data_dir),
        read_table(spark, data_dir, "tracker_fields"),
        exclude,
    )
    return named_fields.withColumn("text_value", text_if_string(col("value"))).drop(
        "value"
    )


def rename_and_exclude_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename each record's fields to their display names and drop the excluded ones.

    Returns one row per fetch and column, with its source `field_id`. On a name collision, the last field
    in the payload takes precedence. Exclusions apply after renaming and are case-sensitive.
    """
    return _read_named_fields(spark, data_dir, EXCLUDED_COLUMNS)


def rename_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records for each field-to-column mapping. Fields with colliding names share a column."""
    return (
        _read_named_fields(spark, data_dir)
        .groupBy("column_name", "field_id")
        .agg(count("*").alias("n_records"))
    )


def exclude_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns and text bytes remaining in each record after dropping the excluded fields."""
    by_fetch = _read_named_fields(spark, data_dir, EXCLUDED_COLUMNS).groupBy("fetch_id")
    return by_fetch.agg(
        count("*").alias("n_columns"),
        expr("coalesce(sum(octet_length(text_value)), 0) AS text_bytes"),
    )


def strip_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summaries with accents removed.

    Ligatures and superscripts are also normalized so that text matches regardless of how it was typed.
    `changed` flags the summaries that were modified.
    """
    normalized_df = read_table(spark, data_dir, "stored_issues").withColumn(
        "plain", names.strip_accents(col("intitule"))
    )
    return normalized_df.selectExpr(
        "row_id", "plain", "plain IS DISTINCT FROM intitule AS changed"
    )


def timestamps_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert manually entered first-contact timestamps to UTC, leaving non-timestamp strings unchanged."""
    records = parse_json_payloads(read_feed(spark, data_dir))
    first_contact_df = with_columns_computed_once(
        records, raw_text=string_at(col("record"), "$.fields.customfield_10002")
    )
    deduplicated_df = deduplicate_fetches(
        first_contact_df.select("fetch_id", "raw_text").filter("raw_text IS NOT NULL")
    )
    return deduplicated_df.withColumn(
        "utc_text", to_utc_text(col("raw_text"))
    ).selectExpr(
        "fetch_id", "raw_text", "utc_text != raw_text AS converted", "utc_text"
    )


def _read_object_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_json_payloads(read_fetches(spark, data_dir)).select(
        "fetch_id", "payload"
    )


def nested_timestamps_to_utc(
    spark: SparkSession, data_dir: str, offset: str = TRACKER_OFFSET
) -> DataFrame:
    """Convert local timestamps throughout each record to UTC and list every date-like string in the result.

    Only complete, valid timestamps ending in `offset` are converted. Returns one row per fetch and `path`,
    such as `changelog.histories.0.created`, so unconverted values can also be inspected.
    """
    payload = col("payload")
    converted_df = _read_object_payloads(spark, data_dir).withColumn(
        "payload", json_text.times_to_utc(payload, offset)
    )
    return converted_df.select(
        "fetch_id", inline(find_strings_starting_with(payload, DATE_PATTERN))
    )


def null_empty_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty-object fields with null and count each record's replacements, nulls and remaining empty objects.

    A warehouse has no column type for an empty struct. Only object fields are replaced: empty objects
    in arrays are kept, and the replacement does not cascade to parent objects.
    """
    records = _read_object_payloads(spark, data_dir).withColumn(
        "cleaned", json_text.null_empty_objects(col("payload"))
    )
    outline = col("outline")
    counts_df = with_columns_computed_once(
        records, outline=json_text.outline(col("payload"))
    ).withColumns(
        {
            "n_nulled": json_text.count_occurrences(outline, ":{}"),
            "n_null_before": json_text.count_occurrences(outline, ":null"),
            "n_empty_before": json_text.count_occurrences(outline, "{}"),
        }
    )
    return counts_df.selectExpr(
        "fetch_id",
        "cleaned",
        "n_nulled",
        "n_null_before + n_nulled AS n_null_members",
        "n_empty_before - n_nulled AS n_empty_left",
    )


def stringify_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each record's labels and nested lots (`customfield_10005`) as comma-separated strings.

    Intended for targets without array support. Returns one row per fetch and array-valued field. Nested
    arrays are joined the same way; null, true and false are rendered as None, True and False.
    """
    return members.lists_as_text(
        read_feed(spark, data_dir), ["labels", "customfield_10005"]
    )
