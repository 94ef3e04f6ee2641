"""Jobs that land raw tracker data in dedicated tables for scans, typed records and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, from_json, isnotnull, when
from pyspark.sql.types import TimestampType

from quayside.functions.json_text import null_empty_objects
from quayside.functions.json_values import string_at
from quayside.functions.times import tracker_time_pattern
from quayside.operators.dictionaries import with_routed_flag
from quayside.operators.inference import infer_schemas, roomy, to_storable_type
from quayside.operators.keyed import deduplicate_by_key
from quayside.operators.pages import with_page_summary, scan_issues, unreadable_pages
from quayside.operators.parsing import with_json_object
from quayside.operators.records import validate_records
from quayside.scratch import staged
from quayside.session import session_settings
from quayside.sinks.target import Target


def land_scans(
    pages: DataFrame, issues_target: Target, quarantine_target: Target
) -> None:
    """Write each scan's complete issues, deduplicated by key, and quarantine unreadable pages."""
    with staged(with_page_summary(pages)) as page_summaries:
        quarantine_target.overwrite(unreadable_pages(page_summaries))
        issues_target.overwrite(scan_issues(pages, page_summaries))


def load_json_records(
    raw_df: DataFrame, records_target: Target, quarantine_target: Target
) -> None:
    """Parse each JSON object with a string `key` into the `record` struct, and quarantine other payloads.

    The schema is inferred from all records. Fields containing only tracker timestamps become
    timestamp columns, and mixed-type fields become variants so no value is lost. A field with both
    integer and fractional values counts as mixed.
    """
    is_loadable = isnotnull(string_at(col("record"), "$.key"))
    payload = when(col("loadable"), null_empty_objects(col("payload"))).otherwise(
        col("payload")
    )
    validated_df = with_json_object(raw_df, "payload", "record").withColumn(
        "loadable", is_loadable
    )
    with staged(
        validated_df.withColumn("payload", payload).drop("record")
    ) as staged_df:
        quarantine_target.overwrite(
            staged_df.filter("NOT loadable").select(*raw_df.columns)
        )
        valid_df = staged_df.filter("loadable").select(*raw_df.columns)
        schema = infer_schemas(
            valid_df,
            "payload",
            (),
            tracker_time_pattern(),
            TimestampType(),
            keep_integers=True,
        )[()]
        parsed_df = valid_df.withColumn(
            "record", from_json("payload", roomy(to_storable_type(schema)))
        ).drop("payload")
        # Disable variant shredding, which would store integer and fractional values as the same type.
        with session_settings(
            parsed_df.sparkSession, {"spark.sql.variant.inferShreddingSchema": "false"}
        ):
            records_target.overwrite(parsed_df)


def quarantine_records(
    feed: DataFrame,
    types: DataFrame,
    accepted_target: Target,
    quarantine_target: Target,
) -> None:
    """Split the feed into loadable records and quarantined records with a rejection `reason`."""
    reason = expr("""
        CASE WHEN reason IS NOT NULL THEN reason
             WHEN type_name IS NULL THEN 'no_type'
             WHEN NOT routed THEN 'unlisted_type' END
    """)
    rejected_df = (
        with_routed_flag(validate_records(feed), types)
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
    )
    quarantine_target.overwrite(
        rejected_df.groupBy(*feed.columns, "reason").agg(count("*").alias("n_copies"))
    )
    accepted_target.overwrite(
        deduplicate_by_key(feed, "fetch_id").join(
            quarantine_target.read().select("fetch_id"), "fetch_id", "left_anti"
        )
    )
