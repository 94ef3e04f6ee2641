"""Deduplicate exports of the issue type tables, whose rows include `project_key`, `type_name` and a unique `row_id`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from quayside.operators.keyed import latest_per_key
from quayside.operators.records import ISSUE_KEY

# Warehouse column name for the update timestamp, for a tracker that labels it "Mise à jour".
UPDATE_COLUMN = "Mise_a_jour"

# Rows with the same key are ordered by update time, with ties broken by export order.
STORED_ORDER = [UPDATE_COLUMN, "row_id"]


def current_rows(
    export_df: DataFrame, *columns: str | Column, keys: Sequence[str] = tuple(ISSUE_KEY)
) -> DataFrame:
    """Return `columns` from the latest row of each issue. Earlier runs may have left duplicate keys."""
    return latest_per_key(
        export_df.filter("jira IS NOT NULL").select(*keys, *STORED_ORDER, *columns),
        keys,
        STORED_ORDER,
    )
