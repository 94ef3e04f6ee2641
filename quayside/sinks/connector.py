"""Tables written by table ID through a warehouse connector, without a Spark catalog."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from quayside.sinks.target import ModifiedTimeLookup

# Writer options for direct and bucket-staged loads through the managed warehouse's Spark connector.
DIRECT_WRITE_OPTIONS = {
    "writeMethod": "direct",
    "allowFieldAddition": "true",
    "allowFieldRelaxation": "true",
}
TEMPORARY_BUCKET_OPTION = "temporaryGcsBucket"


def build_connector_options(temporary_bucket: str | None = None) -> dict[str, str]:
    """Return options to load via `temporary_bucket` if set, or directly with field addition and relaxation allowed."""
    return (
        {TEMPORARY_BUCKET_OPTION: temporary_bucket}
        if temporary_bucket
        else dict(DIRECT_WRITE_OPTIONS)
    )


@dataclass(frozen=True)
class ConnectorDataset:
    """Tables identified as `<dataset>.<name>`, written in the Spark format `table_format` with `options`.

    The tables are write-only. The connector handles save modes and schema drift, and overwrites are
    verified using the timestamp that `modified_at` returns for the table ID.
    """

    dataset: str
    table_format: str
    modified_at: ModifiedTimeLookup
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self) -> None:
        """Do nothing. A writer cannot create a dataset, so it must already exist."""

    def table(self, name: str) -> ConnectorTable:
        return ConnectorTable(self, f"{self.dataset}.{name}")


@dataclass(frozen=True)
class ConnectorTable:
    dataset: ConnectorDataset
    name: str

    def modified(self) -> datetime | None:
        return self.dataset.modified_at(self.name)

    def save(self, df: DataFrame, mode: str) -> None:
        df.write.save(
            self.name,
            format=self.dataset.table_format,
            mode=mode,
            **self.dataset.options,
        )
