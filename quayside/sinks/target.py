"""Interfaces for the tables and datasets that jobs write to."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame

from quayside.operators.schemas import union_by_name

# Validates staged data before it replaces a table's contents. Raises to abort the overwrite.
WriteValidator = Callable[[DataFrame], None]

# Returns the last modified time for a table name or ID, or None if the table does not exist.
ModifiedTimeLookup = Callable[[str], datetime | None]


class Target(ABC):
    """A target table in a warehouse."""

    name: str

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def modified(self) -> datetime | None:
        """Return the last modified time, or None if the table is missing or the warehouse does not report it."""

    @abstractmethod
    def read(self) -> DataFrame: ...

    @abstractmethod
    def overwrite(self, df: DataFrame, accept: WriteValidator | None = None) -> None:
        """Replace the data and schema, creating the table if needed. A failure leaves the existing data intact.

        `df` may read from the table itself. Sinks that cannot expose staged data before committing
        it do not call `accept`.
        """

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Append rows by column name, creating the table if needed. Columns missing on either side are null."""

    def merge(self, delete: DataFrame, insert: DataFrame | None = None) -> None:
        """Delete rows whose key is in `delete` and add the rows of `insert` in one write. Null keys never match."""
        stored_df = self.read()
        retained_df = stored_df.join(delete, delete.columns, "left_anti").select(
            stored_df["*"]
        )
        self.overwrite(
            retained_df if insert is None else union_by_name([retained_df, insert])
        )


class Dataset(Protocol):
    """A namespace of tables."""

    def create(self) -> None:
        """Create the namespace if it is missing."""

    def table(self, name: str) -> Target: ...
