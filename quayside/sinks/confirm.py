"""Verify that an overwrite took effect.

A connector can swallow a write error, so the job succeeds while the table stays stale. The source
keeps changing during a copy, so it cannot be recounted. Instead, rows are fingerprinted as they are
written, and the target must have a later modified time and a matching fingerprint. If the sink
supports it, fingerprints are compared before the existing data is replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from time import sleep

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from quayside.functions.comparison import fingerprint
from quayside.operators.schemas import conform_to_schema, diff_column_names
from quayside.sinks.connector import ConnectorTable
from quayside.sinks.target import Target


@dataclass(frozen=True)
class ConfirmationPolicy:
    """Maximum attempts and interval in seconds for polling an eventually consistent target."""

    looks: int = 3
    seconds_apart: float = 5.0


@dataclass(frozen=True)
class WriteCheck:
    """The result of the last of `n_looks` attempts to verify a write.

    Timestamps are None if the target is missing or reports none. `n_found` and `same_rows` are None if it is write-only.
    """

    n_sent: int
    n_found: int | None
    is_fresh: bool
    same_rows: bool | None
    modified_before: datetime | None = None
    modified_after: datetime | None = None
    n_looks: int = 1

    @property
    def verified(self) -> bool:
        return self.is_fresh and self.same_rows is not False


class UnconfirmedWriteError(RuntimeError):
    def __init__(self, target: str, check: WriteCheck):
        reason = (
            "holds other rows than were sent" if check.is_fresh else "was not modified"
        )
        found_suffix = "" if check.n_found is None else f", {check.n_found} found"
        super().__init__(f"{target} {reason}: {check.n_sent} rows sent{found_suffix}")
        self.check = check


class ObservedDataFrame:
    """Computes named `aggregates` over `df` as it is written, so the source is only read once."""

    def __init__(self, df: DataFrame, *aggregates: Column):
        self._observation = Observation()
        self.rows = df.observe(self._observation, *aggregates)

    def reading(self) -> dict:
        """Return the observed metrics after `self.rows` is written, or an empty dict if the sink never ran a job."""
        # Observation.get blocks until the first action. Run one that reads no data so it cannot hang.
        self.rows.limit(0).collect()
        try:
            return self._observation.get
        except Py4JJavaError:
            return {}


def _is_later(after: datetime | None, before: datetime | None) -> bool:
    return after is not None and (before is None or after > before)


def _poll_until_verified(
    name: str, run_check: Callable[[], WriteCheck], confirmation: ConfirmationPolicy
) -> WriteCheck:
    check = run_check()
    while not check.verified and check.n_looks < confirmation.looks:
        sleep(confirmation.seconds_apart)
        check = replace(run_check(), n_looks=check.n_looks + 1)
    if not check.verified:
        raise UnconfirmedWriteError(name, check)
    return check


def _compare_written_rows(
    written_df: DataFrame, schema: StructType, expected: dict
) -> WriteCheck:
    # A warehouse may return wider types than were written.
    actual = (
        conform_to_schema(written_df, schema).agg(*fingerprint(schema)).first().asDict()
    )
    same_rows = actual == expected and not any(
        diff_column_names(written_df.columns, schema.names)
    )
    return WriteCheck(
        expected.get("n_rows", 0), actual["n_rows"], is_fresh=True, same_rows=same_rows
    )


def overwrite_and_confirm(
    df: DataFrame,
    schema: StructType,
    target: Target,
    confirmation: ConfirmationPolicy,
    **options: str,
) -> WriteCheck:
    """Overwrite `target` with `df` and verify the columns in `schema`. Raise `UnconfirmedWriteError` if unverified."""
    before = target.modified()
    observed = ObservedDataFrame(df, *fingerprint(schema))
    staging_checks = []

    def validate_staged(staged_df: DataFrame) -> None:
        staging_checks.append(
            _compare_written_rows(staged_df, schema, observed.reading())
        )
        if not staging_checks[0].verified:
            raise UnconfirmedWriteError(
                f"The draft of {target.name}", staging_checks[0]
            )

    def check_target() -> WriteCheck:
        if not target.exists():
            return WriteCheck(
                observed.reading().get("n_rows", 0), 0, False, False, before
            )
        check = (
            staging_checks[0]
            if staging_checks
            else _compare_written_rows(target.read(), schema, observed.reading())
        )
        after = target.modified()
        # If the warehouse reports no modified times, rely on the row comparison alone.
        is_fresh = _is_later(after, before) or (before, after) == (None, None)
        return replace(
            check, is_fresh=is_fresh, modified_before=before, modified_after=after
        )

    target.overwrite(observed.rows, accept=validate_staged, **options)
    return _poll_until_verified(target.name, check_target, confirmation)


def overwrite_and_confirm_modified(
    df: DataFrame, target: ConnectorTable, confirmation: ConfirmationPolicy
) -> WriteCheck:
    """Overwrite a write-only table. Raise `UnconfirmedWriteError` unless its modified time advances."""
    before = target.modified()
    observed = ObservedDataFrame(df, count("*").alias("n_rows"))
    target.save(observed.rows, "overwrite")
    n_sent = observed.reading().get("n_rows", 0)

    def check_target() -> WriteCheck:
        after = target.modified()
        return WriteCheck(n_sent, None, _is_later(after, before), None, before, after)

    return _poll_until_verified(target.name, check_target, confirmation)
