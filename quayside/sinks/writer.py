"""Table writer: save modes, schema drift detection, even repartitioning, staging and write confirmation."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from quayside.functions.comparison import row_hash
from quayside.functions.sizes import CHUNK_BYTES, chunk_count
from quayside.operators.schemas import diff_column_names
from quayside.scratch import staged
from quayside.session import limit_split_size
from quayside.sinks.confirm import (
    ConfirmationPolicy,
    ObservedDataFrame,
    WriteCheck,
    overwrite_and_confirm_modified,
    overwrite_and_confirm,
)
from quayside.sinks.connector import ConnectorTable
from quayside.sinks.parquet import ParquetTable
from quayside.sinks.target import Target
from quayside.storage import is_file_scan

log = logging.getLogger(__name__)

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")

_CHUNK_COLUMN = "quayside_piece"
# The fractional parts of this constant's multiples form a low-discrepancy sequence, evenly spread over [0, 1).
_GOLDEN_RATIO = 0.6180339887498949

# Limit the input split size: a shuffle into many partitions buffers each task's entire input uncompressed.
_SPLIT_BYTES = 32 << 20


class TargetExistsError(RuntimeError):
    """Raised when writing to an existing target in error mode."""


@dataclass(frozen=True)
class WriteSettings:
    """Configuration for table writes.

    `staging` is a directory where the data is fully staged before the target is modified.
    A table of known size is split into chunks of `piece_bytes`; None disables repartitioning. Parquet
    targets get one file per chunk, written by up to `max_tasks` tasks. Other sinks get one task per chunk.
    `confirmation` is the policy for verifying overwrites; None skips verification.
    """

    mode: str = "overwrite"
    staging: str | None = None
    piece_bytes: int | None = CHUNK_BYTES
    max_tasks: int = 20_000
    confirmation: ConfirmationPolicy | None = ConfirmationPolicy()

    def __post_init__(self):
        if self.mode not in SAVE_MODES:
            raise ValueError(
                f"Unknown save mode {self.mode!r}; use one of {', '.join(SAVE_MODES)}"
            )


@dataclass(frozen=True)
class WriteResult:
    """Write outcome. `action` is created, recreated (column names changed), overwritten, appended, ignored or sent."""

    action: str
    n_rows: int = 0
    added: list[str] = field(default_factory=list)
    removed: list[str] = field(default_factory=list)
    check: WriteCheck | None = None


def repartition_into_chunks(rows: DataFrame, n_chunks: int, n_tasks: int) -> DataFrame:
    """Assign each row a chunk ID and repartition by it into `n_tasks` partitions.

    Each task assigns rows round-robin from a different starting chunk, so neither key skew nor uneven
    input partitions skew the chunks. The assignment must be deterministic across task retries. File scans
    already have a stable row order; other inputs, such as database reads or shuffles, are sorted first.
    """
    start_chunk = f"bigint(spark_partition_id() * {_GOLDEN_RATIO}D % 1 * {n_chunks})"
    chunk_id = expr(
        f"({start_chunk} + monotonically_increasing_id() % {2**33}) % {n_chunks}"
    )
    ordered_df = (
        rows if is_file_scan(rows) else rows.sortWithinPartitions(row_hash(rows.schema))
    )
    return ordered_df.withColumn(_CHUNK_COLUMN, chunk_id).repartitionById(
        n_tasks, expr(f"int({_CHUNK_COLUMN} % {n_tasks})")
    )


@contextmanager
def _prepare_write(
    rows: DataFrame, settings: WriteSettings, size_bytes: int | None, cuts_files: bool
) -> Iterator[tuple[DataFrame, dict]]:
    """Stage and repartition `rows` as configured, and yield the result with its write options.

    `cuts_files` indicates that the sink can split a task's output into multiple files. Row metrics are
    observed after this step, so each row is counted once even if map tasks are retried.
    """
    with (
        staged(rows, settings.staging) if settings.staging else nullcontext(rows)
    ) as source_df:
        n_chunks = settings.piece_bytes and chunk_count(
            size_bytes, settings.piece_bytes
        )
        if not n_chunks:
            yield source_df, {}
            return
        with limit_split_size(rows.sparkSession, _SPLIT_BYTES):
            if cuts_files:
                yield repartition_into_chunks(
                    source_df, n_chunks, min(n_chunks, settings.max_tasks)
                ), {"file_per": _CHUNK_COLUMN}
            else:
                yield repartition_into_chunks(source_df, n_chunks, n_chunks).drop(
                    _CHUNK_COLUMN
                ), {}


def _write_and_count(write_fn: Callable[[DataFrame], None], rows: DataFrame) -> int:
    observed = ObservedDataFrame(rows, count("*").alias("n_rows"))
    write_fn(observed.rows)
    return observed.reading().get("n_rows", 0)


def _write_and_confirm(
    rows: DataFrame, target: Target, settings: WriteSettings, size_bytes: int | None
) -> tuple[int, WriteCheck | None]:
    """Write `rows` and return the row count and the confirmation result, if any."""
    with _prepare_write(
        rows, settings, size_bytes, cuts_files=isinstance(target, ParquetTable)
    ) as (prepared_df, options):
        if settings.mode == "overwrite" and settings.confirmation:
            check = overwrite_and_confirm(
                prepared_df, rows.schema, target, settings.confirmation, **options
            )
            return check.n_sent, check
        write_fn = target.append if settings.mode == "append" else target.overwrite
        return _write_and_count(partial(write_fn, **options), prepared_df), None


def _write_via_connector(
    rows: DataFrame,
    target: ConnectorTable,
    settings: WriteSettings,
    size_bytes: int | None,
) -> WriteResult:
    with _prepare_write(rows, settings, size_bytes, cuts_files=False) as (
        prepared_df,
        _,
    ):
        if settings.mode == "overwrite" and settings.confirmation:
            check = overwrite_and_confirm_modified(
                prepared_df, target, settings.confirmation
            )
            return WriteResult("sent", check.n_sent, check=check)
        return WriteResult(
            "sent",
            _write_and_count(partial(target.save, mode=settings.mode), prepared_df),
        )


def write_table(
    rows: DataFrame,
    target: Target | ConnectorTable,
    settings: WriteSettings = WriteSettings(),
    size_bytes: int | None = None,
) -> WriteResult:
    """Write `rows` to `target`, creating it if needed. `size_bytes` is the size of the source data.

    Raises `TargetExistsError` if the target exists in error mode, and `UnconfirmedWriteError` if an
    overwrite cannot be confirmed.
    """
    if isinstance(target, ConnectorTable):
        return _write_via_connector(rows, target, settings, size_bytes)
    target_existed = target.exists()
    if target_existed and settings.mode == "ignore":
        return WriteResult("ignored")
    if target_existed and settings.mode.startswith("error"):
        raise TargetExistsError(f"{target.name} already exists")
    added, removed = (
        diff_column_names(target.read().columns, rows.columns)
        if target_existed
        else ([], [])
    )
    if added or removed:
        log.info(
            "Columns of %s drifted: added %s, removed %s", target.name, added, removed
        )

    n_rows, check = _write_and_confirm(rows, target, settings, size_bytes)
    if not target_existed:
        action = "created"
    elif settings.mode == "append":
        action = "appended"
    else:
        action = "recreated" if added or removed else "overwritten"
    log.info("%s %s: %d rows written", target.name, action, n_rows)
    return WriteResult(action, n_rows, added, removed, check)
