"""Intermediate tables in the cluster's shared checkpoint directory.

Unlike a cached DataFrame, a written table survives executor loss. It also gives downstream steps
column pruning and accurate size statistics, so Spark broadcasts it only when it really is small.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from quayside.storage import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_dirs: ContextVar[list[ScratchDir]] = ContextVar("made_in_block")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
    return sc.getCheckpointDir()


class ScratchDir(TemporaryFolder):
    """A temporary directory under `parent` (default: the shared directory), removed when its `with` block exits."""

    def __init__(self, spark: SparkSession, label: str, parent: str | None = None):
        super().__init__(spark, parent or get_shared_dir(spark), label)
        self._spark = spark
        _scoped_scratch_dirs.get([]).append(self)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def hold(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write `rows` to this directory as Parquet and return a DataFrame backed by those files."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(path, partitionBy=list(partition_by) or None)
        return self._spark.read.schema(rows.schema).parquet(path)

    def hold_and_measure(
        self, rows: DataFrame, *aggregates: Column, partition_by: Sequence[str] = ()
    ) -> tuple[DataFrame, dict]:
        """Like `hold`, but also return the named `aggregates` observed during the write."""
        observation = Observation()
        materialized_df = self.hold(
            rows.observe(observation, *aggregates), partition_by
        )
        return materialized_df, observation.get


@contextmanager
def clearing_scratch() -> Iterator[None]:
    """On exit, remove every `ScratchDir` that this thread created inside the block.

    Lazy DataFrames read from these directories, so write out any results needed after the block.
    """
    scratch_dirs: list[ScratchDir] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch in scratch_dirs:
            scratch.remove()


def rebalance_for_write(rows: DataFrame) -> DataFrame:
    """Rebalance narrow `rows` to Spark's advisory partition size to avoid writing one small file per task."""
    return rows.hint("rebalance", rows.sparkSession.sparkContext.defaultParallelism)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once into scratch files that last until `clearing_scratch` exits or the application ends."""
    return ScratchDir(rows.sparkSession, "step").hold(rows)


@contextmanager
def staged(rows: DataFrame, parent: str | None = None) -> Iterator[DataFrame]:
    """Like `materialize`, but remove the files when the block exits."""
    with ScratchDir(rows.sparkSession, "stage", parent) as scratch:
        yield scratch.hold(rows)
