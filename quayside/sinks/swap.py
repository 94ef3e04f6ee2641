"""Replace folders by staging and renaming, so that a failed job leaves the existing data intact.

An in-place overwrite empties the folder first. Here, new folders are fully written to a staging area
before being renamed into place. Old folders are archived in `_swap/<label>/replaced`; deleting them
is left to an external retention job. On object stores a rename is a copy, so use a catalog instead.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import SparkSession

from quayside.scratch import ScratchDir
from quayside.storage import StoragePath


def folder_name(name: str) -> str:
    """Percent-encode `name`, including slashes, dots, wildcards and a leading underscore, which Spark treats as hidden."""
    return re.sub("^_", "%5F", quote(name, safe="").replace(".", "%2E"))


class FolderSwap:
    """Replaces folders under `root` in a single commit. Supports one writer at a time per `label`."""

    def __init__(self, spark: SparkSession, root: str, label: str):
        self._spark = spark
        self._root = StoragePath(spark, root)
        self._work = self._root / f"_swap/{label}"
        self._ready = self._work / "ready"

    def current(self, name: str) -> StoragePath:
        """Return the current path of folder `name`, which may still be under `ready` after an interrupted swap."""
        pending_dir = self._ready / name
        return pending_dir if pending_dir.exists() else self._root / name

    def all_current(self) -> dict[str, StoragePath]:
        parents = self._root, self._ready
        return {
            name: parent / name
            for parent in parents
            for name in parent.child_names()
            if name[0] != "_"
        }

    def scratch(self) -> ScratchDir:
        """Return a temporary folder whose files can be renamed into a staging folder."""
        return ScratchDir(self._spark, "draft", self._work.path)

    @contextmanager
    def drafts(self) -> Iterator[StoragePath]:
        """Yield a staging folder. On success, each subfolder replaces the folder of the same name under the root."""
        with self.scratch() as staging_dir:
            yield staging_dir
            self._move_in()
            # This rename commits all folders at once. If the remaining moves fail, the next swap completes them.
            staging_dir.move_to(self._ready)
        self._move_in()

    def replaced(self) -> list[str]:
        """Return the archive folders from previous swaps, oldest first."""
        parent = self._work / "replaced"
        return [(parent / name).path for name in sorted(parent.child_names())]

    def _move_in(self) -> None:
        if not self._ready.exists():
            return
        archive_dir = (
            self._work
            / f"replaced/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
        )
        archive_dir.make_folder()
        for name in list(self._ready.child_names()):
            if (target_dir := self._root / name).exists():
                target_dir.move_to(archive_dir / name)
            (self._ready / name).move_to(target_dir)
        self._ready.move_to(archive_dir / "_complete")
