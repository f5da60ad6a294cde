"""Versioned job outputs with atomic commits.

Each run, stage or batch writes a new numbered folder, then commits it with a completion marker::

    output/000001-split/training/...
    output/000001-split/_complete.json
    output/000002-tuning/...              (uncommitted; never read)
    output/000003-tuning/_complete.json

A rerun therefore supersedes a result without deleting it, and a restarted job can identify its
completed steps by label. Only one job at a time may write to an output.
"""

import hashlib
import itertools
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.sources.folders import Folder
from tastegrid.sources.scratch import scratch_scope

COMPLETION_MARKER = "_complete.json"
VERSION_NAME_PATTERN = re.compile(r"([0-9]{6,})-([\w.-]+)")


class Version(NamedTuple):
    """A committed version of an output."""

    number: int
    label: str
    folder: Folder


class VersionedOutput:
    """An output's versions: those committed before it was opened, plus those it publishes."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Folder(spark, str(path))
        matches = [
            match
            for match in map(VERSION_NAME_PATTERN.fullmatch, self.root.names())
            if match
        ]
        all_versions = sorted(
            Version(int(match[1]), match[2], self.root / match[0]) for match in matches
        )
        self._numbers = itertools.count(
            all_versions[-1].number + 1 if all_versions else 1
        )
        self.versions = [
            version for version in all_versions if version.folder.has(COMPLETION_MARKER)
        ]

    @contextmanager
    def publish(self, label: str = "run") -> Iterator[Folder]:
        """Yield a new folder and commit it as the latest version if the ``with`` block succeeds.

        Scratch tables created in the block are deleted on exit.
        """
        number = next(self._numbers)
        name = f"{number:06d}-{label}"
        if not VERSION_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"A label may hold letters, digits, '_', '.' and '-': {label!r}"
            )
        folder = self.root / name
        with scratch_scope():
            yield folder
        folder.write_json(
            COMPLETION_MARKER, {"completed_at": datetime.now(timezone.utc).isoformat()}
        )
        self.versions.append(Version(number, label, folder))

    def once(self, label: str, write_fn: Callable[[Folder], object]) -> Folder:
        """Return the folder for ``label``, writing it with ``write_fn`` if not yet committed."""
        for version in reversed(self.versions):
            if version.label == label:
                return version.folder
        with self.publish(label) as folder:
            write_fn(folder)
        return folder

    def latest(self) -> Folder:
        """Return the folder of the latest committed version."""
        if not self.versions:
            raise FileNotFoundError(
                f"Nothing has been published under {self.root.path}"
            )
        return self.versions[-1].folder

    def read(self, name: str) -> DataFrame:
        """Read a snapshot table from the latest version."""
        return self.latest().read(name)

    def read_appended(
        self, name: str, versions: list[Version] | None = None
    ) -> DataFrame:
        """Read an append-only table across the given versions, or all versions by default."""
        paths = [(version.folder / name).path for version in versions or self.versions]
        if not paths:
            raise FileNotFoundError(
                f"Nothing has been published under {self.root.path}"
            )
        return self.root.spark.read.parquet(*paths)


def fingerprint(*settings: object) -> str:
    """Return a short hash for labels, so that a step is not resumed with different settings."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:12]


def content_digest(*columns: str) -> Column:
    """Build an aggregate checksum for ``fingerprint`` that is independent of row order.

    Row hashes include null positions and are summed so that duplicate rows do not cancel out.
    """
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(28, 0)")
    return F.concat_ws(":", F.count("*"), F.sum(row_hash))


def table_digest(table: DataFrame) -> str:
    """Compute the ``content_digest`` of an entire table in a single scan."""
    return table.agg(content_digest(*table.columns)).first()[0]
