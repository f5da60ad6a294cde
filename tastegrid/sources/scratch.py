"""Scratch tables in the cluster's shared checkpoint directory.

Materializing an intermediate result there truncates its lineage, protects it from executor loss
and gives the planner accurate size statistics.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tastegrid.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
WAREHOUSE_SETTING = "spark.sql.warehouse.dir"

_scoped_scratch: ContextVar[list["Scratch"]] = ContextVar("scratch_in_scope")


class Scratch(Folder):
    """A uniquely named temporary folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{_shared_root(spark)}/tastegrid-{uuid.uuid4().hex}")
        file_system, path = self._location
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        _scoped_scratch.get([]).append(self)

    def discard(self) -> None:
        """Delete this folder immediately. Tables written to it can no longer be read."""
        file_system, path = self._location
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def materialize(table: DataFrame) -> DataFrame:
    """Write a table to its own scratch folder and read it back to avoid recomputation."""
    return Scratch(table.sparkSession).write("table", table)


def materialize_with_count(table: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a table and count its rows in the same pass."""
    materialized_df, metrics = Scratch(table.sparkSession).write_with_totals(
        "table", table, {}
    )
    return materialized_df, metrics["n_rows"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders created in a ``with`` block and delete them on exit."""
    folders = []
    token = _scoped_scratch.set(folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for folder in folders:
            folder.discard()


def _shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the warehouse directory if unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse = Folder(spark, spark.conf.get(WAREHOUSE_SETTING).rstrip("/"))
    if not warehouse.uri().startswith("file:"):
        return warehouse.path
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    file_system, path = warehouse._location
    # Fall back to Spark's temp directory if a local session was started in a read-only directory.
    return warehouse.path if file_system.mkdirs(path) else SparkFiles.getRootDirectory()
