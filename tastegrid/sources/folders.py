"""Folders of Parquet tables on any Hadoop-compatible file system."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tastegrid.session import run_concurrently


@dataclass(frozen=True)
class Folder:
    """A directory of named Parquet tables and small JSON files. Writes never overwrite data."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from this folder."""
        return self.spark.read.parquet((self / name).path)

    def write(self, name: str, table: DataFrame, **options: str) -> DataFrame:
        """Write a new table and return a DataFrame backed by the written files."""
        path = (self / name).path
        table.write.options(**options).parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently and return the stored tables by name."""
        write_actions = [
            partial(self.write, name, table) for name, table in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, write_actions)))

    def write_with_totals(
        self,
        name: str,
        table: DataFrame,
        metrics: dict[str, Column],
        keep: tuple[str, ...] = ("*",),
    ) -> tuple[DataFrame, dict]:
        """Write the ``keep`` columns, collecting ``n_rows`` and ``metrics`` in the same pass."""
        observation = Observation()
        agg_exprs = [
            expr.alias(key) for key, expr in {"n_rows": F.count("*"), **metrics}.items()
        ]
        return (
            self.write(name, table.observe(observation, *agg_exprs).select(*keep)),
            observation.get,
        )

    def read_json(self, name: str) -> dict:
        """Read a JSON document from this folder."""
        file_system, path = (self / name)._location
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, document: dict) -> None:
        """Write a new JSON document."""
        file_system, path = (self / name)._location
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(document, indent=2).encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in this folder. ``new_name`` must not already exist."""
        (file_system, path), (_, new_path) = (
            (self / entry)._location for entry in (name, new_name)
        )
        if not file_system.rename(path, new_path):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    def has(self, name: str) -> bool:
        """Return whether the named entry exists in this folder."""
        file_system, path = (self / name)._location
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self._location
        if not file_system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in file_system.listStatus(path)
        )

    def hidden_entries(self) -> list[str]:
        """Recursively list paths whose names start with ``_`` or ``.``, which Spark ignores."""
        hidden_paths, level_glob = [], self
        while level_glob._matches():
            hidden_paths += [
                entry.getPath().toString()
                for entry in (level_glob / "[_.]*")._matches()
            ]
            level_glob /= "[!_.]*"
        return sorted(hidden_paths)

    def size(self) -> int:
        """Return the total size of this folder in bytes."""
        file_system, path = self._location
        return file_system.getContentSummary(path).getLength()

    def depth(self) -> int:
        """Return the number of path components from the file system root to this folder."""
        file_system, path = self._location
        return file_system.makeQualified(path).depth()

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for non-Spark readers."""
        file_system, path = self._location
        return file_system.makeQualified(path).toUri().toASCIIString()

    def _matches(self) -> Sequence:
        file_system, pattern = self._location
        return file_system.globStatus(pattern) or []

    @cached_property
    def _location(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
