"""A merge-on-read table with each user's current rating of each movie.

Rewriting a long history for every small batch would dominate the cost, so each batch writes only
its own ``changes``. These are compacted into a new ``snapshot`` once they reach a set fraction of
the previous snapshot's size. If the changes can be broadcast, a read shuffles only the affected
snapshot rows; otherwise it scans and shuffles the snapshot once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.operators.events import (
    split_arrival_batches,
    deduplicate_events,
    invalid_events,
    get_latest_per_pair,
    valid_events,
)
from tastegrid.operators.lookup import fits_broadcast
from tastegrid.operators.support import drop_missing_ratings
from tastegrid.session import create_local_dataframe
from tastegrid.sources.dataset import PAIR_KEYS, RATING_COLUMNS, RATING_SCHEMA
from tastegrid.sources.folders import Folder
from tastegrid.sources.outputs import VersionedOutput, fingerprint, table_digest

SCHEMA = f"{RATING_SCHEMA}, event_id BIGINT, n_events BIGINT"
HISTORY = "history"
# Compaction is worthwhile once pending changes reach this fraction of the snapshot's size.
SNAPSHOT_RATIO = 0.2


class CurrentRatings:
    """The current ratings table at an output path, with the columns in ``SCHEMA``.

    ``event_id`` identifies the event that set the rating, and ``n_events`` counts merged events,
    including duplicates. The compaction check runs every ``batches_per_snapshot`` batches.
    """

    def __init__(self, spark: SparkSession, path: str, batches_per_snapshot: int = 6):
        self._spark = spark
        self._output = VersionedOutput(spark, path)
        self._batches_per_snapshot = batches_per_snapshot

    def start_from(self, history: DataFrame) -> None:
        """Initialize the table, if needed, with the latest rating per pair in ``history``.

        Raise ``ValueError`` if it was initialized with a different history, or without one.
        """
        ratings = drop_missing_ratings(history).select(*RATING_COLUMNS)
        label = f"{HISTORY}.{fingerprint(table_digest(ratings))}"
        if self._output.versions and self._output.versions[0].label != label:
            raise ValueError(
                f"{self._output.root.path} began with another history; use a new path."
            )
        ratings = _history_as_events(ratings)
        self._output.once(
            label, lambda folder: folder.write("snapshot", get_latest_per_pair(ratings))
        )

    def merge(self, events: DataFrame, label: str) -> None:
        """Upsert a batch's valid events and quarantine the rest. Skip labels already merged."""

        def write_batch(folder: Folder) -> None:
            folder.write_all(
                changes=batch_changes(events), quarantine=invalid_events(events)
            )
            base, pending = self._parts()
            if self._snapshot_is_due(base, [*pending, folder]):
                folder.write("snapshot", self._table(base, [*pending, folder]))

        self._output.once(label, write_batch)

    def read(self) -> DataFrame:
        """Read the latest snapshot with all pending changes applied."""
        return self._table(*self._parts())

    def quarantine(self) -> DataFrame:
        """Return the deduplicated invalid events from all batches."""
        batches = [
            version
            for version in self._output.versions
            if not version.label.startswith(HISTORY)
        ]
        return deduplicate_events(self._output.read_appended("quarantine", batches))

    def _parts(self) -> tuple[list[Folder], list[Folder]]:
        """Return the latest snapshot's folder, if any, and the folders of subsequent batches."""
        pending = []
        for _, _, folder in reversed(self._output.versions):
            if folder.has("snapshot"):
                return [folder], pending
            pending.append(folder)
        return [], pending

    def _snapshot_is_due(self, base: list[Folder], pending: list[Folder]) -> bool:
        if len(pending) % self._batches_per_snapshot:
            return False
        changes_size = sum((folder / "changes").size() for folder in pending)
        return changes_size >= SNAPSHOT_RATIO * sum(
            (folder / "snapshot").size() for folder in base
        )

    def _table(self, base: list[Folder], pending: list[Folder]) -> DataFrame:
        snapshot = self._read("snapshot", base)
        changes = self._read("changes", pending)
        changed_keys = changes.select(*PAIR_KEYS)
        if not fits_broadcast(changed_keys):
            return get_latest_per_pair(snapshot.union(changes))
        matched = snapshot.join(F.broadcast(changed_keys), list(PAIR_KEYS), "left_semi")
        unmatched = snapshot.join(
            F.broadcast(changed_keys), list(PAIR_KEYS), "left_anti"
        )
        return unmatched.union(get_latest_per_pair(matched.union(changes)))

    def _read(self, name: str, folders: list[Folder]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self._spark, [], SCHEMA)
        return self._spark.read.schema(SCHEMA).parquet(
            *((folder / name).path for folder in folders)
        )


def batch_changes(events: DataFrame) -> DataFrame:
    """Return the latest valid event per user and movie in a batch."""
    return get_latest_per_pair(valid_events(events).withColumn("n_events", F.lit(1)))


def merged_ratings(history: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the ratings ``upsert_events`` would store, in one shuffle and without writing."""
    changes = valid_events(events).withColumn("n_events", F.lit(1))
    return get_latest_per_pair(_history_as_events(history).union(changes)).select(
        *RATING_COLUMNS
    )


def upsert_events(
    history: DataFrame, events: DataFrame, output: str, months_per_batch: int = 3
) -> CurrentRatings:
    """Upsert events in arrival order, keeping one current rating per user and movie."""
    table = CurrentRatings(history.sparkSession, output)
    table.start_from(history)
    for batch in split_arrival_batches(events, months_per_batch):
        table.merge(batch.events, batch.label)
    return table


def _history_as_events(history: DataFrame) -> DataFrame:
    ratings = drop_missing_ratings(history).select(*RATING_COLUMNS)
    return ratings.withColumns(
        {"event_id": F.lit(None).cast("long"), "n_events": F.lit(0)}
    )
