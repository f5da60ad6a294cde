"""Track the latest rating per user-movie pair in a stream, and the rating each update replaces.

The latest event is selected with a built-in streaming ``max``, so state stays in the JVM and each
batch touches only its own keys. That state is enough to handle new pairs, duplicates, late events
and a pair's first update. Only subsequent updates require a lookup in the stored update log.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.events import valid_events
from tastegrid.session import create_local_dataframe
from tastegrid.sources.dataset import PAIR_KEYS, RATING_SCHEMA
from tastegrid.sources.folders import Folder
from tastegrid.sources.outputs import VersionedOutput

PRECEDENCE_COLUMNS = ("ts", "event_id", "rating")
RUN_SCHEMA = f"slot INT, {RATING_SCHEMA}, event_id BIGINT"
# Stored updates are hashed by pair into ``N_SLOTS`` buckets and sorted by bucket. Row groups are
# kept small so that a lookup can skip those that contain none of its buckets.
N_SLOTS, ROW_GROUP_BYTES = 2**16, 2**21
RUNS_PER_MERGE = 8


def compute_rating_updates(events: DataFrame) -> DataFrame:
    """Return the latest event for each pair whose rating is inserted or updated by the batch.

    ``replaces`` indicates whether the pair had a rating before the batch. ``replaced`` holds that
    rating, or null if it cannot be recovered from state. Batches are identified by their start
    timestamps, which are stable across replays.
    """
    valid_df = valid_events(events).withColumn("batch", _batch_timestamp_ms())
    state_df = valid_df.groupBy(*PAIR_KEYS).agg(
        F.max(
            F.struct(*PRECEDENCE_COLUMNS, (-F.col("batch")).alias("seniority"))
        ).alias("winner"),
        (F.min("batch") != F.max("batch")).alias("replaces"),
        F.when(F.count("*") == 2, F.sum("rating")).alias("sum_of_two"),
    )
    previous_rating = (F.col("sum_of_two") - F.col("winner.rating")).alias("replaced")
    row = F.struct(
        *PAIR_KEYS,
        *(f"winner.{name}" for name in PRECEDENCE_COLUMNS),
        "replaces",
        previous_rating,
    )
    # Spark fails to cache a batch that retains its state's sort order, so drop it with ``inline``.
    return state_df.filter(F.col("winner.seniority") == -_batch_timestamp_ms()).select(
        F.inline(F.array(row))
    )


class RatingUpdateLog:
    """A log of ``compute_rating_updates`` results, stored as one sorted run per batch folder.

    Compaction is tiered: every eighth run merges the previous seven, every 64th also merges seven
    compacted runs, and so on. This keeps both the live run count and write amplification low.
    """

    def __init__(self, output: VersionedOutput):
        self._output = output

    def append(self, updates: DataFrame, folder: Folder) -> None:
        """Write the sorted run for the batch being published, compacting earlier runs when due."""
        n_batches = len(self._output.versions)
        run_df = updates.select(*PAIR_KEYS, *PRECEDENCE_COLUMNS)
        if runs_to_compact := _live_runs(n_batches) - _live_runs(n_batches + 1):
            run_df = _latest_per_pair(
                run_df.union(self._read(runs_to_compact).select(run_df.columns))
            )
        sorted_df = run_df.withColumn("slot", _pair_bucket()).orderBy("slot")
        folder.write(
            "winners", sorted_df, **{"parquet.block.size": str(ROW_GROUP_BYTES)}
        )

    def replaced_by(self, updates: DataFrame) -> DataFrame:
        """Return ``item_id, rating`` for ratings from earlier batches superseded by ``updates``."""
        replacements = updates.filter("replaces")
        resolved_df = replacements.filter("replaced IS NOT NULL").selectExpr(
            "item_id", "replaced AS rating"
        )
        lookup_keys = replacements.filter("replaced IS NULL").select(*PAIR_KEYS)
        buckets = [
            str(bucket)
            for (bucket,) in lookup_keys.select(_pair_bucket()).distinct().collect()
        ]
        if not buckets:
            return resolved_df
        log_df = self._read(_live_runs(len(self._output.versions)))
        matched_df = log_df.filter(f"slot IN ({', '.join(buckets)})").join(
            lookup_keys, list(PAIR_KEYS), "left_semi"
        )
        return resolved_df.union(
            _latest_per_pair(matched_df).select("item_id", "rating")
        )

    def _read(self, batch_numbers: set[int]) -> DataFrame:
        spark = self._output.root.spark
        paths = [
            (self._output.versions[number - 1].folder / "winners").path
            for number in sorted(batch_numbers)
        ]
        if not paths:
            return create_local_dataframe(spark, [], RUN_SCHEMA)
        return spark.read.schema(RUN_SCHEMA).parquet(*paths)


def _live_runs(n_batches: int) -> set[int]:
    """Return the 1-based batch numbers whose runs together cover the first ``n_batches``."""
    batch_numbers, span = set(), 1
    while n_batches:
        while n_batches % (span * RUNS_PER_MERGE) == 0:
            span *= RUNS_PER_MERGE
        batch_numbers.add(n_batches)
        n_batches -= span
    return batch_numbers


def _latest_per_pair(df: DataFrame) -> DataFrame:
    latest_df = df.groupBy(*PAIR_KEYS).agg(
        F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("winner")
    )
    return latest_df.select(*PAIR_KEYS, "winner.*")


def _pair_bucket() -> Column:
    return F.pmod(F.xxhash64(*PAIR_KEYS), F.lit(N_SLOTS)).cast("int")


def _batch_timestamp_ms() -> Column:
    return F.unix_millis(F.current_timestamp())
