"""Validate, batch and merge the event feed of new and updated ratings."""

from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.defaults import RATING_LEVELS
from tastegrid.functions.dates import to_utc_date
from tastegrid.sources.dataset import PAIR_KEYS, RATING_COLUMNS
from tastegrid.sources.outputs import content_digest, fingerprint


class ArrivalBatch(NamedTuple):
    """The events received in one period. ``label`` changes when events are added to the period."""

    period: str
    label: str
    events: DataFrame

    @staticmethod
    def period_of(label: str) -> str:
        """Extract the period from a batch label."""
        return label.partition(".")[0]


def is_valid() -> Column:
    """Return a predicate for events that have all required fields and an allowed rating value."""
    return _rejection_reason().isNull()


def valid_events(events: DataFrame) -> DataFrame:
    """Return the rating columns and ``event_id`` of valid events, without deduplicating."""
    return events.filter(is_valid()).select(*RATING_COLUMNS, "event_id")


def invalid_events(events: DataFrame) -> DataFrame:
    """Return deduplicated invalid events, with the first failed check as ``reason``."""
    return deduplicate_events(
        events.filter(~is_valid()).withColumn("reason", _rejection_reason())
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the earliest delivery of each event. Events without an id are compared by content."""
    record = F.struct(*events.columns)
    grouped = events.groupBy("event_id", F.when(F.isnull("event_id"), record))
    return grouped.agg(F.min_by(record, F.struct("received_at")).alias("first")).select(
        "first.*"
    )


def get_latest_per_pair(df: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie, with ``n_events`` summed over the pair's rows.

    Rows are compared by ``ts``, then ``event_id``, then rating; null sorts lowest. Taking the
    maximum is associative, so partial results can be merged by applying this function again.
    """
    latest = F.max(F.struct("ts", "event_id", "rating")).alias("winner")
    return (
        df.groupBy(*PAIR_KEYS)
        .agg(latest, F.sum("n_events").alias("n_events"))
        .select(*PAIR_KEYS, "winner.rating", "winner.ts", "winner.event_id", "n_events")
    )


def split_arrival_batches(
    events: DataFrame, months_per_batch: int = 1
) -> list[ArrivalBatch]:
    """Split events into batches of whole UTC months by ``received_at``, oldest first."""
    received_at = F.col("received_at")
    received_date = to_utc_date(F.unix_seconds(received_at))
    start_month = (
        F.floor(
            (F.year(received_date) * 12 + F.month(received_date) - 1) / months_per_batch
        )
        * months_per_batch
    )
    periods = events.groupBy(start_month).agg(content_digest("event_id"))

    def get_month_start(month_index: int) -> datetime:
        return datetime(month_index // 12, month_index % 12 + 1, 1, tzinfo=timezone.utc)

    batches = []
    for month_index, digest in sorted(periods.collect()):
        start = get_month_start(month_index)
        end = get_month_start(month_index + months_per_batch)
        period = f"{start:%Y-%m}"
        batch_events = events.filter((received_at >= start) & (received_at < end))
        batches.append(
            ArrivalBatch(period, f"{period}.{fingerprint(digest)}", batch_events)
        )
    return batches


def _rejection_reason() -> Column:
    return (
        F.when(F.isnull("user_id"), "missing_user_id")
        .when(F.isnull("item_id"), "missing_item_id")
        .when(F.isnull("ts"), "missing_ts")
        .when(F.isnull("rating"), "missing_rating")
        .when(~F.col("rating").isin(*RATING_LEVELS), "rating_off_scale")
    )
