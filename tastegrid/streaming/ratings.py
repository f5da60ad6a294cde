"""Maintain tables from the rating event stream. Late events are never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastegrid.defaults import LAMBDA_ITEM
from tastegrid.functions.dates import rating_week
from tastegrid.models.additive import compute_item_effects
from tastegrid.operators.events import is_valid
from tastegrid.operators.summaries import (
    merge_totals,
    rating_totals,
    top_movies,
    totals_to_means,
)
from tastegrid.plans.current_ratings import CurrentRatings
from tastegrid.sources.folders import Folder
from tastegrid.sources.outputs import VersionedOutput
from tastegrid.streaming.feeds import (
    first_deliveries,
    start_batches,
    start_running_totals,
)
from tastegrid.streaming.winners import RatingUpdateLog, compute_rating_updates


def start_latest_ratings(
    events: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest rating per user and movie. Read the result with ``CurrentRatings``."""
    table = CurrentRatings(events.sparkSession, output)
    invalid_events = events.filter(~is_valid())
    return start_batches(
        first_deliveries(events).union(invalid_events), output, table.merge, every
    )


def start_weekly_ratings(
    events: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``weekly``, the rating count and mean per event-time week."""

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return rating_totals(df, rating_week(F.col("ts")).alias("rating_week"))

    def publish(totals: DataFrame, folder: Folder) -> None:
        folder.write("weekly", totals_to_means(totals))

    events = first_deliveries(events)
    return start_running_totals(
        events, output, "rating_week", aggregate_totals, publish, every
    )


def start_top_movies(
    events: DataFrame,
    history: DataFrame,
    movies: DataFrame,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``top_movies``, the top-rated movies across the history and all events so far."""

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return rating_totals(df, "item_id")

    def publish(totals: DataFrame, folder: Folder) -> None:
        folder.write("top_movies", top_movies(totals_to_means(totals), movies))

    events = first_deliveries(events)
    initial_totals = aggregate_totals(history)
    return start_running_totals(
        events, output, "item_id", aggregate_totals, publish, every, initial_totals
    )


def start_item_effects(
    events: DataFrame,
    output: str,
    lambda_item: float = LAMBDA_ITEM,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the movie ``effects``, using only the latest rating per user and movie."""
    target = VersionedOutput(events.sparkSession, output)
    update_log = RatingUpdateLog(target)

    def write_batch(updates: DataFrame, folder: Folder) -> None:
        retractions = rating_totals(update_log.replaced_by(updates), "item_id")
        retractions = retractions.withColumns(
            {name: -F.col(name) for name in ("n", "rating_sum")}
        )
        previous_totals = [target.read("totals")] if target.versions else []
        totals = merge_totals(
            rating_totals(updates, "item_id"),
            retractions,
            *previous_totals,
            key="item_id"
        )
        folder.write(
            "effects", compute_item_effects(folder.write("totals", totals), lambda_item)
        )
        update_log.append(updates, folder)

    def process_batch(updates: DataFrame, label: str) -> None:
        target.once(label, lambda folder: write_batch(updates, folder))

    return start_batches(compute_rating_updates(events), output, process_batch, every)
