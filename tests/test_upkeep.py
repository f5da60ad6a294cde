"""Tests that merge and refresh results are independent of batching, interruptions and replays."""

import pytest
from pyspark.sql import functions as F

from tastegrid.models.additive import AdditiveModel
from tastegrid.operators.events import valid_events
from tastegrid.plans.current_ratings import CurrentRatings, upsert_events
from tastegrid.plans.upkeep import merge_catalogue, refresh_effects
from tastegrid.queries.upkeep import UPSERT_RATING_EVENTS_SQL
from tastegrid.sources.outputs import VersionedOutput
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    assert_same_rows,
    row_multiset,
    physical_plan,
    make_ratings_df,
    session_settings,
)


@pytest.mark.parametrize("batches_per_snapshot", [2, 10])
def test_merge_handles_out_of_order_and_overlapping_batches(
    spark, messy, tmp_path, batches_per_snapshot
):
    table = CurrentRatings(spark, tmp_path, batches_per_snapshot)
    table.start_from(messy.ratings)
    batch_filters = ["event_id > 150", "event_id < 90", "event_id BETWEEN 50 AND 180"]
    for batch_id, batch_filter in enumerate(batch_filters):
        table.merge(messy.rating_events.filter(batch_filter), str(batch_id))
    assert_matches_sql(
        table.read().drop("n_events"), UPSERT_RATING_EVENTS_SQL, messy.path
    )
    has_snapshot = [
        folder.has("snapshot")
        for _, _, folder in VersionedOutput(spark, tmp_path).versions
    ]
    assert has_snapshot == [True, False, batches_per_snapshot == 2, False]


def test_upsert_is_idempotent(spark, messy, tmp_path):
    upsert_events(messy.ratings, messy.rating_events, tmp_path)
    versions = VersionedOutput(spark, tmp_path).versions
    table = upsert_events(messy.ratings, messy.rating_events, tmp_path)
    assert len(versions) > 2 and VersionedOutput(spark, tmp_path).versions == versions
    assert row_multiset(table.quarantine().select("reason")) == {
        ("missing_user_id",): 1,
        ("missing_item_id",): 1,
        ("missing_rating",): 1,
        ("missing_ts",): 1,
        ("rating_off_scale",): 2,
    }


def test_catalogue_merge_is_idempotent(messy, tmp_path):
    first, second = (
        merge_catalogue(messy.movies, messy.movie_lines, tmp_path) for _ in range(2)
    )
    before = first.read("catalogue")
    after = second.read("catalogue")
    assert row_multiset(after.drop("outcome")) == row_multiset(before.drop("outcome"))
    assert set(row_multiset(after.select("outcome"))) == {("kept",), ("unchanged",)}
    assert first.read("quarantine").count() == 2


def test_refresh_does_not_double_count_updated_or_replayed_month(
    spark, messy, tmp_path
):
    events = messy.rating_events.filter("event_id < 120")
    refresh_effects(messy.ratings, events.filter("event_id < 40"), tmp_path)
    folder = refresh_effects(messy.ratings, events, tmp_path)
    assert refresh_effects(messy.ratings, events, tmp_path) == folder
    periods = [
        version.label.partition(".")[0]
        for version in VersionedOutput(spark, tmp_path).versions
    ]
    assert periods == ["history", "2011-01", "2011-02", "2011-02", "2011-03"]

    assert_matches_full_refit(folder, messy.ratings, events)


def assert_matches_full_refit(folder, history, events):
    refreshed = AdditiveModel.load(folder / "model")
    expected = AdditiveModel.fit(
        history.union(valid_events(events).distinct().drop("event_id"))
    )
    assert_same_rows(refreshed.items.toArrow(), expected.items.toArrow())
    assert_same_rows(refreshed.users.toArrow(), expected.users.toArrow())


def test_changed_history_triggers_full_refit(spark, messy, tmp_path):
    extended_history = messy.ratings.union(
        make_ratings_df(spark, [(7_000, 7_000, 0.5, 0)])
    )
    for history, n_events in (
        (messy.ratings, 1),
        (extended_history, 40),
        (messy.ratings, 40),
    ):
        events = messy.rating_events.filter(F.col("event_id") < n_events)
        assert_matches_full_refit(
            refresh_effects(history, events, tmp_path), history, events
        )


def test_refresh_deduplicates_events_across_months(messy, tmp_path):
    events = messy.rating_events.filter("event_id < 9")
    late_duplicates = events.withColumn(
        "received_at", F.expr("received_at + INTERVAL 60 DAYS")
    )
    folder = refresh_effects(messy.ratings, events.union(late_duplicates), tmp_path)
    assert_matches_full_refit(folder, messy.ratings, events)


def test_current_ratings_rejects_changed_history(spark, messy, tmp_path):
    CurrentRatings(spark, tmp_path).start_from(messy.ratings)
    with pytest.raises(ValueError, match="another history"):
        CurrentRatings(spark, tmp_path).start_from(messy.ratings.filter("user_id != 6"))


def test_read_without_broadcast_scans_and_shuffles_snapshot_once(
    spark, messy, tmp_path
):
    table = upsert_events(messy.ratings, messy.rating_events, tmp_path)
    with session_settings(spark, NO_BROADCAST):
        plan = physical_plan(table.read())
        assert_matches_sql(
            table.read().drop("n_events"), UPSERT_RATING_EVENTS_SQL, messy.path
        )
    assert (plan.count("hashpartitioning"), plan.count("Location:")) == (1, 2)
