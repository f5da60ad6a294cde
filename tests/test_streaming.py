"""Tests that streams match batch results despite late duplicates, backdated files and a crash."""

import os
import random
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from tastegrid.functions.dates import rating_week
from tastegrid.models.additive import compute_item_effects
from tastegrid.operators.events import valid_events
from tastegrid.operators.summaries import rating_totals, top_movies, totals_to_means
from tastegrid.plans.training import train_additive
from tastegrid.sources.folders import Folder
from tastegrid.sources.outputs import COMPLETION_MARKER, VersionedOutput
from tastegrid.streaming import ingest, ratings
from tests import site
from tests.support import assert_same_rows, row_multiset, session_settings

EVENTS = site.messy_tables()["rating_events"]
# The newest events arrive first, and the second batch redelivers some of them a day later.
EVENT_BATCHES = (
    EVENTS[120:],
    [
        (*event[:-1], event[-1] + timedelta(days=1))
        for event in EVENTS[:160] + EVENTS[-7:]
    ],
)
A_YEAR_AGO = time.time() - timedelta(days=365).total_seconds()


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture(params=["before its commit", "after its commit"])
def follow(request, monkeypatch, tmp_path):
    """Return a helper that writes two input batches and runs a streaming query after each.

    The second batch is backdated by a year, and its run crashes once and is restarted.
    """
    write_json = Folder.write_json

    def fail_on_commit(folder, name, document):
        if name != COMPLETION_MARKER or request.param == "after its commit":
            write_json(folder, name, document)
        if name == COMPLETION_MARKER:
            raise OSError("crash made up for the test")

    def run(write_batch, start_query):
        write_batch(0)
        start_query().awaitTermination()
        existing_paths = set(tmp_path.rglob("*"))
        write_batch(1)
        for path in set(tmp_path.rglob("*")) - existing_paths:
            os.utime(path, (A_YEAR_AGO, A_YEAR_AGO))
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Folder, "write_json", fail_on_commit)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


@pytest.fixture(scope="module")
def saved_model(messy, tmp_path_factory):
    return (
        train_additive(messy.ratings, messy.movies, tmp_path_factory.mktemp("model"))
        / "model"
    )


def assert_stream_matches_batch(stream_df, batch_df):
    assert_same_rows(stream_df.toArrow(), batch_df.toArrow())


def distinct_valid_events(dataset):
    return valid_events(dataset.rating_events).distinct()


def with_week(df):
    return df.withColumn("rating_week", rating_week(F.col("ts")))


def test_ingest(spark, follow, tmp_path):
    landing_dir = tmp_path / "landing zone"
    output_dir = tmp_path / "out"
    # The malformed lines are synthetic test data.
    batches = (
        {
            "a +1%.dat": ["1::1::4::1", "1::1::4::1", "", "oops"],
            "parts/0.dat": ["2::2::1.5::2"],
        },
        {"parts/1.dat": ["3::3::1::3", "  "], "bad.dat": ["3::3::9::3"]},
    )
    follow(
        lambda i: [
            site.write_lines(landing_dir / name, lines)
            for name, lines in batches[i].items()
        ],
        lambda: ingest.start_ingest(spark, landing_dir, output_dir, files_per_batch=1),
    )
    assert sorted(ingest.read_load_log(spark, output_dir).collect()) == [
        ("a +1%.dat", 2, 1, 1, 8.0),
        ("bad.dat", 0, 1, 0, 0.0),
        ("parts", 2, 0, 1, 2.5),
    ]
    output = VersionedOutput(spark, output_dir)
    assert row_multiset(output.read_appended("ratings").select("user_id")) == {
        (1,): 2,
        (2,): 1,
        (3,): 1,
    }
    quarantined = output.read_appended("quarantine").select("line")
    assert row_multiset(quarantined) == {("oops",): 1, ("3::3::9::3",): 1}


def test_stream_rejects_hidden_export_file_at_startup(spark, tmp_path):
    site.write_lines(tmp_path / "landing" / "_x.dat", ["1::1::4::1"])
    with pytest.raises(ValueError, match="_x.dat"):
        ingest.start_ingest(spark, tmp_path / "landing", tmp_path / "out")


def test_running_stream_fails_on_hidden_export_file(spark, tmp_path):
    site.write_lines(tmp_path / "landing" / "a.dat", ["1::1::4::1"])
    query = ingest.start_ingest(
        spark, tmp_path / "landing", tmp_path / "out", every="1 second"
    )
    try:
        query.processAllAvailable()
        for name in ("_x.dat", "b.dat"):
            site.write_lines(tmp_path / "landing" / name, ["1::1::4::1"])
        with pytest.raises(StreamingQueryException, match="_x.dat"):
            query.awaitTermination(60)
    finally:
        query.stop()
