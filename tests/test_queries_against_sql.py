"""Tests that each query with a SQL equivalent matches the result of its reference SQL."""

import pytest

from tastegrid.queries import (
    accuracy,
    effects,
    exploration,
    preparation,
    splitting,
    upkeep,
)
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    physical_plan,
    discover_queries,
    sample_dir,
    session_settings,
)

MODULES = (preparation, splitting, exploration, effects, accuracy, upkeep)
SQL_BY_QUERY = {query: sql for query, sql in discover_queries(*MODULES).items() if sql}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_messy_data(spark, messy_dir, query):
    result = query(spark, messy_dir)
    assert_matches_sql(result, SQL_BY_QUERY[query], messy_dir)
    plan = physical_plan(result)
    assert not [
        node for node in ("Cartesian", "NestedLoop", "BatchEvalPython") if node in plan
    ]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_sql_on_history_without_ratings(spark, unrated_dir, query):
    assert_matches_sql(query(spark, unrated_dir), SQL_BY_QUERY[query], unrated_dir)


@pytest.mark.parametrize(
    "query",
    [
        exploration.exploration_report,
        exploration.rating_profile,
        accuracy.additive_model_leaderboard,
        accuracy.tune_additive_model,
        accuracy.yearly_backtest,
    ],
)
def test_matches_sql_on_sample_dataset(spark, query):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize(
    "query",
    [
        preparation.ratings_with_group_means,
        splitting.cold_probe_ratings,
        effects.genre_predictions,
    ],
)
def test_matches_sql_with_broadcast_disabled(spark, messy_dir, query):
    with session_settings(spark, NO_BROADCAST):
        assert_matches_sql(query(spark, messy_dir), SQL_BY_QUERY[query], messy_dir)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, messy_dir):
    plan = physical_plan(exploration.top_rated_movies(spark, messy_dir))
    assert "ReadSchema: struct<item_id:bigint,rating:double>" in plan
    assert "ReadSchema: struct<item_id:bigint,title:string>" in plan
    assert "PushedFilters: [IsNotNull(rating)]" in plan
