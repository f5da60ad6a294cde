"""Shared test helpers for Spark sessions, small DataFrames and comparison with reference SQL."""

import inspect
import io
import os
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tastegrid.session import build_session, create_local_dataframe
from tastegrid.sources.dataset import RATING_SCHEMA

TABLES = (
    "ratings",
    "movies",
    "probe_ratings",
    "rating_events",
    "score_requests",
    "rating_lines",
    "movie_lines",
)
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def start_session(base_dir):
    """Start a local session in a time zone far from UTC; results must not depend on the zone."""
    settings = {
        "spark.checkpoint.dir": f"{base_dir}/checkpoints",
        "spark.sql.warehouse.dir": f"{base_dir}/warehouse",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(scale):
    """Return the sample data path for a scale, e.g. ``sf0.01``. Skip if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample datasets")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def session_settings(spark, settings):
    """Temporarily override the session configuration within a ``with`` block."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def row_multiset(table):
    """Collect a DataFrame into a Counter of row tuples."""
    return Counter(tuple(row) for row in table.collect())


def run_sql(sql, data_dir):
    """Run a DuckDB query on the tables in a dataset folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(table, sql, data_dir):
    """Assert that columns, types and rows match the SQL result, within floating-point tolerance."""
    assert_same_rows(table.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables contain the same rows, ignoring order."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


def make_ratings_df(spark, rows):
    """Create a ratings DataFrame from ``(user, item, rating, ts)`` tuples."""
    return create_local_dataframe(spark, rows, RATING_SCHEMA)


def discover_queries(*modules):
    """Map each public function in the modules to its ``<NAME>_SQL`` constant, or None."""
    return {
        function: getattr(module, f"{name.upper()}_SQL", None)
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def physical_plan(table):
    """Return a DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        table.explain("formatted")
    return buffer.getvalue()


def root_mean_square(errors):
    """Return the RMSE of an array of errors."""
    return float(np.sqrt(np.mean(np.square(errors))))


def _sort_table(table):
    exact_keys, rounded_keys, columns = {}, {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        columns[name] = column
        if pa.types.is_floating(column.type):
            rounded_keys[name] = pc.round(column, 7)
        else:
            exact_keys[name] = column
    sort_keys = pa.table(exact_keys | rounded_keys)
    indices = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns).take(indices)
