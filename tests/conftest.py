"""Fixtures for the shared SparkSession and small generated datasets."""

import pytest

from tastegrid.sources.dataset import Dataset
from tests import site
from tests.support import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Write a small dataset with nulls, duplicates, movie key skew and unusual text throughout."""
    return site.write_tables(tmp_path_factory.mktemp("messy"), site.messy_tables())


@pytest.fixture(scope="session")
def unrated_dir(tmp_path_factory):
    """Write the same dataset as ``messy_dir``, but with only a null rating in the history."""
    tables = site.messy_tables() | {"ratings": [(1, 1, None, None)]}
    return site.write_tables(tmp_path_factory.mktemp("unrated"), tables)


@pytest.fixture(scope="session")
def messy(spark, messy_dir):
    return Dataset(spark, messy_dir)
