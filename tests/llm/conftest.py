"""Fixtures for the corpus tests."""

import os
import uuid
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tastegrid.sources.folders import Folder

# Disable Hypothesis timing checks: Spark runs on the same machine, so timings are unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def mounted(spark, tmp_path):
    """Return a folder on a ViewFS mount of ``tmp_path`` that only Hadoop can resolve."""
    mount_table = f"store{uuid.uuid4().hex}"
    config_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark._jsc.hadoopConfiguration().set(config_key, tmp_path.as_uri())
    return Folder(spark, f"viewfs://{mount_table}/data/mine")
