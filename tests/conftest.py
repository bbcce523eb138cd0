"""Shared fixtures: one local Spark session, scratch folders and the test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from adtally.session import build_session

from helpers import duck_for


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="adtally-test-ckpt-")
    session = build_session("adtally-tests", master="local[4]", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": ckpt})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture
def tmp(tmp_path):
    """A new folder for one test."""
    return str(tmp_path)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck_small(small_dir):
    return duck_for(small_dir)
