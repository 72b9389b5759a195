"""Shared fixtures: one local Spark session and the test data folder.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from farpoint.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, app="farpoint-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="farpoint-tests-"))
    yield session
    session.stop()
