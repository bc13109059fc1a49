"""Shared fixtures: one local Spark session and the landed test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from dwellstat.session import build_session

def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dwellstat-test-checkpoint-"))
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def base_dir(request) -> str:
    return data_dir(request.param)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return data_dir("sf0.001")
