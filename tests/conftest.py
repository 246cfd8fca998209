"""Shared fixtures: one local Spark session and the sample data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from stepfree.session import LAKE_CONF, build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "stepfree-tests",
        master="local[*]",
        shuffle_partitions=8,
        extra={"spark.driver.memory": "6g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stepfree-test-ckpt-"))
    if not session.conf.get(LAKE_CONF, None):
        session.conf.set(LAKE_CONF, tempfile.mkdtemp(prefix="stepfree-test-lake-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="stepfree-test-")
