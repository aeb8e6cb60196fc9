"""Shared fixtures: one local Spark session and DuckDB over the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from funnelworks.session import build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "funnelworks-tests", shuffle_partitions=8,
                            conf={"spark.driver.memory": "6g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fw-ckpt-", dir="/tmp"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


