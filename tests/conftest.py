"""Shared fixtures: one local Spark session and the test data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from ticksmith.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", "ticksmith-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
    })
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        ckpt = tempfile.mkdtemp(prefix="ticksmith-test-")
        s.conf.set("spark.checkpoint.dir", ckpt)
        s.sparkContext.setCheckpointDir(ckpt)
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
