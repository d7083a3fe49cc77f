"""Shared fixtures: one local Spark session and the folder of the Parquet test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
# Python workers start from this environment, so they can import the package too.
TESTS = os.path.dirname(os.path.abspath(__file__))
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (ROOT, TESTS, os.environ.get("PYTHONPATH")) if p)


@pytest.fixture(scope="session")
def spark():
    from docstream.session import build_session

    checkpoints = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("docstream-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": checkpoints,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    """A fresh folder for one test."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
