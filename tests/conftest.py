"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from shopledger.session import build_session


def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1 comes only from the environment.
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.driver.memory": "8g"}
    session = build_session("local[4]", shuffle_partitions=8, app_name="shopledger-tests", extra=extra)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="shopledger-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A new folder for one test's output."""
    return tempfile.mkdtemp(prefix="shopledger-test-")


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(data_root(), "odd")
