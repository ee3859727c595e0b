"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import os
import time

import pytest

from marketlens.session import build_session
from tests.compare import duck_connection

# collected timestamps are turned into naive datetimes in the process time zone
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    # the checkpoint folder comes from the deployment's settings; build_session
    # registers a private one only when none is configured
    session = build_session("local[4]", "marketlens-tests", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def base() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def duck(base):
    return duck_connection(base)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_connection(odd)
