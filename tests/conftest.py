"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest


def data_root(sf: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    from tradelens.session import build_session

    session = build_session("local[4]", app_name="tradelens-tests", shuffle_partitions=8)
    if not session.conf.get("spark.tradelens.workspace", None):
        session.conf.set("spark.tradelens.workspace", tempfile.mkdtemp(prefix="tradelens-ws-"))
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
