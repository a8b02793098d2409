"""Shared fixtures: one local session and the test table folders."""

from __future__ import annotations

import os

import pytest

from starframe.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("starframe-tests", master="local[*]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables_dir(request) -> str:
    """The sf0.01 tables and the small copy with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path
