"""Shared fixtures: one local Spark session and the folder of the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from flowlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="flowlens-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def tables_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (and the small odd copy)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def smallest(tables_root) -> str:
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="flowlens-test-")
