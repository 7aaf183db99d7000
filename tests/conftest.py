"""Shared fixtures: one local Spark session and the folders of the test tables.

``TEST_DATA_DIR`` names the folder that holds the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from starcube.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="starcube-tests",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starcube-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no folder of odd rows next to the scale folders")
    return path


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="starcube-test-")
