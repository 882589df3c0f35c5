"""Shared fixtures: one local Spark session and the test tables folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from ictaflow.session import ensure_checkpoint_dir, local_session, ship_package
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = local_session(cores=4, shuffle_partitions=4, app_name="ictaflow-tests",
                      checkpoint_dir=work)
    s.sparkContext.setLogLevel("ERROR")
    ship_package(s)
    ensure_checkpoint_dir(s)
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def work_dir(spark) -> str:
    return spark.conf.get("spark.checkpoint.dir")
