"""Shared Spark session for the tests: local, few shuffle partitions, UTC,
and a fresh shared folder for anything the jobs write."""

from __future__ import annotations

import tempfile

import pytest

from arbline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="arbline-tests", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()
