"""Shared fixtures: one local Spark session, the test-data folder and fresh output folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from stylescout.session import build_session


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, driver_memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stylescout-test-ck-"))
    yield session
    session.stop()


@pytest.fixture()
def out_dir(spark):
    """A fresh output root for the jobs of one test."""
    path = tempfile.mkdtemp(prefix="stylescout-test-out-")
    spark.conf.set("spark.stylescout.output.dir", path)
    yield path
    spark.conf.unset("spark.stylescout.output.dir")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
